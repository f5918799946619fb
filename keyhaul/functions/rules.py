"""Validation rules: change-feed ops, 32-bit keys and declared columns."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1
INT16_MIN = -(2 ** 15)
INT16_MAX = 2 ** 15 - 1

# The operations a change may carry once trimmed and lower-cased.
VALID_OPS = ("insert", "update", "delete")

# Unicode White_Space code points: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalized_op(op: str | Column = "op") -> Column:
    """The op with surrounding white space removed, lower-cased."""
    op = F.col(op) if isinstance(op, str) else op
    return F.lower(F.regexp_replace(op, r"(?U)^\s+|\s+$", ""))


def is_valid_op(op: Column) -> Column:
    """True when an already normalised op is insert, update or delete."""
    return op.isin(*VALID_OPS)


def in_int32(c: Column) -> Column:
    return c.between(F.lit(INT32_MIN), F.lit(INT32_MAX))


@dataclass(frozen=True)
class DeclaredColumn:
    """One column as a table definition declares it."""

    name: str
    position: int
    data_type: str
    max_length: int | None
    is_nullable: bool
    is_key: bool

    @property
    def spark_type(self) -> str:
        return {
            "integer": "int", "int": "int", "int4": "int", "serial": "int",
            "bigint": "bigint", "int8": "bigint", "bigserial": "bigint",
            "smallint": "smallint", "int2": "smallint",
            "text": "string", "varchar": "string", "character varying": "string",
            "boolean": "boolean", "double precision": "double", "date": "date",
            "timestamp": "timestamp_ntz",
        }.get(self.data_type.lower(), "string")

    @property
    def ddl(self) -> str:
        if self.data_type.lower() == "varchar" and self.max_length is not None:
            return f"VARCHAR({self.max_length})"
        return self.spark_type.upper()


def declared_columns(declared: DataFrame, table: str) -> list[DeclaredColumn]:
    """The declared columns of ``table`` in position order.

    The definition table holds one row per declared column, so it is bounded
    by the schema's width, not by the data, and is read onto the driver.
    """
    rows = (declared.where(F.col("table_name") == table)
            .select("column_name", "position", "data_type", "max_length", "is_nullable", "is_key")
            .distinct()
            .orderBy("position")
            .collect())
    if not rows:
        raise ValueError(f"no declared columns for table {table!r}")
    return [DeclaredColumn(r.column_name, r.position, r.data_type, r.max_length,
                           bool(r.is_nullable), bool(r.is_key)) for r in rows]


def declared_schema(columns: list[DeclaredColumn]) -> str:
    """A Spark DDL schema string for the declared columns."""
    return ", ".join(
        f"`{c.name}` {c.spark_type}{'' if c.is_nullable else ' NOT NULL'}" for c in columns)


def column_failure(value: Column, column: DeclaredColumn) -> Column:
    """Why ``value`` does not fit ``column``: NULL when it fits.

    Reasons are 'null_not_allowed', 'out_of_range' (integers outside their
    declared width) and 'too_long' (strings over ``max_length`` code points).
    Nothing is cast or truncated to make a value fit.
    """
    kind = column.data_type.lower()
    checks = [(value.isNull() & F.lit(not column.is_nullable), "null_not_allowed")]
    if kind in ("integer", "int", "int4", "serial"):
        checks.append((~value.between(F.lit(INT32_MIN), F.lit(INT32_MAX)), "out_of_range"))
    elif kind in ("smallint", "int2"):
        checks.append((~value.between(F.lit(INT16_MIN), F.lit(INT16_MAX)), "out_of_range"))
    if column.max_length is not None and kind in ("varchar", "character varying", "char"):
        checks.append((F.length(value) > F.lit(column.max_length), "too_long"))
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        out = F.when(cond, F.lit(reason)).otherwise(out)
    return out


def first_failure(values: list[Column], columns: list[DeclaredColumn]) -> tuple[Column, Column]:
    """(column_name, reason) of the first declared column, by position, a row fails.

    ``values`` bind to ``columns`` by position. Both are NULL when the row fits.
    """
    if len(values) != len(columns):
        raise ValueError(f"{len(values)} values bind to {len(columns)} declared columns")
    name = F.lit(None).cast("string")
    reason = F.lit(None).cast("string")
    for value, column in reversed(list(zip(values, columns))):
        failure = column_failure(value, column)
        name = F.when(failure.isNotNull(), F.lit(column.name)).otherwise(name)
        reason = F.coalesce(failure, reason)
    return name, reason


def fits(values: list[Column], columns: list[DeclaredColumn]) -> Column:
    """True when every value fits its declared column."""
    _, reason = first_failure(values, columns)
    return reason.isNull()


def cast_to_declared(df: DataFrame, columns: list[DeclaredColumn]) -> DataFrame:
    """Bind ``df``'s columns by position to the declared names and types.

    Only call this on rows that passed ``first_failure``: with ANSI mode a
    value that does not fit makes the cast fail instead of being truncated.
    """
    if len(df.columns) != len(columns):
        raise ValueError(f"{len(df.columns)} columns bind to {len(columns)} declared columns")
    return df.select(*[F.col(f"`{src}`").cast(c.spark_type).alias(c.name, metadata={"declared": asdict(c)})
                       for src, c in zip(df.columns, columns)])


def table_declaration(table: DataFrame) -> list[DeclaredColumn] | None:
    """The declaration kept with a table's columns, or None if it has none."""
    kept = [field.metadata.get("declared") for field in table.schema]
    return [DeclaredColumn(**c) for c in kept] if all(kept) else None
