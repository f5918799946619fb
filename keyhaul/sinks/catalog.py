"""Declared tables in Spark's catalog: Spark itself checks their types and lengths on every write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.functions.rules import DeclaredColumn


def catalog_type(column: DeclaredColumn) -> str:
    """The column's type in a table definition, with its length limit."""
    return f"VARCHAR({column.max_length})" if column.max_length is not None else column.spark_type.upper()


def ensure_catalog_table(spark: SparkSession, name: str, columns: list[DeclaredColumn], location: str | None = None) -> bool:
    """Create the declared table ``name`` unless there is one, which stays as it is. Returns whether it was created."""
    if spark.catalog.tableExists(name):
        return False
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    definition = ", ".join(f"`{c.name}` {catalog_type(c)}" for c in columns)
    place = {"place": location} if location else {}
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted} ({definition}) USING parquet" + (" LOCATION :place" if location else ""), args=place)
    return True


def append_to_catalog_table(rows: DataFrame, name: str, columns: list[DeclaredColumn]) -> None:
    """Append ``rows``, bound by position, to the declared table ``name``, all or none.

    A value that does not fit its column fails the whole write; nothing is cut
    to fit. Spark checks types and lengths; NULLs, which it accepts in any
    column of a file table, are checked here.
    """
    def checked(column: DeclaredColumn) -> Column:
        value = F.col(f"`{column.name}`")
        if column.is_nullable:
            return value
        missing = F.raise_error(F.lit(f"NULL in {name}.{column.name}, which allows none"))
        return F.when(value.isNull(), missing).otherwise(value).alias(column.name)

    rows.toDF(*[c.name for c in columns]).select(*map(checked, columns)).write.insertInto(name)
