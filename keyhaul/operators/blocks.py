"""Ordered computations that stay parallel when one key holds many rows.

A window partitioned by a key sends all of that key's rows to one task; a
window with no partition at all sends the whole table to one task. Both
break when a hot key holds a large share of the data. The helpers here cut
such rows into *blocks* that are consistent with the order, so that

1. inside a block an ordinary window works on a bounded slice, and
2. across blocks only one summary row per block is ordered, and the summary
   is joined back to the rows of its block.

There is one summary row per block. Keys with few rows need no blocks: an
ordinary window orders them (see ``split_busy_groups``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyhaul.session import new_run_dir


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone.

    Built from the value's own date and clock fields, which Spark reads
    without any time zone. (Differences of such timestamps are taken in the
    session time zone, where a daylight-saving gap can move 02:30 past
    03:10.)
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return (days * F.lit(86_400_000_000)
            + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds for timestamps without time zone, zone-free."""
    return ntz_micros(end) - ntz_micros(start)


def ntz_floor(ts: str | Column, step_micros: int | Column) -> Column:
    """``ts`` rounded down to a multiple of ``step_micros`` since 1970-01-01.

    The remainder is subtracted as a day-time interval, which Spark applies
    to a timestamp without time zone as plain wall-clock arithmetic.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = step_micros if isinstance(step_micros, Column) else F.lit(int(step_micros))
    rest = F.pmod(ntz_micros(ts), step)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (rest / F.lit(1_000_000)).cast("decimal(18,6)"))


# Microseconds in each unit a time block or window can be counted in.
UNIT_MICROS = {"second": 10 ** 6, "minute": 60 * 10 ** 6, "hour": 3600 * 10 ** 6, "day": 86400 * 10 ** 6}


def duration_micros(duration: str) -> int:
    """Microseconds in a duration such as 'hour', '10 minutes' or '1 day'."""
    parts = duration.split()
    amount, unit = (1, parts[0]) if len(parts) == 1 else (int(parts[0]), parts[1])
    return amount * UNIT_MICROS[unit.lower().rstrip("s")]


def time_block(ts: str | Column, unit: str = "hour") -> Column:
    """Clock-aligned time bucket of a timestamp without time zone (``hour``, ``10 minutes``...)."""
    return ntz_floor(ts, duration_micros(unit))


# Column metadata of block numbers that are all the same: nothing needs to be carried between blocks then.
ONE_BLOCK = "one_block"


def is_one_block(df: DataFrame, block: str) -> bool:
    """Whether ``with_order_blocks`` found that all rows of ``df`` fit in one block."""
    return df.schema[block].metadata.get(ONE_BLOCK, False)


def with_order_blocks(df: DataFrame, order: list[str], rows_per_block: int = 1_000_000, out: str = "_block",
                      n_rows: int | None = None) -> DataFrame:
    """Add ``out``: the number of the block a row falls in, blocks holding about
    ``rows_per_block`` rows each and numbered along ``order``.

    Range partitioning samples the rows, so the blocks follow the data
    whatever its distribution; rows equal in ``order`` share a block. The
    labelled rows are written once to the shared folder: every reader then
    sees the same labels, also after an executor is lost, where a second
    sampling could cut elsewhere. ``n_rows`` saves a count when the caller
    already knows it (an upper bound will do).
    """
    n = df.count() if n_rows is None else int(n_rows)
    parts = max(1, -(-n // int(rows_per_block)))
    if parts == 1:
        return df.select("*", F.lit(0).cast("bigint").alias(out, metadata={ONE_BLOCK: True}))
    path = f"{new_run_dir(df.sparkSession, 'order-blocks')}/rows"
    df.repartitionByRange(parts, *order).withColumn(out, F.spark_partition_id().cast("bigint")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_positions(df: DataFrame, order: list[str], out: str = "position", rows_per_block: int = 1_000_000) -> DataFrame:
    """Add ``out``: the row's place along ``order``, from 0; ``order`` should be unique."""
    rows = with_order_blocks(df, order, rows_per_block)
    rows = rows.withColumn(out, F.row_number().over(Window.partitionBy("_block").orderBy(*order)).cast("bigint") - 1)
    if is_one_block(rows, "_block"):
        return rows.drop("_block")
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("_block").count().select("_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(before, "_block").withColumn(out, F.col(out) + F.col("_before")).drop("_block", "_before")


def split_busy_groups(df: DataFrame, by: list[str], max_rows: int) -> tuple[DataFrame, DataFrame | None, int]:
    """``df`` as (rows of ordinary groups, rows of busy groups, number of the latter).

    A group is busy when it has more than ``max_rows`` rows, too many to
    order in one task. There are at most N / ``max_rows`` such groups, which
    bounds the list that is broadcast. Without any, the second part is None.
    """
    busy = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(int(max_rows)))
    n_busy = busy.agg(F.sum("_n")).first()[0]
    if not n_busy:
        return df, None, 0
    keys = F.broadcast(busy.select(*by))
    return df.join(keys, by, "left_anti"), df.join(keys, by, "left_semi"), int(n_busy)


def prior_max(df: DataFrame, by: list[str], order: str, value: str, block: str,
              out: str = "prior_max") -> DataFrame:
    """Add ``out``: per ``by`` group, the greatest ``value`` over rows whose
    ``order`` is strictly smaller than this row's.

    ``order`` must be a numeric column and ``block`` a column that never
    decreases as ``order`` increases within a group.
    """
    inside = Window.partitionBy(*by, block).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    if is_one_block(df, block):
        return df.withColumn(out, F.max(value).over(inside))
    with_inside = df.withColumn("_inside_max", F.max(value).over(inside))
    summary = (df.groupBy(*by, block).agg(F.max(value).alias("_block_max"))
               .withColumn("_before_max", F.max("_block_max").over(
                   Window.partitionBy(*by).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)))
               .drop("_block_max"))
    joined = with_inside.join(summary, on=[*by, block], how="left")
    return (joined.withColumn(out, F.greatest("_inside_max", "_before_max"))
            .drop("_inside_max", "_before_max"))


def next_row(df: DataFrame, by: list[str], order: list[str], carry: list[str], block: str,
             out: str = "next") -> DataFrame:
    """Add struct ``out`` holding ``carry`` of the next row per ``by`` in ``order``.

    ``out`` is NULL for the last row of a group. ``block`` must never
    decrease along ``order`` within a group, and ``order`` must be unique
    within a group.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    packed = F.struct(*[F.col(c) for c in fields])
    inside = Window.partitionBy(*by, block).orderBy(*order)
    if is_one_block(df, block):
        return df.withColumn(out, F.lead(packed).over(inside))
    with_inside = df.withColumn("_next_inside", F.lead(packed).over(inside))
    firsts = (df.groupBy(*by, block).agg(F.min(packed).alias("_first"))
              .withColumn("_next_block_first", F.lead("_first").over(
                  Window.partitionBy(*by).orderBy(block)))
              .drop("_first"))
    joined = with_inside.join(firsts, on=[*by, block], how="left")
    return (joined.withColumn(out, F.coalesce("_next_inside", "_next_block_first"))
            .drop("_next_inside", "_next_block_first"))
