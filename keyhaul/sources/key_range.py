"""Key-range reads: a table read in parallel as disjoint ranges of an integer key.

A range is half-open, ``start <= key < end``, so adjacent ranges never share a
row. Ranges cover the whole key span from the least to the greatest key, and
rows whose key is NULL fail every range test and are dropped. The result does
not depend on the number or width of ranges.

For JDBC each range is one partition's ``WHERE`` clause. For files each range
is one scan, of the files that hold its keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.sources.key_index import FILE, file_ranges, key_index

# Default number of ranges for a table of several files (see scan_key_ranges).
FILE_RANGES = 4


def key_bounds(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: ``min_key`` and ``max_key`` of ``key``, NULLs ignored.

    Both are NULL for an empty table or one whose keys are all NULL.
    """
    return df.agg(F.min(key).cast("bigint").alias("min_key"), F.max(key).cast("bigint").alias("max_key"))


def plan_ranges(lo: int, hi: int, n_ranges: int | None = None,
                width: int | None = None) -> list[tuple[int, int | None]]:
    """Half-open ranges ``(start, end)`` covering ``[lo, hi]``.

    Give either a range count or a width. The width is at least 1, so a span
    of one key gives one range. The last range has ``end=None``: it is open
    above, which keeps a greatest key at the 64-bit limit in range without
    computing ``hi + 1``. Python integers do the arithmetic, so nothing
    overflows.
    """
    span = hi - lo + 1
    if width is None:
        n = max(1, int(n_ranges or 1))
        width = -(-span // n)
    width = max(1, int(width))
    starts = list(range(lo, hi + 1, width))
    return [(s, None if i == len(starts) - 1 else s + width) for i, s in enumerate(starts)]


def range_condition(key: Column, start: int, end: int | None) -> Column:
    cond = key >= F.lit(start)
    if end is not None:
        cond = cond & (key < F.lit(end))
    return cond


def cut_ranges(starts: list[int]) -> list[tuple[int, int | None]]:
    """Half-open ranges beginning at each distinct key of ``starts``; the last is open above."""
    starts = sorted(set(starts))
    return list(zip(starts, [*starts[1:], None]))


def balanced_ranges(df: DataFrame, key: str = "id", n_ranges: int = FILE_RANGES) -> list[tuple[int, int | None]]:
    """At most ``n_ranges`` half-open ranges holding about equally many rows each.

    One aggregate finds the least key and the approximate quantiles between
    ranges, so a few far keys cannot leave nearly all rows in one range. A key
    that fills several ranges gets one. No keys give no ranges.
    """
    k = F.col(key).cast("bigint")
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = F.percentile_approx(k, shares, 10_000) if shares else F.array().cast("array<bigint>")
    found = df.agg(F.min(k).alias("least"), cuts.alias("cuts")).first()
    return [] if found.least is None else cut_ranges([found.least, *found.cuts])


def scan_key_ranges(df: DataFrame, key: str = "id", n_ranges: int | None = None,
                    width: int | None = None, keep_null_keys: bool = False, index: DataFrame | None = None) -> DataFrame:
    """Read ``df`` as disjoint key ranges, one scan per range.

    By default ranges follow the files of the table: each file belongs to one
    range, so every row is read once, and files that hold overlapping keys
    share a range. Which keys a file holds comes from ``index`` (see
    ``key_index``), or else from one pass over the key column alone; a table
    of one file needs neither and is one range.

    With ``n_ranges``, ranges hold about equally many rows each wherever the
    files end; with ``width`` they are that many keys wide. Each of these
    scans skips the row groups outside its range, but reads again those that
    reach into several ranges.

    An empty table, or one whose keys are all NULL, gives an empty result with
    the table's schema. NULL keys are dropped unless ``keep_null_keys`` is set.
    """
    k = F.col(key)
    keyed = df if keep_null_keys else df.where(k.isNotNull())
    if width is None and n_ranges is None:
        if keep_null_keys or len(df.inputFiles()) < 2:
            return keyed
        ranges = file_ranges(key_index(df, key) if index is None else index, FILE_RANGES)
        if len(ranges) == 1:
            return keyed
        return _all_of([keyed.where(F.col(FILE).isin(r.files)) for r in ranges], df)
    if width is None and n_ranges == 1:
        return keyed
    if width is None:
        spans = balanced_ranges(df, key, int(n_ranges))
    else:
        bounds = key_bounds(df, key).first()
        spans = [] if bounds.min_key is None else plan_ranges(bounds.min_key, bounds.max_key, width=width)
    parts = [df.where(range_condition(k, s, e)) for s, e in spans]
    if keep_null_keys:
        parts.append(df.where(k.isNull()))
    return _all_of(parts, df)


def _all_of(parts: list[DataFrame], df: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionAll, parts) if parts else df.where(F.lit(False))


def jdbc_range_predicates(key: str, starts: list[int], quote: str = '"') -> list[str]:
    """One WHERE clause per half-open range beginning at each of ``starts``."""
    qkey = f"{quote}{key}{quote}"
    return [f"{qkey} >= {int(s)}" + ("" if e is None else f" AND {qkey} < {int(e)}") for s, e in cut_ranges(starts)]


def read_jdbc_key_ranges(spark: SparkSession, url: str, table: str, key: str = "id",
                         n_ranges: int = 8, properties: dict[str, str] | None = None,
                         quote: str = '"') -> DataFrame:
    """Read a JDBC table or ``(subquery) alias`` as one partition per key range.

    The database cuts its own keys into ``n_ranges`` equal parts (``NTILE``,
    an index scan where the key is indexed), so each connection carries about
    the same number of rows. Each partition's predicate is an exact half-open
    range, so unlike ``lowerBound``/``upperBound`` (which only set a stride)
    the ranges also filter: NULL keys are dropped.
    """
    props = dict(properties or {})
    qkey = f"{quote}{key}{quote}"
    starts_sql = (f"(SELECT MIN(k) AS start_key FROM (SELECT {qkey} AS k, NTILE({int(n_ranges)}) OVER (ORDER BY {qkey}) "
                  f"AS part FROM {table} WHERE {qkey} IS NOT NULL) keys GROUP BY part) starts")
    starts = [int(row[0]) for row in spark.read.jdbc(url, starts_sql, properties=props).collect()]
    if not starts:
        return spark.read.jdbc(url, table, properties=props).where(F.lit(False))
    return spark.read.jdbc(url, table, predicates=jdbc_range_predicates(key, starts, quote), properties=props)
