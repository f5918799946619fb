"""Laying out a table so that filters on either of two columns open few of its files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_two_columns(df: DataFrame, first: str, second: Column, files: int) -> DataFrame:
    """``df`` in at most ``files`` partitions of about equal size, each with a small span of both columns.

    ``first`` is cut into about sqrt(files) strips of equal row counts, from one
    quantile sketch. Rows are then dealt out by range along a line that goes
    through the strips one after the other, up one and down the next by
    ``second`` (a number), so that a partition that reaches into the next strip
    still spans little of it. A value of ``first`` with very many rows gets a
    strip, and with it as many files, as its rows need. Rows are shuffled once.
    """
    strips = max(1, math.isqrt(int(files)))
    cuts = df.agg(F.percentile_approx(first, [i / strips for i in range(1, strips)] or [1.0], 10_000)).first()[0] or []
    strip = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda cut: cut < F.col(first)))
    strip = F.coalesce(strip, F.lit(0)) if cuts else F.lit(0)
    along = df.withColumn("_strip", F.when(F.col(first).isNull(), 0).otherwise(strip))
    along = along.withColumn("_along", F.when(F.col("_strip") % 2 == 0, second).otherwise(-second))
    return along.repartitionByRange(int(files), "_strip", "_along", first).sortWithinPartitions(first).drop("_strip", "_along")


def with_file_number(table: DataFrame, out: str = "file_no") -> DataFrame:
    """Rows of a table that one Spark job wrote, with the number of the file that holds them."""
    return table.withColumn(out, F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int"))
