"""Repeatable synthetic rows generated on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.functions.letters import random_letters


def random_names(spark: SparkSession, num: int, seed: int = 42, length: int = 5,
                 first_id: int = 1, num_partitions: int | None = None) -> DataFrame:
    """``num`` rows of ``id`` and a ``first_name`` of ``length`` random ASCII letters.

    Rows come from ``spark.range`` and names from a hash of the seed, the row
    number and the letter position, so nothing is built on the driver and the
    same seed gives the same names for any partitioning. Ids run from
    ``first_id`` upward.
    """
    if num < 0:
        raise ValueError("num must not be negative")
    rows = spark.range(0, num, 1, num_partitions)
    return rows.select(
        (F.col("id") + F.lit(first_id)).cast("bigint").alias("id"),
        random_letters(seed, F.col("id"), length).alias("first_name"),
    )
