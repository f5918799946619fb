"""Row counts and key bounds from the footers of Parquet files, without reading a column.

Spark answers ``count``, ``min`` and ``max`` from file footers when an aggregate
covers whole files. It does so for its newer Parquet source only, which these
reads select in a session of their own; the caller's settings stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.sources.key_range import key_bounds

SETTINGS = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def footer_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, for aggregates over all of its rows."""
    own = spark.newSession()
    for name, value in SETTINGS.items():
        own.conf.set(name, value)
    return own.read.parquet(path)


def footer_key_bounds(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """``min_key`` and ``max_key`` of an integer key, as ``key_bounds`` gives them.

    Footers give no bounds for a file whose keys are all NULL. They do count
    NULL keys, and a table that has any is scanned instead.
    """
    table = footer_table(spark, path)
    counts = table.agg(F.count(F.lit(1)).alias("n_rows"), F.count(key).alias("n_keys")).first()
    return key_bounds(table if counts.n_rows == counts.n_keys else spark.read.parquet(path), key)
