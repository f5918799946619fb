"""Comparing a keyed source with a keyless target.

Every comparison here tags rows of both sides and groups them once by key,
instead of joining: one shuffle, no join-side skew, and NULL names compare
equal as grouping values do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyhaul.functions.keys import floor_div_diff

_DEC = "decimal(38,0)"


def _tagged(source: DataFrame, target: DataFrame, key: str = "id", name: str = "first_name") -> DataFrame:
    s = source.select(F.col(key).cast("bigint").alias("id"), F.col(name).alias("first_name"),
                      F.lit(1).alias("in_s"), F.lit(0).alias("in_t"))
    t = target.select(F.col(key).cast("bigint").alias("id"), F.col(name).alias("first_name"),
                      F.lit(0).alias("in_s"), F.lit(1).alias("in_t"))
    return s.unionByName(t).where(F.col("id").isNotNull())


def _per_key(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per id: source and target row counts and, wrapped in structs, the names."""
    tagged = _tagged(source, target)
    return tagged.groupBy("id").agg(
        F.sum("in_s").alias("n_source"),
        F.sum("in_t").alias("n_target"),
        F.max(F.when(F.col("in_s") == 1, F.struct("first_name"))).alias("s_name"),
        F.max(F.when(F.col("in_t") == 1, F.struct("first_name"))).alias("t_name"))


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Classify each differing id: 'missing', 'extra', 'repeated' or 'changed'.

    ``n_target`` is the number of target rows with the id (0 when missing).
    Names compare exactly, NULL equal only to NULL.
    """
    k = _per_key(source, target)
    same_name = F.col("s_name.first_name").eqNullSafe(F.col("t_name.first_name"))
    status = (F.when(F.col("n_target") == 0, F.lit("missing"))
              .when(F.col("n_source") == 0, F.lit("extra"))
              .when(F.col("n_target") > 1, F.lit("repeated"))
              .when(~same_name, F.lit("changed")))
    return (k.withColumn("status", status).where(F.col("status").isNotNull())
            .select("id", "status", F.col("n_target").cast("bigint")))


def snapshot_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Keyed changes that turn the target into the source: ``id, op, first_name``.

    insert: id only in the source; delete: only in the target; update: in
    both unless the target holds exactly one row equal to the source row.
    Callers pass only rows that fit the target.
    """
    k = _per_key(source, target)
    same_single = (F.col("n_target") == 1) & F.col("s_name.first_name").eqNullSafe(F.col("t_name.first_name"))
    op = (F.when(F.col("n_target") == 0, F.lit("insert"))
          .when(F.col("n_source") == 0, F.lit("delete"))
          .when(~same_single, F.lit("update")))
    return (k.withColumn("op", op).where(F.col("op").isNotNull())
            .select("id", "op", F.when(F.col("op") != "delete", F.col("s_name.first_name"))
                    .alias("first_name")))


def range_diff_counts(source: DataFrame, target: DataFrame, width: int = 1_000_000) -> DataFrame:
    """Per equal-width key range (origin: least source id), rows compared as bags.

    A row is (id, first_name). Per distinct row, shared = min(source copies,
    target copies); the rest count as source-only or target-only.
    """
    if int(width) < 1:
        raise ValueError("width must be a positive integer")
    origin = source.agg(F.min(F.col("id")).cast(_DEC)).scalar()
    rows = (_tagged(source, target).groupBy("id", "first_name")
            .agg(F.sum("in_s").alias("s"), F.sum("in_t").alias("t")))
    shared = F.least("s", "t")
    bucket = floor_div_diff(F.col("id"), origin, F.lit(int(width)))
    return (rows.groupBy(bucket.alias("bucket"))
            .agg(F.sum("s").cast("bigint").alias("n_source"),
                 F.sum("t").cast("bigint").alias("n_target"),
                 F.sum(F.col("s") - shared).cast("bigint").alias("n_source_only"),
                 F.sum(F.col("t") - shared).cast("bigint").alias("n_target_only")))


def duplicate_rows(target: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with ``n_copies``; NULLs equal NULLs."""
    return (target.groupBy("id", "first_name").agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2)
            .select("id", "first_name", F.col("n_copies").cast("bigint")))


def distinct_rows(target: DataFrame) -> DataFrame:
    """Each distinct row once."""
    return target.distinct()


def version_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows removed and added between two versions of a keyless table, compared as bags.

    One row per distinct (id, first_name) whose count changed: how many
    copies were removed and how many added. Both versions are tagged and
    grouped once, so no join is needed and NULLs compare equal.
    """
    b = before.select(F.col("id").cast("bigint").alias("id"), "first_name", F.lit(1).alias("b"), F.lit(0).alias("a"))
    a = after.select(F.col("id").cast("bigint").alias("id"), "first_name", F.lit(0).alias("b"), F.lit(1).alias("a"))
    counts = b.unionByName(a).groupBy("id", "first_name").agg(F.sum("b").alias("nb"), F.sum("a").alias("na"))
    return (counts.where(F.col("nb") != F.col("na"))
            .select("id", "first_name",
                    F.greatest(F.col("nb") - F.col("na"), F.lit(0)).cast("bigint").alias("n_removed"),
                    F.greatest(F.col("na") - F.col("nb"), F.lit(0)).cast("bigint").alias("n_added")))
