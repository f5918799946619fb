"""One-pass approximate summaries with bounded memory per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyhaul.functions.letters import code_point_length

_TWO_53 = float(1 << 53)


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values (relative std. error ``rsd``)."""
    return df.agg(F.approx_count_distinct(F.col(column), rsd).alias("approx_distinct"))


def approx_changes_per_day(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct change ids per arrival day.

    Each partition builds one HyperLogLog sketch per day and only the
    sketches are shuffled, never the change ids.
    """
    return (changes.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.approx_count_distinct("change_id", rsd).alias("approx_changes")))


def approx_length_quantiles(df: DataFrame, name: str = "first_name",
                            quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of name length in code points over non-NULL names."""
    qs = [float(q) for q in quantiles]
    est = (df.where(F.col(name).isNotNull())
           .agg(F.percentile_approx(code_point_length(name), qs, int(accuracy)).alias("v")))
    return (est.select(F.posexplode("v").alias("i", "length"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("length").cast("int")))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42, key: str = "id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    The decision hashes the seed with the row's key, so it does not depend on
    partitioning or row order the way ``DataFrame.sample`` does.
    """
    if not 0 <= float(fraction) <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_TWO_53)
    return df.where(u < F.lit(float(fraction)))


def heavy_hitters(df: DataFrame, key: str = "id", report_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Keys holding a large share of rows, from one bounded-memory pass.

    One aggregate keeps a summary of ``tracked`` keys and the number of rows
    with a key. Keys whose estimate reaches ``report_share`` of those rows are
    reported; estimates are off by a few ten-thousandths of the rows, so with
    the defaults every key of share >= 1% is reported and none below 0.5%.
    """
    most = math.ceil(1 / float(report_share))
    summary = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {most}, {int(tracked)})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (summary.select("total", F.inline("top"))
            .where(F.col("count") >= F.lit(float(report_share)) * F.col("total"))
            .select(F.col("item").alias("id"), F.col("count").cast("bigint").alias("est_rows")))
