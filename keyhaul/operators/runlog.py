"""Reading the log of copy runs: outcomes, stops, restart keys and durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyhaul.operators.blocks import is_one_block, micros_between, ntz_micros, prior_max, time_block, with_order_blocks

# Jobs that move the copy watermark when they finish.
COPY_JOBS = ("copy_all", "copy_after_key")
# Columns of a run log.
RUN_LOG = ("run_id bigint, job string, threshold bigint, started_at timestamp_ntz, finished_at timestamp_ntz, "
           "status string, high_key bigint, rows_written bigint")


def normalized_status(col: str = "status") -> Column:
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def copy_watermark(runs: DataFrame) -> Column:
    """Scalar subquery: the greatest ``high_key`` of finished copy runs (NULL if none)."""
    done = runs.where(F.col("job").isin(*COPY_JOBS) & (normalized_status() == "done"))
    return done.agg(F.max("high_key")).scalar()


def run_log_summary(runs: DataFrame) -> DataFrame:
    """Per job: runs, done, failed, stopped, rows written and the key reached."""
    st = normalized_status()
    return (runs.groupBy("job").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count(F.when(st == "done", 1)).alias("n_done"),
        F.count(F.when(st == "failed", 1)).alias("n_failed"),
        F.count(F.when(st == "running", 1)).alias("n_stopped"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.max(F.when(st == "done", F.col("high_key"))).cast("bigint").alias("high_key")))


def stopped_runs(runs: DataFrame, block_unit: str = "day") -> DataFrame:
    """Runs that never finished, each with the key a restart must begin after.

    ``restart_key`` is the greatest ``high_key`` of done copy runs that
    started strictly earlier: a running maximum in start order, computed per
    ``block_unit`` of ``started_at`` and carried across blocks, so the log is
    never ordered on a single task.
    """
    st = normalized_status()
    marked = (runs
              .withColumn("_done_key", F.when(F.col("job").isin(*COPY_JOBS) & (st == "done"), F.col("high_key")))
              .withColumn("_start_us", ntz_micros("started_at"))
              .withColumn("_block", time_block("started_at", block_unit)))
    withmax = prior_max(marked, by=[], order="_start_us", value="_done_key", block="_block", out="restart_key")
    return (withmax.where((st == "running") | F.col("finished_at").isNull())
            .select("run_id", "job", "started_at", "threshold", F.col("restart_key").cast("bigint")))


def run_duration_stats(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job and status of finished runs: count, mean, max and lower median seconds.

    The lower median is the value at position ceil(n/2) in ascending order.
    It is found exactly without gathering a group on one task: a sketch
    brackets the position to a narrow value range, rows below the range are
    counted, and only the rows inside it are ordered to pick the value.
    """
    st = normalized_status()
    fin = (runs.where(F.col("finished_at").isNotNull())
           .select("job", st.alias("status"),
                   (micros_between("started_at", "finished_at") / F.lit(1e6))
                   .alias("dur")))
    keys = ["job", "status"]
    eps = 2.0 / accuracy
    stats = fin.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("dur").alias("avg_s"), F.max("dur").alias("max_s"),
        F.percentile_approx("dur", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("br"))
    stats = stats.select(*keys, "n_runs", "avg_s", "max_s",
                         F.col("br")[0].alias("lo"), F.col("br")[1].alias("hi"),
                         F.ceil(F.col("n_runs") / 2).alias("pos"))
    # Rows strictly below the bracket, and the rows inside it, per group.
    joined = fin.join(stats.select(*keys, "lo", "hi"), on=keys, how="inner")
    below = (joined.groupBy(*keys).agg(F.count(F.when(F.col("dur") < F.col("lo"), 1)).alias("n_below")))
    inside = joined.where((F.col("dur") >= F.col("lo")) & (F.col("dur") <= F.col("hi")))
    ranked = inside.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy("dur")))
    picked = (ranked.join(below, on=keys).join(stats.select(*keys, "pos"), on=keys)
              .where(F.col("_r") + F.col("n_below") == F.col("pos"))
              .select(*keys, F.col("dur").alias("median_s")))
    return (stats.join(picked, on=keys, how="left")
            .select("job", "status", F.col("n_runs").cast("bigint"), F.col("avg_s").cast("double"),
                    F.col("max_s").cast("double"), F.col("median_s").cast("double")))


def copy_run_throughput(runs: DataFrame) -> DataFrame:
    """Per job, over finished runs with status done: runs, rows, seconds and rows per second."""
    st = normalized_status()
    seconds = micros_between("started_at", "finished_at") / F.lit(1e6)
    done = runs.where((st == "done") & F.col("finished_at").isNotNull())
    return (done.groupBy("job")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.coalesce(F.sum("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
                 F.sum(seconds).cast("double").alias("seconds"))
            .withColumn("rows_per_s", (F.col("rows_written") / F.col("seconds")).cast("double")))


def audit_copies(runs: DataFrame, rows: DataFrame, rows_per_block: int = 1_000_000) -> DataFrame:
    """Per finished threshold copy: the rows it logged against the rows in its key span.

    ``rows`` holds ``id`` and ``reason`` (NULL where the row fits the target).
    Spans may overlap, so rows are not matched with runs: the ends of all
    spans are placed among the ids in key order, running totals give the rows
    up to each end, and a span's count is the difference of its two totals.
    """
    runs = runs.where((F.col("job") == COPY_JOBS[1]) & (normalized_status() == "done")).select(
        "run_id", "threshold", "high_key", F.col("rows_written").cast("bigint"))
    ends = runs.select(F.explode(F.array("threshold", "high_key")).alias("k")).where("k is not null").distinct()
    fits = F.col("reason").isNull().cast("bigint")
    line = (rows.where("id is not null").select(F.col("id").alias("k"), fits.alias("fit"), (1 - fits).alias("unfit"),
                                                F.lit(False).alias("is_end"))
            .unionAll(ends.select("k", F.lit(0), F.lit(0), F.lit(True))))
    line = with_order_blocks(line, ["k"], rows_per_block)
    inside = Window.partitionBy("_block").orderBy("k").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = line.select("k", "_block", "is_end", F.sum("fit").over(inside).alias("fit"),
                         F.sum("unfit").over(inside).alias("unfit")).where("is_end")
    if is_one_block(line, "_block"):
        totals = totals.select("*", F.lit(0).alias("a_before"), F.lit(0).alias("b_before"))
    else:
        earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.join(line.groupBy("_block").agg(F.sum("fit").alias("a"), F.sum("unfit").alias("b")).select(
            "_block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"]), "_block")
    totals = (totals.select("k", (F.col("fit") + F.col("a_before")).alias("fit"),
                      (F.col("unfit") + F.col("b_before")).alias("unfit")))
    low, high = (totals.select(F.col("k").alias(end), F.struct("fit", "unfit").alias(name))
                 for end, name in (("threshold", "low"), ("high_key", "high")))

    def within(column: str) -> Column:
        return F.when(F.col("high_key") <= F.col("threshold"), F.lit(0)).otherwise(
            F.col(f"high.{column}") - F.col(f"low.{column}")).cast("bigint")

    return (runs.join(low, "threshold", "left").join(high, "high_key", "left")
            .select("run_id", "rows_written", within("fit").alias("rows_expected"), within("unfit").alias("rows_unfit"))
            .withColumn("difference", F.col("rows_written") - F.col("rows_expected")))
