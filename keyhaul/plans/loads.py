"""Copy and load jobs: they write tables and return what they wrote.

Every job that feeds more than one output from one read cuts the lineage
by writing that read once as a Parquet table in its output folder (shared
storage): every branch, including the returned DataFrame, reads the staged
table, with column pruning and pushed filters. A lost executor then costs a
re-read of staged files, never a second read of the source that could see
different rows.

Rows that do not fit a declared target are set aside with the first failing
column and a reason; nothing is truncated or cast to make it fit.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.functions.letters import h_count
from keyhaul.functions.masking import pseudonym
from keyhaul.functions.rules import DeclaredColumn, cast_to_declared, first_failure, table_declaration
from keyhaul.operators.blocks import ntz_micros
from keyhaul.operators.changes import apply_changes, bad_changes, rejected_changes
from keyhaul.operators.compare import distinct_rows
from keyhaul.operators.merging import merged_rows, merged_states, two_way_states
from keyhaul.operators.profile import letter_report
from keyhaul.operators.ranges import with_bucket
from keyhaul.operators.runlog import COPY_JOBS, RUN_LOG, normalized_status
from keyhaul.sinks.files import (
    append,
    committed_folder,
    ensure_declared_table,
    read_units,
    write_lines,
    write_new,
    write_once,
)
from keyhaul.sinks.jdbc import append_jdbc, ensure_jdbc_table
from keyhaul.sinks.layout import in_two_columns, with_file_number
from keyhaul.sources.key_range import scan_key_ranges
from keyhaul.sources.synthetic import random_names
from keyhaul.sources.tables import table_exists

ROW_COLUMNS = ("id", "first_name")


def by_position(rows: DataFrame) -> DataFrame:
    """Bind a two-column table's columns by position to (id, first_name), whatever their names."""
    if len(rows.columns) != len(ROW_COLUMNS):
        raise ValueError(f"expected {len(ROW_COLUMNS)} columns, got {rows.columns}")
    return rows.toDF(*ROW_COLUMNS)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return the written table."""
    write_new(df, path)
    return df.sparkSession.read.parquet(path)


def checked_rows(rows: DataFrame, declared: list[DeclaredColumn], with_h: bool = False) -> DataFrame:
    """``rows`` (id, first_name) with the first failing declared column and reason."""
    values = [F.col(c) for c in ROW_COLUMNS]
    failing_column, reason = first_failure(values, declared)
    extra = [h_count("first_name").alias("h")] if with_h else []
    return rows.select(*ROW_COLUMNS, *extra, failing_column.alias("column_name"), reason.alias("reason"))


def _split_and_load(checked: DataFrame, declared: list[DeclaredColumn], target_path: str,
                    rejects_path: str) -> DataFrame:
    """Append fitting rows to the target, write the others to ``rejects_path``."""
    fitting = checked.where(F.col("reason").isNull())
    append(cast_to_declared(fitting.select(*ROW_COLUMNS), declared), target_path)
    write_new(checked.where(F.col("reason").isNotNull()).select(*ROW_COLUMNS, "column_name", "reason"),
              rejects_path)
    return fitting


def copy_with_letter_report(source: DataFrame, declared: list[DeclaredColumn], target_path: str,
                            out_dir: str, n_ranges: int | None = None) -> DataFrame:
    """Copy the source into the keyless target and report 'h' counts from the same read.

    The source is read once, in key ranges (NULL keys dropped). Fitting rows
    are appended to ``target_path``; others go to ``out_dir/rejects``. One
    text line per positive count of lowercase 'h', over every row read,
    goes to ``out_dir/report``. Returns the appended rows with ``h_count``
    (NULL when the name is NULL or holds no 'h').
    """
    read = stage(checked_rows(scan_key_ranges(source, "id", n_ranges), declared, with_h=True), f"{out_dir}/read")
    fitting = _split_and_load(read, declared, target_path, f"{out_dir}/rejects")
    write_lines(read.where(F.col("h") > 0).select(F.col("h").cast("string").alias("value")),
                f"{out_dir}/report")
    return fitting.select(F.col("id").cast("int").alias("id"), "first_name",
                          F.nullif(F.col("h"), F.lit(0)).cast("bigint").alias("h_count"))


def copy_after_key(source: DataFrame, declared: list[DeclaredColumn], target_path: str, out_dir: str,
                   after: int = 299000) -> DataFrame:
    """Append the fitting source rows with ``id > after``; others go to ``out_dir/rejects``.

    No progress is stored, so a rerun appends the same rows again.
    """
    picked = source.where(F.col("id") > F.lit(int(after)))
    read = stage(checked_rows(picked, declared), f"{out_dir}/read")
    fitting = _split_and_load(read, declared, target_path, f"{out_dir}/rejects")
    return fitting.select(F.col("id").cast("int").alias("id"), "first_name")


def incremental_copy(spark: SparkSession, source: DataFrame, declared: list[DeclaredColumn],
                     target_path: str, runs_path: str, out_dir: str) -> DataFrame:
    """Copy the rows above the last finished copy's ``high_key`` and log the run.

    The watermark is the greatest ``high_key`` of done ``copy_all`` or
    ``copy_after_key`` runs; failed and stopped runs never move it. The
    target is one unit of work per run: a run's rows count once an attempt at
    it is committed, all of them or none, and the run is logged afterwards
    with threshold, times, status, high key and row count. A run stopped at
    any point has no log row, so its rerun gets the same run id and the same
    watermark, and goes on from what the stopped attempt had committed: rows
    are neither lost nor repeated, and nobody has to clear up. Rows that do
    not fit go to ``out_dir/rejects``, each once over all runs with that folder.
    """
    started = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    runs = spark.read.parquet(runs_path)
    marks = runs.agg(
        F.max(F.when(F.col("job").isin(*COPY_JOBS) & (normalized_status() == "done"), F.col("high_key")))
        .alias("wm"),
        F.max("run_id").alias("last_run")).first()
    watermark, run_id = marks.wm, (marks.last_run or 0) + 1
    job = COPY_JOBS[1] if watermark is not None else COPY_JOBS[0]
    unit, log_schema = f"run_id={run_id}", runs.schema

    def log(status: str, high_key, rows_written) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = [(run_id, job, watermark, started, now, status, high_key, rows_written)]
        append(spark.createDataFrame(row, log_schema), runs_path)

    try:
        picked = source if watermark is None else source.where(F.col("id") > F.lit(int(watermark)))
        read = spark.read.parquet(write_once(checked_rows(picked, declared), f"{out_dir}/read/{unit}"))
        rejects = read.where(F.col("reason").isNotNull()).select(*ROW_COLUMNS, "column_name", "reason")
        earlier = read_units(spark, f"{out_dir}/rejects", rejects.schema).select("id")
        write_once(rejects.join(earlier, "id", "left_anti"), f"{out_dir}/rejects/{unit}")
        fitting = read.where(F.col("reason").isNull()).select(*ROW_COLUMNS)
        folder = write_once(cast_to_declared(fitting, declared), f"{target_path}/{unit}")
    except Exception:
        # Rows that were committed before the failure count: the rerun finds and logs them.
        if committed_folder(spark, f"{target_path}/{unit}") is None:
            log("failed", None, None)
        raise
    # What the target holds counts, not this read: an earlier attempt's rows may lack some that came since.
    landed = spark.read.parquet(folder)
    done = landed.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("high")).first()
    log("done", done.high if done.high is not None else watermark, int(done.n))
    return landed.select("id", "first_name")


def read_run_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """A target written by ``incremental_copy``: the rows of all its committed runs."""
    return read_units(spark, path, "id int, first_name string")


def copy_new_rows(spark: SparkSession, source: DataFrame, declared: list[DeclaredColumn], work: str) -> DataFrame:
    """One run of a copy that is repeated as the source grows, into the lasting folder ``work``.

    ``work`` holds the target (``target``), the log of runs (``runs``) and the
    rows set aside (``rejects``); the first run starts from nothing. Returns the
    run's log row with ``target_rows``, the rows of the target after it;
    ``high_key`` is NULL if the run wrote none.
    """
    work = work.rstrip("/")
    log = write_once(spark.createDataFrame([], RUN_LOG), f"{work}/runs")
    incremental_copy(spark, source, declared, f"{work}/target", log, work)
    last = spark.read.parquet(log).orderBy(F.desc("run_id")).limit(1)
    target_rows = read_run_partitioned(spark, f"{work}/target").count()
    return last.withColumn("high_key", F.when(F.col("rows_written") > 0, F.col("high_key"))).withColumn(
        "target_rows", F.lit(target_rows).cast("bigint"))


def letter_report_lines(source: DataFrame, out_path: str) -> DataFrame:
    """Write the positive 'h' counts as text lines and return the lines read back."""
    write_lines(letter_report(source), out_path)
    return source.sparkSession.read.text(out_path)


def fan_out_copy_and_report(source: DataFrame, out_dir: str) -> DataFrame:
    """Feed the full copy and the letter report from one read; return both row counts.

    Neither branch filters the other: the copy holds every row with a key,
    the report every positive 'h' count of those rows.
    """
    spark = source.sparkSession
    read = stage(source.where(F.col("id").isNotNull()), f"{out_dir}/read")
    write_new(read, f"{out_dir}/copy")
    write_lines(letter_report(read), f"{out_dir}/report")
    copy_n = spark.read.parquet(f"{out_dir}/copy").agg(F.count(F.lit(1)).alias("n_rows"))
    report_n = spark.read.text(f"{out_dir}/report").agg(F.count(F.lit(1)).alias("n_rows"))
    return (copy_n.select(F.lit("copy").alias("branch"), "n_rows")
            .unionAll(report_n.select(F.lit("report").alias("branch"), "n_rows")))


def apply_name_changes(target: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Merge the change feed into the target and write the result as a new table version.

    Invalid changes go to ``out_dir/change_rejects`` with their reason. The
    merged target is written to ``out_dir/name_target`` and read back.
    """
    spark = target.sparkSession
    write_new(rejected_changes(changes), f"{out_dir}/change_rejects")
    write_new(apply_changes(target, changes), f"{out_dir}/name_target")
    return spark.read.parquet(f"{out_dir}/name_target")


def two_way_merge(source: DataFrame, target: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Merge a source and a change feed that both moved on since ``target`` was copied.

    Writes the merged table to ``out_dir/merged``, where ids in conflict stay as
    in ``target``, and these ids with the states of all three sides to
    ``out_dir/conflicts``. Returns the changed ids with their outcome.
    """
    states = stage(two_way_states(source, target, changes), f"{out_dir}/states")
    merged = merged_states(states)
    write_new(states.where(F.col("outcome") == "conflict").drop("outcome"), f"{out_dir}/conflicts")
    write_new(merged_rows(target, merged), f"{out_dir}/merged")
    return merged


def sync_target_to_source(source: DataFrame, declared: list[DeclaredColumn], out_dir: str) -> DataFrame:
    """Write a target version holding exactly the fitting source rows, each once."""
    spark = source.sparkSession
    read = stage(checked_rows(source.where(F.col("id").isNotNull()), declared), f"{out_dir}/read")
    write_new(read.where(F.col("reason").isNotNull()).select(*ROW_COLUMNS, "column_name", "reason"),
              f"{out_dir}/rejects")
    write_new(cast_to_declared(read.where(F.col("reason").isNull()).select(*ROW_COLUMNS), declared),
              f"{out_dir}/name_target")
    return spark.read.parquet(f"{out_dir}/name_target")


def load_declared(spark: SparkSession, source: DataFrame, declared: list[DeclaredColumn],
                  table_path: str, out_dir: str) -> DataFrame:
    """Create the declared table if absent, append fitting rows, set aside the rest.

    Columns bind by position. An existing table that was created from a
    declaration keeps it: rows must fit that one. Returns the appended rows.
    """
    ensure_declared_table(spark, table_path, declared)
    declared = table_declaration(spark.read.parquet(table_path)) or declared
    read = stage(checked_rows(by_position(source), declared), f"{out_dir}/read")
    fitting = _split_and_load(read, declared, table_path, f"{out_dir}/rejects")
    return cast_to_declared(fitting.select(*ROW_COLUMNS), declared)


def load_declared_jdbc(spark: SparkSession, source: DataFrame, declared: list[DeclaredColumn], url: str,
                       table: str, out_dir: str, properties: dict[str, str] | None = None,
                       batch_size: int = 10_000) -> DataFrame:
    """Load source rows into a database table created from the declared columns if absent.

    Rows are checked against the declared types and lengths first; fitting
    rows are appended in batches, the others are written to
    ``out_dir/rejects`` with their failing column. Returns the appended rows.
    """
    ensure_jdbc_table(spark, url, table, declared, properties)
    read = stage(checked_rows(by_position(source), declared), f"{out_dir}/read")
    fitting = cast_to_declared(read.where(F.col("reason").isNull()).select(*ROW_COLUMNS), declared)
    append_jdbc(fitting, url, table, properties, batch_size)
    write_new(read.where(F.col("reason").isNotNull()).select(*ROW_COLUMNS, "column_name", "reason"),
              f"{out_dir}/rejects")
    return fitting


def validate_against_declared(source: DataFrame, declared: list[DeclaredColumn], quarantine_path: str) -> DataFrame:
    """Rows that a declared table would reject, with the first failing column and reason.

    The failing rows are written untouched, with the reason, to
    ``quarantine_path``, and the report is read back from there.
    """
    spark = source.sparkSession
    failing = checked_rows(by_position(source), declared).where(F.col("reason").isNotNull())
    write_new(failing, quarantine_path)
    return spark.read.parquet(quarantine_path).select("id", "column_name", "reason")


def quarantine_bad_changes(changes: DataFrame, quarantine_path: str) -> DataFrame:
    """Write each change that cannot be applied, all columns and its reason, once."""
    spark = changes.sparkSession
    write_new(bad_changes(changes), quarantine_path)
    return spark.read.parquet(quarantine_path).select("change_id", "reason")


def seed_names(spark: SparkSession, source_path: str, num: int = 100_000, seed: int = 42) -> DataFrame:
    """Append ``num`` random five-letter names with new keys above every existing key."""
    top = spark.read.parquet(source_path).agg(F.max("id")).first()[0] if table_exists(spark, source_path) else None
    rows = random_names(spark, int(num), seed=int(seed), first_id=(top or 0) + 1)
    append(rows, source_path)
    return rows


def append_generated_key(source: DataFrame, out_path: str) -> DataFrame:
    """Append names without keys; the output assigns each a unique key above its existing ones.

    Keys come from ``monotonically_increasing_id`` offset past the output's
    greatest key: unique and not NULL, neither dense nor ordered, and the
    same for a retried task because input partitions are read in a fixed
    order. Returns ``n_rows`` written and ``n_ids`` distinct keys read back.
    """
    spark = source.sparkSession
    top = spark.read.parquet(out_path).agg(F.max("id")).first()[0] if table_exists(spark, out_path) else None
    offset = (top or 0) + 1
    rows = source.select((F.monotonically_increasing_id() + F.lit(offset)).alias("id"), "first_name")
    append(rows, out_path)
    back = spark.read.parquet(out_path).where(F.col("id") >= F.lit(offset))
    return back.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"))


def append_twice(source: DataFrame, out_path: str) -> DataFrame:
    """Append the source to an output twice; a keyless append repeats every row."""
    append(source, out_path)
    append(source, out_path)
    return source.sparkSession.read.parquet(out_path)


def export_key_ranges(source: DataFrame, out_path: str, width: int = 1_000_000) -> DataFrame:
    """Write the source laid out in folders by equal-width key range and read it back.

    Rows are range-partitioned on (bucket, id) before the write, so each
    task writes one or two range folders whatever the input order, and a
    range holding many rows is split over several tasks rather than one.
    """
    spark = source.sparkSession
    b = with_bucket(source, "id", width).select(*source.columns, "bucket")
    write_new(b.repartitionByRange("bucket", "id"), out_path, partition_by=["bucket"])
    back = spark.read.option("basePath", out_path).parquet(out_path)
    return back.select(*source.columns, F.col("bucket").cast("bigint"))


def cluster_changes(changes: DataFrame, out_path: str, files: int = 64) -> DataFrame:
    """Write the change feed so that a key or a time lies in few files, and read it back with ``file_no``."""
    write_new(in_two_columns(changes, "id", ntz_micros("changed_at"), files), out_path)
    return with_file_number(changes.sparkSession.read.parquet(out_path))


def ensure_and_count(spark: SparkSession, table_path: str, declared: list[DeclaredColumn]) -> DataFrame:
    """Create the declared table if absent and return its row count."""
    ensure_declared_table(spark, table_path, declared)
    return spark.read.parquet(table_path).agg(F.count(F.lit(1)).alias("n_rows"))


def dedupe_target(target: DataFrame, out_dir: str) -> DataFrame:
    """Write a target version holding each distinct row once."""
    write_new(distinct_rows(target), f"{out_dir}/name_target")
    return target.sparkSession.read.parquet(f"{out_dir}/name_target")


def masked_copy(tables: dict[str, DataFrame], secret: str, out_dir: str) -> DataFrame:
    """Write each table with its names replaced by pseudonyms; all rows, with the table's name."""
    masked = []
    for name, rows in tables.items():
        hidden = stage(rows.select(F.col("id").cast("bigint").alias("id"), pseudonym("first_name", secret).alias("first_name")),
                       f"{out_dir}/{name}")
        masked.append(hidden.select(F.lit(name).alias("table_name"), "id", "first_name"))
    return reduce(DataFrame.unionAll, masked)
