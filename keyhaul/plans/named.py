"""Named jobs over a folder of tables: ``job(spark, folder, **params) -> DataFrame``.

``folder`` holds the tables as ``<name>.parquet``: ``name_source`` (keyed
source of names), ``name_target`` (keyless target), ``name_changes`` (keyed
change feed), ``copy_runs`` (run log) and ``declared_columns`` (column
definitions). Jobs never modify ``folder``. Jobs that write work in a fresh
run folder below the session's shared ``spark.checkpoint.dir``: a table
they append to or replace is first staged there, and their outputs (new
table versions, rejects, reports) are written there. Copy jobs take a folder
``work`` instead for a target that lasts: it is staged there by the first call
and appended to by every call.
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.functions.rules import declared_columns
from keyhaul.operators import changes as ch
from keyhaul.operators import compare, merging, profile, ranges, runlog, sketches
from keyhaul.plans import databases, loads
from keyhaul.session import new_run_dir
from keyhaul.sinks.files import stage_copy
from keyhaul.sources import footers, key_range, lookalikes, queries
from keyhaul.sources.tables import NAME_TABLES, read_table, table_exists, table_path

TARGET = "name_target"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _declared(spark: SparkSession, folder: str, table: str = TARGET):
    return declared_columns(_t(spark, folder, "declared_columns"), table)


def _fitting_source(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that fit the target's declared columns."""
    checked = loads.checked_rows(_t(spark, folder, "name_source"), _declared(spark, folder))
    return checked.where(F.col("reason").isNull()).select(*loads.ROW_COLUMNS)


# ---- change feed -----------------------------------------------------------

def dedupe_change_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per change, repeated deliveries collapsed."""
    return ch.distinct_changes(_t(spark, folder, "name_changes"))


def quarantine_bad_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that cannot be applied, once each, with the first rule they break."""
    run = new_run_dir(spark, "quarantine_bad_changes")
    return loads.quarantine_bad_changes(_t(spark, folder, "name_changes"), f"{run}/quarantine")


def latest_change_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the winning valid change."""
    return ch.latest_change_per_key(_t(spark, folder, "name_changes"))


def ambiguous_change_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose latest changes share one event time."""
    return ch.ambiguous_change_keys(_t(spark, folder, "name_changes"))


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that arrived after a newer change to the same key."""
    return ch.late_changes(_t(spark, folder, "name_changes"))


def change_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of change numbers missing from the feed, to tell lost deliveries from skipped numbers."""
    return ranges.key_gaps(_t(spark, folder, "name_changes"), key="change_id")


def change_op_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day, distinct changes per normalised op, invalid ops together."""
    return ch.op_mix_by_day(_t(spark, folder, "name_changes"))


def change_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: changes and their lag."""
    return ch.change_lag_by_day(_t(spark, folder, "name_changes"))


def name_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's name history as validity intervals."""
    return ch.name_history_versions(_t(spark, folder, "name_changes"))


def bundle_key_changes(spark: SparkSession, folder: str, minutes: int = 60, procedure: type | None = None,
                       schema: str = ch.BUNDLE) -> DataFrame:
    """Each key's changes in bundles, so that subscribers hear of a busy key once in ``minutes`` at most.

    Another ``procedure``, with the ``schema`` of its rows, can take the place of the bundling.
    """
    return ch.changes_by_key(_t(spark, folder, "name_changes"), procedure or ch.bundles(minutes), schema)


def cluster_changes(spark: SparkSession, folder: str, files: int = 64) -> DataFrame:
    """The change feed laid out by key and time, each row with the number of its file."""
    return loads.cluster_changes(_t(spark, folder, "name_changes"), f"{new_run_dir(spark, 'cluster_changes')}/name_changes", files)


def state_as_of(spark: SparkSession, folder: str, as_of: str | _dt.datetime = "2026-02-15 00:00:00") -> DataFrame:
    """Every key's name as of an instant, rebuilt from the change feed."""
    return ch.state_as_of(_t(spark, folder, "name_changes"), as_of)


def top_changed_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k keys with most distinct changes."""
    return ch.top_changed_keys(_t(spark, folder, "name_changes"), k)


def orphan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Updates and deletes aimed at keys the target does not hold."""
    return ch.orphan_changes(_t(spark, folder, "name_changes"), _t(spark, folder, TARGET))


def target_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the merge of the change feed would remove from and add to the target, as a bag diff."""
    target = _t(spark, folder, TARGET)
    return compare.version_diff(target, ch.apply_changes(target, _t(spark, folder, "name_changes")))


def merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and target rows per action that merging the change feed would take."""
    return ch.merge_preview(_t(spark, folder, TARGET), _t(spark, folder, "name_changes"))


def snapshot_diff_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed changes turning the target into the fitting source rows."""
    target = _t(spark, folder, TARGET).where(F.col("id").isNotNull())
    return compare.snapshot_diff(_fitting_source(spark, folder), target)


# ---- copies and loads ------------------------------------------------------

def _stage_target(spark: SparkSession, folder: str, run: str, name: str = TARGET) -> str:
    return stage_copy(spark, table_path(folder, name), f"{run}/{name}")


def copy_with_letter_report(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Copy the source into a staged target and report 'h' counts from the same read."""
    run = new_run_dir(spark, "copy_with_letter_report")
    target = _stage_target(spark, folder, work or run)
    return loads.copy_with_letter_report(_t(spark, folder, "name_source"), _declared(spark, folder),
                                         target, run)


def copy_after_key(spark: SparkSession, folder: str, after: int = 299000,
                   work: str | None = None) -> DataFrame:
    """Append source rows above a key threshold to a staged target."""
    run = new_run_dir(spark, "copy_after_key")
    target = _stage_target(spark, folder, work or run)
    return loads.copy_after_key(_t(spark, folder, "name_source"), _declared(spark, folder), target, run, after)


def incremental_copy_resume(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Copy rows above the last finished run's high key into a staged target and log the run.

    With ``work``, target and run log stay in that folder, and each further
    call copies only what came since.
    """
    run = new_run_dir(spark, "incremental_copy_resume")
    lasting = work.rstrip("/") if work else run
    target = f"{lasting}/{TARGET}"
    stage_copy(spark, table_path(folder, TARGET), f"{target}/run_id=0")
    runs = _stage_target(spark, folder, lasting, "copy_runs")
    return loads.incremental_copy(spark, _t(spark, folder, "name_source"), _declared(spark, folder),
                                  target, runs, run)


def copy_new_rows(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """One run of a recurring copy of the source into the target that lasts in ``work``; the run's log row."""
    return loads.copy_new_rows(spark, _t(spark, folder, "name_source"), _declared(spark, folder),
                               work or new_run_dir(spark, "copy_new_rows"))


def masked_copy(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Source and target for a test system: every name hidden, equal names still equal.

    Without ``secret`` a new random one is used, so that nobody can link the
    copy with another.
    """
    tables = {name: _t(spark, folder, name) for name in ("name_source", TARGET)}
    return loads.masked_copy(tables, secrets.token_hex(32) if secret is None else str(secret),
                             new_run_dir(spark, "masked_copy"))


def lookalike_names(spark: SparkSession, folder: str, num: int | None = None, seed: int = 42) -> DataFrame:
    """Invented names that look like the source's, for a test database."""
    return lookalikes.lookalike_names(spark, _t(spark, folder, "name_source"), new_run_dir(spark, "lookalike_names"), num, int(seed))


def load_with_new_keys(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Customers and orders loaded into a target that assigns its own keys, each order kept with its customer.

    The target lies in the run's folder, or in ``work`` to load into it again.
    """
    run = new_run_dir(spark, "load_with_new_keys")
    return databases.load_customers_and_orders(_t(spark, folder, "customer"), _t(spark, folder, "orders"),
                                               work or f"{run}/target", run)


def regional_databases(spark: SparkSession, folder: str) -> DataFrame:
    """A relational database split into one stand-alone database per region; rows per database and table."""
    names = ("region", "nation", "customer", "orders", "lineitem", "part", "supplier")
    return databases.split_by_region({name: _t(spark, folder, name) for name in names},
                                     new_run_dir(spark, "regional_databases"))


def seed_source_names(spark: SparkSession, folder: str, num: int = 100_000, seed: int = 42) -> DataFrame:
    """Append random five-letter names with new keys to a staged source."""
    run = new_run_dir(spark, "seed_source_names")
    source = _stage_target(spark, folder, run, "name_source")
    return loads.seed_names(spark, source, num, seed)


def ensure_table_and_count(spark: SparkSession, folder: str, table: str = TARGET) -> DataFrame:
    """Count the rows of a declared table, creating it (empty) in the run folder if absent."""
    declared = _declared(spark, folder, table)
    path = table_path(folder, table)
    if not table_exists(spark, path):
        path = f"{new_run_dir(spark, 'ensure_table_and_count')}/{table}"
    return loads.ensure_and_count(spark, path, declared)


def letter_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write one text line per positive 'h' count."""
    run = new_run_dir(spark, "letter_report_lines")
    return loads.letter_report_lines(_t(spark, folder, "name_source"), f"{run}/report")


def fan_out_copy_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """One read feeding the full copy and the letter report; their row counts."""
    run = new_run_dir(spark, "fan_out_copy_and_report")
    return loads.fan_out_copy_and_report(_t(spark, folder, "name_source"), run)


def apply_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The target after merging the change feed, written as a new version."""
    run = new_run_dir(spark, "apply_name_changes")
    return loads.apply_name_changes(_t(spark, folder, TARGET), _t(spark, folder, "name_changes"), run)


def two_way_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that the source or the change feed changed since the last copy, merged, conflicts set apart."""
    return loads.two_way_merge(_t(spark, folder, "name_source"), _t(spark, folder, TARGET), _t(spark, folder, "name_changes"),
                               new_run_dir(spark, "two_way_merge"))


def letter_report_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The target's rows and 'h' counts at the end of each day, as the change feed is merged into it."""
    return merging.letter_report_by_day(_t(spark, folder, TARGET), _t(spark, folder, "name_changes"))


def sync_target_to_source(spark: SparkSession, folder: str) -> DataFrame:
    """A target version holding exactly the fitting source rows."""
    run = new_run_dir(spark, "sync_target_to_source")
    return loads.sync_target_to_source(_t(spark, folder, "name_source"), _declared(spark, folder), run)


def load_declared_target(spark: SparkSession, folder: str, table: str = "name_scratch") -> DataFrame:
    """Load source rows into a declared table, rejecting values that do not fit."""
    run = new_run_dir(spark, "load_declared_target")
    declared = _declared(spark, folder, table)
    path = table_path(folder, table)
    path = _stage_target(spark, folder, run, table) if table_exists(spark, path) else f"{run}/{table}"
    return loads.load_declared(spark, _t(spark, folder, "name_source"), declared, path, run)


def append_batched_twice(spark: SparkSession, folder: str) -> DataFrame:
    """The source appended twice to an empty output, read back."""
    run = new_run_dir(spark, "append_batched_twice")
    return loads.append_twice(_t(spark, folder, "name_source"), f"{run}/output")


def append_generated_key(spark: SparkSession, folder: str) -> DataFrame:
    """Names appended with keys the output assigns; rows and distinct keys."""
    run = new_run_dir(spark, "append_generated_key")
    return loads.append_generated_key(_t(spark, folder, "name_source"), f"{run}/output")


def validate_against_declared(spark: SparkSession, folder: str, table: str = TARGET) -> DataFrame:
    """Source rows a declared table would reject, quarantined with the reason."""
    run = new_run_dir(spark, "validate_against_declared")
    return loads.validate_against_declared(_t(spark, folder, "name_source"), _declared(spark, folder, table),
                                           f"{run}/quarantine")


def export_key_ranges(spark: SparkSession, folder: str, width: int = 1_000_000) -> DataFrame:
    """The source written in folders by equal-width key range, read back."""
    run = new_run_dir(spark, "export_key_ranges")
    return loads.export_key_ranges(_t(spark, folder, "name_source"), f"{run}/by_range", width)


def dedupe_target(spark: SparkSession, folder: str) -> DataFrame:
    """A target version holding each distinct row once."""
    run = new_run_dir(spark, "dedupe_target")
    return loads.dedupe_target(_t(spark, folder, TARGET), run)


# ---- comparisons -----------------------------------------------------------

def reconcile_source_target(spark: SparkSession, folder: str) -> DataFrame:
    """Every key that differs between source and target, classified."""
    return compare.reconcile(_t(spark, folder, "name_source"), _t(spark, folder, TARGET))


def range_diff_counts(spark: SparkSession, folder: str, width: int = 1_000_000) -> DataFrame:
    """Per key range: rows only in the source, only in the target, and shared."""
    return compare.range_diff_counts(_t(spark, folder, "name_source"), _t(spark, folder, TARGET), width)


def target_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows present more than once."""
    return compare.duplicate_rows(_t(spark, folder, TARGET))


# ---- key ranges and scans --------------------------------------------------

def filter_key_range(spark: SparkSession, folder: str, lo: int = 1000, hi: int = 200000) -> DataFrame:
    """Source rows with lo <= id < hi."""
    src = _t(spark, folder, "name_source")
    return src.where(key_range.range_condition(F.col("id"), int(lo), int(hi)))


def project_name_column(spark: SparkSession, folder: str, position: int = 2) -> DataFrame:
    """One source column chosen by its position (from 1)."""
    src = _t(spark, folder, "name_source")
    if not 1 <= int(position) <= len(src.columns):
        raise ValueError(f"position must lie in 1..{len(src.columns)}")
    return src.select(src.columns[int(position) - 1])


def adaptive_key_ranges(spark: SparkSession, folder: str, max_rows: int = 50_000) -> DataFrame:
    """Key ranges halved until each holds at most max_rows rows."""
    return ranges.adaptive_key_ranges(_t(spark, folder, "name_source"), max_rows)


def equal_count_ranges(spark: SparkSession, folder: str, n: int = 16) -> DataFrame:
    """n key ranges holding equal row counts."""
    return ranges.equal_count_ranges(_t(spark, folder, "name_source"), n)


def approx_key_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of the source key."""
    return ranges.approx_key_quantiles(_t(spark, folder, "name_source"))


def key_range_scan(spark: SparkSession, folder: str, table: str = TARGET, n_ranges: int | None = None) -> DataFrame:
    """A table read as disjoint key ranges; rows with a NULL key dropped."""
    return key_range.scan_key_ranges(_t(spark, folder, table), "id", n_ranges)


def parameterized_scan(spark: SparkSession, folder: str, after: int = 299000, op: str = "update") -> DataFrame:
    """Change-feed rows above a key with an exact op, values bound by name."""
    text = "SELECT * FROM name_changes WHERE id > :after AND op = :op"
    return queries.parameterized_scan(spark, text, "name_changes", _t(spark, folder, "name_changes"),
                                      {"after": int(after), "op": op})


SQL_QUERY_DEFAULT = """
SELECT lower(trim(c.op)) AS op, count(*) AS n_changes, count(DISTINCT c.id) AS n_keys
FROM name_changes c
WHERE c.changed_at >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY lower(trim(c.op))
"""


def sql_query_rows(spark: SparkSession, folder: str, query: str = SQL_QUERY_DEFAULT, params: dict | None = None) -> DataFrame:
    """Caller SELECT text over the registered tables with bound values."""
    tables = {name: _t(spark, folder, name) for name in NAME_TABLES}
    values = {"since": "2026-01-01 00:00:00"} if params is None else params
    return queries.sql_query_rows(spark, query, tables, values)


def key_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Least and greatest source key."""
    return footers.footer_key_bounds(spark, table_path(folder, "name_source"))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every table."""
    return profile.row_counts({name: footers.footer_table(spark, table_path(folder, name)) for name in NAME_TABLES})


def key_range_buckets(spark: SparkSession, folder: str, width: int | None = 1_000_000, fraction: float | None = None) -> DataFrame:
    """Rows per equal-width key range."""
    return ranges.key_range_buckets(_t(spark, folder, "name_source"), "id", width, fraction)


def key_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing keys between present keys."""
    return ranges.key_gaps(_t(spark, folder, "name_source"))


def letter_counts_by_bucket(spark: SparkSession, folder: str, width: int = 1_000_000) -> DataFrame:
    """Per key range: rows and lowercase 'h' occurrences."""
    return ranges.letter_counts_by_bucket(_t(spark, folder, "name_source"), width=width)


# ---- names -----------------------------------------------------------------

def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, distinct values and lengths of every source and target column."""
    return profile.column_profile({"name_source": _t(spark, folder, "name_source"),
                                   TARGET: _t(spark, folder, TARGET)})


def count_letter(spark: SparkSession, folder: str, letter: str = "h") -> DataFrame:
    """Per source row, the count of one character."""
    return profile.count_letter(_t(spark, folder, "name_source"), letter)


def filter_positive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows whose name holds lowercase 'h'."""
    return profile.positive_h_counts(_t(spark, folder, "name_source"))


def letter_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each code point across all names."""
    return profile.letter_histogram(_t(spark, folder, "name_source"))


def name_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per name length."""
    return profile.name_length_histogram(_t(spark, folder, "name_source"))


def top_names(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most frequent exact names."""
    return profile.top_names(_t(spark, folder, "name_source"), k)


def normalized_name_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Names that differ only in case, surrounding spaces or composition."""
    return profile.normalized_name_duplicates(_t(spark, folder, "name_source"))


def split_name_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word of each name."""
    return profile.split_name_words(_t(spark, folder, "name_source"))


def upper_case_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each name in full upper case."""
    return profile.upper_case_names(_t(spark, folder, "name_source"))


def non_ascii_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names with characters outside ASCII."""
    return profile.non_ascii_names(_t(spark, folder, "name_source"))


# ---- sketches and samples --------------------------------------------------

def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct names in the source and the change feed."""
    parts = [sketches.approx_distinct(_t(spark, folder, name), "first_name")
             .select(F.lit(name).alias("table_name"), F.col("approx_distinct").cast("bigint"))
             for name in ("name_source", "name_changes")]
    return parts[0].unionAll(parts[1])


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys taking a large share of the change feed, from one bounded-memory pass."""
    return sketches.heavy_hitters(_t(spark, folder, "name_changes"))


def sample_source_rows(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of source rows."""
    return sketches.sample_rows(_t(spark, folder, "name_source"), fraction, seed)


def approx_name_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of name length."""
    return sketches.approx_length_quantiles(_t(spark, folder, "name_source"))


def approx_changes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct changes per arrival day."""
    return sketches.approx_changes_per_day(_t(spark, folder, "name_changes"))


# ---- run log ---------------------------------------------------------------

def run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: outcomes, rows written and key reached."""
    return runlog.run_log_summary(_t(spark, folder, "copy_runs"))


def audit_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each finished threshold copy logged against the source rows in its key span."""
    checked = loads.checked_rows(_t(spark, folder, "name_source"), _declared(spark, folder))
    return runlog.audit_copies(_t(spark, folder, "copy_runs"), checked)


def stopped_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that never finished, with their restart key."""
    return runlog.stopped_runs(_t(spark, folder, "copy_runs"))


def copy_run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per second of finished copy runs per job."""
    return runlog.copy_run_throughput(_t(spark, folder, "copy_runs"))


def copy_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """What the next incremental copy would take: rows above the watermark, fitting or not."""
    runs = _t(spark, folder, "copy_runs")
    watermark = runlog.copy_watermark(runs)
    source = _t(spark, folder, "name_source")
    pending = source.where(F.col("id").isNotNull() & (watermark.isNull() | (F.col("id") > watermark)))
    checked = loads.checked_rows(pending, _declared(spark, folder))
    return checked.agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_fitting"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        F.min("id").alias("first_key"), F.max("id").alias("last_key"),
    ).select(watermark.alias("watermark"), "n_pending", "n_fitting", "n_rejected", "first_key", "last_key")


def run_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics of finished runs per job and status."""
    return runlog.run_duration_stats(_t(spark, folder, "copy_runs"))
