"""Physical plans: no pair-producing joins, map-side combining, bounded top-k, no shuffle in copies."""

import inspect
import os

import pytest

from keyhaul.operators.blocks import split_busy_groups, with_order_blocks
from keyhaul.plans import named
from keyhaul.sources.key_range import scan_key_ranges
from keyhaul.sources.tables import read_table

JOBS = sorted(name for name, fn in inspect.getmembers(named, inspect.isfunction)
              if fn.__module__ == named.__name__ and not name.startswith("_"))


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", JOBS)
def test_no_job_pairs_rows(spark, small, job):
    plan = physical(getattr(named, job)(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_winners_combine_before_the_shuffle(spark, small):
    plan = physical(named.latest_change_per_key(spark, small))
    assert "partial_max" in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize("job", ["top_changed_keys", "top_names"])
def test_top_k_is_bounded(spark, small, job):
    plan = physical(getattr(named, job)(spark, small))
    assert "TakeOrderedAndProject" in plan and "Sort [" not in plan.split("TakeOrderedAndProject")[1]


def test_key_range_read_does_not_shuffle(spark, small):
    plan = physical(scan_key_ranges(read_table(spark, small, "name_source"), "id", 4))
    assert "Exchange" not in plan and plan.count("FileScan parquet") == 4


def test_busy_keys_are_ordered_in_blocks_of_the_given_size(spark):
    # Made-up rows: one key holds 5,000 changes.
    rows = spark.range(6000).selectExpr("if(id < 5000, 1, id) AS id", "id AS change_id", "id % 7 AS at")
    ordinary, busy, n_busy = split_busy_groups(rows, ["id"], 500)
    blocks = with_order_blocks(busy, ["id", "at", "change_id"], 500, n_rows=n_busy).groupBy("_block").count().collect()
    assert ordinary.count() == 1000 and n_busy == 5000
    assert 9 <= len(blocks) <= 11 and max(b["count"] for b in blocks) < 1000


def test_ordinary_keys_are_ordered_in_one_shuffle(spark, small):
    plan = physical(named.late_change_report(spark, small))
    assert plan.count("Exchange") == 1


def test_a_scan_with_values_reads_the_feed_once(spark, small):
    assert physical(named.parameterized_scan(spark, small)).count("FileScan") == 1


def test_sketches_shuffle_summaries_not_rows(spark, small):
    per_day = physical(named.approx_changes_per_day(spark, small))
    assert "hashpartitioning(change_id" not in per_day and "partial_approx_count_distinct" in per_day
    hot = physical(named.approx_hot_keys(spark, small))
    # One scan, summarised in each task before its only exchange, without Python.
    assert hot.count("Exchange") == hot.count("FileScan") == 1 and "Pandas" not in hot
    assert "partial_" in hot[hot.index("Exchange"):] and "hashpartitioning(id" not in hot
