"""Two-column layouts open few files, and declared catalog tables reject what does not fit."""

import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyhaul.functions.rules import DeclaredColumn
from keyhaul.plans import loads
from keyhaul.sinks.catalog import append_to_catalog_table, ensure_catalog_table

CHANGES = "change_id bigint, id bigint, op string, first_name string, changed_at timestamp_ntz, received_at timestamp_ntz"


def share_of_rows_opened(frame, column):
    """Over rows with a value, the mean share of all rows in the files whose span holds that value."""
    spans = frame.groupby("file_no")[column].agg(["min", "max"]).join(frame.groupby("file_no").size().rename("n")).dropna()
    values = frame[column].dropna().to_numpy()
    opened = sum(n * ((values >= low) & (values <= high)) for low, high, n in spans.itertuples(index=False))
    return opened.mean() / len(frame)


def check_layout(changes, scratch):
    laid_out = loads.cluster_changes(changes, f"{scratch}/laid-out")
    assert Counter(map(tuple, laid_out.drop("file_no").collect())) == Counter(map(tuple, changes.collect()))
    frame = laid_out.select("id", F.unix_micros(F.to_timestamp("changed_at")).alias("at"), "file_no").toPandas()
    assert frame["file_no"].nunique() <= 64
    shares = share_of_rows_opened(frame, "id"), share_of_rows_opened(frame, "at")
    assert max(shares) < 0.25, shares


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_a_key_or_a_time_opens_a_quarter_of_the_feed_at_most(spark, data_dir, scratch, folder):
    check_layout(spark.read.parquet(os.path.join(data_dir, folder, "name_changes.parquet")), scratch)


@pytest.mark.parametrize("order", ["id", "changed_at"])
def test_layout_holds_with_hot_values_in_any_row_order(spark, scratch, order):
    # Made-up changes: one key and one time hold a fifth of the rows each, and some keys are missing.
    rng, start = np.random.default_rng(5), dt.datetime(2026, 1, 1)
    rows = [(n, 7 if n % 5 == 0 else None if n % 91 == 0 else int(rng.integers(400)), "update", None,
             start + dt.timedelta(seconds=99 if n % 5 == 1 else int(rng.integers(10 ** 6))), start) for n in range(4000)]
    check_layout(spark.createDataFrame(rows, CHANGES).orderBy(order), scratch)


def test_small_and_empty_feeds_are_laid_out(spark, scratch):
    none = spark.createDataFrame([], CHANGES)
    assert loads.cluster_changes(none, f"{scratch}/none").count() == 0
    one = spark.createDataFrame([(1, None, "update", None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))], CHANGES)
    assert loads.cluster_changes(one, f"{scratch}/one", files=1).count() == 1


def test_a_declared_catalog_table_checks_every_write(spark, scratch):
    declared = [DeclaredColumn("id", 1, "integer", None, False, True), DeclaredColumn("first_name", 2, "varchar", 5, True, False)]
    name = "names_" + os.path.basename(scratch).replace("-", "_").lower()
    assert ensure_catalog_table(spark, name, declared, f"{scratch}/table")
    append_to_catalog_table(spark.createDataFrame([(1, "short"), (2, None)], "x int, y string"), name, declared)
    wider = [declared[0], DeclaredColumn("first_name", 2, "varchar", 99, True, False)]
    assert not ensure_catalog_table(spark, name, wider, f"{scratch}/other")  # the table stays as it is
    for bad in [(3, "longer"), (None, "x"), (2 ** 40, "x")]:
        with pytest.raises(Exception, match="LENGTH|NULL|OVERFLOW|null"):
            append_to_catalog_table(spark.createDataFrame([(9, "fits"), bad], "x bigint, y string"), name, declared)
    assert sorted(map(tuple, spark.table(name).collect())) == [(1, "short"), (2, None)]
    spark.sql(f"DROP TABLE {name}")
