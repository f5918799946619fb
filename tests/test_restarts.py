"""Late files, stops and partly committed outputs lose no rows and repeat none."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keyhaul.functions.rules import DeclaredColumn
from keyhaul.operators.changes import distinct_changes, rejected_changes
from keyhaul.plans import loads
from keyhaul.sinks.files import committed_folder, read_units, write_once

CHANGES = ("change_id bigint, id bigint, op string, first_name string, "
           "changed_at timestamp_ntz, received_at timestamp_ntz")
NOON = dt.datetime(2026, 1, 2, 12)
# A made-up feed in four files: the third is nine hours late, and the last repeats earlier deliveries.
FILES = [
    [(1, 5, "insert", "a", NOON, NOON), (2, 5, "merge", "b", NOON, NOON)],
    [(3, 5, "update", "c", NOON + dt.timedelta(hours=9), NOON + dt.timedelta(hours=9))],
    [(4, 5, "update", "d", NOON, NOON), (5, 6, "noop", "e", NOON, NOON)],
    [(1, 5, "insert", "a", NOON, NOON), (5, 6, "noop", "e", NOON, NOON)],
]


DECLARED = [DeclaredColumn("id", 1, "integer", None, True, False), DeclaredColumn("first_name", 2, "varchar", 10, True, False)]


def uncommit(folder):
    """Leave ``folder`` as a job stopped halfway through its commit does: some files, no ``_SUCCESS``."""
    os.rename(f"{folder}/_SUCCESS", f"{folder}/.moved")


def test_a_partly_committed_attempt_does_not_count(spark, scratch):
    path = f"{scratch}/out/unit"
    first = write_once(spark.range(10), path)
    assert write_once(spark.range(99), path) == first == committed_folder(spark, path)
    uncommit(first.removeprefix("file:"))
    assert committed_folder(spark, path) is None and read_units(spark, f"{scratch}/out", "id bigint").count() == 0
    second = write_once(spark.range(10), path)
    assert second != first and read_units(spark, f"{scratch}/out", "id bigint").count() == 10


@pytest.mark.parametrize("stop", ["read", "rejects", "target", "log"])
def test_a_copy_stopped_anywhere_goes_on_without_help(spark, scratch, monkeypatch, stop):
    # Made-up rows: some names are too long for the target, and one id is out of its range.
    everything = [(i, "n" * (i % 12)) for i in range(1, 60)] + [(3_000_000_000, "far")]
    fits = {r for r in everything if len(r[1]) <= 10 and r[0] < 2 ** 31}
    arrived = [spark.createDataFrame(everything[:n], "id bigint, first_name string") for n in (20, 40, 60)]

    def run(n):
        row = loads.copy_new_rows(spark, arrived[n], DECLARED, scratch).first()
        return row.threshold, row.high_key, row.rows_written, row.target_rows

    assert run(0) == (None, 20, 19, 19)
    real_write, real_append = loads.write_once, loads.append

    def stopping_write(df, path):
        folder = real_write(df, path)
        if f"/{stop}/" in path:
            uncommit(folder.removeprefix("file:"))
            raise KeyboardInterrupt
        return folder

    def stopping_append(df, path):
        raise KeyboardInterrupt

    monkeypatch.setattr(loads, "write_once", stopping_write)
    monkeypatch.setattr(loads, "append", stopping_append)
    for _ in range(2):  # the first rerun is stopped as well
        with pytest.raises(KeyboardInterrupt):
            run(1)
    monkeypatch.setattr(loads, "write_once", real_write)
    monkeypatch.setattr(loads, "append", real_append)
    run(2)  # more rows have arrived since
    run(2)
    assert run(2)[2] == 0
    assert sorted(map(tuple, loads.read_run_partitioned(spark, f"{scratch}/target").collect())) == sorted(fits)
    aside = read_units(spark, f"{scratch}/rejects", "id bigint, first_name string, column_name string, reason string")
    assert sorted((r.id, r.first_name) for r in aside.collect()) == sorted(set(everything) - fits)


def test_a_failed_copy_leaves_no_rows(spark, scratch):
    source = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, first_name string")
    broken = source.withColumn("first_name", F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("first_name")))
    with pytest.raises(Exception, match="lost"):
        loads.copy_new_rows(spark, broken, DECLARED, scratch)
    assert loads.read_run_partitioned(spark, f"{scratch}/target").count() == 0
    done = loads.copy_new_rows(spark, source, DECLARED, scratch).first()
    assert (done.run_id, done.rows_written, done.target_rows) == (2, 2, 2)


def test_rows_added_after_a_stop_are_copied_by_the_next_run(spark, scratch):
    declared = [DeclaredColumn("id", 1, "integer", None, True, False),
                DeclaredColumn("first_name", 2, "varchar", 10, True, False)]
    runs, target = f"{scratch}/runs", f"{scratch}/target"
    spark.createDataFrame([], "run_id bigint, job string, threshold bigint, started_at timestamp_ntz, "
                          "finished_at timestamp_ntz, status string, high_key bigint, rows_written bigint").write.parquet(runs)
    rows = [(i, f"n{i}") for i in range(1, 6)]
    # The first run stopped after its rows were committed and before it was logged.
    spark.createDataFrame(rows[:3], "id int, first_name string").write.parquet(f"{target}/run_id=1")
    source = spark.createDataFrame(rows, "id bigint, first_name string")
    for attempt, expected in enumerate([{1, 2, 3}, {4, 5}, set()]):
        done = loads.incremental_copy(spark, source, declared, target, runs, f"{scratch}/work-{attempt}")
        assert {r["id"] for r in done.collect()} == expected
    assert sorted(r["id"] for r in loads.read_run_partitioned(spark, target).collect()) == [1, 2, 3, 4, 5]
