"""Write jobs, restarts and query plans on small tables built by the tests."""

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyhaul.functions.rules import DeclaredColumn, table_declaration
from keyhaul.plans import loads, named
from keyhaul.sinks.files import ensure_declared_table
from keyhaul.sources.queries import sql_query_rows

TARGET_COLUMNS = [DeclaredColumn("id", 1, "integer", None, True, False),
                  DeclaredColumn("first_name", 2, "varchar", 1000, True, False)]
SCRATCH_COLUMNS = [DeclaredColumn("id", 1, "integer", None, False, True),
                   DeclaredColumn("first_name", 2, "varchar", 100, True, False)]
SOURCE = [(1, "hhh"), (2, "Hh"), (3, None), (4, "x" * 1001), (3_000_000_000, "far"), (6, "ok")]
RUNS = [(1, "copy_all", None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 1), "done", 1, 1),
        (2, "copy_after_key", 1, dt.datetime(2026, 1, 2), None, "running", None, None)]
RUN_SCHEMA = ("run_id bigint, job string, threshold bigint, started_at timestamp_ntz, "
              "finished_at timestamp_ntz, status string, high_key bigint, rows_written bigint")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_copy_with_letter_report_appends_sets_aside_and_reports(spark, scratch):
    source = spark.createDataFrame(SOURCE, "id bigint, first_name string")
    target = f"{scratch}/target"
    spark.createDataFrame([(9, "old")], "id int, first_name string").write.parquet(target)
    out = loads.copy_with_letter_report(source, TARGET_COLUMNS, target, scratch, n_ranges=3)
    assert rows(out) == Counter([(1, "hhh", 3), (2, "Hh", 1), (3, None, None), (6, "ok", None)])
    assert rows(spark.read.parquet(target)) == Counter([(9, "old"), (1, "hhh"), (2, "Hh"), (3, None), (6, "ok")])
    assert sorted(r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()) == ["out_of_range", "too_long"]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/report").collect()) == ["1", "3"]


def test_incremental_copy_resumes_and_never_repeats(spark, scratch):
    source = spark.createDataFrame(SOURCE, "id bigint, first_name string")
    target, log = f"{scratch}/target", f"{scratch}/runs"
    spark.createDataFrame([(1, "hhh")], "id int, first_name string").write.parquet(f"{target}/run_id=0")
    spark.createDataFrame(RUNS, RUN_SCHEMA).write.parquet(log)
    first = rows(loads.incremental_copy(spark, source, TARGET_COLUMNS, target, log, f"{scratch}/a"))
    assert first == Counter([(2, "Hh"), (3, None), (6, "ok")])
    second = rows(loads.incremental_copy(spark, source, TARGET_COLUMNS, target, log, f"{scratch}/b"))
    assert second == Counter()
    assert rows(loads.read_run_partitioned(spark, target)) == Counter([(1, "hhh"), (2, "Hh"), (3, None), (6, "ok")])
    logged = spark.read.parquet(log).orderBy("run_id").collect()
    assert [r.run_id for r in logged] == [1, 2, 3, 4]
    assert (logged[2].status, logged[2].threshold, logged[2].high_key, logged[2].rows_written) == ("done", 1, 6, 3)
    assert (logged[3].threshold, logged[3].high_key, logged[3].rows_written) == (6, 6, 0)


def test_incremental_copy_stopped_before_logging_reruns_without_repeats(spark, scratch, monkeypatch):
    source = spark.createDataFrame(SOURCE, "id bigint, first_name string")
    target, log = f"{scratch}/target", f"{scratch}/runs"
    spark.createDataFrame([(1, "hhh")], "id int, first_name string").write.parquet(f"{target}/run_id=0")
    spark.createDataFrame(RUNS, RUN_SCHEMA).write.parquet(log)
    real_append = loads.append

    def stop_before_logging(df, path):
        raise RuntimeError("stopped after the data commit")

    monkeypatch.setattr(loads, "append", stop_before_logging)
    with pytest.raises(RuntimeError):
        loads.incremental_copy(spark, source, TARGET_COLUMNS, target, log, f"{scratch}/a")
    assert loads.read_run_partitioned(spark, target).count() == 4
    monkeypatch.setattr(loads, "append", real_append)
    rerun = rows(loads.incremental_copy(spark, source, TARGET_COLUMNS, target, log, f"{scratch}/b"))
    assert rerun == Counter([(2, "Hh"), (3, None), (6, "ok")])
    assert rows(loads.read_run_partitioned(spark, target)) == Counter([(1, "hhh"), (2, "Hh"), (3, None), (6, "ok")])
    assert [r.run_id for r in spark.read.parquet(log).orderBy("run_id").collect()] == [1, 2, 3]


def test_declared_table_is_created_once_and_loads_by_position(spark, scratch):
    path = f"{scratch}/scratch_table"
    assert ensure_declared_table(spark, path, SCRATCH_COLUMNS)
    assert not ensure_declared_table(spark, path, SCRATCH_COLUMNS)
    assert spark.read.parquet(path).count() == 0
    source = spark.createDataFrame([(1, "a" * 100), (2, "a" * 101), (None, "n")], "x bigint, y string")
    loaded = loads.load_declared(spark, source, SCRATCH_COLUMNS, path, scratch)
    assert rows(loaded) == Counter([(1, "a" * 100)])
    assert table_declaration(spark.read.parquet(path)) == SCRATCH_COLUMNS
    # The table's own declaration holds, whatever a later load brings along.
    again = loads.load_declared(spark, source, TARGET_COLUMNS, path, f"{scratch}/again")
    assert rows(again) == Counter([(1, "a" * 100)])
    assert spark.read.parquet(path).schema.simpleString() == "struct<id:int,first_name:string>"
    rejects = {r.id: (r.column_name, r.reason) for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {2: ("first_name", "too_long"), None: ("id", "null_not_allowed")}


def test_generated_keys_are_unique(spark, scratch):
    source = spark.range(0, 5000).select(F.col("id").cast("string").alias("first_name")).repartition(6)
    out = f"{scratch}/out"
    spark.createDataFrame([(10, "before")], "id bigint, first_name string").write.parquet(out)
    result = loads.append_generated_key(source, out).first()
    assert (result.n_rows, result.n_ids) == (5000, 5000)
    assert spark.read.parquet(out).where("id <= 10").count() == 1


def test_exported_ranges_read_alone(spark, scratch):
    source = spark.createDataFrame([(i, f"n{i}") for i in range(5, 3000, 7)], "id bigint, first_name string")
    back = loads.export_key_ranges(source, f"{scratch}/by_range", width=1000)
    assert back.count() == source.count()
    one = spark.read.parquet(f"{scratch}/by_range/bucket=1")
    assert {r.id for r in one.collect()} == {i for i in range(5, 3000, 7) if (i - 5) // 1000 == 1}


def test_append_twice_repeats_each_row_exactly_twice(spark, scratch):
    source = spark.createDataFrame(SOURCE, "id bigint, first_name string")
    back = loads.append_twice(source, f"{scratch}/out")
    assert rows(back) == Counter({r: 2 for r in SOURCE})


def test_sql_text_is_read_only_and_values_are_bound(spark):
    df = spark.createDataFrame(SOURCE, "id bigint, first_name string")
    with pytest.raises(ValueError):
        sql_query_rows(spark, "DROP TABLE t", {"t": df})
    with pytest.raises(Exception):
        sql_query_rows(spark, "WITH x AS (SELECT 1 AS a) INSERT INTO t SELECT * FROM x", {"t": df})
    # A made-up injection attempt: it must bind as a plain value.
    hostile = "ok' OR '1'='1"
    got = sql_query_rows(spark, "SELECT * FROM t WHERE first_name = :name AND id > :lower_bound",
                         {"t": df}, {"name": hostile, "lower_bound": 0})
    assert got.count() == 0
    got = sql_query_rows(spark, "-- a comment\nSELECT id FROM t WHERE first_name = :name", {"t": df}, {"name": "ok"})
    assert [r.id for r in got.collect()] == [6]


def test_filters_reach_the_parquet_scan(spark, data_dir):
    plan = named.filter_key_range(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,1000), LessThan(id,200000)]" in plan


def _write_part(folder, name, part):
    table = pa.table({"id": pa.array([r[0] for r in part], pa.int64()),
                      "first_name": pa.array([r[1] for r in part], pa.string())})
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_flat_map_emits_zero_one_or_many_rows_and_flushes(spark):
    from keyhaul.operators.rows import flat_map

    df = spark.createDataFrame([(1, "a b c"), (2, ""), (3, None), (4, "one")], "id bigint, first_name string").repartition(2)

    def words(row, state):
        state["seen"] += 1
        for i, w in enumerate((row["first_name"] or "").split()):
            yield {"id": row["id"], "word_no": i + 1, "word": w}

    out = flat_map(df, words, "id bigint, word_no int, word string",
                   setup=lambda: {"seen": 0},
                   finish=lambda state: [{"id": -1, "word_no": state["seen"], "word": None}])
    got = Counter(tuple(r) for r in out.collect())
    assert sum(r[1] * n for r, n in got.items() if r[0] == -1) == 4
    assert Counter({r: c for r, c in got.items() if r[0] != -1}) == Counter(
        [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (4, 1, "one")])


CHANGE_SCHEMA = ("change_id bigint, id bigint, op string, first_name string, "
                 "changed_at timestamp_ntz, received_at timestamp_ntz")


def _changes_feed():
    # A made-up feed: a late update, a repeated delivery, an invalid op and a delete.
    t = dt.datetime(2026, 1, 1)
    m = dt.timedelta(minutes=1)
    first = [(1, 1, "insert", "a", t, t + m), (2, 2, "update", "B", t + m, t + 2 * m),
             (3, 3, "merge", "x", t, t + m), (4, 1, "update", "a2", t + 5 * m, t + 6 * m)]
    second = [(4, 1, "update", "a2", t + 5 * m, t + 6 * m), (5, 1, "update", "late", t + 2 * m, t + 9 * m),
              (6, 9, "delete", None, t + 3 * m, t + 9 * m), (7, None, "insert", "n", t, t + 9 * m)]
    return first, second


def _write_changes(spark, folder, name, part):
    spark.createDataFrame(part, CHANGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_command_line_runs_a_job_into_a_new_folder(spark, data_dir, scratch):
    from keyhaul.__main__ import main

    main(["top_changed_keys", os.path.join(data_dir, "sf0.001"), f"{scratch}/top", "--param", "k=3"])
    got = spark.read.parquet(f"{scratch}/top").orderBy("rank").collect()
    assert [r.rank for r in got] == [1, 2, 3]
    with pytest.raises(Exception):
        main(["top_changed_keys", os.path.join(data_dir, "sf0.001"), f"{scratch}/top"])


def test_ensure_table_creates_an_absent_declared_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert named.ensure_table_and_count(spark, folder, table="name_scratch").first().n_rows == 0
    assert named.ensure_table_and_count(spark, folder).first().n_rows == spark.read.parquet(
        f"{folder}/name_target.parquet").count()


def test_seeded_names_get_new_keys(spark, scratch):
    path = f"{scratch}/source"
    old = [(5, "old"), (900, "older")]
    spark.createDataFrame(old, "id bigint, first_name string").write.parquet(path)
    loads.seed_names(spark, path, num=500)
    found = [tuple(r) for r in spark.read.parquet(path).collect()]
    new = [r for r in found if r not in old]
    assert len(found) == 502 and len({r[0] for r in new}) == 500 and min(r[0] for r in new) > 900
    assert all(len(name) == 5 and name.isascii() and name.isalpha() for _, name in new)


def test_upper_case_names_match_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    source = spark.read.parquet(f"{folder}/name_source.parquet").select("id", "first_name").collect()
    got = named.upper_case_names(spark, folder)
    assert rows(got) == Counter((r.id, None if r.first_name is None else r.first_name.upper()) for r in source)
