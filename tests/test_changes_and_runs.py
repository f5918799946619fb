"""Change-feed resolution, run-log reading and sketches against brute force.

The feeds here are made up for the tests: a hot key spread over many hours,
repeated deliveries, ties on event time, late arrivals and invalid ops.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyhaul.operators import changes as ch
from keyhaul.operators import runlog, sketches

T0 = dt.datetime(2026, 1, 1)
CHANGE_SCHEMA = ("change_id bigint, id bigint, op string, first_name string, "
                 "changed_at timestamp_ntz, received_at timestamp_ntz")
OPS = ["insert", "update", "delete", " Update", "DELETE ", "merge", "", "upd"]


def make_feed(seed=0, n=1500):
    rnd = random.Random(seed)
    rows = []
    for cid in range(1, n + 1):
        key = 1000 if rnd.random() < 0.35 else rnd.choice([None, 1, 2, 3, 4, 5, 2 ** 40])
        changed = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        if rows and rnd.random() < 0.05:
            changed = rows[-1][4]
            key = rows[-1][1]
        received = changed + dt.timedelta(seconds=rnd.choice([1, 2, 3, 60 * rnd.randint(1, 360)]))
        rows.append((cid, key, rnd.choice(OPS), rnd.choice(["a", "b", None, "x" * 1001]), changed, received))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    rnd.shuffle(rows)
    return rows


def distinct_valid(rows):
    out = {}
    for r in rows:
        op = r[2].strip().lower()
        if r[1] is not None and op in ("insert", "update", "delete"):
            out[r[0]] = (r[0], r[1], op, r[3], r[4], r[5])
    return list(out.values())


@pytest.fixture(scope="module")
def feed(spark):
    rows = make_feed()
    return rows, spark.createDataFrame(rows, CHANGE_SCHEMA).repartition(5)


def test_latest_change_per_key(feed):
    rows, df = feed
    best = {}
    for r in distinct_valid(rows):
        if r[1] not in best or (r[4], r[0]) > (best[r[1]][4], best[r[1]][0]):
            best[r[1]] = r
    got = {r.id: (r.change_id, r.op, r.first_name, r.changed_at) for r in ch.latest_change_per_key(df).collect()}
    assert got == {k: (v[0], v[2], v[3], v[4]) for k, v in best.items()}


def test_late_changes_match_pairwise_definition(feed):
    rows, df = feed
    first = {}
    for r in rows:
        if r[0] not in first or r[5] < first[r[0]][5]:
            first[r[0]] = r
    by_key = defaultdict(list)
    for r in first.values():
        if r[1] is not None:
            by_key[r[1]].append(r)
    expected = {}
    for group in by_key.values():
        for a in group:
            prior = [b[4] for b in group if b[5] < a[5]]
            if prior and max(prior) > a[4]:
                expected[a[0]] = int((max(prior) - a[4]).total_seconds() * 1_000_000)
    got = {r.change_id: r.lateness_us for r in ch.late_changes(df).collect()}
    assert got == expected and expected
    finer = {r.change_id: r.lateness_us for r in ch.late_changes(df, max_group_rows=40).collect()}
    assert finer == expected


def test_name_history_versions(feed):
    rows, df = feed
    by_key = defaultdict(list)
    for r in distinct_valid(rows):
        by_key[r[1]].append(r)
    expected = {}
    for group in by_key.values():
        group.sort(key=lambda r: (r[4], r[0]))
        for i, r in enumerate(group):
            if r[2] in ("insert", "update"):
                expected[r[0]] = (r[1], r[3], r[4], group[i + 1][4] if i + 1 < len(group) else None)
    got = {r.change_id: (r.id, r.first_name, r.valid_from, r.valid_to)
           for r in ch.name_history_versions(df).collect()}
    assert got == expected
    finer = {r.change_id: (r.id, r.first_name, r.valid_from, r.valid_to)
             for r in ch.name_history_versions(df, max_group_rows=40).collect()}
    assert finer == expected


def test_state_as_of(feed):
    rows, df = feed
    cut = T0 + dt.timedelta(days=2)
    best = {}
    for r in distinct_valid(rows):
        if r[4] <= cut and (r[1] not in best or (r[4], r[0]) > (best[r[1]][4], best[r[1]][0])):
            best[r[1]] = r
    got = {r.id: r.first_name for r in ch.state_as_of(df, cut).collect()}
    assert got == {k: v[3] for k, v in best.items() if v[2] != "delete"}


def test_apply_changes_is_idempotent_and_keeps_other_rows(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "n"), (9, "z")], "id int, first_name string")
    feed = spark.createDataFrame([
        (1, 2, "update", "B", T0, T0), (2, 3, "Insert ", "c", T0, T0), (3, 1, "delete", None, T0, T0),
        (4, 9, "noop", "q", T0, T0), (5, 2, "update", "old", T0 - dt.timedelta(days=1), T0),
        (6, 2 ** 40, "insert", "far", T0, T0)], CHANGE_SCHEMA)
    once = ch.apply_changes(target, feed)
    twice = ch.apply_changes(once, feed)
    expected = Counter([(2, "B"), (3, "c"), (None, "n"), (9, "z")])
    assert Counter(tuple(r) for r in once.collect()) == expected
    assert Counter(tuple(r) for r in twice.collect()) == expected
    reasons = {r.change_id: r.reason for r in ch.rejected_changes(feed).collect()}
    assert reasons == {4: "bad_op", 6: "id_out_of_range"}


def test_heavy_hitters_report_large_shares_only(spark):
    rnd = random.Random(5)
    ids = [7] * 3000 + [8] * 150 + [9] * 40 + [rnd.randint(10, 10 ** 9) for _ in range(6810)] + [None] * 50
    rnd.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(4)
    got = {r.id: r.est_rows for r in sketches.heavy_hitters(df).collect()}
    total = sum(1 for i in ids if i is not None)
    assert 7 in got and 8 in got and 9 not in got
    assert abs(got[7] - 3000) <= 0.005 * total and abs(got[8] - 150) <= 0.005 * total


def test_sample_is_repeatable_for_any_partitioning(spark):
    df = spark.range(0, 40000).withColumnRenamed("id", "id")
    a = {r.id for r in sketches.sample_rows(df.repartition(1), 0.1, seed=3).collect()}
    b = {r.id for r in sketches.sample_rows(df.repartition(7), 0.1, seed=3).collect()}
    assert a == b
    assert abs(len(a) - 4000) <= 4 * (40000 * 0.1 * 0.9) ** 0.5


RUN_SCHEMA = ("run_id bigint, job string, threshold bigint, started_at timestamp_ntz, "
              "finished_at timestamp_ntz, status string, high_key bigint, rows_written bigint")


def make_runs(seed=1, n=400):
    rnd = random.Random(seed)
    rows, start = [], T0
    for run_id in range(1, n + 1):
        start += dt.timedelta(minutes=rnd.randint(1, 600))
        job = rnd.choice(["copy_all", "copy_after_key", "seed"])
        status = rnd.choice(["done", "done", "failed", "running", "DONE", "done "])
        finished = None if status == "running" or rnd.random() < 0.05 else start + dt.timedelta(seconds=rnd.randint(1, 900))
        high = rnd.randint(1, 10 ** 6) if status.strip().lower() == "done" else None
        rows.append((run_id, job, None, start, finished, status, high, rnd.randint(0, 500)))
    return rows


def test_stopped_runs_restart_after_the_latest_finished_copy(spark):
    rows = make_runs()
    df = spark.createDataFrame(rows, RUN_SCHEMA).repartition(3)
    expected = {}
    for r in rows:
        if r[5].strip().lower() == "running" or r[4] is None:
            keys = [d[6] for d in rows if d[1] in ("copy_all", "copy_after_key")
                    and d[5].strip().lower() == "done" and d[3] < r[3]]
            expected[r[0]] = max(keys) if keys else None
    got = {r.run_id: r.restart_key for r in runlog.stopped_runs(df).collect()}
    assert got == expected


def test_duration_median_is_the_lower_median(spark):
    rows = make_runs(seed=2, n=3000)
    df = spark.createDataFrame(rows, RUN_SCHEMA).repartition(4)
    groups = defaultdict(list)
    for r in rows:
        if r[4] is not None:
            groups[(r[1], r[5].strip().lower())].append((r[4] - r[3]).total_seconds())
    got = {(r.job, r.status): (r.n_runs, r.median_s) for r in runlog.run_duration_stats(df, accuracy=200).collect()}
    expected = {k: (len(v), sorted(v)[(len(v) + 1) // 2 - 1]) for k, v in groups.items()}
    assert got == expected


def test_wall_clock_arithmetic_ignores_the_session_time_zone(spark):
    from keyhaul.operators.blocks import ntz_floor, ntz_micros

    values = ["2026-03-08 02:01:47.666", "2026-03-08 02:30:00", "2026-03-08 03:10:00", "2026-11-01 01:30:00"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(v,) for v in values], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
        got = df.select(ntz_micros("t").alias("us"), ntz_floor("t", 3_600_000_000).alias("hour")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for value, row in zip(values, got):
        wall = dt.datetime.fromisoformat(value)
        assert row.us == (wall - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert row.hour == wall.replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize("seed", [3, 4])
def test_merging_a_random_feed_twice_equals_once(spark, seed):
    rows = make_feed(seed=seed, n=600)
    feed = spark.createDataFrame(rows, CHANGE_SCHEMA).repartition(3)
    rnd = random.Random(seed)
    target = spark.createDataFrame([(rnd.choice([None, 1, 2, 3, 4, 5, 6]), rnd.choice(["a", "b", None]))
                                    for _ in range(40)], "id int, first_name string")
    once = ch.apply_changes(target, feed)
    twice = ch.apply_changes(once, feed)
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())
    shuffled = spark.createDataFrame(list(reversed(rows)), CHANGE_SCHEMA).repartition(7)
    assert Counter(tuple(r) for r in ch.apply_changes(target, shuffled).collect()) == \
        Counter(tuple(r) for r in once.collect())
