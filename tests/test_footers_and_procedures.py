"""Aggregates from file footers, and caller code run per key in order."""

import datetime as dt
import os
from collections import defaultdict

from keyhaul.operators.changes import BUNDLE, bundles, changes_by_key
from keyhaul.plans import named
from keyhaul.sources.footers import footer_key_bounds, footer_table
from keyhaul.sources.tables import table_path


def test_counts_and_bounds_read_no_column(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = named.row_counts(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedAggregation: [COUNT(*)]") == plan.count("BatchScan") == 5
    table = footer_table(spark, table_path(folder, "name_target"))
    plan = table.agg({"id": "max"})._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [MAX(id)]" in plan and "ReadSchema: struct<max(id):int>" in plan
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_bounds_of_files_without_keys(spark, scratch):
    spark.createDataFrame([], "id int").write.parquet(f"{scratch}/t")
    assert tuple(footer_key_bounds(spark, f"{scratch}/t").first()) == (None, None)
    spark.createDataFrame([(None,), (None,)], "id int").write.mode("append").parquet(f"{scratch}/t")
    assert tuple(footer_key_bounds(spark, f"{scratch}/t").first()) == (None, None)
    spark.createDataFrame([(7,), (-3,)], "id int").write.mode("append").parquet(f"{scratch}/t")
    assert tuple(footer_key_bounds(spark, f"{scratch}/t").first()) == (-3, 7)


CHANGES = "change_id bigint, id bigint, op string, first_name string, changed_at timestamp_ntz, received_at timestamp_ntz"
START = dt.datetime(2026, 1, 1)
# A made-up feed: shuffled order, repeated deliveries, ties in time, an unknown op and a change without key.
FEED = [(n, n % 3 if n % 29 else None, " Update" if n % 13 else "merge", f"n{n}" if n % 7 else None,
         START + dt.timedelta(minutes=n * n * 7 % 1000 // 5 * 5), START) for n in range(1, 200)]
FEED += FEED[::9]


def by_key():
    keys = defaultdict(set)
    for number, key, op, name, at, _ in FEED:
        if key is not None and op != "merge":
            keys[key].add((at, number, name))
    return {key: sorted(found, key=lambda c: c[:2]) for key, found in keys.items()}


def test_bundles_match_a_plain_loop(spark):
    expected = []
    for key, changes in by_key().items():
        opened, members = None, []
        for change in [*changes, None]:
            if members and (change is None or change[0] >= opened + dt.timedelta(minutes=45)):
                at, number, name = members[-1]
                expected.append((key, opened, len(members), number, "update", name))
                members = []
            if change and not members:
                opened = change[0]
            members.append(change)
    feed = spark.createDataFrame(FEED, CHANGES).repartition(5)
    got = changes_by_key(feed, bundles(45), BUNDLE).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected)) and len(got) > 20


def test_a_caller_can_bring_another_procedure(spark):
    class Renames:
        """Emits a row whenever a key gets another name than before, and none for a key that never does."""

        def __init__(self):
            self.name = None

        def eval(self, change):
            if self.name is not None and change["first_name"] not in (None, self.name):
                yield change["id"], self.name, change["first_name"]
            self.name = change["first_name"] or self.name

    expected = []
    for key, changes in by_key().items():
        names = [name for _, _, name in changes if name]
        expected += [(key, a, b) for a, b in zip(names, names[1:]) if a != b]
    got = changes_by_key(spark.createDataFrame(FEED, CHANGES).repartition(4), Renames, "id bigint, old string, new string")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
