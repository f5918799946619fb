"""The merged table and the conflicts that a two-way merge writes."""

import datetime as dt
from collections import Counter

from keyhaul.plans import loads

CHANGES = "change_id bigint, id bigint, op string, first_name string, changed_at timestamp_ntz, received_at timestamp_ntz"
NOON = dt.datetime(2026, 1, 1, 12)


def test_two_way_merge_settles_what_it_can_and_sets_the_rest_apart(spark, scratch):
    # Made-up tables: 1 unchanged, 2 renamed in the source, 3 by the feed, 4 alike by both, 5 differently, 6 deleted by the
    # feed and renamed in the source, 7 gone from both, 8 twice in the copy, 9 new in the source, 10 changed back.
    source = [(1, "a"), (2, "B"), (3, "c"), (4, "D"), (5, "E"), (6, "F"), (8, "h"), (9, None), (10, "j")]
    target = [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (5, "e"), (6, "f"), (7, "g"), (8, "h"), (8, "x"), (10, "j"), (None, "n")]
    feed = [(3, "update", "C"), (4, "update", "D"), (5, "update", "É"), (6, "delete", None), (7, "delete", "g"), (10, "update", "k"), (10, " UPDATE", "j")]
    changes = [(n, *change, NOON, NOON) for n, change in enumerate(feed)]
    merged = loads.two_way_merge(spark.createDataFrame(source, "id bigint, first_name string"),
                                 spark.createDataFrame(target, "id int, first_name string"), spark.createDataFrame(changes, CHANGES), scratch)
    assert {r["id"]: tuple(r)[1:] for r in merged.collect()} == {
        2: ("source", True, "B"), 3: ("feed", True, "C"), 4: ("both", True, "D"), 5: ("conflict", None, None),
        6: ("conflict", None, None), 7: ("both", False, None), 8: ("source", True, "h"), 9: ("source", True, None)}
    table = Counter(map(tuple, spark.read.parquet(f"{scratch}/merged").collect()))
    assert table == Counter([(1, "a"), (2, "B"), (3, "C"), (4, "D"), (5, "e"), (5, "e"), (6, "f"), (8, "h"), (9, None), (10, "j"), (None, "n")])
    apart = {r["id"]: (r["source"]["first_name"], r["target"]["first_name"], r["feed"]["first_name"])
             for r in spark.read.parquet(f"{scratch}/conflicts").collect()}
    assert apart == {5: ("E", "e", "É"), 6: ("F", "f", None)}
