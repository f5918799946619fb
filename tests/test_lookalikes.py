"""Invented names share the traits of the real ones and repeat none of the longer ones."""

import math
import os
from collections import Counter

import pytest

from keyhaul.plans import named
from keyhaul.sources.lookalikes import lookalike_names


def traits(names):
    """Per trait, the share of names that have it: no name, a length, a first letter, a pair of neighbours."""
    counts = Counter()
    for name in names:
        if name is None:
            counts["none"] += 1
        else:
            counts.update([len(name), ("first", name[:1]), *set(zip(name, name[1:]))])
    return {t: n / len(names) for t, n in counts.items()}


def names_of(df):
    return [r["first_name"] for r in df.collect()]


@pytest.mark.parametrize(("folder", "num"), [("sf0.01", None), ("sf0.1", None), ("sf0.1", 20_000)])
def test_shares_of_all_traits_match(spark, data_dir, folder, num):
    path = os.path.join(data_dir, folder)
    real = names_of(spark.read.parquet(f"{path}/name_source.parquet"))
    made = named.lookalike_names(spark, path, num)
    rows = made.collect()
    assert sorted(r["id"] for r in rows) == list(range(1, (num or len(real)) + 1))
    made, expected = traits([r["first_name"] for r in rows]), traits(real)
    off = {t: (expected.get(t, 0), made.get(t, 0)) for t in expected.keys() | made.keys()
           if abs(expected.get(t, 0) - made.get(t, 0)) > 0.002 + 4 * math.sqrt(expected.get(t, 0) * (1 - expected.get(t, 0)) / len(rows))}
    assert not off
    assert not {r["first_name"] for r in rows if r["first_name"] and len(r["first_name"]) >= 8} & set(real)


def test_same_seed_same_names_for_any_partitioning(spark, data_dir, scratch):
    names = spark.read.parquet(os.path.join(data_dir, "sf0.001", "name_source.parquet"))
    first = sorted(map(str, lookalike_names(spark, names, f"{scratch}/a", 700).collect()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        assert sorted(map(str, lookalike_names(spark, names.repartition(7), f"{scratch}/b", 700).collect())) == first
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert before and sorted(map(str, lookalike_names(spark, names, f"{scratch}/c", 700, seed=1).collect())) != first


def test_few_names_are_not_given_away(spark, scratch):
    def made(names, folder, num=50):
        return names_of(lookalike_names(spark, spark.createDataFrame([(n,) for n in names], "first_name string"), f"{scratch}/{folder}", num))

    assert made([], "none") == [] and made([None], "null") == [None] * 50 and made([""], "blank") == [""] * 50
    only = made(["aaaaaaaaa", "Zoë"], "two")
    assert len(only) == 50 and "aaaaaaaaa" not in only and {len(n) for n in only} <= {3, 8, 9}
