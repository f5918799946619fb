"""Letter counts, declared-column checks, key ranges and their edge cases."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyhaul.functions.letters import ASCII_LETTERS, count_char, h_count
from keyhaul.functions.rules import DeclaredColumn, first_failure
from keyhaul.operators import profile, ranges
from keyhaul.sources.key_range import balanced_ranges, plan_ranges, range_condition, scan_key_ranges
from keyhaul.sources.synthetic import random_names

NAMES = [(1, "hhh"), (2, "Hh"), (3, ""), (4, None), (5, "a.b"), (6, "😀h😀"), (None, "hat")]
SCHEMA = "id bigint, first_name string"


def test_letter_counts_are_literal_and_by_code_point(spark):
    df = spark.createDataFrame(NAMES, SCHEMA)
    got = {r.id: r.c for r in df.select("id", h_count("first_name").alias("c")).collect()}
    assert got == {1: 3, 2: 1, 3: 0, 4: None, 5: 0, 6: 1, None: 1}
    dots = {r.id: r.c for r in df.select("id", count_char("first_name", ".").alias("c")).collect()}
    assert dots[5] == 1 and dots[1] == 0
    emoji = {r.id: r.c for r in df.select("id", count_char("first_name", "😀").alias("c")).collect()}
    assert emoji[6] == 2


@pytest.mark.parametrize("letter", ["hh", "", None])
def test_letter_must_be_one_code_point(letter):
    with pytest.raises(ValueError):
        count_char("first_name", letter)


def test_report_lines_keep_only_positive_counts(spark):
    df = spark.createDataFrame(NAMES, SCHEMA)
    lines = sorted(r.value for r in profile.letter_report(df).collect())
    assert lines == ["1", "1", "1", "3"]


def _physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_letter_count_and_name_generation_use_no_python(spark):
    df = spark.createDataFrame(NAMES, SCHEMA)
    assert "Python" not in _physical_plan(df.select(h_count("first_name").alias("h")))
    assert "Python" not in _physical_plan(random_names(spark, 10))


def test_declared_checks_reject_rather_than_truncate(spark):
    columns = [DeclaredColumn("id", 1, "integer", None, False, True),
               DeclaredColumn("first_name", 2, "varchar", 1000, True, False)]
    rows = [(1, "a" * 1000), (2, "a" * 1001), (2147483648, "x"), (None, "y"), (None, "b" * 2000), (3, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    name, reason = first_failure([F.col("id"), F.col("first_name")], columns)
    got = [(r.column_name, r.reason) for r in df.select(name.alias("column_name"), reason.alias("reason")).collect()]
    assert got == [(None, None), ("first_name", "too_long"), ("id", "out_of_range"),
                   ("id", "null_not_allowed"), ("id", "null_not_allowed"), (None, None)]


@settings(max_examples=200, deadline=None)
@given(lo=st.integers(-(2 ** 63), 2 ** 63 - 1), span=st.integers(0, 10 ** 6), n=st.integers(1, 50))
def test_planned_ranges_are_disjoint_and_cover_the_span(lo, span, n):
    hi = min(lo + span, 2 ** 63 - 1)
    parts = plan_ranges(lo, hi, n)
    assert parts[0][0] == lo
    for (s1, e1), (s2, _) in zip(parts, parts[1:]):
        assert e1 == s2 and s1 < e1
    assert parts[-1][1] is None and parts[-1][0] <= hi
    assert len(parts) <= n


def test_key_range_scan_is_independent_of_range_count(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(-50, 500), f"n{i}") for i in range(400)] + [(None, "nokey"), (7, "rep"), (7, "rep")]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = sorted((r for r in rows if r[0] is not None), key=repr)
    for n in (1, 3, 17):
        got = sorted((tuple(r) for r in scan_key_ranges(df, "id", n).collect()), key=repr)
        assert got == expected
    with_nulls = scan_key_ranges(df, "id", 4, keep_null_keys=True).count()
    assert with_nulls == len(rows)


def test_key_range_scan_edge_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    out = scan_key_ranges(empty, "id", 4)
    assert out.count() == 0 and out.schema == empty.schema
    one = spark.createDataFrame([(7, "x")], SCHEMA)
    assert [tuple(r) for r in scan_key_ranges(one, "id", 4).collect()] == [(7, "x")]
    only_null = spark.createDataFrame([(None, "x")], SCHEMA)
    assert scan_key_ranges(only_null, "id", 4).count() == 0
    extremes = spark.createDataFrame([(-(2 ** 63), "lo"), (2 ** 63 - 1, "hi"), (0, "mid")], SCHEMA)
    assert scan_key_ranges(extremes, "id", 5).count() == 3


def _buckets(df, **kw):
    return {r.bucket: (r.range_start, r.range_end, r.n_rows) for r in ranges.key_range_buckets(df, **kw).collect()}


def test_equal_width_buckets(spark):
    def mk(keys):
        return spark.createDataFrame([(k, None) for k in keys], SCHEMA)

    assert {b: v[2] for b, v in _buckets(mk(range(0, 11)), width=5).items()} == {0: 5, 1: 5, 2: 1}
    assert {b: v[2] for b, v in _buckets(mk([-5, -1, 0, 4]), width=5).items()} == {0: 2, 1: 2}
    assert {b: v[2] for b, v in _buckets(mk([1, 1, 2, 1000000]), width=500000).items()} == {0: 3, 1: 1}
    quarter = _buckets(mk(range(1, 100001)), width=None, fraction=0.25)
    assert sorted(v[0] for v in quarter.values()) == [1, 25000, 49999, 74998, 99997]
    assert quarter[4][2] == 4
    assert _buckets(mk([]), width=5) == {}
    near_limits = _buckets(mk([-(2 ** 63), 2 ** 63 - 1]), width=2 ** 62)
    assert {b: v[2] for b, v in near_limits.items()} == {0: 1, 3: 1}


def _halving(keys, max_rows):
    keys = sorted(keys)
    out = []

    def count(lo, hi):
        return sum(1 for k in keys if lo <= k < hi)

    def split(lo, hi):
        n = count(lo, hi)
        if n > max_rows and hi - lo > 1:
            m = (lo + hi) // 2
            split(lo, m)
            split(m, hi)
        elif n > 0:
            out.append((lo, hi, n))

    split(keys[0], keys[-1] + 1)
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_adaptive_ranges_match_recursive_halving(spark, seed):
    rnd = random.Random(seed)
    keys = [rnd.randint(-1000, 5000) for _ in range(600)] + [42] * 30 + [3_000_000_000 + i for i in range(5)]
    df = spark.createDataFrame([(k, None) for k in keys], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in ranges.adaptive_key_ranges(df, max_rows=25, rows_per_partition=90).collect())
    assert got == _halving(keys, 25)
    assert sum(r[2] for r in got) == len(keys)


@pytest.mark.parametrize("n", [1, 3, 16, 1000])
def test_equal_count_ranges_match_sorting(spark, n):
    rnd = random.Random(n)
    keys = rnd.sample(range(-10 ** 6, 10 ** 9), 700)
    df = spark.createDataFrame([(k, None) for k in keys], SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in ranges.equal_count_ranges(df, n=n, rows_per_block=50).collect())
    ordered, total = sorted(keys), len(keys)
    expected = []
    for k in range(n):
        part = ordered[k * total // n:(k + 1) * total // n]
        if part:
            expected.append((k, part[0], part[-1], len(part)))
    assert got == expected


def test_key_gaps_match_neighbours(spark):
    keys = [1, 2, 3, 7, 8, 20, 20, 21, 100000, 5_000_000_000]
    df = spark.createDataFrame([(k, None) for k in keys] + [(None, "x")], SCHEMA)
    got = sorted(tuple(r) for r in ranges.key_gaps(df, rows_per_block=3).collect())
    distinct = sorted(set(keys))
    expected = [(a + 1, b - 1, b - a - 1) for a, b in zip(distinct, distinct[1:]) if b > a + 1]
    assert got == expected


def test_random_names_are_repeatable_and_uniform(spark):
    a = {tuple(r) for r in random_names(spark, 20000, seed=7, num_partitions=1).collect()}
    b = {tuple(r) for r in random_names(spark, 20000, seed=7, num_partitions=13).collect()}
    assert a == b
    names = [n for _, n in a]
    assert all(len(n) == 5 and set(n) <= set(ASCII_LETTERS) for n in names)
    share_h = sum("h" in n for n in names) / len(names)
    assert abs(share_h - (1 - (51 / 52) ** 5)) < 0.01
    assert sorted(i for i, _ in a) == list(range(1, 20001))
    other = {n for _, n in random_names(spark, 200, seed=8).collect()}
    assert other != {n for i, n in a if i <= 200}


@pytest.mark.parametrize("keys,max_rows", [([5] * 100, 10), ([1, 2, 3] * 40 + [10 ** 6], 30), (list(range(200)), 7),
                                           ([random.Random(9).randrange(-(2 ** 62), 2 ** 62) for _ in range(300)], 4)])
def test_adaptive_ranges_edge_keys(spark, keys, max_rows):
    df = spark.createDataFrame([(k, None) for k in keys], SCHEMA).repartition(2)
    got = sorted(tuple(r) for r in ranges.adaptive_key_ranges(df, max_rows=max_rows, rows_per_partition=17).collect())
    assert got == _halving(keys, max_rows)


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=30)),
                      min_size=1, max_size=60),
       letter=st.sampled_from(["h", "H", ".", "😀", "́", " ", "\t", "ß"]))
def test_letter_count_equals_python_count(spark, texts, letter):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], SCHEMA)
    got = {r.id: r.c for r in df.select("id", count_char("first_name", letter).alias("c")).collect()}
    assert got == {i: (None if t is None else t.count(letter)) for i, t in enumerate(texts)}


def test_equal_count_ranges_with_repeated_keys(spark):
    keys = [7] * 500 + list(range(100)) + [10 ** 12] * 3
    df = spark.createDataFrame([(k, None) for k in keys], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in ranges.equal_count_ranges(df, n=10).collect())
    ordered, total = sorted(keys), len(keys)
    expected = [(k, ordered[k * total // 10], ordered[(k + 1) * total // 10 - 1],
                 (k + 1) * total // 10 - k * total // 10) for k in range(10)]
    assert got == expected


def test_jdbc_range_predicates_are_half_open_and_cover_the_span():
    from keyhaul.sources.key_range import jdbc_range_predicates

    assert jdbc_range_predicates("id", [8, 0, 4, 4]) == [
        '"id" >= 0 AND "id" < 4', '"id" >= 4 AND "id" < 8', '"id" >= 8']
    assert jdbc_range_predicates("id", [7]) == ['"id" >= 7']


def test_ranges_hold_equally_many_rows_despite_a_far_tail(spark):
    df = spark.range(8000).union(spark.range(2 ** 60, 2 ** 60 + 8)).toDF("id")
    parts = balanced_ranges(df, "id", 8)
    counts = [df.where(range_condition(F.col("id"), s, e)).count() for s, e in parts]
    assert len(parts) == 8 and sum(counts) == 8008 and max(counts) < 1100


def test_block_labels_hold_without_shuffle_reuse(spark):
    df = spark.range(0, 6000, 2).toDF("id").repartition(5)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert ranges.key_gaps(df, rows_per_block=100).count() == 2999
        assert {r.n_rows for r in ranges.equal_count_ranges(df, n=4, rows_per_block=100).collect()} == {750}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")


def test_halving_covers_the_whole_64_bit_span(spark):
    df = spark.createDataFrame([(-2 ** 63,), (0,), (1,), (2 ** 63 - 1,)], "id bigint")
    got = sorted(tuple(r) for r in ranges.adaptive_key_ranges(df, max_rows=3).collect())
    assert got == [(-2 ** 63, 0, 1), (0, None, 3)]


def test_range_jobs_on_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ranges.equal_count_ranges(empty, n=4).count() == 0
    assert ranges.adaptive_key_ranges(empty).count() == 0
    assert ranges.key_gaps(empty).count() == 0
    assert ranges.key_range_buckets(empty).count() == 0
