"""Approximate jobs stay within their stated error bounds of exact answers."""

import os

import duckdb
import pytest

from keyhaul.plans import named

FOLDERS = ["sf0.01", "odd"]


def exact(data_dir, folder, sql):
    con = duckdb.connect()
    for table in ("name_source", "name_changes"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, folder, table)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_quantiles_within_one_percent_of_rank(spark, data_dir, folder):
    keys = sorted(k for (k,) in exact(data_dir, folder, "SELECT id FROM name_source WHERE id IS NOT NULL"))
    n = len(keys)
    got = named.approx_key_quantiles(spark, os.path.join(data_dir, folder)).orderBy("q").collect()
    assert [round(r.q, 1) for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    values = [r.key_value for r in got]
    assert values == sorted(values)
    for r in got:
        below = sum(1 for k in keys if k < r.key_value)
        assert abs(below - r.q * n) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_names_within_five_percent(spark, data_dir, folder):
    truth = {
        "name_source": exact(data_dir, folder, "SELECT count(DISTINCT first_name) FROM name_source")[0][0],
        "name_changes": exact(data_dir, folder, "SELECT count(DISTINCT first_name) FROM name_changes")[0][0],
    }
    got = {r.table_name: r.approx_distinct for r in named.approx_distinct_names(spark, os.path.join(data_dir, folder)).collect()}
    assert set(got) == set(truth)
    for table, value in truth.items():
        assert abs(got[table] - value) <= 0.05 * value


@pytest.mark.parametrize("folder", FOLDERS)
def test_hot_keys_cover_large_shares(spark, data_dir, folder):
    counts = dict(exact(data_dir, folder, "SELECT id, count(*) FROM name_changes WHERE id IS NOT NULL GROUP BY id"))
    total = sum(counts.values())
    got = {r.id: r.est_rows for r in named.approx_hot_keys(spark, os.path.join(data_dir, folder)).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total for k in got)
    assert all(abs(v - counts[k]) <= 0.005 * total for k, v in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_length_quantiles_within_a_tenth_of_a_percent(spark, data_dir, folder):
    lengths = sorted(n for (n,) in exact(data_dir, folder,
                                         "SELECT length(first_name) FROM name_source WHERE first_name IS NOT NULL"))
    n = len(lengths)
    for r in named.approx_name_length_quantiles(spark, os.path.join(data_dir, folder)).collect():
        shorter = sum(1 for x in lengths if x < r.length) / n
        at_most = sum(1 for x in lengths if x <= r.length) / n
        assert shorter - 0.001 <= r.q <= at_most + 0.001


@pytest.mark.parametrize("folder", FOLDERS)
def test_changes_per_day_within_five_percent(spark, data_dir, folder):
    truth = dict(exact(data_dir, folder,
                       "SELECT CAST(received_at AS DATE), count(DISTINCT change_id) FROM name_changes GROUP BY 1"))
    got = {r.day: r.approx_changes for r in named.approx_changes_per_day(spark, os.path.join(data_dir, folder)).collect()}
    assert set(got) == set(truth)
    assert all(abs(got[d] - v) <= 0.05 * v for d, v in truth.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_size_and_repeatability(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    n = exact(data_dir, folder, "SELECT count(*) FROM name_source")[0][0]
    first = {tuple(r) for r in named.sample_source_rows(spark, path, fraction=0.05, seed=11).collect()}
    again = {tuple(r) for r in named.sample_source_rows(spark, path, fraction=0.05, seed=11).collect()}
    assert first == again
    assert abs(len(first) - 0.05 * n) <= 4 * (n * 0.05 * 0.95) ** 0.5
