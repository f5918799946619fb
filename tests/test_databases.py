"""Masked copies, loads under new keys, and databases split by region."""

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from keyhaul.functions.masking import pseudonym
from keyhaul.operators.runlog import audit_copies
from keyhaul.plans import named


@pytest.mark.parametrize("secret", ["", "made up for this test", "long " * 30])
def test_pseudonyms_are_keyed_digests(spark, secret):
    names = ["", "Ann", "ann", " Ann", "Zo\u00eb", "Zoe\u0308", None]
    got = spark.createDataFrame([(n,) for n in names], "n string").select("n", pseudonym("n", secret).alias("p")).collect()
    assert {r.n: r.p for r in got} == {
        n: None if n is None else hmac.new(secret.encode(), n.encode(), hashlib.sha256).hexdigest() for n in names}


def test_masked_tables_keep_every_row_and_equality(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    masked = named.masked_copy(spark, folder, secret="made up for this test")
    for table in ("name_source", "name_target"):
        given = spark.read.parquet(f"{folder}/{table}.parquet")
        hidden = masked.where(F.col("table_name") == table)
        assert hidden.count() == given.count()
        shape = [df.groupBy("id", "first_name").count().groupBy("id", "count").count().toDF("id", "copies", "names")
                 for df in (given.select(F.col("id").cast("bigint"), "first_name"), hidden)]
        assert shape[0].exceptAll(shape[1]).isEmpty() and shape[1].exceptAll(shape[0]).isEmpty()


def test_loading_twice_reuses_no_key(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    first = named.load_with_new_keys(spark, folder, work=scratch)
    second = named.load_with_new_keys(spark, folder, work=scratch)
    orders, people = (spark.read.parquet(f"{scratch}/{t}") for t in ("orders", "customer"))
    given = spark.read.parquet(f"{folder}/orders.parquet").count()
    assert first.count() == second.count() == given and orders.count() == 2 * given
    assert orders.select("o_orderkey").distinct().count() == 2 * given
    assert people.select("c_custkey").distinct().count() == people.count()
    assert orders.where("o_custkey is not null").join(people, F.expr("o_custkey = c_custkey"), "left_anti").isEmpty()
    known = spark.read.parquet(f"{folder}/customer.parquet").select(F.col("c_custkey").alias("o_custkey"))
    assert first.join(known, "o_custkey", "left_semi").where("customer_id is null").isEmpty()
    pairs = first.where("customer_id is not null").select("o_custkey", "customer_id").distinct()
    assert pairs.count() == pairs.select("o_custkey").distinct().count() == pairs.select("customer_id").distinct().count()


def test_audit_counts_overlapping_spans_over_many_blocks(spark):
    rows = spark.range(0, 1000).selectExpr("id", "if(id % 10 = 0, 'too_long', null) AS reason")
    runs = spark.createDataFrame(
        [(1, "copy_after_key", 99, 299, " Done", 180), (2, "copy_after_key", 200, 5000, "done", 700),
         (3, "copy_after_key", 50, 50, "done", 0), (4, "copy_after_key", None, 9, "done", 1),
         (5, "copy_all", 1, 9, "done", 1), (6, "copy_after_key", -5, 0, "done", None)],
        "run_id bigint, job string, threshold bigint, high_key bigint, status string, rows_written bigint")
    got = {tuple(r) for r in audit_copies(runs, rows, rows_per_block=60).collect()}
    assert got == {(1, 180, 180, 20, 0), (2, 700, 720, 79, -20), (3, 0, 0, 0, 0), (4, 1, None, None, None),
                   (6, None, 0, 1, None)}
