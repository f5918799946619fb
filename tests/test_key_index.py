"""Reads by key range open each file once, whatever order its rows lie in."""

from pyspark.sql import functions as F

from keyhaul.sources.key_index import file_ranges, key_index
from keyhaul.sources.key_range import scan_key_ranges


def rows_read(df):
    """Collect ``df``; the rows that its file scans read, one number per scan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return [s.metrics().apply("numOutputRows").value() for s in scans if s.metrics().contains("numOutputRows")]


def table(spark, path, *order, files=8):
    rows = spark.range(-400, 600).select(F.when(F.col("id") % 50 != 0, F.col("id")).alias("id"), F.hash("id").alias("name"))
    (rows.repartitionByRange(files, *order) if order else rows.repartition(files)).write.parquet(path)
    return spark.read.parquet(path)


def test_rows_of_a_table_in_key_order_are_read_once(spark, scratch):
    df = table(spark, f"{scratch}/t", "id")
    scan = scan_key_ranges(df)
    counts = rows_read(scan)
    assert len(counts) == 4 and sum(counts) == df.count() == 1000 and max(counts) < 400
    assert sorted(scan.collect()) == sorted(df.where("id is not null").collect())
    assert scan_key_ranges(df, keep_null_keys=True).count() == 1000


def test_rows_of_a_table_in_any_order_are_read_once(spark, scratch):
    df = table(spark, f"{scratch}/t")
    assert rows_read(scan_key_ranges(df)) == [1000]
    one_file = table(spark, f"{scratch}/one", files=1)
    assert rows_read(scan_key_ranges(one_file)) == [1000]


def test_ranges_are_disjoint_and_hold_their_files(spark, scratch):
    df = table(spark, f"{scratch}/t", "id", files=11)
    ranges = file_ranges(key_index(df), 3)
    assert len(ranges) == 3 and ranges[-1].end is None and sum(len(r.files) for r in ranges) == 11
    for r, following in zip(ranges, [*ranges[1:], None], strict=True):
        assert r.end == (following.start if following else None)
        held = df.where(F.col("_metadata.file_path").isin(r.files)).agg(F.min("id"), F.max("id")).first()
        assert held[0] == r.start and (r.end is None or held[1] < r.end)
    assert file_ranges(key_index(df.where("id is null")), 3) == []


def test_a_saved_index_reads_new_files_only(spark, scratch):
    df = table(spark, f"{scratch}/t", "id")
    assert key_index(df, saved=f"{scratch}/index").agg(F.sum("n_rows")).first()[0] == 1000
    spark.createDataFrame([(5000, 1)], "id bigint, name int").coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    grown = spark.read.parquet(f"{scratch}/t")
    index = key_index(grown, saved=f"{scratch}/index")
    assert (index.count(), index.agg(F.max("max_key")).first()[0]) == (9, 5000)
    assert spark.read.parquet(f"{scratch}/index").count() == 9  # each file was indexed once
    assert scan_key_ranges(grown, index=index).count() == 981
