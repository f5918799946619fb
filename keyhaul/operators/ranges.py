"""Key-range profiling: bounds, equal-width buckets, halving, equal counts, gaps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyhaul.functions.keys import floor_div, floor_div_diff
from keyhaul.functions.letters import h_count
from keyhaul.operators.blocks import is_one_block, next_row, with_order_blocks
from keyhaul.session import new_run_dir

# Rows per key range in ordered passes over a key column.
ROWS_PER_BLOCK = 1_000_000

_DEC = "decimal(38,0)"


def _width_column(df: DataFrame, key: str, width: int | None, fraction: float | None) -> Column:
    if (width is None) == (fraction is None):
        raise ValueError("give exactly one of width or fraction")
    if width is not None:
        if int(width) < 1:
            raise ValueError("width must be a positive integer")
        return F.lit(int(width)).cast(_DEC)
    if not 0 < float(fraction) <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    span = df.agg((F.max(F.col(key)).cast(_DEC) - F.min(F.col(key)).cast(_DEC))).scalar()
    return F.greatest(F.lit(1).cast(_DEC), F.floor(F.lit(float(fraction)) * span).cast(_DEC))


def with_bucket(df: DataFrame, key: str = "id", width: int | None = 1_000_000,
                fraction: float | None = None, out: str = "bucket") -> DataFrame:
    """Add ``out`` = floor((key - min_key) / width), plus ``_origin`` and ``_width``.

    The least key is a scalar subquery, so there is no join and no driver
    round trip. The arithmetic is decimal, so keys near the 64-bit limits do
    not overflow. NULL keys get a NULL bucket.
    """
    if fraction is not None:
        width = None
    origin = df.agg(F.min(F.col(key)).cast(_DEC)).scalar()
    w = _width_column(df, key, width, fraction)
    return (df.withColumn("_origin", origin).withColumn("_width", w)
            .withColumn(out, floor_div_diff(F.col(key), F.col("_origin"), F.col("_width"))))


def key_range_buckets(df: DataFrame, key: str = "id", width: int | None = 1_000_000,
                      fraction: float | None = None) -> DataFrame:
    """Rows per equal-width key range: ``bucket, range_start, range_end, n_rows``.

    Bucket k covers [min_key + k*width, min_key + (k+1)*width). Only
    non-empty buckets appear; NULL keys are ignored. The count is a
    map-side-combined aggregate, so a bucket holding a large share of rows
    costs one row per input partition in the shuffle.
    """
    b = with_bucket(df.where(F.col(key).isNotNull()).select(key), key, width, fraction)
    counts = b.groupBy("bucket", "_origin", "_width").agg(F.count(F.lit(1)).alias("n_rows"))
    start = F.col("_origin") + F.col("bucket").cast(_DEC) * F.col("_width")
    return counts.select(
        "bucket",
        start.cast("bigint").alias("range_start"),
        (start + F.col("_width")).try_cast("bigint").alias("range_end"),
        F.col("n_rows").cast("bigint"))


def letter_counts_by_bucket(df: DataFrame, key: str = "id", name: str = "first_name",
                            width: int = 1_000_000) -> DataFrame:
    """Per equal-width key range: rows, rows with a positive 'h' count, total 'h'."""
    h = h_count(name)
    b = with_bucket(df.where(F.col(key).isNotNull()).select(key, name), key, width)
    return (b.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(h > 0, F.lit(1))).alias("n_positive"),
                 F.coalesce(F.sum(h), F.lit(0)).cast("bigint").alias("h_total")))


def key_gaps(df: DataFrame, key: str = "id", rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Every run of missing keys between present keys: ``gap_start, gap_end, n_missing``.

    Each distinct key is paired with the next greater key. The distinct keys
    are range-partitioned into blocks of about ``rows_per_block`` keys; a
    window pairs keys inside each block, and only the first key of each
    block is ordered across blocks.
    """
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("k")).distinct()
    keys = with_order_blocks(keys, ["k"], rows_per_block)
    paired = next_row(keys, by=[], order=["k"], carry=[], block="_block", out="_next")
    nxt = F.col("_next.k")
    return (paired.where(nxt.isNotNull() & (nxt.cast(_DEC) > F.col("k").cast(_DEC) + 1))
            .select((F.col("k") + 1).alias("gap_start"), (nxt - 1).alias("gap_end"),
                    (nxt.cast(_DEC) - F.col("k").cast(_DEC) - 1).cast("bigint").alias("n_missing")))


def equal_count_ranges(df: DataFrame, n: int = 16, key: str = "id",
                       rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Cut the ascending keys into ``n`` ranges of equal row counts.

    With N keys numbered 0..N-1 in order, range k holds numbers
    floor(k*N/n) .. floor((k+1)*N/n) - 1, so a number r lies in range
    ceil((r+1)*n/N) - 1. Rows are first counted per distinct key (combined
    map-side, so a repeated key costs one row per partition), each key gets
    the interval of numbers its rows take, from a window over the distinct
    keys of its block (a key range of about ``rows_per_block`` distinct
    keys, from range partitioning) plus the counts of all earlier blocks,
    and each key then counts toward every range its interval overlaps.
    """
    if int(n) < 1:
        raise ValueError("n must be at least 1")
    parts = F.lit(int(n))
    counted = (df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("k"))
               .groupBy("k").agg(F.count(F.lit(1)).alias("c")))
    sizes = counted.agg(F.count(F.lit(1)).alias("keys"), F.sum("c").alias("rows")).first()
    if not sizes.keys:
        return df.sparkSession.createDataFrame([], "range_no int, first_key bigint, last_key bigint, n_rows bigint")
    total = F.lit(int(sizes.rows))
    keyed = with_order_blocks(counted, ["k"], rows_per_block, n_rows=sizes.keys)
    inside = Window.partitionBy("_block").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_before", F.coalesce(F.sum("c").over(inside), F.lit(0)))
    if is_one_block(keyed, "_block"):
        keyed = keyed.withColumn("_offset", F.lit(0))
    else:
        offsets = (keyed.groupBy("_block").agg(F.sum("c").alias("_n"))
                   .withColumn("_offset", F.coalesce(F.sum("_n").over(
                       Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                   .drop("_n"))
        keyed = keyed.join(offsets, on="_block")
    ranked = (keyed.withColumn("_start", F.col("_offset") + F.col("_before"))
              .withColumn("_end", F.col("_start") + F.col("c")))

    def range_of(rank: Column) -> Column:
        fast = F.try_add(F.try_multiply(rank + 1, parts), total - 1)
        exact = (rank + 1).cast(_DEC) * parts + total - 1
        return F.when(fast.isNotNull(), floor_div(fast, total)).otherwise(floor_div(exact, total)) - 1

    def range_start(k: Column) -> Column:
        fast = F.try_multiply(k.cast("bigint"), total)
        return F.when(fast.isNotNull(), floor_div(fast, parts)).otherwise(floor_div(k.cast(_DEC) * total, parts))

    spans = ranked.withColumn("range_no", F.explode(F.sequence(range_of(F.col("_start")),
                                                             range_of(F.col("_end") - 1))))
    k_col = F.col("range_no")
    overlap = (F.least(F.col("_end"), range_start(k_col + 1)) - F.greatest(F.col("_start"), range_start(k_col)))
    return (spans.groupBy(k_col.cast("int").alias("range_no"))
            .agg(F.min("k").alias("first_key"), F.max("k").alias("last_key"),
                 F.sum(overlap).cast("bigint").alias("n_rows")))


def _halving_counts(first: int, last: int, max_rows: int):
    """A mapInPandas function over key-range partitions: the row count of every
    node of the halving tree below [``first``, ``last``] that the partition's rows reach.

    The keys of one range partition are sorted together; because the tree
    preserves key order, the rows of a node are a contiguous run at every
    level. A node lying wholly within the partition's least and greatest key
    holds only this partition's rows, so its count is exact here: rows stop
    in it as soon as it needs no split. Nodes crossing the partition's edges
    (at most two per level) continue down, and their partial counts are
    summed across partitions by Spark. Nodes are kept by their first and last
    key, and distances are unsigned, so any span of 64-bit keys fits.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b["k"].to_numpy(dtype=np.int64) for b in batches]
        keys = np.sort(np.concatenate(parts)) if parts else np.empty(0, dtype=np.int64)
        if keys.size == 0:
            return
        low, high = keys[0], keys[-1]
        node_lo = np.full(keys.size, first, dtype=np.int64)
        node_hi = np.full(keys.size, last, dtype=np.int64)
        parent_lo, parent_hi = node_lo.copy(), node_hi.copy()
        frames = []
        for depth in range((last - first).bit_length() + 1):
            starts = np.flatnonzero(np.r_[True, node_lo[1:] != node_lo[:-1]])
            counts = np.diff(np.r_[starts, keys.size])
            frames.append(pd.DataFrame({
                "depth": np.full(starts.size, depth, dtype=np.int32), "lo": node_lo[starts],
                "hi": node_hi[starts], "plo": parent_lo[starts], "phi": parent_hi[starts],
                "n": counts.astype(np.int64)}))
            inside = (node_lo >= low) & (node_hi <= high)
            go = (node_hi > node_lo) & (~inside | (np.repeat(counts, counts) > max_rows))
            if not go.any():
                break
            keys, node_lo, node_hi = keys[go], node_lo[go], node_hi[go]
            parent_lo, parent_hi = node_lo, node_hi
            distance = node_hi.view(np.uint64) - node_lo.view(np.uint64)
            half = distance // np.uint64(2) + distance % np.uint64(2)
            mid = (node_lo.view(np.uint64) + half).view(np.int64)
            left = keys < mid
            node_lo, node_hi = np.where(left, node_lo, mid), np.where(left, mid - 1, node_hi)
        yield pd.concat(frames, ignore_index=True)

    return run


_NODE_SCHEMA = "depth int, lo bigint, hi bigint, plo bigint, phi bigint, n bigint"


def adaptive_key_ranges(df: DataFrame, max_rows: int = 50_000, key: str = "id",
                        rows_per_partition: int = 2_000_000) -> DataFrame:
    """Halve key ranges until none holds more than ``max_rows`` rows (or is one key wide).

    The tree starts at [min_key, max_key + 1) and splits [lo, hi) at
    floor((lo + hi) / 2). The keys are range-partitioned into partitions of
    about ``rows_per_partition`` rows, and each partition walks its keys down
    the tree with vectorised numpy, stopping as soon as a node lying within
    the partition needs no split (its count there is exact); Spark sums the
    counts per node. The work therefore follows the final ranges, not the
    key span, for dense, sparse or repeated keys alike. A node can only need
    splitting when its parent did, so the final ranges are the nodes that
    need no split and whose parent did (or the root), found with one join on
    the node table, which is written once so that the walk runs once. Only
    non-empty ranges are returned; ``range_end`` is NULL where it would pass
    the greatest 64-bit key.
    """
    if int(max_rows) < 1:
        raise ValueError("max_rows must be at least 1")
    spark = df.sparkSession
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("k"))
    bounds = keys.agg(F.min("k").alias("lo"), F.max("k").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if bounds.lo is None:
        return spark.createDataFrame([], "range_start bigint, range_end bigint, n_rows bigint")
    partitions = max(1, -(-int(bounds.n) // int(rows_per_partition)))
    path = f"{new_run_dir(spark, 'halving-nodes')}/nodes"
    (keys.repartitionByRange(partitions, "k")
     .mapInPandas(_halving_counts(int(bounds.lo), int(bounds.hi), int(max_rows)), _NODE_SCHEMA)
     .groupBy("depth", "lo", "hi", "plo", "phi").agg(F.sum("n").alias("n_rows")).write.parquet(path))
    nodes = spark.read.parquet(path).withColumn(
        "split", (F.col("n_rows") > F.lit(int(max_rows))) & (F.col("hi") > F.col("lo")))
    parents = nodes.where("split").select(
        (F.col("depth") + 1).alias("depth"), F.col("lo").alias("plo"), F.col("hi").alias("phi"))
    under_split = nodes.where(~F.col("split") & (F.col("depth") > 0)).join(
        parents, on=["depth", "plo", "phi"], how="left_semi")
    root = nodes.where(~F.col("split") & (F.col("depth") == 0))
    return under_split.unionByName(root).select(
        F.col("lo").alias("range_start"), F.try_add("hi", F.lit(1).cast("bigint")).alias("range_end"), "n_rows")


def approx_key_quantiles(df: DataFrame, key: str = "id", accuracy: int = 100_000,
                         quantiles=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Approximate key quantiles in one pass with mergeable per-partition sketches.

    The rank error is at most N / ``accuracy``.
    """
    qs = [float(q) for q in quantiles]
    est = df.where(F.col(key).isNotNull()).agg(
        F.percentile_approx(F.col(key).cast("bigint"), qs, int(accuracy)).alias("v"))
    return (est.select(F.posexplode("v").alias("i", "key_value"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("key_value").cast("bigint")))
