"""A trie of conversations: which openings they share, and what sharing them saves.

Each distinct sequence of first turns is a node; a conversation is a member of
the nodes of all its openings. Most openings belong to one conversation only.
A count-min sketch over the digests of all openings finds these without a
shuffle of the openings: it never estimates too low, so an estimate of one
proves that no other conversation starts that way, and such nodes (the tails)
are emitted where they are. Only openings that may be shared are shuffled and
grouped exactly.

An opening's digest is the exclusive or of its turns' digests, each taken with
the turn's place. So the digest of a node's parent follows from the node
itself, and a conversation too long for one task is digested in blocks.

Sums over subtrees take log2(depth) steps: after step k a node holds the sum
over the nodes less than 2^k levels below it, and gives it to its ancestor 2^k
levels up.

Defined results: turns are ordered by their number, nulls first, and turns
with equal numbers by their content; a null role or text counts as empty.
Repeated turns stay repeated. Turns without a conversation belong to none and
are left out. Without any conversation there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyhaul.operators.blocks import is_one_block, split_busy_groups, with_order_blocks
from keyhaul.session import new_run_dir

# Longest stretch of one conversation that is ordered in one task.
LONG = 1_000_000
# The sketch: counters per opening, and cells per counter as a power of two. It has at least two cells an
# opening, up to the limit, which keeps what is sent to the executors below 128 MB. Beyond that it proves fewer
# openings to be single; those are then grouped exactly, with the same results.
HASHES = 4
MOST_BITS = 28
SLICE = 16  # cells merged together, as a power of two
WORD = r"[^\x20\x09-\x0D]+"
NODE = "struct<a:bigint,b:bigint>"


def _halves(text: Column) -> list[Column]:
    """The first 120 bits of a digest of ``text``, as two numbers."""
    digest = F.md5(text.cast("binary"))
    return [F.conv(F.substring(digest, start, 15), 16, 10).cast("bigint") for start in (1, 16)]


def _running(rows: DataFrame, order: str | list[str], values: list[str], total: Callable, plus: Callable) -> DataFrame:
    """``rows`` with each of ``values`` replaced by its running ``total`` in its conversation, across blocks."""
    others = [c for c in rows.columns if c not in values]
    inside = Window.partitionBy("conv", "block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = rows.select(*others, *[total(v).over(inside).alias(v) for v in values])
    if is_one_block(rows, "block"):
        return out
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv", "block").agg(*[total(v).alias(v) for v in values]).select(
        "conv", "block", *[F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values])
    return out.join(before, ["conv", "block"]).select(*others, *[plus(F.col(v), F.col(f"{v}_before")).alias(v) for v in values])


def _digested(rows: DataFrame) -> DataFrame:
    """Per turn: its ``depth``, its conversation's ``length``, and the digests of the openings with and without it."""
    rows = _running(rows.withColumn("depth", F.lit(1).cast("bigint")), ["turn", "content"], ["depth"], F.sum, lambda x, y: x + y)
    if is_one_block(rows, "block"):
        rows = rows.withColumn("length", F.max("depth").over(Window.partitionBy("conv")))
    else:  # at most one row per ``LONG`` turns
        rows = rows.join(F.broadcast(rows.groupBy("conv").agg(F.max("depth").alias("length"))), "conv")
    own = _halves(F.concat(F.col("depth").cast("string"), F.lit(":"), "content"))
    rows = rows.select("*", *[h.alias(n) for n, h in zip(("own_a", "own_b", "a", "b"), own * 2, strict=True)])
    rows = _running(rows, "depth", ["a", "b"], F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    above = F.struct(*[F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(n) for n in "ab"])
    return rows.select("conv", "depth", "length", "words", F.struct("a", "b").alias("node"), above.alias("parent"))


def _openings(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("bigint").alias("conv"), F.col(turn).alias("turn"), content.alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    ordinary, long, n_long = split_busy_groups(rows, ["conv"], LONG)
    out = _digested(with_order_blocks(ordinary, ["conv"], out="block", n_rows=0))
    if long is not None:
        order = ["conv", "turn", "content"]
        out = out.unionByName(_digested(with_order_blocks(long, order, LONG, "block", n_long)))
    return out


def _cells(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """The cells that count each opening: one row per counter."""
    return np.stack([(a + i * b & (1 << bits) - 1) + (i << bits) for i in range(HASHES)])


def _repeated_cells(openings: DataFrame, bits: int) -> np.ndarray:
    """Per cell of a count-min sketch over ``openings``, one bit: whether it counted more than one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, times = np.unique(_cells(*(c.to_numpy() for c in batch.columns), bits), return_counts=True)
            part, first = np.unique(cells >> SLICE, return_index=True)
            ends = [*first[1:].tolist(), len(cells)]
            places = (cells & (1 << SLICE) - 1).astype("<u2")
            spans = [slice(*x) for x in zip(first.tolist(), ends, strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(part, pa.int64()), pa.array([places[s].tobytes() for s in spans], pa.binary()),
                pa.array([places[s][times[s] > 1].tobytes() for s in spans], pa.binary())], ["part", "seen", "again"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << SLICE, np.uint8)
        for seen, again in zip(frame["seen"], frame["again"], strict=True):
            for cells in (seen, again):
                at = np.frombuffer(cells, "<u2")
                counts[at] = np.minimum(counts[at] + 1, 2)  # only one or more than one matters
        return pd.DataFrame({"part": frame["part"][:1], "repeated": [np.packbits(counts > 1).tobytes()]})

    merged = openings.select("node.a", "node.b").mapInArrow(count, "part bigint, seen binary, again binary").groupBy(
        "part").applyInPandas(merge, "part bigint, repeated binary")
    bytes_each = (1 << SLICE) // 8
    out = np.zeros(max(HASHES << bits >> 3, bytes_each), np.uint8)
    for row in merged.toLocalIterator():
        out[row["part"] * bytes_each:(row["part"] + 1) * bytes_each] = np.frombuffer(row["repeated"], np.uint8)
    return out


def _may_be_shared(spark: SparkSession, repeated: np.ndarray, bits: int) -> Callable[[Column], Column]:
    """From an opening's digest to whether the sketch estimates more than one conversation for it."""
    shared = spark.sparkContext.broadcast(repeated)

    @F.pandas_udf("boolean")
    def estimate(a: pd.Series, b: pd.Series) -> pd.Series:
        cells = _cells(a.to_numpy(), b.to_numpy(), bits)
        return pd.Series((shared.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).all(axis=0))

    return lambda node: estimate(node["a"], node["b"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per ``node``: the SHA-256 of its ``conv`` ids in ascending order, joined by commas.

    Sorted ids are first joined to long strings where they lie; a node's
    strings are then hashed one after another, so no list of ids is held.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            frame = pd.DataFrame({"a": batch.column(0), "b": batch.column(1), "ids": batch.column(2).cast(pa.string())})
            joined = frame.groupby(["a", "b"], sort=False)["ids"].agg(",".join).reset_index()
            joined["number"] = number + np.arange(len(joined))
            number += len(joined)
            yield pa.RecordBatch.from_pandas(joined[["a", "b", "number", "ids"]], preserve_index=False)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, done = None, None, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends"])

        for batch in batches:
            for a, b, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True):
                if (a, b) == last:
                    state.update(b",")
                else:
                    if last:
                        done.append((*last, state.hexdigest()))
                    last, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield batch_of(done)
            done = []
        if last:
            yield batch_of([(*last, state.hexdigest())])

    ids = ends.select("node.a", "node.b", "conv").repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
    strings = ids.mapInArrow(join, "a bigint, b bigint, number bigint, ids string")
    return strings.repartition("a", "b").sortWithinPartitions("a", "b", "number").mapInArrow(
        digest, "a bigint, b bigint, ends string").select(F.struct("a", "b").alias("node"), "ends")


def _subtree_sums(shared: DataFrame, openings: DataFrame, sums: list[str], folder: str) -> DataFrame:
    """``shared`` nodes with ``sums`` added up over all nodes below them.

    The ancestor of a node is looked up as an opening of the node's own first conversation.
    """
    spark = shared.sparkSession
    shared.write.parquet(f"{folder}/0")
    nodes = spark.read.parquet(f"{folder}/0")
    deepest, step = nodes.agg(F.max("depth")).first()[0] or 0, 1
    while step <= deepest:
        given = nodes.where(F.col("depth") >= step).select("conv", (F.col("depth") - step).alias("depth"), *sums)
        given = given.join(openings.select("conv", "depth", "node"), ["conv", "depth"]).groupBy("node").agg(
            *[F.sum(s).alias(f"{s}_below") for s in sums])
        (nodes.join(given, "node", "left").select(
            *[c for c in nodes.columns if c not in sums],
            *[(F.col(s) + F.coalesce(f"{s}_below", F.lit(0))).alias(s) for s in sums]).write.parquet(f"{folder}/{step}"))
        nodes, step = spark.read.parquet(f"{folder}/{step}"), step * 2
    return nodes


def build(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
          role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie of ``turns``.

    ``conversations`` names further conversations (column ``conv``), which may have no turns: they are
    members of the root. Returns ``conv_id`` (the node's smallest member), ``depth`` (0: the root),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here down),
    ``saved_tokens`` (from here down, the words that all members but one need not hold themselves) and
    ``ends_sha256`` (of the ids of the conversations that end here, ascending, joined by commas).
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "conversation-trie")
    _openings(turns, conv, turn, role, text).write.parquet(f"{folder}/openings")
    openings = spark.read.parquet(f"{folder}/openings")
    bits = min(MOST_BITS, max(SLICE, (2 * openings.count()).bit_length()))
    may_be_shared = _may_be_shared(spark, _repeated_cells(openings, bits), bits)
    top = F.col("depth") == 1  # its parent is the root, which is grouped exactly in any case
    openings.select("*", may_be_shared(F.col("node")).alias("shared"),
                    (top | may_be_shared(F.col("parent"))).alias("parent_shared")).write.parquet(f"{folder}/screened")
    screened = spark.read.parquet(f"{folder}/screened")

    root = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    lengths = screened.where(top).select("conv", "length")
    if conversations is not None:
        named = conversations.select(F.col(conv).cast("bigint").alias("conv"), F.lit(0).cast("bigint").alias("length"))
        lengths = lengths.unionByName(named.where("conv is not null")).groupBy("conv").agg(F.max("length").alias("length"))
    zero = F.lit(0).cast("bigint")
    roots = lengths.select("conv", zero.alias("depth"), "length", zero.alias("words"), root.alias("node"),
                           F.lit(None).cast(NODE).alias("parent"))
    members = screened.where("shared").select(roots.columns).unionByName(roots)
    members.groupBy("node").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.min("depth").alias("depth"),
        F.max("length").alias("length"), F.max("words").alias("words"), F.max("parent").alias("parent")
    ).write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")

    # Nodes proven to be single whose parent may be shared: they count as its children.
    single = F.col("n_convs") == 1
    first_single = screened.where("not shared and parent_shared").withColumn("n_convs", F.lit(1).cast("bigint"))
    linked = grouped.unionByName(first_single.select(grouped.columns))
    children = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count(F.when(single, 1)).alias("n_single"))
    n_children = F.coalesce("n_children", F.lit(0)).cast("bigint")
    shared = grouped.where(~single).join(children, "node", "left").select(
        "node", "conv", "depth", n_children.alias("n_children"),
        (F.coalesce("n_single", F.lit(0)) + (n_children == 0).cast("bigint")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    shared = _subtree_sums(shared, members.select("conv", "depth", "node"), ["n_leaves", "saved_tokens"], f"{folder}/sums")
    ends = _end_digests(members.where("depth = length"))

    # A parent that was not grouped is proven to be single: its only member is the node's own.
    parents = grouped.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    linked = linked.join(parents, "parent", "left").withColumn(
        "parent_conv", F.when(F.col("depth") > 0, F.coalesce("parent_conv", "conv")))
    tails = screened.where("not shared and not parent_shared").withColumn("n_convs", F.lit(1).cast("bigint")).withColumn(
        "parent_conv", F.col("conv"))

    def one_member(nodes: DataFrame) -> DataFrame:
        last = F.col("depth") == F.col("length")
        return nodes.select(
            F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs",
            (~last).cast("bigint").alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"), zero.alias("saved_tokens"),
            F.sha2(F.when(last, F.col("conv").cast("string")).otherwise("").cast("binary"), 256).alias("ends_sha256"))

    several = linked.where(~single).select("node", "parent_conv", "n_convs").join(shared, "node").join(ends, "node", "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    return several.unionByName(one_member(linked.where(single))).unionByName(one_member(tails))
