"""A Merkle manifest of a table: one root digest, and per row the proof that it belongs to it.

Each row is a leaf. Leaves are ordered within their group (say, a language)
and hashed ``FAN`` at a time until one digest is left, the group's root; the
groups' roots, in group order, are hashed on in the same way to the root of
the table. Whoever holds a row, its proof and the root can tell whether the
row is unchanged, without the rest of the table.

Leaves are taken in aligned blocks of ``FAN ** LEVELS``. A block keeps each of
its levels as one string of hex digests: fixed-width substrings of a level are
hashed to the next one, and the substrings left and right of a node are its
part of the proof. Blocks' roots form a table of their own, smaller by the
block's size, that goes through the same step until each group is one node. So
neither a large group nor the whole table is ever held by one task.

All work is done by Spark SQL functions. Digests are lower-case hex SHA-256,
and a node's digest covers the hex text of the nodes below it.

Defined results: a null field counts as ``-``, so it differs from an empty
one; a null group comes first; rows with a null key come first in their group.
Rows equal in group and key are ordered by their digest; fully equal rows get
equal leaves at places of their own. An empty table gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyhaul.session import new_run_dir

FAN = 8
LEVELS = 3
BLOCK = FAN ** LEVELS
HEX = 64  # characters of a digest


def digest(text: Column) -> Column:
    """The hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf(*fields: Column) -> Column:
    """The digest of a row: each field as its byte count and value, ``-`` where it is null."""
    values = [f.cast("string") for f in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]))


def _numbered(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """``nodes`` with ``pos``, the row's place in its ``part`` along ``order``, and ``size``, the part's rows.

    Rows are dealt out by range and written once, so that their places are
    fixed; then only the numbers of rows per part and range are added up.
    """
    (nodes.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(path))
    rows = nodes.sparkSession.read.parquet(path).withColumn("range", F.shiftright("at", 33))
    runs = rows.groupBy("part", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    part = Window.partitionBy("part")
    before = F.coalesce(F.sum("n").over(part.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("part", "range", (F.col("first") - before).alias("base"), F.sum("n").over(part).alias("size"))
    return rows.join(runs, ["part", "range"]).withColumn("pos", F.col("at") - F.col("base")).drop("at", "base", "range")


def _run_digest(level: Column) -> Callable[[Column], Column]:
    """From the number of a run of ``FAN`` nodes in ``level`` to the digest above it."""
    return lambda run: digest(F.substring(level, run * FAN * HEX + 1, F.lit(FAN * HEX)))


def _blocks(nodes: DataFrame, keep: list[str], path: str) -> DataFrame:
    """The blocks of ``nodes``: their members, levels and root, written to ``path``."""
    member = F.struct((F.col("pos") % BLOCK).cast("int").alias("pos"), "node", *keep)
    blocks = nodes.groupBy("part", F.expr(f"pos div {BLOCK}").alias("block")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(member)).alias("members"))
    blocks = blocks.withColumn("level0", F.array_join("members.node", ""))
    for n in range(LEVELS):
        runs = F.sequence(F.lit(0), F.expr(f"cast((length(level{n}) - 1) div {FAN * HEX} AS int)"))
        above = F.transform(runs, _run_digest(F.col(f"level{n}")))
        # A part that is down to one node has no level above it.
        blocks = blocks.withColumn(f"level{n + 1}", F.when(F.col("size") > FAN ** n, F.array_join(above, "")))
    root = F.coalesce(*[F.col(f"level{n}") for n in range(LEVELS, -1, -1)])
    blocks.withColumn("node", root).drop(f"level{LEVELS}").write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def _siblings(pos: Column) -> Column:
    """Of the node at ``pos`` in a block: on each level, the digests left and right of it in its run."""
    steps = []
    for n in range(LEVELS):
        at = F.floor(pos / FAN ** n).cast("int")
        level, run = F.col(f"level{n}"), at - at % FAN
        beside = F.struct(F.substring(level, run * HEX + 1, (at - run) * HEX).alias("left"),
                          F.substring(level, (at + 1) * HEX + 1, (run + FAN - 1 - at) * HEX).alias("right"))
        steps.append(F.when(F.col("size") > FAN ** n, beside))
    return F.array_compact(F.array(*steps))


def _climb(nodes: DataFrame, keep: list[str], folder: str) -> list[DataFrame]:
    """The blocks of ``nodes``, the blocks of those blocks' roots, and so on until each part is one block."""
    tiers = [_blocks(nodes, keep, f"{folder}/0")]
    while (tiers[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        above = tiers[-1].select("part", F.col("block").alias("pos"), "node",
                                 F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"))
        tiers.append(_blocks(above, [], f"{folder}/{len(tiers)}"))
    return tiers


def _descend(tiers: list[DataFrame], above: DataFrame, carry: list[str]) -> DataFrame:
    """The nodes that ``tiers`` started from, with their ``proof``.

    ``above`` has one row per part: the ``proof`` of the part's root, and the columns ``carry``.
    """
    above = above.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(tiers):
        blocks = blocks.join(above.withColumnRenamed("proof", "rest"), ["part", "block"])
        members = F.transform("members", lambda m: F.struct(m.alias("member"), F.concat(_siblings(m["pos"]), F.col("rest")).alias("proof")))
        nodes = blocks.select("part", "block", *carry, F.inline(members)).select("part", "block", *carry, "member.*", "proof")
        above = nodes.select("part", (F.col("block") * BLOCK + F.col("pos")).alias("block"), *carry, "proof")
    return nodes


def prove(rows: DataFrame, group: str, key: str, leaf: str = "leaf", keep: tuple[str, ...] = ()) -> DataFrame:
    """The manifest of ``rows``, which hold a ``leaf`` digest each.

    Returns per row ``group``, ``key``, the columns in ``keep``, ``leaf``,
    ``subroot`` (its group's root), ``root`` and ``proof``: from the leaf up to
    the root, the digests ``left`` and ``right`` of the row's node.
    """
    folder = new_run_dir(rows.sparkSession, "merkle")
    columns = (group, key, *keep)
    names = [f"kept{i}" for i in range(len(columns))]
    # A prefix keeps a null group apart from an empty one, and first.
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _numbered(rows.select(part.alias("part"), F.col(leaf).alias("node"),
                                   *[F.col(c).alias(n) for n, c in zip(names, columns, strict=True)]),
                       ["kept1", "node"], f"{folder}/leaves")
    tiers = _climb(leaves, names, f"{folder}/groups")
    subroots = tiers[-1].select(F.lit("").alias("part"), "node", F.col("part").alias("name"))
    tops = _climb(_numbered(subroots, ["name"], f"{folder}/subroots"), ["name"], f"{folder}/top")
    root = tops[-1].select("part", F.col("node").alias("root"), 
                           F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    above = _descend(tops, root, ["root"]).select(F.col("name").alias("part"), "root", F.col("node").alias("subroot"), "proof")
    return _descend(tiers, above, ["root", "subroot"]).select(
        *[F.col(n).alias(c) for n, c in zip(names, columns, strict=True)], F.col("node").alias(leaf), "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))


def proof_digest(proof: Column) -> Column:
    """One digest for a whole proof: of its siblings, level by level from the leaf, left to right."""
    return digest(F.array_join(F.transform(proof, lambda b: F.concat(b["left"], b["right"])), ""))
