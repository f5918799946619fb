"""Groups of near-identical documents: an exact Jaccard join on word shingles.

A document is the set of its distinct shingles of ``words`` words, kept as
64-bit hashes. Two documents link if their sets share ``percent`` of their union.
The join never builds an all-pairs table:

1. Documents with equal sets are one node, so exact copies cost one row each.
2. All shingles share one global order, rarest first. Two sets can only reach
   the wanted similarity if they share a shingle in their first few (prefix and
   position bounds), so only those are shuffled.
3. Overlaps are counted vertically: the hash range is cut into fragments, each
   fragment counts the partial overlap of a pair by itself, and the counts are
   summed per pair.
4. In each list of documents that share a prefix shingle, every document is
   first compared with the list's plainest member only. Groups of near copies
   fall into one component that way; a second pass compares what still lies in
   different components, so no link between components is lost.

Defined results: a null or empty text has an empty set and links with nothing.
Repeated rows have equal sets and share a component. Rows without a key are
counted but take part in no component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.session import new_run_dir

WORDS = 4
PERCENT = 85
FRAGMENTS = 8
# Shingles seen this often within one task are reported as frequent; the most frequent ones go last in the order.
# The order may be any, so these bounds change how much is compared, never the result.
OFTEN, FREQUENT = 3, 500_000
BROADCAST_KEYS = 4_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ROOT = 0x9E3779B97F4A7C15
_MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def _powers(root: int, n: int) -> np.ndarray:
    out = np.full(n, root, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _scatter(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self, size: int = WORDS):
        self.size = size
        # Each place in a shingle has its own odd factor.
        self.mix = np.concatenate((_MIX, _scatter(np.arange(len(_MIX), size, dtype=np.uint64)) | np.uint64(1)))
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_ROOT, n), _powers(pow(_ROOT, -1, 1 << 64), n)

    def words(self, text: str | None) -> np.ndarray:
        """A 64-bit hash of each word, in order."""
        data = _LOWER[np.frombuffer((text or "").encode(), dtype=np.uint8)]
        while len(data) > len(self.up):
            self._grow(2 * len(self.up))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True]))))
        starts, ends = edges[::2], edges[1::2]
        # Differences of running sums give each word a polynomial hash that does not depend on its place.
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum((data + np.uint64(1)) * self.up[:len(data)])))
        return _scatter((sums[ends] - sums[starts]) * self.down[starts])

    def __call__(self, text: str | None) -> np.ndarray:
        words = self.words(text)
        if not len(words):
            return np.empty(0, dtype=np.int64)
        size = min(self.size, len(words))
        total = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for k in range(size):
            total += words[k:len(words) - size + 1 + k] * self.mix[k]
        return np.unique(_scatter(total).view(np.int64))


def _per_text(make: Callable[[object, np.ndarray], list[dict]], schema: pa.Schema, words: int):
    """A mapInArrow function over (key, text) that emits the rows ``make`` returns for each shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(words)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [row for key, text in zip(part.column(0), part.column(1), strict=True)
                        for row in make(key.as_py(), shingles(text.as_py()))]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set's size and digest; besides, the shingles that many documents of a task hold."""
    schema = pa.schema([("doc", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()), ("gram", pa.int64()),
                        ("seen", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        counted: tuple[np.ndarray, np.ndarray] = (np.empty(0, np.int64), np.empty(0, np.int64))
        digests: set[bytes] = set()

        def often(least: int) -> tuple[np.ndarray, np.ndarray]:
            grams = np.concatenate((counted[0], *held))
            order = np.argsort(grams, kind="stable")
            weight = np.concatenate((counted[1], np.ones(len(grams) - len(counted[0]), np.int64)))[order]
            grams = grams[order]
            first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))) if len(grams) else order
            total = np.add.reduceat(weight, first) if len(first) else weight
            return grams[first][total >= least], total[total >= least]

        def make(key, grams: np.ndarray) -> list[dict]:
            digest = xxhash.xxh3_128_digest(grams.tobytes())
            if digest not in digests:
                digests.add(digest)
                held.append(grams)
            return [{"doc": key, "n": len(grams), "digest": digest}]

        for out in _per_text(make, schema, words)(batches):
            yield out
            if sum(map(len, held)) > 2_000_000:
                counted = often(2)
                held.clear()
                digests.clear()
        grams, seen = often(OFTEN)
        if len(grams):
            none = pa.nulls(len(grams))
            yield pa.RecordBatch.from_arrays(
                [none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()), pa.array(grams), pa.array(seen)],
                schema=schema)

    return docs.mapInArrow(run, "doc bigint, n bigint, digest binary, gram bigint, seen bigint")


def _frequent(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, at most ``FREQUENT``, sorted by hash, with their counts."""
    totals = found.where("gram is not null").groupBy("gram").agg(F.sum("seen").alias("seen"))
    sizes = (totals.groupBy(F.floor(F.log2("seen")).alias("power")).count().orderBy(F.desc("power")).collect())
    least, room = None, FREQUENT
    for row in sizes:
        room -= row["count"]
        if room < 0:
            break
        least = 2 ** row["power"]
    if least is None:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    top = totals.where(F.col("seen") >= least).toPandas().sort_values("gram")
    return top["gram"].to_numpy(), top["seen"].to_numpy()


def _needed(n, percent: int) -> np.ndarray:
    """The least overlap that a set of ``n`` has with any set it links with."""
    return -(-percent * n // 100)


def _prefixes(spark: SparkSession, docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], words: int, percent: int
              ) -> DataFrame:
    """The first shingles of each set in the global order, with their place and how many rare ones the set starts with."""
    shared = spark.sparkContext.broadcast(frequent)
    schema = pa.schema([("gram", pa.int64()), ("doc", pa.int64()), ("n", pa.int32()), ("place", pa.int32()),
                        ("rare", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, (common, seen) = Shingler(words), shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                columns: list[list[np.ndarray]] = [[] for _ in schema]
                part = batch.slice(start, 256)
                for key, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    grams = shingles(text.as_py())
                    n = len(grams)
                    if not n:
                        continue
                    count = np.zeros(n, np.int64)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                        count = np.where(common[at] == grams, seen[at], 0)
                    keep = n - _needed(n, percent) + 1
                    first = grams[np.lexsort((grams, count))[:keep]]
                    rare = int((count == 0).sum())
                    for column, values in zip(columns, (first, key, n, np.arange(keep), rare), strict=True):
                        column.append(np.broadcast_to(values, keep))
                if columns[0]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c).astype(f.type.to_pandas_dtype())) for c, f in
                         zip(columns, schema, strict=True)], schema=schema)

    return docs.mapInArrow(run, "gram bigint, doc bigint, n int, place int, rare int")


def _fragments(docs: DataFrame, words: int) -> DataFrame:
    """Each set cut into ``FRAGMENTS`` ranges of the hash order."""
    schema = pa.schema([("doc", pa.int64()), ("n", pa.int64()), ("fragment", pa.int32()), ("grams", pa.list_(pa.int64()))])
    bounds = np.linspace(-(2 ** 63), 2 ** 63, FRAGMENTS + 1)[1:-1].astype(np.int64)

    def make(key, grams: np.ndarray) -> list[dict]:
        return [{"doc": key, "n": len(grams), "fragment": f, "grams": piece}
                for f, piece in enumerate(np.split(grams, np.searchsorted(grams, bounds)))]

    return docs.mapInArrow(_per_text(make, schema, words), "doc bigint, n bigint, fragment int, grams array<bigint>")


def _only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is in ``keys``; the keys are broadcast while their number is small."""
    return docs.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "doc", "left_semi")


def _enough(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be similar enough if this is the first shingle they share: no more can follow it."""
    room = F.least(F.col(f"{x}n") - F.col(f"{x}place"), F.col(f"{y}n") - F.col(f"{y}place"))
    return (100 + percent) * room >= percent * (F.col(f"{x}n") + F.col(f"{y}n"))


def _plausible(pairs: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """The pairs that share enough of their first shingles: beyond those, no more can follow than the sets still hold."""
    left = lists.select(F.col("doc").alias("a"), "gram", F.col("n").alias("na"))
    right = lists.select(F.col("doc").alias("b"), "gram", F.col("n").alias("nb"))
    shared = pairs.join(left, "a").join(right, ["b", "gram"]).groupBy("a", "b", "na", "nb").count()
    larger = F.greatest("na", "nb")
    rest = F.ceil(percent * larger / 100) - 1
    return shared.where((100 + percent) * (F.col("count") + rest) >= percent * (F.col("na") + F.col("nb"))) \
        .select("a", "b").distinct()


def _links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs that are similar enough: partial overlaps per fragment, summed per pair."""
    ends = pairs.select(F.col("a").alias("doc")).union(pairs.select(F.col("b").alias("doc"))).distinct()
    pieces = _fragments(_only(docs, ends), words)
    left = pieces.select(F.col("doc").alias("a"), F.col("n").alias("na"), "fragment", F.col("grams").alias("ga"))
    right = pieces.select(F.col("doc").alias("b"), F.col("n").alias("nb"), "fragment", F.col("grams").alias("gb"))
    shared = (pairs.join(left, "a").join(right, ["b", "fragment"])
              .select("a", "b", "na", "nb", "fragment", F.size(F.array_intersect("ga", "gb")).alias("part"))
              .groupBy("a", "b", "na", "nb", "fragment").agg(F.max("part").alias("part"))  # repeated rows count once
              .groupBy("a", "b", "na", "nb").agg(F.sum("part").alias("both")))
    union = F.col("na") + F.col("nb") - F.col("both")
    return shared.where(100 * F.col("both") >= percent * union).select("a", "b").distinct()


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``doc`` and ``root``, the smallest key reachable by ``links`` (a, b), for every linked document."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.write.parquet(f"{folder}/both")
    both = spark.read.parquet(f"{folder}/both")
    roots = both.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("b")).select(
        "doc", F.least("doc", "b").alias("root"))
    step = 0
    while True:
        roots.write.parquet(f"{folder}/roots-{step}")
        roots = spark.read.parquet(f"{folder}/roots-{step}")
        # Take the least root among the neighbours, then that root's own root.
        near = both.join(roots.select(F.col("doc").alias("b"), "root"), "b").groupBy(F.col("a").alias("doc")) \
            .agg(F.min("root").alias("near"))
        lower = roots.join(near, "doc").select("doc", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        up = roots.select(F.col("doc").alias("root"), F.col("root").alias("up"))
        moved = lower.join(up, "root", "left").select("doc", F.least("root", "up").alias("root"), "old")
        moved.write.parquet(f"{folder}/moved-{step}")
        moved = spark.read.parquet(f"{folder}/moved-{step}")
        if moved.where("root <> old").isEmpty():
            return roots
        roots, step = moved.select("doc", "root"), step + 1


def group_near_copies(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """Per row: ``key``, ``n_shingles`` and ``component_id``, the least key reachable by links."""
    folder = new_run_dir(spark, "near-copies")
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    _signatures(texts, words).write.parquet(f"{folder}/sets")
    found = spark.read.parquet(f"{folder}/sets")
    sets = found.where("digest is not null").select("doc", "n", "digest")
    same = sets.where("n > 0").groupBy("digest").agg(F.min("doc").alias("node"))
    nodes = same.where("node is not null").select(F.col("node").alias("doc")).distinct()
    _prefixes(spark, _only(texts, nodes), _frequent(found), words, percent).write.parquet(f"{folder}/prefixes")

    prefixes = spark.read.parquet(f"{folder}/prefixes").repartition("gram")
    plain = F.shiftleft(F.col("rare").cast("long"), 40) + F.pmod(F.xxhash64("doc"), F.lit(1 << 40))
    lists = prefixes.groupBy("gram").agg(
        *[F.min_by(c, plain).alias(f"head_{c}") for c in ("doc", "n", "place")],
        F.max("doc").alias("most"), F.min("doc").alias("least")).where("least < most").drop("least", "most")
    prefixes.join(lists, "gram").write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    heads = lists.where((F.col("doc") != F.col("head_doc")) & _enough("", "head_", percent)).select(
        F.least("doc", "head_doc").alias("a"), F.greatest("doc", "head_doc").alias("b"))
    heads.distinct().write.parquet(f"{folder}/heads")
    tried = spark.read.parquet(f"{folder}/heads")
    _plausible(tried, lists, percent).write.parquet(f"{folder}/likely-1")
    _links(texts, spark.read.parquet(f"{folder}/likely-1"), words, percent).write.parquet(f"{folder}/links-1")
    links = spark.read.parquet(f"{folder}/links-1")

    roots = components(spark, links, f"{folder}/first")
    placed = lists.join(roots, "doc", "left").select(
        "gram", "doc", "n", "place", F.coalesce("root", "doc").alias("root"))
    apart = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = placed.join(apart.select("gram"), "gram")
    x, y = placed.alias("x"), placed.alias("y")
    rest = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.doc") < F.col("y.doc"))
                  & (F.col("x.root") != F.col("y.root"))
                  & _enough("x.", "y.", percent)) \
        .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    rest.write.parquet(f"{folder}/rest")
    _plausible(spark.read.parquet(f"{folder}/rest"), lists, percent).write.parquet(f"{folder}/likely-2")
    rest = spark.read.parquet(f"{folder}/likely-2")
    if not rest.isEmpty():
        _links(texts, rest, words, percent).write.parquet(f"{folder}/links-2")
        more = spark.read.parquet(f"{folder}/links-2")
        if not more.isEmpty():
            roots = components(spark, links.union(more), f"{folder}/second")
    groups = same.join(roots.withColumnRenamed("doc", "node"), "node", "left") \
        .select("digest", F.coalesce("root", "node").alias("root"))
    return sets.join(groups, "digest", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "doc").alias("component_id"))


def keep_one(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
             percent: int = PERCENT) -> DataFrame:
    """One row of each group of near copies, unchanged: one with the least key. Rows without a key or words all stay."""
    groups = group_near_copies(spark, docs, key, text, words, percent).where("n_shingles > 0") \
        .select(F.col(key).alias("doc"), "component_id")
    extra = groups.where("doc <> component_id").select("doc").distinct()
    repeated = groups.where("doc = component_id").groupBy("doc").count().where("count > 1").select("doc")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(key).alias("doc")) \
        .join(extra, "doc", "left_anti")
    once = rows.join(repeated, "doc", "left_semi").dropDuplicates(["doc"])
    return rows.join(repeated, "doc", "left_anti").union(once).select("row.*")
