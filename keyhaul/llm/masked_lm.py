"""Scores documents with a masked language model: how well both sides of each word predict it.

A network reads the ``SIDE`` words on either side of the masked word and gives a
probability to every word of the corpus. Its output has two levels: one of
``GROUPS`` groups, then one of the group's ``GROUPS`` members. A frequent word is a
member by itself. Rarer words share members and divide a member's probability by
their counts. A document's score is the sum of the logarithms over all its words
(pseudo log-likelihood).

The counts of all distinct words are a Spark table that grows with the corpus; only
the ``LISTED`` most frequent words are held in memory, others are joined. The network
is trained on every word of all documents: in each pass every task takes gradient
steps from the same start, and Spark averages their weights.

Defined results: null and empty texts have no words, a sum of 0 and no mean. A
word that the model has never seen counts as seen once. Repeated rows get equal
scores. An empty table gives a model that knows no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.llm.shingle_join import Shingler
from keyhaul.session import new_run_dir

GROUPS, SIZE, SIDE, PASSES = 64, 16, 2, 1
MEMBERS = GROUPS ** 2
SHARED = MEMBERS // 4  # members that rarer words share
LISTED = 200_000  # words sent to all executors with their counts; changes what is sent, never the result
STEP, RATE, CALM = 1 << 15, 0.15, 1.0  # words of a gradient step at most, its size, and what it is damped by at first
HIGHEST = 60.0  # odds beyond e to the power of this are equal
NEAR, TOGETHER = 1 << 11, 1 << 18  # rows and bytes that one array operation works on
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PLACES = [k for k in range(-SIDE, SIDE + 1) if k]
SHAPES = {"near": (MEMBERS + 1, SIZE), "place": (len(PLACES), SIZE), "group": (GROUPS, SIZE), "group_base": (GROUPS,),
          "member": (GROUPS, GROUPS, SIZE), "member_base": (GROUPS, GROUPS)}


@dataclass
class Words:
    """The most frequent words, by hash."""

    known: np.ndarray
    code: np.ndarray  # the member each belongs to
    share: np.ndarray  # logarithm of its part of the member
    rest: np.ndarray  # the same per shared member for a word seen once

    def read(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word its member, its share there, and whether its count is still to be multiplied in."""
        low = words & (SHARED - 1)
        code, share = _spread(MEMBERS - SHARED + low), self.rest[low]
        if not len(self.known):
            return code, share, np.ones(len(words), bool)
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        listed = self.known[at] == words
        return np.where(listed, self.code[at], code), np.where(listed, self.share[at], share), ~listed


@dataclass
class Model:
    counts: DataFrame  # word, n
    words: Words
    weights: np.ndarray


def _spread(rank: np.ndarray) -> np.ndarray:
    """Members by rank, so that every group has frequent and rare ones."""
    return rank % GROUPS * GROUPS + rank // GROUPS


class Network:
    """The weights, all in one array, and what follows from them."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.w = weights, self.views(weights)

    @staticmethod
    def views(flat: np.ndarray) -> dict[str, np.ndarray]:
        ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
        return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(flat, ends[:-1]), strict=True)}

    def read(self, codes: np.ndarray, at: np.ndarray, slopes: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Log-probabilities of the members at ``at``; adds the gradients of their negative sum to ``slopes``."""
        w, order = self.w, np.argsort(codes[at].astype(np.uint16), kind="stable")
        at = at[order]  # the members of a group lie together
        beside = [codes[at + p] for p in PLACES]
        near = [w["near"].take(c, axis=0) for c in beside]
        hidden = np.tanh(sum(x * g for x, g in zip(near, w["place"], strict=True)))
        group, member = np.divmod(codes[at], GROUPS)
        back, ones = np.zeros_like(hidden), np.ones(GROUPS, hidden.dtype)
        spots = np.arange(NEAR) * GROUPS

        def softmax(rows: slice, right: np.ndarray, out: np.ndarray, base: np.ndarray, names: tuple[str, str], of=...) -> np.ndarray:
            own = hidden[rows]
            odds = own @ out.T
            odds += base
            np.minimum(odds, HIGHEST, out=odds)
            right = right + spots[:len(right)]
            logs = odds.ravel()[right]
            np.exp(odds, out=odds)
            total = odds @ ones
            logs = logs - np.log(total)
            if slopes is not None:
                odds.ravel()[right] -= total
                part = 1 / total
                slopes[names[0]][of] += odds.T @ (own * part[:, None])
                slopes[names[1]][of] += part @ odds
                back[rows] += (odds @ out) * part[:, None]
            return logs

        logs = np.empty(len(at), hidden.dtype)
        for start in range(0, len(at), NEAR):  # few enough at once for a processor's cache
            rows = slice(start, start + NEAR)
            logs[rows] = softmax(rows, group[rows], w["group"], w["group_base"], ("group", "group_base"))
        ends = np.searchsorted(group, np.arange(GROUPS + 1))
        for g in np.flatnonzero(np.diff(ends)):
            for start in range(ends[g], ends[g + 1], NEAR):
                rows = slice(start, min(start + NEAR, ends[g + 1]))
                logs[rows] += softmax(rows, member[rows], w["member"][g], w["member_base"][g], ("member", "member_base"), g)
        if slopes is not None:
            back *= 1 - hidden ** 2
            for n, x in enumerate(near):
                slopes["place"][n] += (back * x).sum(axis=0)
            beside, back = np.concatenate(beside), back.T.astype(np.float64)
            for k in range(SIZE):
                slopes["near"][:, k] += np.bincount(beside, np.outer(w["place"][:, k], back[k]).ravel(), MEMBERS + 1)
        out = np.empty_like(logs)
        out[order] = logs
        return out


def hashed(texts: pa.Array, shingler: Shingler) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The texts, some at a time: which rows they are, how many words each has, and a hash of every word."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // TOGETHER)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
        joined = "\n".join(t or "" for t in texts[a:b].to_pylist())
        space = np.concatenate(([True], SPACE[np.frombuffer(joined.encode(), np.uint8)]))
        starts = np.flatnonzero(space[:-1] & ~space[1:])
        ends = np.searchsorted(starts, np.cumsum(sizes[a:b]))
        yield slice(a, b), np.diff(ends, prepend=0), shingler.words(joined).view(np.int64)


def lined_up(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array with ``SIDE`` edges around each, and where their words are."""
    gap = np.full(SIDE, MEMBERS)
    codes = np.concatenate([gap, *[x for t in texts for x in (t, gap)]])
    return codes, np.flatnonzero(codes != MEMBERS)


def _count(docs: DataFrame) -> DataFrame:
    """Occurrences of each distinct word, added up within each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, held, size = Shingler(), [], 0

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n, pa.int64())], ["word", "n"])

        for batch in filter(len, batches):
            for _, _, words in hashed(batch.column(0), shingler):
                held.append(words)
                size += len(held[-1])
                if size > 4_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return docs.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _start(counts: DataFrame) -> tuple[Words, np.ndarray]:
    """The frequent words, and weights by which every word is as likely as it is frequent."""
    top = counts.orderBy(F.desc("n"), "word").limit(LISTED).toArrow()
    word, n = (top[c].to_numpy().astype(np.int64) for c in ("word", "n"))
    single = min(MEMBERS - SHARED, len(word))
    totals = np.ones(MEMBERS)
    totals[:single] += n[:single]
    rare = counts.join(F.broadcast(counts.sparkSession.createDataFrame(top.slice(0, single).select(["word"]))), "word", "left_anti") \
        if single else counts
    for row in rare.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("low")).agg(F.sum("n").alias("n")).collect():
        totals[MEMBERS - SHARED + row["low"]] += row["n"]
    rest = -np.log(totals[MEMBERS - SHARED:])
    low, alone = word & (SHARED - 1), np.arange(len(word)) < single
    code = _spread(np.where(alone, np.arange(len(word)), MEMBERS - SHARED + low))
    share = np.where(alone, 0, np.log(np.maximum(n, 1)) + rest[low])
    order = np.argsort(word)
    rng, weights = np.random.default_rng(7), np.zeros(sum(int(np.prod(s)) for s in SHAPES.values()), np.float32)
    w = Network.views(weights)
    for name, width in (("near", 0.1), ("place", 1), ("group", 0.1), ("member", 0.1)):
        w[name][:] = rng.normal(0, width, w[name].shape)
    grouped = np.zeros(MEMBERS)
    grouped[_spread(np.arange(MEMBERS))] = totals
    w["member_base"][:] = np.log(grouped).reshape(GROUPS, GROUPS)
    w["group_base"][:] = np.log(grouped.reshape(GROUPS, GROUPS).sum(axis=1))
    return Words(word[order], code[order], share[order], rest), weights


def descend(network: Network, texts: Iterator[np.ndarray]) -> int:
    """Gradient steps over all ``texts``, short ones first; returns the number of words."""
    slopes = np.zeros_like(network.weights)
    views, squares, seen, step = Network.views(slopes), np.full_like(slopes, CALM), 0, 256
    held: list[np.ndarray] = []

    def learn() -> None:
        nonlocal seen, step
        codes, at = lined_up(held)
        while len(at):
            part, at = at[:step], at[step:]
            slopes[:] = 0
            network.read(codes, part, views)
            np.add(squares, slopes ** 2, out=squares)
            network.weights[:] -= RATE * slopes / np.sqrt(squares)
            seen, step = seen + len(part), min(2 * step, STEP)

    size = 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= STEP:
            learn()
            held, size = [], 0
    learn()
    return seen


def learn(spark: SparkSession, docs: DataFrame, text: str = "text", passes: int = PASSES) -> Model:
    """Count the words of all texts and train the network on them."""
    texts = docs.select(F.col(text).alias("text"))
    path = f"{new_run_dir(spark, 'masked-words')}/counts"
    _count(texts).write.parquet(path)
    counts = spark.read.parquet(path)
    words, weights = _start(counts)
    for _ in range(passes):
        shared = spark.sparkContext.broadcast((words, weights))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            (words, weights), shingler = shared.value, Shingler()
            network = Network(weights.copy())
            seen = descend(network, (text for batch in filter(len, batches) for _, sizes, every in hashed(batch.column(0), shingler)
                                     for text in np.split(words.read(every)[0], np.cumsum(sizes)[:-1])))
            if seen:
                for start in range(0, len(weights), 1 << 16):
                    part = pa.array([network.weights[start:start + (1 << 16)]], pa.list_(pa.float32()))
                    yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([seen]), part], ["start", "seen", "part"])

        # One row per weight and task: however many tasks there are, no group is held as a whole.
        each = texts.mapInArrow(run, "start bigint, seen bigint, part array<float>") \
            .select("start", "seen", F.posexplode("part").alias("at", "weight"))
        mean = each.groupBy((F.col("start") + F.col("at")).alias("at")).agg(
            (F.sum(F.col("weight").cast("double") * F.col("seen")) / F.sum("seen")).alias("weight")).toArrow()
        if mean.num_rows:
            weights = np.zeros_like(weights)
            weights[mean["at"].to_numpy()] = mean["weight"].to_numpy()
    return Model(counts, words, weights)


def score(spark: SparkSession, docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_words``, ``log_prob`` and ``mean_log_prob``."""
    shared = spark.sparkContext.broadcast((model.words, model.weights))
    names = ["key", "n_words", "sum", "others"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words, weights), shingler = shared.value, Shingler()
        network = Network(weights)
        for batch in filter(len, batches):
            for rows, sizes, every in hashed(batch.column(1), shingler):
                ends = np.cumsum(sizes)
                code, logs, other = words.read(every)
                codes, at = lined_up(np.split(code, ends[:-1]))
                for a in range(0, len(at), STEP):
                    logs[a:a + STEP] += network.read(codes, at[a:a + STEP])
                sums = np.diff(np.concatenate(([0], np.cumsum(logs)))[np.concatenate(([0], ends))])
                others = [every[e - n:e][other[e - n:e]] for e, n in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(sizes, pa.int64()), pa.array(sums),
                                                  pa.array(others, pa.list_(pa.int64()))], names)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    path = f"{new_run_dir(spark, 'masked-words')}/sums"
    rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, n_words bigint, sum double, others array<bigint>") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    sums = spark.read.parquet(path)
    more = sums.select("row", F.explode("others").alias("word")).join(model.counts, "word") \
        .groupBy("row").agg(F.sum(F.log("n")).alias("more"))
    total = F.col("sum") + F.coalesce("more", F.lit(0.0))
    return sums.join(more, "row", "left").select(
        F.col("key").alias(key), "n_words", total.alias("log_prob"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_prob"))
