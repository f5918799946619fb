"""Invented names that look like those of a table, for databases that must not hold real ones.

The shares of lengths and, letter by letter, of the letters that follow each
other are learned from the table; names are then drawn from these letter
chains. For lengths with many names a chain knows the place in the name, which
keeps the share of every pair at every place; rarer lengths share a chain, as
one of their own would only repeat the names it was learned from.

Draws are hashes of seed, row and place, so they depend neither on partitions
nor on retries. What is sent to executors is one number for each pair of letters
that occurs, however many names there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.functions.letters import code_points, random_letters
from keyhaul.sinks.files import write_new

# Names from which a length has a chain of its own, and the length from which names count as long and share one.
MANY, LONG = 300, 40
# Names of at least this length must not occur in the table.
DISTINCT = 8
# Times that such a name is drawn before plain random letters take its place.
ATTEMPTS = 5
START = 0  # stands before the first letter
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Numbers from 0 to 1, each decided by its ``keys``."""
    x = np.uint64(0)
    with np.errstate(over="ignore"):
        for key in keys:
            x = (np.asarray(key).astype(np.uint64) ^ x) + MIX[0]
            x = (x ^ x >> np.uint64(30)) * MIX[1]
            x = (x ^ x >> np.uint64(27)) * MIX[2]
            x = x ^ x >> np.uint64(31)
    return (x >> np.uint64(11)).astype(np.float64) / 2 ** 53


class Draws:
    """What follows each state, and how often: ``value`` is drawn in proportion to ``weight``."""

    def __init__(self, state: np.ndarray, value: np.ndarray, weight: np.ndarray):
        order = np.lexsort((value, state))
        state, self.value, weight = state[order], value[order], weight[order].astype(np.float64)
        self.states, first, sizes = np.unique(state, return_index=True, return_counts=True)
        total = np.add.reduceat(weight, first)
        upto = np.cumsum(weight) - np.repeat(np.cumsum(total) - total, sizes)
        # State n takes the numbers from n to n + 1.
        self.ends = np.repeat(np.arange(len(first)), sizes) + upto / np.repeat(total, sizes)
        self.last = first + sizes - 1

    def draw(self, state: np.ndarray, otherwise: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A value for each state, or for ``otherwise`` where the state was never seen."""
        n = np.searchsorted(self.states, state)
        missing = self.states[np.minimum(n, len(self.states) - 1)] != state
        n = np.where(missing, np.searchsorted(self.states, otherwise), n)
        return self.value[np.minimum(np.searchsorted(self.ends, n + at, "right"), self.last[n])]


class NameModel:
    """Lengths (-1: no name) and letter chains of the names of a table."""

    def __init__(self, lengths: pd.DataFrame, pairs: pd.DataFrame):
        self.lengths = Draws(np.zeros(len(lengths), np.int64), lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy())
        before, after = (np.array([ord(x) if x else START for x in pairs[c]], np.int64) for c in ("before", "after"))
        self.letters = Draws(self._state(pairs["chain"].to_numpy(), pairs["place"].to_numpy(), before), after, pairs["n"].to_numpy())
        self.own = np.array(sorted(c for c in set(pairs["chain"]) if c >= 0), np.int64)

    @staticmethod
    def _state(chain: np.ndarray, place: np.ndarray, before: np.ndarray) -> np.ndarray:
        return (chain.astype(np.int64) + 2 << 42) + (place.astype(np.int64) << 21) + before

    def draw(self, ids: np.ndarray, seed: int, attempt: int) -> list[str | None]:
        zero = np.zeros(len(ids), np.int64)
        size = self.lengths.draw(zero, zero, uniform(seed, attempt * 2, ids))
        own = np.isin(size, self.own)
        chain = np.where(own, size, np.where(size < LONG, -1, -2))
        order = np.argsort(-size, kind="stable")  # longest first, so that those still growing come first
        ids, size, own, chain = ids[order], size[order], own[order], chain[order]
        before, drawn = zero.copy(), []  # the last letters, and all letters place by place
        for place in range(size[0] if len(ids) else 0):
            n = int(np.searchsorted(-size, -place, "left"))  # names longer than ``place``
            start = self._state(chain[:n], zero[:n], zero[:n])
            state = self._state(chain[:n], np.where(own[:n], place, 0), before[:n])
            before[:n] = self.letters.draw(state, start, uniform(seed, attempt * 2 + 1, ids[:n], place))
            drawn.append(before[:n].astype("<u4"))
        starts = np.cumsum([0, *map(len, drawn)])
        text = np.concatenate([*drawn, np.empty(0, "<u4")])
        names: list[str | None] = [None] * len(ids)
        for i, (at, letters) in enumerate(zip(order.tolist(), size.tolist(), strict=True)):
            if letters >= 0:
                names[at] = text[starts[:letters] + i].tobytes().decode("utf-32-le")
        return names


def learn_names(names: DataFrame, name: str = "first_name") -> NameModel:
    """Count the lengths and pairs of neighbouring letters of ``names``."""
    size = F.coalesce(F.length(name), F.lit(-1))
    lengths = names.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    many = [int(x) for x in lengths.loc[lengths["n"] >= MANY, "size"] if 0 < x < LONG]
    own = size.isin(many)
    chain = F.when(own, size).when(size < LONG, -1).otherwise(-2)
    letters = names.where(size > 0).select(own.alias("own"), chain.alias("chain"), code_points(name).alias("after"))
    before = F.concat(F.array(F.lit("")), F.slice("after", 1, F.size("after") - 1))
    # In a shared chain a pair counts once a name, or one long run of a letter would put it into most names.
    # (As strings, which Spark finds distinct by hashing: place, a space, and the two letters.)
    pairs = F.array_distinct(F.transform(F.arrays_zip(before.alias("before"), "after"), lambda pair, place: F.concat(
        F.when(F.col("own"), place).otherwise(0).cast("string"), F.lit(" "), pair["before"], pair["after"])))
    counts = letters.select("chain", F.explode(pairs).alias("pair")).groupBy("chain", "pair").agg(F.count(F.lit(1)).alias("n"))
    both = F.expr("substr(pair, instr(pair, ' ') + 1)")
    pairs = counts.select("chain", F.substring_index("pair", " ", 1).cast("int").alias("place"), "n", F.right(both, F.lit(1)).alias("after"),
                          F.when(F.length(both) > 1, F.left(both, F.lit(1))).otherwise("").alias("before"))
    return NameModel(lengths, pairs.toPandas())


def lookalike_names(spark: SparkSession, names: DataFrame, out_dir: str, num: int | None = None, seed: int = 42,
                    name: str = "first_name") -> DataFrame:
    """Write ``num`` rows (default: as many as ``names`` has) with ``id`` from 1 and an invented ``first_name``.

    A drawn name of eight letters or more that ``names`` holds is drawn again. Returns the written table.
    """
    num = names.count() if num is None else int(num)
    if not num or not names.limit(1).count():
        write_new(spark.createDataFrame([], "id bigint, first_name string"), f"{out_dir}/names")
        return spark.read.parquet(f"{out_dir}/names")
    model = spark.sparkContext.broadcast(learn_names(names, name))
    real = names.where(F.length(name) >= DISTINCT).select(F.col(name).alias("first_name"))
    ids, kept, attempt = spark.range(1, num + 1), [], 0
    while True:
        def draw(frames: Iterator[pd.DataFrame], attempt: int = attempt) -> Iterator[pd.DataFrame]:
            for frame in frames:
                drawn = model.value.draw(frame["id"].to_numpy(), seed, attempt)
                yield pd.DataFrame({"id": frame["id"], "first_name": pd.Series(drawn, dtype=object)})

        write_new(ids.mapInPandas(draw, "id bigint, first_name string"), f"{out_dir}/drawn-{attempt}")
        drawn = spark.read.parquet(f"{out_dir}/drawn-{attempt}")
        write_new(drawn.where(F.length("first_name") >= DISTINCT).join(real, "first_name", "left_semi").select("id"), f"{out_dir}/again-{attempt}")
        ids = spark.read.parquet(f"{out_dir}/again-{attempt}")
        kept.append(drawn.join(ids, "id", "left_anti"))
        attempt += 1
        if not ids.limit(1).count():
            break
        if attempt == ATTEMPTS:  # so few names that their chains repeat them
            kept.append(ids.select("id", random_letters(seed, "id", DISTINCT).alias("first_name")))
            break
    rows = kept[0]
    for more in kept[1:]:
        rows = rows.unionByName(more)
    write_new(rows, f"{out_dir}/names")
    return spark.read.parquet(f"{out_dir}/names")
