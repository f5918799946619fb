"""A byte-level convolutional classifier of document quality, in numpy.

Learned filters slide over overlapping chunks of ``WIDTH`` bytes that cover the
whole document. Beside each byte a filter sees how far back the same few bytes
last occurred, so repetition is visible to it. The strongest response of each
filter anywhere in the document (max-pooling) and the share of chunks it
responds to feed one logistic unit.

The model is fitted on at most ``SAMPLE`` labelled documents; scoring reads
every text in full. Defined results: a null text is scored as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH, FILTERS, AGES = 8, 12, 8
SAMPLE, EPOCHS, BATCH = 2500, 10, 32
PIECE = 1 << 16


def symbols(text: str | None) -> np.ndarray:
    """Per byte its value and the distance (in powers of two) to the last occurrence of the same six bytes."""
    data = np.frombuffer((text or "").encode().ljust(WIDTH, b"\0"), dtype=np.uint8).astype(np.int64)
    grams = data[:-5].copy()
    for k in range(1, 6):
        grams = grams << 8 | data[k:len(data) - 5 + k]
    order = np.argsort(grams, kind="stable")
    back = np.full(len(data), 1 << 30)
    same = grams[order[1:]] == grams[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    return data * AGES + np.minimum(np.log2(back).astype(np.int64) // 2, AGES - 1)


class Network:
    """``tables`` holds each filter's weight for every byte and age at each place of a chunk."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.bytes = rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.ages = rng.normal(0, 0.15, (WIDTH, AGES, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = rng.normal(0, 0.3, 2 * FILTERS).astype(np.float32)
        self.base = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes, self.ages, self.bias, self.out, self.base]

    def freeze(self) -> Network:
        self.tables = (self.bytes[:, :, None] + self.ages[:, None]).reshape(WIDTH, 256 * AGES, FILTERS)
        return self

    def pool(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response, where it is, and the share of chunks with any response."""
        best, where, active = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64), np.zeros(FILTERS)
        n = len(codes) - WIDTH + 1
        for start in range(0, n, PIECE):
            end = min(n, start + PIECE)
            response = self.tables[0].take(codes[start:end], axis=0)
            for k in range(1, WIDTH):
                response += self.tables[k].take(codes[start + k:end + k], axis=0)
            response += self.bias
            at = response.argmax(axis=0)
            top = response[at, np.arange(FILTERS)]
            where, best = np.where(top > best, at + start, where), np.maximum(top, best)
            active += (response > 0).sum(axis=0)
        return best, where, (active / n).astype(np.float32)

    def score(self, text: str | None) -> float:
        best, _, share = self.pool(symbols(text))
        z = float(np.concatenate((np.tanh(np.maximum(best, 0)), share)) @ self.out + self.base[0])
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(texts: list[str | None], labels: list[int], epochs: int = EPOCHS) -> Network:
    """Train with Adam; the gradient of a pooled filter reaches only the chunk with its strongest response."""
    net, codes = Network(), [symbols(t) for t in texts]
    weights = net.parameters()
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    rng = np.random.default_rng(11)
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for start in range(0, len(order), BATCH):
            net.freeze()
            slopes = [np.zeros_like(w) for w in weights]
            for i in order[start:start + BATCH]:
                best, where, share = net.pool(codes[i])
                high = np.tanh(np.maximum(best, 0))
                pooled = np.concatenate((high, share))
                error = 1 / (1 + np.exp(-np.clip(pooled @ net.out + net.base[0], -30, 30))) - labels[i]
                down = error * net.out[:FILTERS] * (1 - high ** 2) * (best > 0)
                for k in range(WIDTH):
                    code = codes[i][where + k]
                    slopes[0][k, code // AGES, np.arange(FILTERS)] += down
                    slopes[1][k, code % AGES, np.arange(FILTERS)] += down
                slopes[2] += down
                slopes[3] += error * pooled
                slopes[4] += error
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g / BATCH - m)
                v += 0.001 * ((g / BATCH) ** 2 - v)
                w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-6)
    return net.freeze()


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = SAMPLE) -> Network:
    """Fit on ``sample`` labelled documents, chosen by a hash of their key."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, F.col(label).alias("label")) \
        .orderBy(F.xxhash64(key), key).limit(sample)
    rows = docs.select(key, F.col(text).alias("content")).join(F.broadcast(chosen), key).orderBy(key).collect()
    return fit([r["content"] for r in rows], [int(r["label"]) for r in rows])


def score(spark: SparkSession, docs: DataFrame, network: Network, text: str = "text", keep: tuple[str, ...] = ("doc_id",)
          ) -> DataFrame:
    """The columns ``keep`` with ``score``, the probability of label 1."""
    shared = spark.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch.column(0)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(1), scores], ["row", "score"])

    rows = docs.select(F.col(text).alias("content"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")
