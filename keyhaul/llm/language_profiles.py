"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram binds (multiplies)
its letters' vectors, each rotated by its place; a document bundles (adds) its
trigrams. A language's prototype bundles its documents, and a document gets the
language whose prototype has the highest cosine with it. Letters, not
languages, are built in, so any labelled language can be learned.

Defined results: a null text or one without a letter is ``und`` with score 0;
so is every text when nothing could be learned. Equal cosines go to the first
language by name. Rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIZE = 512
UNKNOWN = "und"
# Training documents per language; the sample is the same in every run.
PER_LANGUAGE = 1000
BROADCAST_LANGUAGES = 100_000
_VECTORS = 4096


class Profiler:
    """Turns texts into unit vectors."""

    def __init__(self):
        letters = np.random.default_rng(7).integers(0, 2, (_VECTORS, SIZE), dtype=np.int8) * 2 - 1
        self.third, self.second, self.first = letters, np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
        # Row of each code point: 0 for what is no letter, else spread over the vectors, upper case as lower case.
        self.rows = np.zeros(0x110000, dtype=np.int64)
        for code in range(0x20000):
            char = chr(code)
            if char.isalpha():
                self.rows[code] = 1 + ord(char.lower()[0]) * 2654435761 % (_VECTORS - 1)
        self.rows[0x20000:0x323B0] = 1 + np.arange(0x20000, 0x323B0) * 2654435761 % (_VECTORS - 1)

    def __call__(self, text: str | None) -> np.ndarray | None:
        """The bundle of ``text``; None if it has no letter."""
        rows = self.rows[np.frombuffer((text or "").encode("utf-32-le"), dtype=np.uint32)]
        if not rows.any():
            return None
        rows = np.concatenate(([0], rows, [0]))
        rows = rows[(rows > 0) | np.concatenate(([True], rows[:-1] > 0))]  # one gap between words
        if len(rows) < 3:
            rows = np.concatenate((rows, [0]))
        grams, count = np.unique((rows[:-2] * _VECTORS + rows[1:-1]) * _VECTORS + rows[2:], return_counts=True)
        bundle = np.zeros(SIZE, dtype=np.float32)
        for start in range(0, len(grams), 4096):
            g, n = grams[start:start + 4096], count[start:start + 4096].astype(np.float32)
            bound = self.first[g // _VECTORS ** 2] * self.second[g // _VECTORS % _VECTORS] * self.third[g % _VECTORS]
            bundle += n @ bound.astype(np.float32)
        return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


@cache
def _profiler() -> Profiler:
    """One per Python worker."""
    return Profiler()


def _batches(make: Callable[[Profiler, pa.RecordBatch], pa.RecordBatch]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = _profiler()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                yield make(profiler, batch.slice(start, 512))

    return run


def learn(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Prototypes from labelled documents, about ``per_language`` of each language."""
    labelled = docs.where(F.col(lang).isNotNull())
    sizes = labelled.groupBy(F.col(lang).alias("lang")).count()
    part = 1_000_000
    shares = sizes.select("lang", F.ceil(F.lit(part * per_language) / F.col("count")).alias("share"))
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                           F.pmod(F.xxhash64(key), F.lit(part)).alias("draw"))
    small = sizes.count() <= BROADCAST_LANGUAGES
    sample = rows.join(F.broadcast(shares) if small else shares, "lang").where("draw < share").select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = _profiler(), {}
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                vector = profiler(content.as_py())
                if vector is not None:
                    sums[name.as_py()] = sums.get(name.as_py(), 0) + vector
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "vector": [v.tolist() for v in sums.values()]})

    parts = sample.mapInArrow(bundle, "lang string, vector array<double>")
    summed = parts.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x")) \
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "x"))).alias("v")).select("lang", "v.x")
    out = {}
    for row in summed.orderBy("lang").toLocalIterator():  # one short vector per language
        vector = np.array(row["x"], dtype=np.float32)
        out[row["lang"]] = vector / max(float(np.linalg.norm(vector)), 1e-9)
    return out


def identify(spark: SparkSession, docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score``, the cosine with that language (0 to 1)."""
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(-1, SIZE)
    shared = spark.sparkContext.broadcast((names, matrix))

    def judge(profiler: Profiler, batch: pa.RecordBatch) -> pa.RecordBatch:
        known, vectors = shared.value
        langs, scores = [], []
        for content in batch.column(0):
            vector = profiler(content.as_py()) if known else None
            cosines = vectors @ vector if vector is not None else None
            best = int(cosines.argmax()) if cosines is not None else -1
            langs.append(known[best] if best >= 0 else UNKNOWN)
            scores.append(min(1.0, max(0.0, float(cosines[best]))) if best >= 0 else 0.0)
        return pa.RecordBatch.from_arrays([batch.column(1), pa.array(langs), pa.array(scores, pa.float64())],
                                          ["row", "lang_pred", "score"])

    kept = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.lit(0)
    rows = docs.select(F.col(text).alias("content"), kept.alias("row"))
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_batches(judge), schema).select(*["row.*"] * bool(keep), "lang_pred", "score")


def keep_known(spark: SparkSession, docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language, unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(text).alias("content"))
    judged = identify(spark, rows, prototypes, "content", ("document",))
    return judged.where(F.col("lang_pred") != UNKNOWN).select("document.*")


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the evaluation part that a checksum of its key assigns."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))
