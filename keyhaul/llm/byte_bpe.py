"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by a split pattern. A pre-token that is itself a
vocabulary entry is resolved by a minimal perfect hash over the vocabulary.
Any other is merged from its bytes: the bytes form a linked list, and a heap
yields the adjacent pair of lowest rank (leftmost on ties) until none is left,
so a pre-token of n bytes takes O(n log n) steps however long it is.

The vocabulary is read from its file where the job is started and sent to the
executors; its size is fixed, whatever the number of documents.

Defined results: a null or empty text has no ids and decodes to no bytes. Rows
are encoded one by one, so repeated rows get equal ids.
"""

from __future__ import annotations

import base64
import heapq
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

# The split pattern of the rank files, with white space as Unicode defines it.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Pre-tokens whose ids each Python worker remembers; they are forgotten all at once beyond that.
REMEMBERED = 1_000_000


class PerfectHash:
    """A minimal perfect hash: n keys fill slots 0 to n-1, found by two array reads."""

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.size, self.buckets = n, max(1, n // 3)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        for i, bucket in enumerate((hashes % np.uint64(self.buckets)).tolist()):
            members[bucket].append(i)
        shift = np.zeros(self.buckets, dtype=np.int64)
        slots, taken = np.full(n, -1, dtype=np.int64), bytearray(n)
        order = sorted(range(self.buckets), key=lambda b: -len(members[b]))
        for b in order:
            own = members[b]
            if len(own) < 2:
                break
            h, d = [int(hashes[i]) for i in own], 1
            while True:
                at = [self._slot(x, d) for x in h]
                if len(set(at)) == len(at) and not any(taken[x] for x in at):
                    break
                d += 1
            shift[b] = d
            slots[at] = own
            for x in at:
                taken[x] = 1
        # A bucket of one key names its slot directly, as a negative number.
        free = iter(np.flatnonzero(slots < 0).tolist())
        for b in order:
            if len(members[b]) == 1:
                at = next(free)
                shift[b], slots[at] = -at - 1, members[b][0]
        self.shift = shift.tolist()
        self.slots = slots.tolist()

    def _slot(self, h: int, d: int) -> int:
        return ((h ^ d * 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 >> 40 & 0xFFFFFFFF) % self.size

    def find(self, key: bytes) -> int:
        """The only position that ``key`` can have in the keys; compare it there to be sure."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % self.buckets]
        return self.slots[-d - 1 if d < 0 else self._slot(h, d)]


class Codec:
    """Encodes text to ids and decodes ids to bytes by a table of byte strings and ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.words = sorted(ranks, key=ranks.get)
        self.ids = [ranks[w] for w in self.words]
        self.whole = PerfectHash(self.words)
        self.pattern = pattern
        self._start()

    def _start(self) -> None:
        self.split = regex.compile(self.pattern)
        self.known: dict[str, bytes] = {}
        self.table = dict(zip(self.ids, self.words, strict=True))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("split", "known", "table")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a pre-token that is no entry itself."""
        n, ranks = len(piece), self.ranks
        after = list(range(1, n + 1))  # where the part that starts here ends, and the next one starts
        before = list(range(-1, n))
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(pairs)
        gone = bytearray(n + 1)
        while pairs:
            _, i, end = heapq.heappop(pairs)
            j = after[i]
            if gone[i] or j >= n or after[j] != end:
                continue  # one of the two parts has been merged since
            gone[j] = 1
            after[i] = end
            if end < n:
                before[end] = i
                far = after[end]
                if (r := ranks.get(piece[i:far])) is not None:
                    heapq.heappush(pairs, (r, i, far))
            p = before[i]
            if p >= 0 and (r := ranks.get(piece[p:end])) is not None:
                heapq.heappush(pairs, (r, p, end))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:after[i]]])
            i = after[i]
        return out

    def _resolve(self, word: str) -> bytes:
        piece = word.encode()
        at = self.whole.find(piece)
        ids = [self.ids[at]] if self.words[at] == piece else self.merge(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        words, known = self.split.findall(text), self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._resolve(word)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.table.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def read_codec(path: str) -> Codec:
    """Read a rank file: one base64 byte string and its rank a line."""
    with open(path, "rb") as lines:
        return Codec({base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)})


def encode(spark: SparkSession, docs: DataFrame, codec: Codec, key: str = "doc_id", text: str = "text",
           decode: bool = False) -> DataFrame:
    """Per row: ``key``, ``n_tokens``, ``ids`` (packed unsigned 32-bit) and, on request, the ``decoded`` bytes."""
    shared = spark.sparkContext.broadcast(codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            # A few rows at a time, so that long texts do not pile up.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [own.encode(t.as_py() or "") for t in part.column(1)]
                columns = [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                names = [key, "n_tokens", "ids"]
                if decode:
                    columns.append(pa.array([own.decode(x) for x in ids], pa.binary()))
                    names.append("decoded")
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(key, text)
    kind = rows.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens bigint, ids binary" + ", decoded binary" * decode
    return rows.mapInArrow(run, schema)
