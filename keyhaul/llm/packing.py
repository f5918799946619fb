"""Packs token ids into fixed-length training rows.

Documents longer than a row are split into row-sized pieces without loss. The
pieces of each task are sorted by length and put, longest first, where they
fit best: a segment tree over the free space counts open rows by what they have
left and finds the smallest remainder that is large enough in O(log length).

A packed row is one row of an id matrix: its ids as one binary array of fixed
width, filled up with a padding id, the cumulative lengths of its segments, whose
last says where padding begins, and positions that restart with each segment,
which is what attention kernels for variable lengths take. Defined results: null and empty texts have
no ids and appear in no row; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from keyhaul.llm.byte_bpe import Codec

LENGTH = 2048
# Ids that a task gathers before it packs them; documents of one round share rows.
ROUND = 4_000_000
# White space of this length is beyond what the library's search can hold on its stack.
LONG_SPACE = regex.compile(r"\p{White_Space}{1000}")


class Encoder:
    """Gives the ids that ``codec`` gives, by the tiktoken library; texts with very long white space go to ``codec`` itself."""

    def __init__(self, codec: Codec):
        self.codec = codec
        self.fast = tiktoken.Encoding("packing", pat_str=codec.pattern, mergeable_ranks=codec.ranks, special_tokens={})

    def __reduce__(self) -> tuple:
        return Encoder, (self.codec,)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if LONG_SPACE.search(text):
            return self.codec.encode(text)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


class SpaceTree:
    """Open rows by free space; each inner node knows whether any row below it is open."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def _change(self, space: int, by: int) -> None:
        at = space + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least space of at least ``size``, and that space."""
        at = size + self.leaves
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at + (not self.count[2 * at])
        space = at - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers, each row's sizes summing to at most ``length``."""
    tree, rows = SpaceTree(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[piece])
        if found is None:
            found = len(rows), length
            rows.append([])
        row, space = found
        rows[row].append(piece)
        if space > sizes[piece]:
            tree.add(space - sizes[piece], row)
    return rows


def pack(spark: SparkSession, docs: DataFrame, codec: Codec, key: str = "doc_id", text: str = "text",
         length: int = LENGTH, padding: int | None = None) -> DataFrame:
    """Rows of ``doc_ids``, ``starts`` (each segment's offset in its document), ``ids``, ``cu_seqlens`` and ``positions``.

    ``ids`` are ``length`` unsigned 32-bit and ``positions`` as many unsigned 16-bit integers, little-endian. Places
    that no document fills have the id ``padding``, by default the first one beyond the vocabulary, and position 0.
    """
    if not 0 < length <= 1 << 16:
        raise ValueError("a row holds 1 to 65,536 ids")
    shared = spark.sparkContext.broadcast(Encoder(codec))
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("ids", pa.binary()),
                        ("cu_seqlens", pa.list_(pa.int32())), ("positions", pa.binary())])
    fill = struct.pack("<I", max(codec.ids) + 1 if padding is None else padding)
    ramp = np.arange(length, dtype="<u2").tobytes()

    def packed(pieces: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        rows = best_fit([len(ids) // 4 for _, _, ids in pieces], length)
        for start in range(0, len(rows), 512):
            columns: list[list] = [[] for _ in schema]
            for row in rows[start:start + 512]:
                own = [pieces[i] for i in row]
                sizes = [len(ids) // 4 for _, _, ids in own]
                free = length - sum(sizes)
                for column, value in zip(columns, (
                        [d for d, _, _ in own], [s for _, s, _ in own], b"".join(ids for _, _, ids in own) + fill * free,
                        np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), b"".join(ramp[:2 * n] for n in sizes) + bytes(2 * free)),
                        strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for batch in batches:
            for doc, content in zip(batch.column(0), batch.column(1), strict=True):
                ids = shared.value.encode(content.as_py() or "")
                pieces += [(doc.as_py(), at // 4, ids[at:at + 4 * length]) for at in range(0, len(ids), 4 * length)]
                held += len(ids) // 4
                if held > ROUND:
                    yield from packed(pieces)
                    pieces, held = [], 0
        yield from packed(pieces)

    return docs.select(docs[key].cast("bigint"), text).mapInArrow(
        run, "doc_ids array<bigint>, starts array<bigint>, ids binary, cu_seqlens array<int>, positions binary")
