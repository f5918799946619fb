"""Counting the tokens of texts by a byte-level BPE vocabulary, without building their ids.

A text is cut into pre-tokens. Those not seen before are gathered over many
texts and merged together: their symbols lie end to end in one array, and each
step applies in every pre-token its own pair of lowest rank, at all places at
once. A pre-token leaves the array when no pair of it can merge any more; the
symbols that survive are its tokens.

The vocabulary is read from its file where the job is started and sent to the
executors; its size is fixed, whatever the number of documents.

Defined results: a null or empty text has no bytes and no tokens. Rows are
counted one by one, so repeated rows get equal counts. Strings of added tokens
inside a text count as one token each.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from keyhaul.llm.byte_bpe import REMEMBERED, SPLIT

NO_PAIR = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for
    themselves, the others are numbered upwards from U+0100."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class TokenCounter:
    """Token counts of texts by the merges of a byte-level BPE vocabulary.

    ``merges`` are pairs of symbols, lowest rank first; ``symbols`` numbers all
    symbols, and ``added`` lists strings that are one token wherever they stand.
    """

    def __init__(self, symbols: dict[str, int], merges: list[tuple[str, str]], added: list[str], pattern: str = SPLIT):
        self.size = max(symbols.values()) + 1
        self.of_byte = np.array([symbols[x] for x in byte_letters()], dtype=np.int64)
        pairs = np.array([symbols[a] * self.size + symbols[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([symbols[a + b] for a, b in merges], dtype=np.int64)
        # Longer strings first: where several begin at one place, the longest is the token.
        self.added = "|".join(map(regex.escape, sorted(added, key=len, reverse=True)))
        self.pattern = pattern
        self._start()

    def _start(self) -> None:
        self.split = regex.compile(self.pattern)
        self.cut = regex.compile(self.added) if self.added else None
        self.known: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("split", "cut", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``NO_PAIR``."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_PAIR)

    def survivors(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each (non-empty) pre-token."""
        raw = [w.encode() for w in words]
        counts = np.fromiter(map(len, raw), np.int64, len(raw))
        owner = np.arange(len(raw))  # the pre-tokens still being merged
        length = counts.copy()
        symbol = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        rank = np.full(len(symbol), NO_PAIR, np.int32)  # of the pair that begins at each symbol
        ends = np.cumsum(length) - 1
        rank[:-1] = self._rank(symbol[:-1], symbol[1:])
        rank[ends] = NO_PAIR
        while len(owner):
            lowest = np.minimum.reduceat(rank, ends - length + 1)
            counts[owner] = length
            going = lowest < NO_PAIR
            if not going.all():
                stay = np.repeat(going, length)
                symbol, rank = symbol[stay], rank[stay]
                owner, length, lowest = owner[going], length[going], lowest[going]
                if not len(owner):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, length))
            # Pairs of one symbol with itself overlap in a run: of these every second one merges, from the left.
            first = np.r_[True, np.diff(at) > 1]
            run = np.flatnonzero(first)[np.cumsum(first) - 1]
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol[at] = self.merged[rank[at]]
            length = length - np.bincount(np.repeat(np.arange(len(owner)), length)[at], minlength=len(owner))
            at -= np.arange(len(at))  # where the merged symbols stand once the others are gone
            symbol, rank = symbol[keep], rank[keep]
            ends = np.cumsum(length) - 1
            new = np.r_[at, np.maximum(at - 1, 0)]
            rank[new] = self._rank(symbol[new], symbol[np.minimum(new + 1, len(symbol) - 1)])
            rank[ends] = NO_PAIR
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        totals, found = [0] * len(texts), []
        for i, text in enumerate(texts):
            if self.cut and self.cut.search(text):
                totals[i] = len(self.cut.findall(text))
                found.append([w for part in self.cut.split(text) for w in self.split.findall(part)])
            else:
                found.append(self.split.findall(text))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*found).difference(self.known))
        if new:
            self.known.update(zip(new, self.survivors(new).tolist(), strict=True))
        of = self.known.__getitem__
        return [n + sum(map(of, words)) for n, words in zip(totals, found, strict=True)]


def read_counter(path: str) -> TokenCounter:
    """Read a byte-level BPE tokenizer file (JSON with ``model.vocab``, ``model.merges`` and ``added_tokens``)."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    model, added = parts["model"], parts["added_tokens"]
    if model["type"] != "BPE" or parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is no byte-level BPE vocabulary without a leading space")
    if parts["normalizer"] or any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
        raise ValueError(f"{path} changes texts before it cuts them, which is not supported")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return TokenCounter(model["vocab"], merges, [a["content"] for a in added])


def count_tokens(spark: SparkSession, docs: DataFrame, counter: TokenCounter, key: str = "doc_id",
                 text: str = "text", rows_together: int = 256) -> DataFrame:
    """Per row: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    The new pre-tokens of ``rows_together`` rows are merged at a time.
    """
    shared = spark.sparkContext.broadcast(counter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, rows_together):
                part = batch.slice(start, rows_together)
                texts = [t or "" for t in part.column(1).to_pylist()]
                sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, pa.array(own.count(texts), pa.int64())],
                                                 [key, "n_bytes", "n_tokens"])

    rows = docs.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
