"""Main text of web pages: a recurrent network labels every block in its page's context.

A page is read as the sequence of its text blocks. Each block is described by
the tags, classes and ids above it and by its words, both hashed into learned
vectors, and by its length and share of link text. A bidirectional LSTM reads
the whole sequence both ways, so a block is judged by what surrounds it, and
keeps or drops the block as a whole.

The network learns from composed pages: regions of article text, menus,
adverts, comments and so on in many spellings, filled with text from a bounded
sample of the given pages. Defined results: a null or empty page has an empty
text; broken markup is read as far as it goes; rows are extracted one by one.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong"
                   " sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style template select option textarea".split())
# Parts of a picture, a formula or an embedded object do not end the block they stand in.
EMBEDDED = frozenset("math svg noscript object iframe".split())
# A start tag ends an open element of these tags, up to the nearest element that holds such parts.
ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",),
        "thead": ("thead", "tbody", "tfoot"), "tbody": ("thead", "tbody", "tfoot"), "tfoot": ("thead", "tbody", "tfoot"),
        "option": ("option",), "optgroup": ("optgroup",)}
HOLDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "td": ("table",), "th": ("table",), "tr": ("table",),
         "thead": ("table",), "tbody": ("table",), "tfoot": ("table",), "option": ("select",), "optgroup": ("select",)}
DEEP = 512  # elements open at once; one that opens below that many is read as part of the one around it
HASHES, SIZE, HIDDEN = 2048, 16, 12
# Pages read together, and the blocks they may hold once each is as long as the longest.
SAMPLE, PAGES, TOGETHER, PADDED = 200, 2500, 32, 20_000

# Regions of composed pages: tag, and the class or id words it may carry.
ARTICLE = (("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "article-body"),
           ("div", "entry-content"), ("div", "post-content"), ("div", "story"), ("section", "article"))
OTHER = (("nav", ""), ("nav", "navbar"), ("header", ""), ("header", "site-header"), ("footer", ""), ("footer", "site-footer"),
         ("aside", ""), ("aside", "sidebar"), ("form", ""), ("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "banner"),
         ("div", "promo"), ("div", "sponsored"), ("div", "sidebar"), ("div", "menu"), ("ul", "menu"), ("div", "breadcrumb"),
         ("div", "cookie-notice"), ("div", "cookie"), ("div", "notice"), ("div", "consent"), ("div", "popup"),
         ("div", "comments"), ("section", "comments"), ("div", "comment"), ("div", "related"), ("div", "share"),
         ("div", "newsletter"), ("div", "subscribe"), ("div", "header"), ("div", "footer"), ("div", "nav"), ("div", "copyright"))


class Blocks(HTMLParser):
    """Collects (words of the tag path, text, characters inside links) for each block of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.path: list[tuple[str, tuple[str, ...]]] = []
        self.above: tuple[str, ...] | None = ()  # distinct words of the path, None once it has changed
        self.too_deep: Counter[str] = Counter()  # open elements that are not in the path
        self.parts: list[str] = []
        self.silent = self.links = self.linked = self.embedded = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split()) if self.parts else ""
        if text:
            if self.above is None:
                self.above = tuple(dict.fromkeys(w for tag, own in self.path if tag not in INLINE | EMBEDDED for w in own))
            self.blocks.append((self.above, text, self.linked))
        self.parts, self.linked = [], 0

    def _runs_on(self, tag: str) -> bool:
        return tag in INLINE or tag in EMBEDDED or self.embedded > 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        elif not self._runs_on(tag):
            self.end_block()
        if tag in VOID:
            return
        if tag in ENDS:
            stop = HOLDS.get(tag)
            for at in range(len(self.path) - 1, -1, -1):
                open_tag = self.path[at][0]
                if open_tag in ENDS[tag]:
                    self._close(at)
                    break
                if open_tag in stop if stop else open_tag not in INLINE:
                    break
        if len(self.path) >= DEEP and tag not in SILENT:
            self.too_deep[tag] += 1
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        named = "".join(c if c.isalnum() else " " for c in named).split()
        self.path.append((tag, (tag, *(f".{w}" for w in named))))
        self._count(tag, 1)

    def _count(self, tag: str, by: int) -> None:
        self.silent += by * (tag in SILENT)
        self.links += by * (tag == "a")
        self.embedded += by * (tag in EMBEDDED)
        if tag not in INLINE:
            self.above = None

    def _close(self, at: int) -> None:
        for tag, _ in self.path[at:]:
            self._count(tag, -1)
        del self.path[at:]

    def handle_endtag(self, tag):
        if not self._runs_on(tag):
            self.end_block()
        if self.too_deep[tag]:
            self.too_deep[tag] -= 1
            return
        for at in range(len(self.path) - 1, -1, -1):
            if self.path[at][0] == tag:
                self._close(at)
                break

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def read_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


@lru_cache(100_000)
def _hash(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % HASHES


class Labeller:
    """The LSTMs of both directions, their inputs and one logistic output per block."""

    def __init__(self, seed: int = 2):
        rng = np.random.default_rng(seed)
        wide = 2 * SIZE + 3
        self.w = {"path": rng.normal(0, 0.3, (HASHES, SIZE)), "word": rng.normal(0, 0.1, (HASHES, SIZE)),
                  "out": rng.normal(0, 0.3, 2 * HIDDEN), "base": np.zeros(1)}
        for way in ("ahead", "back"):
            self.w[way] = rng.normal(0, 1 / math.sqrt(wide + HIDDEN), (wide + HIDDEN, 4 * HIDDEN))

    def inputs(self, blocks) -> tuple[list, np.ndarray]:
        marks = [(list(map(_hash, path)),
                  np.fromiter(map(zlib.crc32, text.encode("utf-8", "replace").split(b" ")), np.int64) % HASHES)
                 for path, text, _ in blocks]
        rows = [np.concatenate((self.w["path"][p].sum(axis=0) if p else np.zeros(SIZE), self.w["word"][t].mean(axis=0),
                                (math.log(len(text)) / 5, linked / len(text), 1)))
                for (p, t), (_, text, linked) in zip(marks, blocks, strict=True)]
        return marks, np.array(rows)

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        w, h, c, out, past = self.w[way], np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros((len(x), HIDDEN)), []
        seen = x @ w[:x.shape[1]]
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            z = seen[t] + h @ w[x.shape[1]:]
            gates = 1 / (1 + np.exp(-z[:3 * HIDDEN]))
            new, i, f, o = np.tanh(z[3 * HIDDEN:]), gates[:HIDDEN], gates[HIDDEN:2 * HIDDEN], gates[2 * HIDDEN:]
            before, c = c, f * c + i * new
            past.append((t, h, before, i, f, o, new, np.tanh(c)))
            h = o * np.tanh(c)
            out[t] = h
        return out, past

    def _read_many(self, pages: list[np.ndarray], way: str) -> list[np.ndarray]:
        """``_read`` for several pages at once, one step for all of them at a time."""
        turn = slice(None) if way == "ahead" else slice(None, None, -1)
        wide, longest = pages[0].shape[1], max(map(len, pages))
        x = np.zeros((longest, len(pages), wide))
        for n, page in enumerate(pages):
            x[:len(page), n] = page[turn]
        w, h, c = self.w[way], np.zeros((len(pages), HIDDEN)), np.zeros((len(pages), HIDDEN))
        seen, out = x @ w[:wide], np.zeros((longest, len(pages), HIDDEN))
        for t in range(longest):
            z = seen[t] + h @ w[wide:]
            gates = 1 / (1 + np.exp(-z[:, :3 * HIDDEN]))
            c = gates[:, HIDDEN:2 * HIDDEN] * c + gates[:, :HIDDEN] * np.tanh(z[:, 3 * HIDDEN:])
            h = out[t] = gates[:, 2 * HIDDEN:] * np.tanh(c)
        return [out[:len(page), n][turn] for n, page in enumerate(pages)]

    def keep(self, pages: list) -> list[np.ndarray]:
        """For each page (a list of blocks, not empty) the probability of each block to be main text."""
        x = [self.inputs(blocks)[1] for blocks in pages]
        both = zip(self._read_many(x, "ahead"), self._read_many(x, "back"), strict=True)
        return [1 / (1 + np.exp(-(np.hstack(h) @ self.w["out"] + self.w["base"]))) for h in both]

    def slopes(self, blocks, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss, back through both sequences."""
        marks, x = self.inputs(blocks)
        read = {way: self._read(x, way) for way in ("ahead", "back")}
        h = np.hstack([read[way][0] for way in read])
        error = (1 / (1 + np.exp(-(h @ self.w["out"] + self.w["base"]))) - labels) / len(labels)
        out = {"out": error @ h, "base": np.array([error.sum()]), "path": np.zeros_like(self.w["path"]),
               "word": np.zeros_like(self.w["word"])}
        into = np.zeros_like(x)
        for n, (way, (_, past)) in enumerate(read.items()):
            w, dh, dc, grad = self.w[way], np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros_like(self.w[way])
            for t, h0, c0, i, f, o, new, tc in reversed(past):
                dh = dh + error[t] * self.w["out"][n * HIDDEN:(n + 1) * HIDDEN]
                dc = dc + dh * o * (1 - tc ** 2)
                dz = np.concatenate((dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - new ** 2)))
                grad += np.outer(np.concatenate((x[t], h0)), dz)
                back = w @ dz
                into[t] += back[:x.shape[1]]
                dh, dc = back[x.shape[1]:], dc * f
            out[way] = grad
        for (path, words), row in zip(marks, into, strict=True):
            np.add.at(out["path"], path, row[:SIZE])
            np.add.at(out["word"], words, row[SIZE:2 * SIZE] / len(words))
        return out

    def texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page; pages of similar length are read together."""
        blocks, out = [read_blocks(html) for html in pages], [""] * len(pages)
        order = sorted((n for n, own in enumerate(blocks) if own), key=lambda n: len(blocks[n]))
        while order:
            # From the longest page on, so that its length says how many fit beside it.
            some = order[-min(TOGETHER, max(1, PADDED // len(blocks[order[-1]]))):]
            del order[-len(some):]
            for n, kept in zip(some, self.keep([blocks[n] for n in some]), strict=True):
                out[n] = "\n".join(text for (_, text, _), p in zip(blocks[n], kept, strict=True) if p >= 0.5)
        return out


def compose(rng: np.random.Generator, texts: list[str]) -> tuple[list, np.ndarray]:
    """The blocks of a made page, and which of them are its main text."""
    blocks, labels = [], []
    root = ("html", "body", *(("div", ".wrapper", ".page", ".container")[:rng.integers(0, 5)]))

    def region(kind: tuple[str, str], above: tuple[str, ...], label: int) -> tuple[str, ...]:
        tag, name = kind
        return (*above, tag, *(f".{w}" for w in name.replace("-", " ").split()))

    def add(path: tuple[str, ...], label: int, long: bool) -> None:
        text = texts[rng.integers(len(texts))]
        words = text.split()
        if not long or rng.random() < 0.15:
            words = words[:rng.integers(1, 12)]
        text = " ".join(words)
        blocks.append((tuple(dict.fromkeys(path)), text, len(text) if not long and rng.random() < 0.6 else 0))
        labels.append(label)

    def others(above: tuple[str, ...], most: int) -> None:
        for _ in range(rng.integers(0, most + 1)):
            path = region(OTHER[rng.integers(len(OTHER))], above, 0)
            for _ in range(rng.integers(1, 7)):
                add((*path, *(("ul", "li"), ("p",), (), ("div",), ("h3",))[rng.integers(5)]), 0, rng.random() < 0.35)

    add(("html", "head", "title"), 0, False)
    others(root, 4)
    body = region(ARTICLE[rng.integers(len(ARTICLE))], root, 1)
    for part in range(rng.integers(1, 14)):
        inner = ("h1",) if part == 0 and rng.random() < 0.8 else (
            ("p",), ("p",), ("p",), ("p",), ("h2",), ("ul", "li"), ("blockquote", "p"), ("table", "tr", "td"), ("pre",), ())[rng.integers(10)]
        add((*body, *inner), 1, part > 0 and inner != ("h2",))
        if rng.random() < 0.06:
            others(body, 1)
    others(root, 4)
    return blocks, np.array(labels, dtype=float)


def fit(texts: list[str], pages: int = PAGES) -> Labeller:
    """Train on ``pages`` composed pages with Adam."""
    labeller, rng = Labeller(), np.random.default_rng(4)
    first = {k: np.zeros_like(v) for k, v in labeller.w.items()}
    second = {k: np.zeros_like(v) for k, v in labeller.w.items()}
    for step in range(1, pages + 1):
        rate = 0.01 * (1 - 0.9 * step / pages)
        for k, g in labeller.slopes(*compose(rng, texts or ["text"])).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            labeller.w[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return labeller


def learn(pages: DataFrame, key: str = "page_id", html: str = "html", sample: int = SAMPLE) -> Labeller:
    """Fit with text from ``sample`` pages, chosen by a hash of their key."""
    keys = pages.select(key).orderBy(F.xxhash64(key), key).limit(sample).distinct()
    rows = pages.select(key, F.col(html).alias("html")).join(F.broadcast(keys), key) \
        .groupBy(key).agg(F.min("html").alias("html")).orderBy(key).collect()
    return fit([text for r in rows for _, text, _ in read_blocks(r["html"])])


def extract(spark: SparkSession, pages: DataFrame, labeller: Labeller, html: str = "html",
            keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` with ``text``, the page's main text, one block a line."""
    shared = spark.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = pa.array(shared.value.texts(part.column(0).to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(1), texts], ["row", "text"])

    rows = pages.select(F.col(html).alias("html"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string").select("row.*", "text")
