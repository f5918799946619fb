"""Conversation tries, token counts and Merkle manifests against brute force, on small tables with odd rows."""

import hashlib
import os
import re

import pytest
import tokenizers
from pyspark.sql import functions as F

from keyhaul.llm import conversation_trie, merkle, token_counts


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up chat turns: shared openings, copies, a conversation inside another, ties, nulls, repeated turns.
TALKS = {
    1: [("user", "hi there"), ("bot", "hello"), ("user", "a b c")],
    2: [("user", "hi there"), ("bot", "hello"), ("user", "a b c")],
    3: [("user", "hi there"), ("bot", "hello")],
    4: [("user", "hi there"), ("bot", "no"), ("user", "x y"), ("bot", "z")],
    5: [("user", "hi there"), ("bot", "no"), ("user", "x y"), ("bot", "q")],
    6: [("", "")],
    7: [("", ""), ("", "")],
    12: [("user", f"turn {i % 2}") for i in range(40)],
    15: [("user", f"turn {i % 2}") for i in range(39)],
    16: [("userhi", " there")],
}


def expected_trie(talks):
    members = {}
    for c, turns in talks.items():
        for k in range(len(turns) + 1):
            members.setdefault(tuple(turns[:k]), []).append(c)
    below = {n: [m for m in members if m and m[:-1] == n] for n in members}
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[m] for m in below[n]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        saved[n] = sum(saved[m] for m in below[n]) + (len(members[n]) - 1) * words
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(below[n]), leaves[n], saved[n],
                   sha(",".join(str(c) for c in sorted(m) if len(talks[c]) == len(n)))) for n, m in members.items())


def trie(spark, extra=None):
    # A null stands for an empty role or text; the extra columns have names that the operator uses itself.
    rows = [(c, None if i == 0 else i, role or None, text or None, 1, "x")
            for c, turns in TALKS.items() for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "lost", 1, "x")]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, depth int, node string")
    return sorted(tuple(-1 if v is None else v for v in r) for r in conversation_trie.build(frame.repartition(3), extra).collect())


def test_trie_matches_brute_force(spark):
    assert trie(spark) == expected_trie(TALKS)


def test_trie_with_long_conversations_and_conversations_without_turns(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "LONG", 7)
    extra = spark.createDataFrame([(0,), (1,), (20,), (None,)], "conv_id bigint")
    assert trie(spark, extra) == expected_trie(TALKS | {0: [], 20: []})


def test_a_crowded_sketch_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "_repeated_cells", lambda openings, bits: conversation_trie.np.full(
        conversation_trie.HASHES << bits >> 3, 255, "uint8"))
    assert trie(spark) == expected_trie(TALKS)


def test_no_conversations_no_trie(spark):
    assert conversation_trie.build(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD_TEXTS = [None, "", " \n\t ", "aaa aaaa aaaaaaa", "b" * 5001, "Ünï cödé\x1f\x85text", "日本語のテキスト " * 9, "🙂🙃 it's I'D we'll",
             "<|endoftext|>x <|endoftext|><|endoftext|>", "<|endoftext", "1234½ x²", "the cat " * 20000, "́a​"]


def test_token_counts_match_the_library(spark, vocabulary):
    rows = [(i, t, 7) for i, t in enumerate(ODD_TEXTS)] * 2
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int").repartition(2)
    got = token_counts.count_tokens(spark, frame, token_counts.read_counter(vocabulary), rows_together=3).collect()
    library = tokenizers.Tokenizer.from_file(vocabulary)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                for i, t in enumerate(ODD_TEXTS)]
    assert sorted(map(tuple, got)) == sorted(expected * 2)
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert token_counts.count_tokens(spark, empty, token_counts.read_counter(vocabulary)).collect() == []


def brute_tree(nodes):
    """(root, per node the digests left and right of it on each level)."""
    proofs, level, own = [[] for _ in nodes], nodes, [[i] for i in range(len(nodes))]
    while len(level) > 1:
        above, owners = [], []
        for start in range(0, len(level), 8):
            run = level[start:start + 8]
            for j in range(len(run)):
                for i in own[start + j]:
                    proofs[i].append(("".join(run[:j]), "".join(run[j + 1:])))
            above.append(sha("".join(run)))
            owners.append([i for o in own[start:start + 8] for i in o])
        level, own = above, owners
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 9, "a": 64, "ä": 65, "b": 2}, {"a": 513, None: 1100, "z": 512}])
def test_manifest_matches_brute_force(spark, sizes):
    rows = [(lang, i, f"text {i}" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    fields = [F.col(c) for c in ("part", "pos", "text")]
    frame = spark.createDataFrame(rows, "part string, pos int, text string").repartition(5).withColumn("leaf", merkle.leaf(*fields))
    got = {(r["part"], r["pos"]): r for r in merkle.prove(frame, "part", "pos", keep=("text",)).collect()}
    assert len(got) == len(rows)

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: brute_tree([leaf(r) for r in rows if r[0] == g]) for g in groups}
    root, tops = brute_tree([trees[g][0] for g in groups])
    for group, top in zip(groups, tops, strict=True):
        for i, proof in enumerate(trees[group][1]):
            r = got[group, i]
            assert (r["subroot"], r["root"]) == (trees[group][0], root)
            assert [tuple(p) for p in r["proof"]] == proof + top


def test_changed_rows_do_not_prove_the_root(spark):
    rows = [(1, "a", "same"), (1, "a", "same"), (None, None, None), (2, "", "x"), (3, "a", "y")]
    frame = spark.createDataFrame(rows, "id int, lang string, text string")
    now = F.when(F.col("id") == 3, F.lit("Y")).otherwise(F.col("text"))
    leaves = frame.select("*", merkle.leaf(F.col("id"), F.col("text")).alias("leaf"), merkle.leaf(F.col("id"), now).alias("now"))
    found = merkle.prove(leaves, "lang", "id", keep=("now",)).select(
        "id", (merkle.fold(F.col("now"), F.col("proof")) == F.col("root")).alias("ok")).collect()
    assert sorted((r["id"] or 0, r["ok"]) for r in found) == [(0, True), (1, True), (1, True), (2, True), (3, False)]
    assert merkle.prove(leaves.where("id > 9"), "lang", "id").count() == 0
