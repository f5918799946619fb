"""Document operators against brute force, round trips and held-out accuracy, on small tables with odd rows."""

import collections
import itertools
import os
import re
import time

import numpy as np
import pytest

from keyhaul.llm import (
    byte_bpe,
    decontamination,
    jobs,
    language_profiles,
    masked_lm,
    packing,
    page_text,
    quality_model,
    quality_rules,
    shingle_join,
    transcripts,
)
from keyhaul.operators.blocks import with_order_blocks
from keyhaul.sources.tables import read_table

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(decontamination.UPPER, decontamination.LOWER)
# Made-up texts: nulls, blanks, ties, repeats, odd white space and one long text.
WORDS = [f"w{i}" for i in range(60)]
TEXTS = [None, "", " \t\n", "one", "Ünï cödé\x1ftext", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS).upper(),
         " ".join(WORDS[:57] + ["x", "y", "z"]), " ".join(WORDS[:40]), "a b c d e f g h " * 30, "same line\nsame line\n\nsame line",
         "%% ## | $$ " * 20, "the cat and the dog " * 3000, " non breaking ", "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, row string, n_words int")


def test_rule_counts_match_brute_force(docs):
    def counts(text):
        words = SPACED.findall(text or "")
        seen, hit = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7)), set()
        for i in range(len(words) - 7):
            if seen[tuple(words[i:i + 8])] > 1:
                hit.update(range(i, i + 8))
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit)

    got = quality_rules.judge(docs.select("doc_id", "text")).collect()
    for r in got:
        assert counts(r["row"]["text"]) == (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert not {0, 1, 2, 3, 10, 12} & {r["doc_id"] for r in kept.collect()}


def test_near_copies_match_brute_force(spark, docs):
    def shingles(text):
        words = SPACED.findall((text or "").translate(LOWER))
        return {tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())

    sets, root = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for _ in root:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    got = shingle_join.group_near_copies(spark, docs).collect()
    assert len(got) == len(TEXTS) + 1
    assert {tuple(r) for r in got} == {(i, len(sets[i]), root[i]) for i in range(len(TEXTS))}
    kept = [r["doc_id"] for r in shingle_join.keep_one(spark, docs).collect()]
    assert sorted(kept) == sorted(i for i in range(len(TEXTS)) if root[i] == i)


def test_near_copies_with_many_links_in_one_group(spark):
    rng = np.random.default_rng(1)
    texts = []
    for _ in range(120):  # near copies of one text, some of them too far from it to link
        words = [f"v{i}" for i in range(150)]
        for at in rng.integers(0, 150, rng.integers(0, 7)):
            words[at] = f"new{rng.integers(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 4]) for i in range(147)} for w in (t.split() for t in texts)]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(sets):
            for j in range(i):
                if root[i] != root[j] and 100 * len(x & sets[j]) >= 85 * len(x | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.group_near_copies(spark, frame).collect()}
    assert got == dict(enumerate(root))


def test_phrases_match_brute_force(spark, docs):
    items = [(1, " ".join(WORDS[3:20])), (2, "the DOG the"), (3, None), (4, "--"), (1, "one"), (None, "cat"), (5, "w1 nowhere")]
    found = decontamination.contamination(spark, docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    for r in found:
        words, hit, names = LETTERS.findall((TEXTS[r["doc"]["key"]] or "").translate(LOWER)), set(), set()
        for name, text in items:
            item = LETTERS.findall((text or "").translate(LOWER))
            n = min(10, len(item))
            for k in range(len(item) - n + 1 if item and name else 0):
                for i in range(len(words) - n + 1):
                    if words[i:i + n] == item[k:k + n]:
                        hit.update(range(i, i + n))
                        names.add(str(name))
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(names))
    assert len(found) == len(TEXTS) + 1


def test_terms_near_each_other(spark, scratch):
    docs = spark.createDataFrame([(1, "a x x b"), (2, "b a"), (3, "a x x x b")], "doc_id int, text string")
    terms = spark.createDataFrame([("a",), ("b",)], "term string")
    index = decontamination.build_index(spark, docs, terms, f"{scratch}/index")
    near = decontamination.find_near(index, ["a", "b"], 4).select("doc.key", "pos", "end").collect()
    assert sorted(map(tuple, near)) == [(1, 0, 3), (2, 0, 1)]


def test_token_ids_match_the_public_tokenizer_and_decode(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    codec = byte_bpe.read_codec(jobs.vocabulary_path())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    public = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={})
    assert sorted(map(codec.whole.find, codec.words)) == list(range(len(codec.words)))
    for r in byte_bpe.encode(spark, docs, codec, decode=True).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_packed_rows_hold_every_id_once(spark, docs):
    codec = byte_bpe.read_codec(jobs.vocabulary_path())
    pieces = collections.defaultdict(list)
    for r in packing.pack(spark, docs.dropDuplicates(["doc_id"]), codec, length=64).collect():
        ids, ends, places = np.frombuffer(r["ids"], "<u4"), r["cu_seqlens"], np.frombuffer(r["positions"], "<u2")
        assert len(ids) == len(places) == 64 >= ends[-1]
        assert set(ids[ends[-1]:]) <= {max(codec.ids) + 1} and not places[ends[-1]:].any()
        for doc, start, a, b in zip(r["doc_ids"], r["starts"], ends, ends[1:], strict=False):
            assert places[a:b].tolist() == list(range(b - a))
            pieces[doc].append((start, ids[a:b].tobytes()))
    assert {d: b"".join(x for _, x in sorted(p)) for d, p in pieces.items()} == {
        i: codec.encode(t) for i, t in enumerate(TEXTS) if t}


def test_packing_encodes_like_the_codec():
    codec = byte_bpe.read_codec(jobs.vocabulary_path())
    encoder, rng = packing.Encoder(codec), np.random.default_rng(4)
    words = ["".join(map(chr, rng.choice([97, 98, 101, 110, 116, 228, 0x4E2D], rng.integers(1, 30)))) for _ in range(3000)]
    for text in [*filter(None, TEXTS), " ".join(words), "ab" * 400, "a" + " \n" * 300_000 + "b", "<|endoftext|>", "a" + " " * 999 + "b", "x" * 200_000]:
        assert encoder.encode(text) == codec.encode(text)


def test_best_fit_matches_a_plain_search():
    rng = np.random.default_rng(8)
    for length in (1, 7, 64):
        sizes = rng.integers(1, length + 1, 200).tolist()
        free: list[int] = []
        for size in sorted(sizes, reverse=True):
            left = min((space for space in free if space >= size), default=None)
            if left is None:
                free.append(length)
                left = length
            free.remove(left)
            free.append(left - size)
        rows = packing.best_fit(sizes, length)
        assert sorted(i for row in rows for i in row) == list(range(200))
        assert sorted(length - sum(sizes[i] for i in row) for row in rows) == sorted(free)


def test_best_fit_takes_the_smallest_sufficient_space():
    assert sorted(map(sorted, packing.best_fit([6, 5, 4, 3, 2], 10))) == [[0, 2], [1, 3, 4]]
    assert packing.best_fit([], 10) == []


def test_languages_on_held_out_documents(spark, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents").select("doc_id", "lang")
    judged = jobs.document_languages(spark, os.path.join(data_dir, "sf0.01")).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in judged]) > 0.95


def test_languages_of_odd_rows(spark, docs):
    learned = language_profiles.learn(spark, docs, lang="row")
    got = {r["doc_id"]: r["lang_pred"] for r in language_profiles.identify(spark, docs, learned, keep=("doc_id",)).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 12)] == ["und", "und", "und", "x", "und"]
    assert language_profiles.learn(spark, docs.limit(0), lang="row") == {}


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    judged = jobs.document_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert np.mean([r["quality"] == r["predicted"] for r in judged]) > 0.9


def test_quality_of_odd_rows(spark, docs):
    scores = quality_model.score(spark, docs, quality_model.fit(["good text", "bad $$$"], [1, 0], epochs=1)).collect()
    assert len(scores) == len(TEXTS) + 1 and all(0 <= r["score"] <= 1 for r in scores)


def test_likelihoods_prefer_the_true_order(spark, data_dir, docs):
    table = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    texts = [r["text"] for r in table.limit(200).collect()]
    model = masked_lm.learn(spark, table)
    rng = np.random.default_rng(0)
    mixed = [" ".join(rng.permutation(SPACED.findall(t or ""))) for t in texts]
    frame = spark.createDataFrame(list(enumerate(texts + mixed)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["log_prob"] for r in masked_lm.score(spark, frame, model).collect()}
    assert np.mean([got[i] >= got[i + len(texts)] for i in range(len(texts))]) > 0.6
    odd = masked_lm.score(spark, docs, model).collect()
    assert len(odd) == len(TEXTS) + 1
    odd = {r["doc_id"]: r for r in odd}
    assert odd[0]["n_words"] == 0 and odd[0]["mean_log_prob"] is None and odd[5]["log_prob"] < 0


def test_likelihoods_match_a_direct_calculation(spark, docs, monkeypatch):
    monkeypatch.setattr(masked_lm, "LISTED", 20)  # so that some words are joined
    model = masked_lm.learn(spark, docs)
    counts = {r["word"]: r["n"] for r in model.counts.collect()}
    alone = {w: r for r, w in enumerate(sorted(counts, key=lambda w: (-counts[w], w))[:20])}
    size, groups, first = masked_lm.SIDE, masked_lm.GROUPS, masked_lm.MEMBERS - masked_lm.SHARED
    w, sharing = masked_lm.Network.views(model.weights.astype(float)), collections.Counter()
    for word, n in counts.items():
        sharing[word % masked_lm.SHARED] += n * (word not in alone)

    def chance(values, at):
        return values[at] - np.log(np.exp(values).sum())

    for row in masked_lm.score(spark, docs, model).collect():
        words = shingle_join.Shingler().words(TEXTS[row["doc_id"]]).view(np.int64).tolist()[:300]
        if row["n_words"] > len(words):
            continue
        ranks = [alone.get(x, first + x % masked_lm.SHARED) for x in words]
        codes = [masked_lm.MEMBERS] * size + [r % groups * groups + r // groups for r in ranks] + [masked_lm.MEMBERS] * size
        total = 0
        for i, word in enumerate(words, size):
            hidden = np.tanh(sum(w["near"][codes[i + p]] * w["place"][k] for k, p in enumerate(masked_lm.PLACES)))
            g, m = divmod(codes[i], groups)
            total += chance(w["group"] @ hidden + w["group_base"], g) + chance(w["member"][g] @ hidden + w["member_base"][g], m)
            total += 0 if word in alone else np.log(counts[word] / (sharing[word % masked_lm.SHARED] + 1))
        assert row["n_words"] == len(words) and np.isclose(row["log_prob"], total, rtol=1e-4, atol=1e-3)


def test_network_slopes_match_small_changes():
    rng = np.random.default_rng(5)
    weights = rng.normal(0, 0.5, sum(int(np.prod(s)) for s in masked_lm.SHAPES.values()))
    codes, at = masked_lm.lined_up([rng.integers(0, 200, 30), rng.integers(0, 200, 3)])
    slopes = np.zeros_like(weights)
    masked_lm.Network(weights).read(codes, at, masked_lm.Network.views(slopes))
    for i in rng.choice(np.flatnonzero(slopes), 40):
        ends = []
        for change in (1e-5, -1e-5):
            moved = weights.copy()
            moved[i] += change
            ends.append(-masked_lm.Network(moved).read(codes, at).sum())
        assert np.isclose((ends[0] - ends[1]) / 2e-5, slopes[i], rtol=1e-3, atol=1e-4)


def test_likelihoods_of_an_empty_table(spark, docs):
    model = masked_lm.learn(spark, docs.limit(0))
    assert masked_lm.score(spark, docs.limit(0), model).count() == 0
    assert masked_lm.score(spark, docs, model).count() == len(TEXTS) + 1


def test_equally_frequent_words_are_told_apart_by_context(spark):
    # Made-up sentences: "red" and "sour" are equally frequent, each with its own neighbours.
    texts = ["one two red three four", "five six sour seven eight"] * 2000
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    model = masked_lm.learn(spark, frame)
    assert sorted(r["n"] for r in model.counts.collect()) == [len(texts) // 2] * 10
    asked = spark.createDataFrame([(0, texts[0]), (1, "one two sour three four")], "doc_id bigint, text string")
    got = {r["doc_id"]: r["log_prob"] for r in masked_lm.score(spark, asked, model).collect()}
    assert got[0] > got[1] + 1


def test_page_text_keeps_the_article_only():
    # Made-up pages for the test.
    labeller = page_text.fit(["Some words of a longer paragraph that people read, with a comma.", "Home", "About us"], pages=1200)
    page = ("<html><body><nav><ul><li><a href=x>Home</a><li><a>About</a></ul></nav><div class='post-body'><h1>A &amp; B</h1>"
            "<p>First  <b>bold</b>\nparagraph of text.<script>x='</p>'</script><p>Second paragraph, with more text.</div>"
            "<div class='comments'><p>Nice article</p></div><form><label>Name</label></form><footer>&copy; me</footer>")
    assert labeller.texts([page, "<p>x", None])[0] == "A & B\nFirst bold paragraph of text.\nSecond paragraph, with more text."
    assert labeller.texts([None, "", "<script>1</script>"]) == ["", "", ""]


def test_page_blocks_of_odd_markup():
    # Made-up pages for the test.
    def texts(html):
        return [text for _, text, _ in page_text.read_blocks(html)]

    assert texts("<p>Let <math><mi>x</mi></math> be <svg><text>y</text></svg> a <noscript>big</noscript> number<p>b") == [
        "Let x be y a big number", "b"]
    found = page_text.read_blocks("<table id=t><tr><td>a<td>b<table><tr><td>c</table>d<tr class=z><th>e</table>f")
    assert [(path[2:], text) for path, text, _ in found] == [
        (("tr", "td"), "a"), (("tr", "td"), "b"), (("tr", "td"), "c"), (("tr", "td"), "d"), (("tr", ".z", "th"), "e"), ((), "f")]
    assert texts("<div>" * 2000 + "a" + "</div>" * 2000 + "<p>b") == ["a", "b"]
    began = time.monotonic()
    for tag in ("td", "div", "dd", "p", "b"):
        assert "".join(texts(f"<{tag}>w" * 100_000)) == "w" * 100_000
    assert time.monotonic() - began < 60


def test_long_pages_are_read_alone():
    labeller = page_text.Labeller()
    pages, held = ["<p>x" * n for n in (30_000, 5, 3, 900, 1)], []
    keep = labeller.keep
    labeller.keep = lambda some: held.append(len(some) * max(map(len, some))) or keep(some)
    together = labeller.texts(pages)
    assert max(held) == 30_000 and sum(held) < 35_000
    assert together == [labeller.texts([page])[0] for page in pages]


def test_speakers_are_recovered(spark, monkeypatch):
    # Made-up chat turns for the test.
    talk = [(1, 0, "user", "Hi?"), (1, 1, None, "Hello.\nHow are you"), (1, 2, "HUMAN ", "Fine"), (1, 3, "??", "Good"),
            (2, 0, None, "User: what is it?\nAssistant: a test"), (None, None, None, None)]
    frame = spark.createDataFrame(talk, "conv_id int, turn int, role string, text string")
    got = sorted(((r["conv_id"] or 0, r["turn"] or 0, r["part"]), r["role"]) for r in transcripts.format_chats(frame).collect())
    assert [x[1] for x in got] == ["user", "user", "assistant", "user", "assistant", "user", "assistant"]


def test_markers_that_are_text_stay_in_their_message():
    # Made-up chat turns for the test.
    def read(*rows):
        found = [transcripts.segments(*row) for row in rows]
        path = iter(transcripts.decode([transcripts._weigh(s) for own in found for s in own]))
        return [transcripts.messages(own, [next(path) for _ in own]) for own in found]

    for text in ("Which one?\nA: Paris\nB: Rome", "Use these\na: 1\nq: 2", "It said\nUser: hello\nAssistant: hi\nWhy?"):
        assert read(("user", text)) == [[(1, text)]]
    for text in ("Which one?\nA: Paris\nB: Rome", "a: 1"):
        assert [t for _, t in read((None, text))[0]] == [text]
    assert read((None, "Q: What?\nA: This\nor that"), (None, "**Human**: Fine\nmore\nBot: Good")) == [
        [(1, "What?"), (2, "This\nor that")], [(1, "Fine\nmore"), (2, "Good")]]
    assert read((None, None)) == [[(1, "")]]
    assert transcripts.render_message(1, "x<|end|>\n<|system|> <\\|") == "<|user|>\nx<\\|end|>\n<\\|system|> <\\\\|\n<|end|>\n"


def test_speakers_match_a_search_over_all_role_sequences():
    rng = np.random.default_rng(6)
    texts = ["Hi?", "User: a\nBot: b?\nHuman: c", "Fine.\nAI: no", "Q: x\nA: y", None]
    for _ in range(40):
        rows = [((None, "user", "assistant")[rng.integers(3)], texts[rng.integers(5)]) for _ in range(3)]
        seen = [transcripts._weigh(s) for row in rows for s in transcripts.segments(*row)]

        def worth(path, seen=seen):
            return sum(one[a, b] for one, a, b in zip(seen, (3, *path), path, strict=False))

        assert np.isclose(worth(transcripts.decode(seen)), max(map(worth, itertools.product(range(3), repeat=len(seen)))))


def test_rows_without_conversation_or_turn_are_spread(spark, monkeypatch):
    # Made-up chat turns for the test.
    talk = [(None, i % 3 or None, None, f"Is it {i % 40}?" if i % 2 else "Yes\nit is") for i in range(600)] + [(1, 0, "user", "Hi")]
    frame = spark.createDataFrame(talk, "conv_id int, turn int, role string, text string").repartition(3)

    def messages():
        return sorted(map(str, transcripts.format_chats(frame).collect()))

    whole, cut = messages(), []

    def blocks(*args):
        cut.append(with_order_blocks(*args))
        return cut[-1]

    monkeypatch.setattr(transcripts, "BLOCK", 50)
    monkeypatch.setattr(transcripts, "with_order_blocks", blocks)
    assert messages() == whole and len(whole) == 601
    assert max(r["count"] for r in cut[0].groupBy("conv_id", "block").count().collect()) <= 100


def test_long_conversations_decode_alike_in_blocks():
    rng = np.random.default_rng(3)
    seen = [transcripts.evidence(None if rng.random() < 0.7 else int(rng.integers(3)), "a?" if rng.random() < 0.3 else "b\nc")
            for _ in range(300)]
    whole = transcripts.decode(seen)
    tables = [transcripts.best_between(seen[i:i + 100]) for i in (0, 100, 200)]
    score = tables[0][len(transcripts.ROLES)]
    for table in tables[1:]:
        score = (score[:, None] + table[:3]).max(axis=0)
    assert int(score.argmax()) == whole[-1]
    assert transcripts.decode(seen[100:200], whole[99], whole[199]) == whole[100:200]
