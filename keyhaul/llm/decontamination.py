"""Finds benchmark text inside training documents with a positional inverted index.

``build_index`` writes the postings (document, position, term) of every term
that occurs in the benchmark. ``find_phrases`` starts each phrase from its two
rarest terms: their posting lists, shifted by the terms' offsets, are
intersected, and only places that survive are compared term by term with the
rest of the item. ``find_near`` returns places where given terms occur within
a span, in any order. Everything is built from DataFrame operations.

Defined results: null texts have no words; a document is a pair of key and
text, so repeated rows get equal results and a repeated key with another text
is judged by itself; items without a key or words match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
PHRASE = 10
# A table of terms is broadcast up to this many rows (some tens of MB), and joined by a shuffle beyond.
BROADCAST_TERMS = 500_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters, digits and characters outside ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _identity(key: str, text: str) -> Column:
    return F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text"))


def _small(terms: DataFrame) -> DataFrame:
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def item_terms(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """``item`` (a number for each distinct text), ``item_key``, ``size``, ``place`` and ``term`` of the benchmark."""
    words = items.where(F.col(key).isNotNull()).select(
        F.col(key).alias("item_key"), words_of(F.col(text)).alias("words")).distinct()
    return words.select(F.xxhash64("item_key", "words").alias("item"), "item_key", F.size("words").alias("size"),
                        F.posexplode("words").alias("place", "term"))


def build_index(spark: SparkSession, docs: DataFrame, terms: DataFrame, path: str, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Write and return the postings of ``terms`` (column ``term``) in ``docs``.

    The first word of a document is kept even when it is no such term (``known``
    is false then), so the index holds every document and its word count.
    """
    words = docs.select(_identity(key, text).alias("doc"), words_of(F.col(text)).alias("words"))
    placed = words.select("doc", F.size("words").cast("long").alias("n_words"),
                          F.posexplode_outer("words").alias("pos", "term"))
    wanted = _small(terms.select("term").distinct()).withColumn("known", F.lit(True))
    (placed.join(wanted, "term", "left")
     .where(F.col("known") | (F.coalesce("pos", F.lit(0)) == 0))
     .select("doc", "n_words", "pos", F.when(F.col("known"), F.col("term")).alias("term"))
     .write.parquet(path))
    return spark.read.parquet(path)


def documents_in(index: DataFrame) -> DataFrame:
    """One row (``doc``, ``n_words``) for each row of the indexed documents."""
    return index.where(F.coalesce("pos", F.lit(0)) == 0).select("doc", "n_words")


def _seeds(terms: DataFrame, index: DataFrame) -> DataFrame:
    """For each phrase of each item its rarest and second rarest place, each such pair once."""
    seen = index.where("term is not null").groupBy("term").count()
    placed = terms.join(seen, "term")  # a phrase with a term that no document has cannot occur
    least = F.least(F.lit(PHRASE), F.col("size"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - least + 1),
                        F.least(F.col("place"), F.col("size") - least))
    phrases = (placed.select("item", "size", "place", "term", "count", F.explode(starts).alias("start"))
               .groupBy("item", "size", "start")
               .agg(F.sort_array(F.collect_list(F.struct("count", "place", "term"))).alias("by_rarity"))
               .where(F.size("by_rarity") == least))
    first, second = F.get("by_rarity", F.lit(0)), F.get("by_rarity", F.lit(1))
    return phrases.select("item", first["term"].alias("term"), first["place"].alias("place"),
                          second["term"].alias("term2"), second["place"].alias("place2")).distinct()


def find_phrases(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Every word position hit: ``doc``, ``item_key`` and ``pos`` inside an occurrence of one of the item's phrases."""
    postings = index.where("term is not null").select("doc", "pos", "term")
    seeds = _seeds(terms, index)
    # Where an item would begin in the document (``at``), if the rarest term belongs to it.
    rarest = postings.join(_small(seeds), "term").select(
        "doc", "item", (F.col("pos") - F.col("place")).alias("at"), "term2", "place2").distinct()
    next_lists = postings.join(_small(seeds.select(F.col("term2").alias("term")).distinct()), "term")
    both = rarest.where("term2 is not null").select(
        "doc", "item", "at", (F.col("at") + F.col("place2")).alias("pos"), F.col("term2").alias("term")) \
        .join(next_lists, ["doc", "pos", "term"]).select("doc", "item", "at")
    places = both.union(rarest.where("term2 is null").select("doc", "item", "at")).distinct()

    own = _small(terms.groupBy("item", "item_key", "size").agg(F.collect_list(F.struct("place", "term")).alias("terms")))
    expected = places.join(own, "item").select("doc", "item", "item_key", "size", "at", F.explode("terms").alias("t")) \
        .select("doc", "item", "item_key", "size", "at", "t.place", "t.term", (F.col("at") + F.col("t.place")).alias("pos"))
    agreed = (expected.join(postings, ["doc", "pos", "term"])
              .groupBy("doc", "item", "item_key", "size", "at").agg(F.sort_array(F.collect_set("place")).alias("same")))
    least = F.least(F.lit(PHRASE), F.col("size"))
    # Places are distinct and sorted: a run of ``least`` of them is a phrase if it spans no more than that.
    starts = F.filter("same", lambda x, i: F.get("same", i + least - 1) == x + least - 1)
    hit = F.array_distinct(F.flatten(F.transform(starts, lambda x: F.sequence(x, x + least - 1))))
    return agreed.select("doc", "item_key", "at", F.explode(hit).alias("place")).select(
        "doc", "item_key", (F.col("at") + F.col("place")).alias("pos"))


def find_near(index: DataFrame, terms: list[str], span: int) -> DataFrame:
    """Places (``doc``, ``pos`` to ``end``) where all ``terms`` occur within ``span`` words, in any order.

    Positions fall into blocks of ``span`` words and count for their own and the
    previous block, so a document's postings never have to meet in one group.
    """
    wanted = sorted(set(terms))
    own = index.where(F.col("term").isin(wanted)).select("doc", "pos", "term").distinct()
    block = F.floor(F.col("pos") / span)
    near = own.select("doc", "pos", "term", F.explode(F.array(block, block - 1)).alias("block")) \
        .groupBy("doc", "block").agg(F.sort_array(F.collect_list(F.struct("pos", "term"))).alias("found"))
    begun = near.select("doc", "block", "found", F.explode("found").alias("first")) \
        .where(F.floor(F.col("first.pos") / span) == F.col("block"))
    inside = F.filter("found", lambda x: (x["pos"] >= F.col("first.pos")) & (x["pos"] < F.col("first.pos") + span))

    def first_of(term: str) -> Column:
        return F.array_min(F.transform(F.filter(inside, lambda x: x["term"] == term), lambda x: x["pos"]))

    ends = [first_of(term) for term in wanted]
    end = F.array_max(F.array(*ends))
    complete = F.forall(F.array(*ends), lambda x: x.isNotNull())
    return begun.where(complete).select("doc", F.col("first.pos").alias("pos"), end.alias("end"))


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per document row: ``doc``, ``n_words``, ``n_hit`` and ``items``, the sorted keys of items found in it."""
    folder = new_run_dir(spark, "decontamination")
    item_terms(items, item_key, item_text).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    index = build_index(spark, docs, terms, f"{folder}/index", key, text)
    hits = find_phrases(index, terms)
    found = hits.groupBy("doc", "pos").agg(F.collect_set("item_key").alias("keys")) \
        .groupBy("doc").agg(F.count("*").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("keys"))).alias("items"))
    return documents_in(index).join(found, "doc", "left").select(
        "doc", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.sort_array(F.transform(F.coalesce("items", F.array()), lambda x: x.cast("string"))).alias("items"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no phrase of ``items``, unchanged."""
    hit = contamination(spark, docs, items, key, text).where("n_hit > 0").select("doc").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _identity(key, text).alias("doc"))
    return rows.join(hit, "doc", "left_anti").select("row.*")
