"""The document operators run over a folder of tables.

Each job reads whole tables (``documents``, ``labels``, ``pages``,
``benchmark``, ``conversations``) and returns one compact row per document or
page; the operators themselves also give the texts, ids and spans behind it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.llm import (
    byte_bpe,
    decontamination,
    language_profiles,
    masked_lm,
    packing,
    page_text,
    quality_model,
    quality_rules,
    shingle_join,
    token_counts,
    transcripts,
)
from keyhaul.sources.tables import read_table


def vocabulary_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the words inside benchmark phrases, and a digest of the items found."""
    found = decontamination.contamination(spark, read_table(spark, folder, "documents"),
                                          read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("doc.key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability of good quality; a third of the labels is never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = language_profiles.held_out(F.col("doc_id"), 3, 1)
    network = quality_model.learn(docs, labels.where(~held_out))
    return quality_model.score(spark, docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language; a fifth of the documents is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = language_profiles.held_out(F.col("doc_id"), 5, 0)
    prototypes = language_profiles.learn(spark, docs.where(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_profiles.identify(spark, texts, prototypes, keep=("doc_id", "held_out"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and that text's length."""
    pages = read_table(spark, folder, "pages")
    return page_text.extract(spark, pages, page_text.learn(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts the quality rules read, and whether it is kept."""
    return quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def chat_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per message: the recovered speaker and the canonical rendering."""
    return transcripts.format_chats(read_table(spark, folder, "conversations"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how well a masked language model predicts each word from its neighbours."""
    docs = read_table(spark, folder, "documents")
    return masked_lm.score(spark, docs, masked_lm.learn(spark, docs))


def packed_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-length training rows of token ids from all documents."""
    return packing.pack(spark, read_table(spark, folder, "documents"), byte_bpe.read_codec(vocabulary_path()))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of its token ids, and digests of the ids and of the bytes they decode to."""
    codec = byte_bpe.read_codec(vocabulary_path())
    return byte_bpe.encode(spark, read_table(spark, folder, "documents"), codec, decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of near copies it belongs to."""
    return shingle_join.group_near_copies(spark, read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Per document: its bytes and tokens, and whether the tokens exceed ``limit``."""
    counter = token_counts.read_counter(vocabulary_path("byte_bpe_50k.json"))
    return token_counts.count_tokens(spark, read_table(spark, folder, "documents"), counter).withColumn(
        "over_limit", F.col("n_tokens") > limit)
