"""Cleaning a corpus in stages, each written to Parquet and read again by the next.

Stages drop documents without a recognisable language, documents that fail the
quality rules, near copies (one of each group stays) and documents that hold
benchmark passages; the last encodes what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyhaul.llm import byte_bpe, decontamination, language_profiles, quality_rules, shingle_join
from keyhaul.llm.jobs import vocabulary_path
from keyhaul.session import new_run_dir
from keyhaul.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; profiles are learned from the labelled ones."""
    return language_profiles.keep_known(spark, docs, language_profiles.learn(spark, docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least key of each group of near copies: 80 % of their 5-word shingles are shared."""
    return shingle_join.keep_one(spark, docs, words=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark in ``sf_dir``."""
    return decontamination.remove_contaminated(spark, docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Per document its token ids, as packed unsigned 32-bit integers."""
    return byte_bpe.encode(spark, docs, byte_bpe.read_codec(vocabulary_path()))


STAGES = [
    ("language", known_language),
    ("quality rules", good_quality),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs.select("doc_id", "n_tokens", F.col("ids"))
