"""Profiles of tables and of the names they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyhaul.functions.letters import (code_point_length, code_points, count_char, h_count,
                                       non_ascii_count, words)
from keyhaul.functions.text import normal_form


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, n_rows`` (repeats and NULLs counted)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionAll, parts)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: rows, NULLs, exact distinct values, string lengths.

    Each table is profiled by one aggregate; distinct counts are exact and
    compare strings code point by code point.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for field in df.schema.fields:
            c = F.col(f"`{field.name}`")
            aggs += [F.count(c).alias(f"{field.name}__nn"),
                     F.count_distinct(c).alias(f"{field.name}__nd")]
            if isinstance(field.dataType, StringType):
                aggs += [F.min(F.length(c)).alias(f"{field.name}__minl"),
                         F.max(F.length(c)).alias(f"{field.name}__maxl")]
        agg = df.agg(*aggs)
        rows = []
        for field in df.schema.fields:
            is_str = isinstance(field.dataType, StringType)
            rows.append(F.struct(
                F.lit(field.name).alias("column_name"),
                (F.col("n_rows") - F.col(f"`{field.name}__nn`")).alias("n_null"),
                F.col(f"`{field.name}__nd`").alias("n_distinct"),
                (F.col(f"`{field.name}__minl`") if is_str else F.lit(None)).cast("int").alias("min_length"),
                (F.col(f"`{field.name}__maxl`") if is_str else F.lit(None)).cast("int").alias("max_length")))
        parts.append(agg.select(F.lit(name).alias("table_name"), "n_rows",
                                F.explode(F.array(*rows)).alias("c"))
                     .select("table_name", "c.column_name", F.col("n_rows").cast("bigint").alias("n_rows"),
                             F.col("c.n_null").cast("bigint").alias("n_null"),
                             F.col("c.n_distinct").cast("bigint").alias("n_distinct"),
                             "c.min_length", "c.max_length"))
    return reduce(DataFrame.unionAll, parts)


def count_letter(df: DataFrame, letter: str = "h", key: str = "id", name: str = "first_name") -> DataFrame:
    """Per row: ``id`` and the count of ``letter`` (one code point) in the name."""
    return df.select(key, count_char(name, letter).alias("letter_count"))


def positive_h_counts(df: DataFrame, key: str = "id", name: str = "first_name") -> DataFrame:
    """Rows whose name holds lowercase 'h', with ``h_count``."""
    return (df.select(key, name, h_count(name).alias("h_count"))
            .where(F.col("h_count") > 0))


def letter_report(df: DataFrame, name: str = "first_name") -> DataFrame:
    """The reusable report stage: one ``value`` line per positive 'h' count.

    The line is the count in decimal digits, with no id; equal counts repeat.
    """
    h = h_count(name)
    return df.select(h.alias("_h")).where(F.col("_h") > 0).select(F.col("_h").cast("string").alias("value"))


def letter_histogram(df: DataFrame, name: str = "first_name") -> DataFrame:
    """Occurrences of each code point across all names, case-sensitive."""
    return (df.where(F.col(name).isNotNull())
            .select(F.explode(code_points(name)).alias("ch"))
            .where(F.col("ch") != "")
            .groupBy("ch").agg(F.count(F.lit(1)).alias("n")))


def name_length_histogram(df: DataFrame, name: str = "first_name") -> DataFrame:
    """Rows per name length in code points; NULL names form the NULL length."""
    return (df.groupBy(code_point_length(name).alias("length"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def top_names(df: DataFrame, k: int = 20, name: str = "first_name") -> DataFrame:
    """The ``k`` most frequent exact names, ties by code-point order; ranks unique.

    Spark compares strings as UTF-8 bytes, which is code-point order. The
    top-k is taken per partition and merged, so only k rows meet on one task.
    """
    counts = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col(name).asc()]
    top = counts.orderBy(*order).limit(int(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col(name).alias("first_name"), F.col("n_rows").cast("bigint"))


def non_ascii_names(df: DataFrame, key: str = "id", name: str = "first_name") -> DataFrame:
    """Rows whose name holds code points above U+007F, with their count and the length."""
    n = non_ascii_count(name)
    return (df.select(key, n.alias("n_non_ascii"), code_point_length(name).alias("length"))
            .where(F.col("n_non_ascii") > 0))


def upper_case_names(df: DataFrame, key: str = "id", name: str = "first_name") -> DataFrame:
    """Each row's name in full Unicode upper case ('ß' becomes 'SS')."""
    return df.select(key, F.upper(F.col(name)).alias(name))


def split_name_words(df: DataFrame, key: str = "id", name: str = "first_name") -> DataFrame:
    """One row per white-space separated word: ``id, word_no`` (from 1), ``word``."""
    return (df.select(key, F.posexplode(words(name)).alias("pos", "word"))
            .select(key, (F.col("pos") + 1).cast("int").alias("word_no"), "word"))


def normalized_name_duplicates(df: DataFrame, name: str = "first_name") -> DataFrame:
    """Normal forms reached from two or more distinct raw names.

    Raw names are counted first (a map-side-combined aggregate), so the
    Python normal-form step sees each distinct spelling once.
    """
    spellings = (df.where(F.col(name).isNotNull())
                 .groupBy(name).agg(F.count(F.lit(1)).alias("n")))
    normed = spellings.withColumn("norm_name", normal_form(name))
    return (normed.groupBy("norm_name")
            .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_rows"))
            .where(F.col("n_spellings") >= 2)
            .select("norm_name", F.col("n_spellings").cast("bigint"), F.col("n_rows").cast("bigint")))
