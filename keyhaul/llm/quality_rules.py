"""Rule-based document quality: a threshold table compiled into column expressions.

``RULES`` is plain data: each row names a metric and the range it must stay
in. ``judge`` turns the table into one projection of built-in expressions, so
documents are judged where they are read, without a shuffle or user code.

Defined results: a null text counts as empty; an empty text has no words and
fails; a metric that divides by nothing is 0. Rows are judged one by one, so
repeated rows and ids get equal verdicts, and columns of the input may carry
any names.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Each run of eight words, overlapping, in a text whose words are one space apart.
WINDOWS = f"(?<![^ ])(?=((?:[^ ]++ ){{{WINDOW - 1}}}[^ ]++))"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this",
    "to", "was", "with",
    "als", "auch", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "mit", "nicht", "sich",
    "und", "von", "zu",
    "au", "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur",
    "un", "une",
    "con", "del", "el", "es", "las", "los", "no", "para", "por", "se", "su", "y",
)
STOP_FORMS = tuple(form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper()))


class Rule(NamedTuple):
    """``metric`` must lie in ``low``..``high`` (inclusive); None leaves a side open."""

    metric: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 2, 30),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_word_share", 0.02, None),
    Rule("dup_line_share", None, 0.4),
)


def _ratio(top: Column, bottom: Column) -> Column:
    return F.when(bottom > 0, top / bottom).otherwise(F.lit(0.0))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur more than once: equal windows are neighbours once sorted."""
    ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeated = F.transform(F.array(ordered), lambda s: F.filter(s, lambda x, j: F.coalesce(
        F.get(s, j - 1)["w"] == x["w"], F.lit(False)) | F.coalesce(F.get(s, j + 1)["w"] == x["w"], F.lit(False))))
    starts = F.sort_array(F.transform(F.get(repeated, F.lit(0)), lambda x: x["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"].cast("long"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the input row), the counts and the ratios that rules may name, for each document."""
    content = F.coalesce(F.col(text), F.lit(""))
    plain = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        content.alias("content"),
        F.regexp_replace(F.btrim(content, F.lit(SPACE)), SPACES, " ").alias("spaced"))
    split = plain.select(
        "row", "content",
        F.when(F.col("spaced") == "", F.array().cast("array<string>")).otherwise(F.split("spaced", " ")).alias("words"),
        F.regexp_extract_all("spaced", F.lit(WINDOWS), F.lit(1)).alias("windows"),
        F.filter(F.split("content", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "").alias("lines"))
    words, lines, windows = F.col("words"), F.col("lines"), F.col("windows")
    counted = split.select(
        "row",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate("content", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("content") - F.length(F.translate("content", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long"))
        .otherwise(_covered(windows)).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(*STOP_FORMS))).cast("long").alias("n_stop_words"))
    n = F.col("n_words")
    return counted.select(
        "*",
        _ratio(F.col("word_chars"), n).alias("mean_word_chars"),
        _ratio(F.col("n_symbols"), n).alias("symbols_per_word"),
        _ratio(F.col("n_stop_words"), n).alias("stop_word_share"),
        _ratio(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_share"))


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One condition that holds when every metric stays in its range."""
    passed = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            passed = passed & (F.col(rule.metric) >= F.lit(rule.low))
        if rule.high is not None:
            passed = passed & (F.col(rule.metric) <= F.lit(rule.high))
    return passed


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measure`` with ``base_failed`` (too short, or mostly repeated passages) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measure(docs, text).withColumns({"base_failed": failed, "kept": ~failed & compile_rules(rules)})


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    return judge(docs, text, rules).where("kept").select("row.*")
