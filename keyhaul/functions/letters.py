"""Character-level column expressions, all evaluated inside the JVM.

Spark's ``length`` counts Unicode code points, so every count here is by code
point: an emoji counts once, a base letter and a combining accent count twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 52 ASCII letters random names are drawn from, lower case first.
ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_single_code_point(letter: str) -> str:
    """Reject anything but exactly one code point with ``ValueError``."""
    if not isinstance(letter, str) or len(letter) != 1:
        raise ValueError(f"letter must be exactly one code point, got {letter!r}")
    return letter


def count_char(text: str | Column, letter: str) -> Column:
    """Occurrences of ``letter`` in ``text``: literal, case-sensitive, by code point.

    Removing a one-code-point string shortens the text by one code point per
    occurrence, so no pattern syntax is involved ('.' counts dots only).
    NULL text gives NULL; an empty text gives 0.
    """
    check_single_code_point(letter)
    text = _col(text)
    return (F.length(text) - F.length(F.replace(text, F.lit(letter), F.lit("")))).cast("bigint")


def h_count(text: str | Column) -> Column:
    """Occurrences of lowercase 'h' (U+0068) in ``text``."""
    return count_char(text, "h")


def code_point_length(text: str | Column) -> Column:
    """Length in code points; NULL for NULL."""
    return F.length(_col(text))


def non_ascii_count(text: str | Column) -> Column:
    """Number of code points above U+007F."""
    text = _col(text)
    return F.length(text) - F.length(F.regexp_replace(text, r"[^\x00-\x7F]", ""))


def code_points(text: str | Column) -> Column:
    """Array of the text's code points, each a one-code-point string."""
    return F.split(_col(text), "")


def words(text: str | Column) -> Column:
    """Array of maximal runs of characters that are not Unicode white space."""
    return F.regexp_extract_all(_col(text), F.lit(r"(?U)\S+"), 0)


def random_letters(seed: int, row: str | Column, length: int = 5) -> Column:
    """A string of ``length`` letters drawn uniformly from ``ASCII_LETTERS``.

    Position ``i`` of row ``row`` takes letter ``xxhash64(seed, row, i) mod 52``,
    so the name depends only on the seed and the row number: the same seed
    gives the same names whatever the partitioning, and letters at different
    positions are independent.
    """
    row = _col(row)
    letters = [
        F.substring(F.lit(ASCII_LETTERS),
                    (F.pmod(F.xxhash64(F.lit(seed), row, F.lit(i)), F.lit(len(ASCII_LETTERS))) + 1).cast("int"),
                    1)
        for i in range(length)
    ]
    return F.concat(*letters)
