"""Exact integer arithmetic on 64-bit keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for the difference or sum of any two 64-bit keys.
WIDE = "decimal(38,0)"
# Integers of at most this size are exact in a double, and so are their quotients' floors.
_EXACT = 2 ** 53 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wide(c: str | Column) -> Column:
    return _col(c).cast(WIDE)


def _exact_floor_div(a: Column, b: Column) -> Column:
    a, b = wide(a), wide(b)
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def floor_div(a: str | Column, b: str | Column) -> Column:
    """floor(a / b) for integers and b > 0, exact for any 64-bit operands, as BIGINT.

    When both operands are below 2**53 in size the quotient is taken in
    double precision, which is then exact; otherwise the remainder is
    subtracted in decimal(38,0) first (plain decimal division rounds wide
    quotients, which can round a fraction just below an integer up to it).
    """
    a, b = _col(a), _col(b)
    a_long, b_long = a.try_cast("bigint"), b.try_cast("bigint")
    small = a_long.between(-_EXACT, _EXACT) & b_long.between(1, _EXACT)
    return F.when(small, F.floor(a_long / b_long).cast("bigint")).otherwise(_exact_floor_div(a, b))


def floor_div_diff(x: str | Column, y: str | Column, b: str | Column) -> Column:
    """floor((x - y) / b) for 64-bit integers, without overflow and without decimals when small."""
    x, y = _col(x), _col(y)
    diff = F.try_subtract(x.cast("bigint"), y.cast("bigint"))
    return F.when(diff.isNotNull(), floor_div(diff, b)).otherwise(_exact_floor_div(wide(x) - wide(y), b))
