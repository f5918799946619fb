"""SQL text over registered tables, with caller values bound as parameters.

Values are always bound through Spark's named parameter markers (``:name``)
and never formatted into the SQL text, so a value cannot change the query.
No parameter name is reserved: names such as ``lower_bound`` bind like any
other.
"""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyhaul.sources.key_range import scan_key_ranges

_LEADING_COMMENTS = re.compile(r"^(\s|--[^\n]*\n|/\*.*?\*/)*", re.S)
_READ_ONLY_START = ("select", "with", "values", "table", "from", "(")


def check_read_only(query: str) -> str:
    """Accept only query text that starts as a SELECT-style query.

    ``spark.sql`` runs DDL and DML eagerly, so anything else is refused
    before it reaches Spark.
    """
    body = _LEADING_COMMENTS.sub("", query, count=1).lstrip().lower()
    if not body.startswith(_READ_ONLY_START):
        raise ValueError("only SELECT queries are accepted")
    return query


def sql_query_rows(spark: SparkSession, query: str, tables: dict[str, DataFrame],
                   params: dict[str, Any] | None = None) -> DataFrame:
    """Run SELECT text over ``tables`` (registered under their names) with bound values.

    The text runs as a subquery, so anything but a query (including a
    statement hidden behind a WITH clause) fails to parse instead of
    running. The result keeps the column names the query gives. It is lazy,
    like any DataFrame.
    """
    check_read_only(query)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    body = query.strip().rstrip(";").strip()
    return spark.sql(f"SELECT * FROM (\n{body}\n) AS caller_query", args=dict(params or {}))


def parameterized_scan(spark: SparkSession, query: str, table: str, df: DataFrame,
                       params: dict[str, Any] | None = None, key: str = "id",
                       n_ranges: int = 1) -> DataFrame:
    """Run ``query`` over a key-range read of ``df``, registered as ``table``.

    The table is read by ``scan_key_ranges`` first, so rows with a NULL key
    never reach the query; the caller's values then bind by name. More than
    one range only pays for a table stored in key order.
    """
    return sql_query_rows(spark, query, {table: scan_key_ranges(df, key, n_ranges=n_ranges)}, params)
