"""Unicode normal forms that Spark SQL has no built-in function for.

Only the NFC step needs Python; it runs as an Arrow-batched pandas UDF over
distinct values, so the per-row Python work stays a small helper.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyhaul.functions.rules import UNICODE_WHITE_SPACE


@F.pandas_udf(StringType())
def name_normal_form(names: pd.Series) -> pd.Series:
    """NFC, then surrounding Unicode white space removed, then full lower case.

    Python's ``str.lower`` applies the full (multi-character) lower-case
    mappings, e.g. 'İ' becomes 'i' followed by a combining dot.
    """
    def one(value):
        if value is None:
            return None
        return unicodedata.normalize("NFC", value).strip(UNICODE_WHITE_SPACE).lower()

    return names.map(one, na_action="ignore")


def normal_form(name: str | Column) -> Column:
    return name_normal_form(F.col(name) if isinstance(name, str) else name)
