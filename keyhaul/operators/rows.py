"""Running opaque code, per row or per group in order, that emits any number of rows.

Prefer column expressions (``select``, ``explode``, ``posexplode``); use
``flat_map`` only for code they cannot express. Rows reach Python in Arrow
batches, one partition at a time, so ``setup`` runs once per partition
(for a client or a cache) and ``finish`` can emit rows when a partition
ends, as a buffered writer flushing its last batch would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flat_map(df: DataFrame, fn: Callable[[dict, Any], Iterable[dict]], schema: str,
             setup: Callable[[], Any] | None = None,
             finish: Callable[[Any], Iterable[dict]] | None = None) -> DataFrame:
    """Apply ``fn(row, state)`` to every row; each call yields zero or more output rows.

    ``state`` is what ``setup()`` returned for the partition (None without
    ``setup``). Output rows are dicts with the columns of ``schema``.
    """
    columns = [part.strip().split()[0].strip("`") for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        for batch in batches:
            out = [produced for row in batch.to_dict("records") for produced in fn(row, state)]
            if out:
                yield pd.DataFrame(out, columns=columns)
        if finish:
            tail = list(finish(state))
            if tail:
                yield pd.DataFrame(tail, columns=columns)

    return df.mapInPandas(run, schema)


def flat_map_groups(df: DataFrame, procedure: type, schema: str, by: list[str], order: list[str]) -> DataFrame:
    """Run a procedure over the rows of each ``by`` group, in ``order``.

    ``procedure`` is a class in the form of Spark's table functions: one object
    per group, whose ``eval(row)`` is called for every row and whose optional
    ``terminate()`` is called after the last; both may yield any number of
    tuples with the columns of ``schema``. Since each row may depend on all
    before it, a group is one task's work; its rows stream through, so memory
    depends on what the procedure keeps, not on the size of the group.
    """
    return F.udtf(procedure, returnType=schema)(df.asTable().partitionBy(*by).orderBy(*order))
