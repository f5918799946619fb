"""Which keys each file of a table holds, so that a read by key ranges opens each file once.

The index has one row per file: its least and greatest key and its rows. Files
whose spans overlap belong to the same range, so ranges are disjoint and no
file is read for two of them. A table written in key order (as appends of a
serial key are) gives as many ranges as are asked for; one whose files all span
the same keys gives a single range. The index is as long as the list of files,
which Spark holds on the driver for every read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyhaul.sinks.files import append
from keyhaul.sources.tables import table_exists

FILE = "_metadata.file_path"
INDEX = "file string, min_key bigint, max_key bigint, n_rows bigint"


def key_index(table: DataFrame, key: str = "id", saved: str | None = None) -> DataFrame:
    """``file``, ``min_key``, ``max_key`` and ``n_rows`` of each file of ``table``, which must be read from files.

    Only the key column is read. With ``saved``, the index is kept in that folder, and only files that
    came since are read; files that are gone from the table are left out.
    """
    spark, files = table.sparkSession, F.col(FILE)
    k = F.col(key).cast("bigint")

    def spans(rows: DataFrame) -> DataFrame:
        return rows.groupBy(files.alias("file")).agg(
            F.min(k).alias("min_key"), F.max(k).alias("max_key"), F.count(F.lit(1)).alias("n_rows"))

    if saved is None:
        return spans(table)
    known = [r["file"] for r in spark.read.parquet(saved).select("file").collect()] if table_exists(spark, saved) else []
    present = [r["file"] for r in table.select(files.alias("file")).distinct().collect()] if known else []
    if not known or set(present) - set(known):
        append(spans(table.where(~files.isin(known)) if known else table).coalesce(1), saved)
    index = spark.read.schema(INDEX).parquet(saved).dropDuplicates(["file"])
    return index.where(F.col("file").isin(present)) if known else index


@dataclass
class FileRange:
    """Half-open range of keys ``start`` to ``end`` (None: open above) and the files that hold it."""

    start: int
    end: int | None = None
    n_rows: int = 0
    files: list[str] = field(default_factory=list)


def file_ranges(index: DataFrame, n_ranges: int) -> list[FileRange]:
    """At most ``n_ranges`` disjoint ranges covering all keys of ``index``, of about equally many rows each."""
    files = index.where("min_key is not null").orderBy("min_key", "max_key").collect()
    share = -(-sum(f["n_rows"] for f in files) // max(1, int(n_ranges)))
    ranges: list[FileRange] = []
    top = None
    for f in files:
        if top is None or (f["min_key"] > top and ranges[-1].n_rows >= share):
            if ranges:
                ranges[-1].end = f["min_key"]
            ranges.append(FileRange(f["min_key"]))
        ranges[-1].files.append(f["file"])
        ranges[-1].n_rows += f["n_rows"]
        top = f["max_key"] if top is None else max(top, f["max_key"])
    return ranges
