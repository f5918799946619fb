"""Writing tables as Parquet folders.

Appends go through Spark's file commit protocol: task output is promoted
only when the job commits, so a failed or stopped job adds no rows and a
retried task never adds its rows twice. Rewrites always go to a new path and
never to the folder being read, and nothing here deletes existing output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyhaul.functions.rules import DeclaredColumn, cast_to_declared, declared_schema
from keyhaul.sources.tables import table_exists

# Beginning of the names of the folders that attempts at one unit of work write.
ATTEMPT = "attempt-"


def append(df: DataFrame, path: str) -> None:
    """Append ``df``'s rows to the Parquet folder ``path`` (created if absent)."""
    df.write.mode("append").parquet(path)


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, which must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _success_files(spark: SparkSession, *patterns: str) -> list[tuple[int, str]]:
    """(time, folder) of every committed write that matches one of ``patterns``, oldest first."""
    jvm, found = spark.sparkContext._jvm, []
    for pattern in patterns:
        marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
        files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found += [(f.getModificationTime(), f.getPath().getParent().toString()) for f in files.globStatus(marks) or []]
    return sorted(found)


def committed_folder(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the rows of the unit of work ``path``; None if no attempt at it was committed.

    That is the first attempt whose ``_SUCCESS`` file is there, or ``path``
    itself if the rows were written straight into it.
    """
    found = _success_files(spark, path, f"{path}/{ATTEMPT}*")
    return found[0][1] if found else None


def committed_units(spark: SparkSession, root: str) -> dict[str, str]:
    """Per committed unit of work below ``root``, its name and the folder with its rows."""
    units: dict[str, str] = {}
    for _, folder in _success_files(spark, f"{root}/*", f"{root}/*/{ATTEMPT}*"):
        parts = folder.split("/")
        units.setdefault(parts[-2] if parts[-1].startswith(ATTEMPT) else parts[-1], folder)
    return units


def write_once(df: DataFrame, path: str) -> str:
    """Write ``df`` as the unit of work ``path``, unless an earlier attempt at it was committed.

    For outputs named after a unit of work (a run, a micro-batch) that may be
    started again after a stop. Every attempt writes a folder of its own below
    ``path``; Spark adds its ``_SUCCESS`` file last, and readers follow only
    folders that have one. So an attempt stopped anywhere, halfway through its
    commit too, leaves nothing that counts, and the next one needs no clearing
    up. Returns the folder that holds the rows.
    """
    spark = df.sparkSession
    if committed_folder(spark, path) is None:
        df.write.mode("errorifexists").parquet(f"{path}/{ATTEMPT}{uuid.uuid4().hex}")
    return committed_folder(spark, path)


def read_units(spark: SparkSession, root: str, schema: str | StructType) -> DataFrame:
    """The rows of all committed units of work below ``root``, each unit once."""
    folders = sorted(committed_units(spark, root).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_lines(df: DataFrame, path: str) -> None:
    """Write a one-string-column DataFrame as text, one line per row."""
    if len(df.columns) != 1:
        raise ValueError("text output takes exactly one column")
    df.write.mode("errorifexists").text(path)


def ensure_declared_table(spark: SparkSession, path: str, columns: list[DeclaredColumn]) -> bool:
    """Create an empty table with the declared columns at ``path`` if none exists.

    An existing table is left untouched. Lengths and nullability, which
    Parquet columns do not carry, are kept in the column metadata (see
    ``table_declaration``). Returns whether it was created.
    """
    if table_exists(spark, path):
        return False
    empty = spark.createDataFrame([], declared_schema(columns))
    cast_to_declared(empty, columns).write.mode("errorifexists").parquet(path)
    return True


def stage_copy(spark: SparkSession, source_path: str, path: str) -> str:
    """Copy the table at ``source_path`` below ``path``, unless an earlier run did; the folder a job can append to."""
    return write_once(spark.read.parquet(source_path), path)
