"""Tables stored as Parquet in a folder, one ``<name>.parquet`` file or folder each."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The tables a copy deployment works with: the source of names, the keyless
# target, the keyed change feed, the log of copy runs and the declared
# column definitions.
NAME_TABLES = ("name_source", "name_target", "name_changes", "copy_runs", "declared_columns")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
