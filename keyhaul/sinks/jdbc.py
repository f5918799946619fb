"""Writing to a relational database through Spark's JDBC writer.

Each partition opens one connection and inserts its rows in batches of
``batch_size`` within one transaction, so a failed task leaves none of its
rows behind; a retried or re-run job can still append the same rows twice,
as any keyless append can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyhaul.functions.rules import DeclaredColumn, declared_schema


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``; columns bind by name, so rename to the table's names first."""
    (df.write.mode("append").option("batchsize", int(batch_size))
     .jdbc(url, table, properties=dict(properties or {})))


def ensure_jdbc_table(spark: SparkSession, url: str, table: str, columns: list[DeclaredColumn],
                      properties: dict[str, str] | None = None) -> None:
    """Create ``table`` with the declared column types, lengths and nullability if it is absent.

    An existing table and its rows are left untouched (save mode ``ignore``).
    """
    types = ", ".join(f"{c.name} {c.ddl}" for c in columns)
    (spark.createDataFrame([], declared_schema(columns)).write.mode("ignore")
     .option("createTableColumnTypes", types)
     .jdbc(url, table, properties=dict(properties or {})))
