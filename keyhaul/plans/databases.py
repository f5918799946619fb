"""Jobs over whole databases: loading into a target with its own keys, and splitting by region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyhaul.plans.loads import stage
from keyhaul.sinks.files import append, write_new
from keyhaul.sources.tables import table_exists


def with_new_keys(rows: DataFrame, table_path: str, key: str, out: str) -> DataFrame:
    """Add ``out``: a positive key above every ``key`` of the table at ``table_path``, different for each row."""
    spark = rows.sparkSession
    top = spark.read.parquet(table_path).agg(F.max(key)).first()[0] if table_exists(spark, table_path) else None
    return rows.withColumn(out, F.monotonically_increasing_id() + F.lit((top or 0) + 1))


def load_customers_and_orders(customers: DataFrame, orders: DataFrame, target: str, out_dir: str) -> DataFrame:
    """Append customers and their orders to the tables in ``target`` under keys that the target assigns.

    New keys are staged once in ``out_dir`` before anything refers to them,
    so a task that runs again cannot give a row another key. An order whose
    customer is missing is loaded with a NULL customer. Returns each order's
    given and new keys.
    """
    customer_table, order_table = f"{target}/customer", f"{target}/orders"
    people = stage(with_new_keys(customers, customer_table, "c_custkey", "customer_id"), f"{out_dir}/customers")
    numbered = stage(with_new_keys(orders, order_table, "o_orderkey", "order_id"), f"{out_dir}/numbered")
    keys = people.select(F.col("c_custkey").alias("o_custkey"), "customer_id")
    placed = stage(numbered.join(keys, "o_custkey", "left"), f"{out_dir}/orders")
    append(people.withColumn("c_custkey", F.col("customer_id")).select(customers.columns), customer_table)
    append(placed.withColumn("o_orderkey", F.col("order_id")).withColumn("o_custkey", F.col("customer_id"))
           .select(orders.columns), order_table)
    return placed.select("o_orderkey", "order_id", "o_custkey", "customer_id")


def _follow(rows: DataFrame, by: str, parents: DataFrame, key: str) -> DataFrame:
    """``rows`` with the ``region_key`` of the parent whose ``key`` equals ``by``; NULL where there is none."""
    return rows.join(parents.select(F.col(key).alias(by), "region_key"), by, "left").select(*rows.columns, "region_key")


def _named_by(rows: DataFrame, key: str, lines: DataFrame, by: str) -> DataFrame:
    """``rows`` once for each region with a line that names them; those no line names in the remainder."""
    return _follow(rows, key, lines.where(F.col(by).isNotNull()).select(by, "region_key").distinct(), by)


def split_by_region(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write seven related tables as one database per region, and count their rows.

    Each table is written to ``out_dir/<table>`` with a folder per
    ``region_key``; the folders of one region are a database in which every
    row that another row names is present. Rows whose region cannot be found
    go to the remainder, where ``region_key`` is NULL. A customer follows its
    nation, an order its customer, a line its order; parts and suppliers go
    wherever a line names them; nations and regions go everywhere.
    """
    spark = tables["region"].sparkSession
    # One database per region: the list is as long as the list of databases to write.
    regions = [row[0] for row in tables["region"].select("r_regionkey").distinct().collect() if row[0] is not None]
    kind = tables["region"].schema["r_regionkey"].dataType
    known = tables["region"].select(F.col("r_regionkey").alias("n_regionkey"), F.col("r_regionkey").alias("region_key"))
    nations = tables["nation"].join(known.distinct(), "n_regionkey").groupBy("n_nationkey").agg(
        F.min("region_key").alias("region_key"))

    def write(name: str, rows: DataFrame) -> DataFrame:
        write_new(rows, f"{out_dir}/{name}", partition_by=["region_key"])
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}")

    customers = write("customer", _follow(tables["customer"], "c_nationkey", nations, "n_nationkey"))
    orders = write("orders", _follow(tables["orders"], "o_custkey", customers, "c_custkey"))
    lines = write("lineitem", _follow(tables["lineitem"], "l_orderkey", orders, "o_orderkey"))
    parts = write("part", _named_by(tables["part"], "p_partkey", lines, "l_partkey"))
    suppliers = write("supplier", _named_by(tables["supplier"], "s_suppkey", lines, "l_suppkey"))
    everywhere = F.explode(F.array(*[F.lit(r).cast(kind) for r in [*regions, None]]))
    for name in ("nation", "region"):
        write(name, tables[name].withColumn("region_key", everywhere))

    written = {"customer": customers, "orders": orders, "lineitem": lines, "part": parts, "supplier": suppliers}
    counts = spark.createDataFrame([(r, name, 0) for r in [*regions, None] for name in written],
                                   "region_key int, table_name string, n_rows bigint")
    for name, rows in written.items():
        counts = counts.unionAll(rows.groupBy("region_key").agg(F.count(F.lit(1)).alias("n_rows"))
                                 .select(F.col("region_key").cast("int"), F.lit(name), "n_rows"))
    return counts.groupBy("region_key", "table_name").agg(F.sum("n_rows").alias("n_rows"))
