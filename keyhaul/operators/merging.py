"""Merging a table with changes: two sides that both moved on, and one side day by day.

Both group everything known about an id once, by aggregates that Spark
combines before the shuffle, so an id with very many changes is no burden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyhaul.functions.letters import h_count
from keyhaul.operators.changes import applicable_changes, valid_changes, winner


def _state(present: Column, name: Column) -> Column:
    """An id's state on one side: whether it is there, and its name, which may be NULL."""
    return F.struct(present.alias("is_present"), F.when(present, name).alias("first_name"))


def two_way_states(source: DataFrame, target: DataFrame, changes: DataFrame) -> DataFrame:
    """Per id that changed since ``target`` was copied: the ``outcome`` and the states of all three sides.

    One side has become ``source``; the other took ``changes``. ``outcome`` is
    'source' or 'feed' if only that side changed the id, 'both' if both brought
    it to the same state, else 'conflict'. An id with several names in
    ``target`` has no state there, so any state differs from it.
    """
    key, name = F.col("id").cast("bigint").alias("id"), F.struct("first_name")
    sides = {"source": source.select(key, name.alias("source")), "target": target.select(key, name.alias("target")),
             "feed": valid_changes(changes).select(key, F.struct("changed_at", "change_id", "op_norm", "first_name").alias("feed"))}
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides.values())
    found = rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("source").alias("s"), F.min("target").alias("t"), F.max("target").alias("t_last"), F.max("feed").alias("f"))
    one_name = F.col("t").eqNullSafe(F.col("t_last"))
    found = found.select(
        "id", _state(F.col("s").isNotNull(), F.col("s.first_name")).alias("source"),
        F.when(one_name, _state(F.col("t").isNotNull(), F.col("t.first_name"))).alias("target"),
        F.when(F.col("f").isNotNull(), _state(F.col("f.op_norm") != "delete", F.col("f.first_name"))).alias("feed"))
    by_source = ~F.col("source").eqNullSafe(F.col("target"))
    by_feed = F.col("feed").isNotNull() & ~F.col("feed").eqNullSafe(F.col("target"))
    outcome = (F.when(by_source & by_feed, F.when(F.col("source") == F.col("feed"), "both").otherwise("conflict"))
               .when(by_source, "source").when(by_feed, "feed"))
    return found.withColumn("outcome", outcome).where(F.col("outcome").isNotNull())


def merged_states(states: DataFrame) -> DataFrame:
    """``id, outcome, is_present, first_name``: the state each changed id is merged to; NULL for conflicts."""
    merged = F.when(F.col("outcome") == "feed", F.col("feed")).when(F.col("outcome") != "conflict", F.col("source"))
    return states.select("id", "outcome", merged["is_present"].alias("is_present"), merged["first_name"].alias("first_name"))


def merged_rows(target: DataFrame, merged: DataFrame) -> DataFrame:
    """The merged table: settled ids in their merged state, all others, conflicts too, as in ``target``."""
    settled = merged.where(F.col("outcome") != "conflict")
    rows = target.select(F.col("id").cast("bigint").alias("id"), "first_name")
    kept = rows.where(F.col("id").isNotNull()).join(settled.select("id"), "id", "left_anti")
    return kept.unionByName(rows.where(F.col("id").isNull())).unionByName(settled.where("is_present").select("id", "first_name"))


def letter_report_by_day(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Per day of arrival: rows of the target, names with a lowercase 'h' and all such letters, once its changes are merged.

    No day's target is built. A day only matters to the ids whose winning
    change it brings: what their rows add to the totals replaces what they
    added before, and the differences are summed up over the days.
    """
    parts = ["n_rows", "n_positive", "h_total"]

    def added(name: str, present: Column) -> list[Column]:
        h = F.coalesce(h_count(name), F.lit(0))
        return [F.when(present, value).otherwise(0).cast("bigint").alias(part)
                for part, value in zip(parts, (F.lit(1), (h > 0).cast("int"), h), strict=True)]

    base = target.select(F.col("id").cast("bigint").alias("id"), *added("first_name", F.lit(True)))
    days = changes.select(F.to_date("received_at").alias("day")).distinct()
    winners = applicable_changes(changes).groupBy("id", F.to_date("received_at").alias("day")).agg(winner().alias("w"))
    history = Window.partitionBy("id").orderBy("day")
    winners = winners.withColumn("w", F.max("w").over(history.rowsBetween(Window.unboundedPreceding, 0)))
    states = winners.select("id", "day", *added("w.first_name", F.col("w.op_norm") != "delete"))
    held = base.join(winners.select("id").distinct(), "id", "left_semi").groupBy("id").agg(*[F.sum(p).alias(f"{p}_before") for p in parts])
    steps = states.select("id", "day", *parts, *[F.lag(p).over(history).alias(f"{p}_last") for p in parts]).join(held, "id", "left")
    steps = steps.select("day", *[(F.col(p) - F.coalesce(f"{p}_last", f"{p}_before", F.lit(0))).alias(p) for p in parts])
    by_day = days.join(steps.groupBy("day").agg(*[F.sum(p).alias(p) for p in parts]), "day", "left")
    start = base.agg(*[F.coalesce(F.sum(p), F.lit(0)).alias(f"{p}_start") for p in parts])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return by_day.select("day", *[(F.coalesce(F.sum(p).over(so_far), F.lit(0)) + start.select(f"{p}_start").scalar()).cast("bigint").alias(p)
                                  for p in parts])
