"""Resolving a keyed change feed: deliveries, validity, winners and history.

A change feed row is ``change_id, id, op, first_name, changed_at,
received_at``. Rows that share a ``change_id`` are repeated deliveries of one
change and are identical. ``op`` is read trimmed and lower-cased; only
insert, update and delete are operations. Per key, changes are ordered by
event time ``changed_at`` and then by ``change_id``.

Per-key results use aggregates of ``max(struct(...))``: Spark combines them
map-side before the shuffle, so a key that holds a large share of the feed
reaches the reducer as one row per input partition. Ordered per-key results
(history, lateness) use the block helpers so a hot key is spread over many
tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyhaul.functions.rules import (INT32_MAX, INT32_MIN, is_valid_op, normalized_op)
from keyhaul.operators.blocks import (
    micros_between,
    next_row,
    ntz_micros,
    prior_max,
    split_busy_groups,
    with_order_blocks,
)
from keyhaul.operators.rows import flat_map_groups


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``, every column unchanged."""
    return changes.dropDuplicates(["change_id"])


def with_normalized_op(changes: DataFrame, out: str = "op_norm") -> DataFrame:
    return changes.withColumn(out, normalized_op("op"))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes with a valid op and a non-NULL id, with ``op_norm`` added."""
    norm = with_normalized_op(changes)
    return norm.where(is_valid_op(F.col("op_norm")) & F.col("id").isNotNull())


def winner(cols=("changed_at", "change_id", "op_norm", "first_name")) -> Column:
    """The greatest change by (changed_at, change_id), packed as a struct."""
    return F.max(F.struct(*[F.col(c) for c in cols]))


def latest_change_per_key(changes: DataFrame) -> DataFrame:
    """Per id, the winning valid change: latest ``changed_at``, then greatest ``change_id``.

    Deletes are kept. Repeated deliveries cannot change a maximum, so they
    need no separate pass.
    """
    w = valid_changes(changes).groupBy("id").agg(winner().alias("w"))
    return w.select("id", F.col("w.change_id").alias("change_id"), F.col("w.op_norm").alias("op"),
                    F.col("w.first_name").alias("first_name"), F.col("w.changed_at").alias("changed_at"))


def ambiguous_change_keys(changes: DataFrame) -> DataFrame:
    """Ids whose greatest ``changed_at`` is held by two or more distinct valid changes."""
    per_instant = (valid_changes(changes)
                   .groupBy("id", "changed_at")
                   .agg(F.count_distinct("change_id").alias("n")))
    last = per_instant.groupBy("id").agg(F.max(F.struct("changed_at", "n")).alias("last"))
    return (last.where(F.col("last.n") >= 2)
            .select("id", F.col("last.changed_at").alias("last_changed_at"),
                    F.col("last.n").cast("bigint").alias("n_changes")))


def first_deliveries(changes: DataFrame, cols=("id", "changed_at")) -> DataFrame:
    """One row per change_id with its earliest ``received_at`` and ``cols``."""
    first = (changes.groupBy("change_id")
             .agg(F.min(F.struct("received_at", *cols)).alias("d")))
    return first.select("change_id", *[F.col(f"d.{c}").alias(c) for c in cols],
                        F.col("d.received_at").alias("received_at"))


def _arrivals(changes: DataFrame) -> DataFrame:
    """Each change of an id once, with its first arrival and both times in microseconds."""
    return (changes.groupBy("id", "change_id").agg(F.min(F.struct("received_at", "changed_at")).alias("_d"))
            .select("id", "change_id", "_d.received_at", "_d.changed_at")
            .withColumn("_recv_us", ntz_micros("received_at"))
            .withColumn("_chg_us", ntz_micros("changed_at")))


def late_changes(changes: DataFrame, max_group_rows: int = 1_000_000) -> DataFrame:
    """Changes that arrived after a newer change to the same id had already arrived.

    Per id, the greatest ``changed_at`` over changes received strictly
    earlier is a running maximum in arrival order. Lateness is that maximum
    minus this change's ``changed_at``.

    The feed is shuffled once, by id: repeated deliveries meet in the same
    partition and are collapsed there. Ids with more than ``max_group_rows``
    deliveries are first combined to one row per arrival time, and those rows
    are ordered in blocks, so neither a hot id nor a bulk load under one
    timestamp lands in one task.
    """
    rows = changes.where(F.col("id").isNotNull()).select("id", "change_id", "changed_at", "received_at")
    ordinary, busy, n_busy = split_busy_groups(rows, ["id"], max_group_rows)
    earlier = Window.partitionBy("id").orderBy("_recv_us").rangeBetween(Window.unboundedPreceding, -1)
    d = _arrivals(ordinary.repartition("id")).withColumn("_prior_us", F.max("_chg_us").over(earlier))
    if busy is not None:
        arrived = _arrivals(busy)
        times = with_order_blocks(arrived.groupBy("id", "_recv_us").agg(F.max("_chg_us").alias("_top_us")),
                                  ["id", "_recv_us"], max_group_rows, n_rows=n_busy)
        prior = prior_max(times, by=["id"], order="_recv_us", value="_top_us", block="_block", out="_prior_us")
        d = d.unionByName(arrived.join(prior.select("id", "_recv_us", "_prior_us"), ["id", "_recv_us"]))
    return (d.where(F.col("_prior_us") > F.col("_chg_us"))
            .select("change_id", "id", "changed_at", "received_at",
                    (F.col("_prior_us") - F.col("_chg_us")).cast("bigint").alias("lateness_us")))


def op_mix_by_day(changes: DataFrame) -> DataFrame:
    """Per arrival day and normalised op, the distinct changes; other ops count as 'invalid'."""
    op = normalized_op("op")
    label = F.when(is_valid_op(op), op).otherwise(F.lit("invalid"))
    return (changes.groupBy(F.to_date("received_at").alias("day"), label.alias("op"))
            .agg(F.count_distinct("change_id").alias("n_changes")))


def change_lag_by_day(changes: DataFrame) -> DataFrame:
    """Per arrival day: distinct changes, mean and greatest lag in seconds."""
    d = first_deliveries(changes)
    lag_s = micros_between("changed_at", "received_at") / F.lit(1e6)
    return (d.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.avg(lag_s).alias("avg_lag_s"),
                 F.max(lag_s).cast("double").alias("max_lag_s")))


def name_history_versions(changes: DataFrame, max_group_rows: int = 1_000_000) -> DataFrame:
    """Each insert or update as a version of its id's name with a validity interval.

    ``valid_to`` is the ``changed_at`` of the next valid change of the id
    (deletes included) in (changed_at, change_id) order, NULL for the last.
    One shuffle by id both collapses repeated deliveries and feeds the
    ordered pass. Ids with more than ``max_group_rows`` deliveries are
    ordered in blocks along (changed_at, change_id).
    """
    order = ["changed_at", "change_id"]
    rows = valid_changes(changes).select("id", *order, "op_norm", "first_name")
    ordinary, busy, n_busy = split_busy_groups(rows, ["id"], max_group_rows)
    v = (ordinary.repartition("id").dropDuplicates(["id", "change_id"])
         .withColumn("valid_to", F.lead("changed_at").over(Window.partitionBy("id").orderBy(*order))))
    if busy is not None:
        blocks = with_order_blocks(busy.dropDuplicates(["id", "change_id"]), ["id", *order], max_group_rows,
                                   n_rows=n_busy)
        following = next_row(blocks, by=["id"], order=order, carry=[], block="_block", out="_next")
        v = v.unionByName(following.select(*rows.columns, F.col("_next.changed_at").alias("valid_to")))
    return (v.where(F.col("op_norm").isin("insert", "update"))
            .select("change_id", "id", "first_name", F.col("changed_at").alias("valid_from"), "valid_to"))


BUNDLE = "id bigint, opened_at timestamp_ntz, n_changes bigint, change_id bigint, op string, first_name string"


def bundles(minutes: int) -> type:
    """A procedure that bundles a key's changes: a change opens a bundle, which takes all changes of the next ``minutes``."""
    length = _dt.timedelta(minutes=int(minutes))

    class Bundles:
        def __init__(self):
            self.opened, self.n, self.last = None, 0, None

        def eval(self, change):
            if self.opened is None or change["changed_at"] - self.opened >= length:
                yield from self.terminate()
                self.opened, self.n = change["changed_at"], 0
            self.n, self.last = self.n + 1, change

        def terminate(self):
            if self.opened is not None:
                last = self.last
                yield last["id"], self.opened, self.n, last["change_id"], last["op"], last["first_name"]

    return Bundles


def changes_by_key(changes: DataFrame, procedure: type, schema: str) -> DataFrame:
    """Run ``procedure`` (see ``flat_map_groups``) over each key's valid changes by (changed_at, change_id).

    Each change comes once, as a row with ``id``, ``change_id``, ``changed_at``, ``op`` (normalised) and ``first_name``.
    """
    rows = valid_changes(changes).select("id", "change_id", "changed_at", F.col("op_norm").alias("op"), "first_name")
    return flat_map_groups(rows.dropDuplicates(["id", "change_id"]), procedure, schema, ["id"], ["changed_at", "change_id"])


def state_as_of(changes: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """Every id's name as of ``as_of``: the last valid change at or before it, deletes absent.

    ``as_of`` is a wall-clock instant, like the feed's timestamps; a
    ``datetime`` is taken as written, whatever the session's time zone.
    """
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.replace(tzinfo=None).isoformat(sep=" ")
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    w = (valid_changes(changes).where(F.col("changed_at") <= cutoff)
         .groupBy("id").agg(winner().alias("w")))
    return (w.where(F.col("w.op_norm") != "delete")
            .select("id", F.col("w.first_name").alias("first_name")))


def change_counts_per_key(changes: DataFrame) -> DataFrame:
    """Distinct changes per non-NULL id, every op counted."""
    return (changes.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count_distinct("change_id").alias("n_changes")))


def top_changed_keys(changes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ids with most distinct changes, ties by smaller id, with their share.

    Only ``k`` rows are ever ordered on one task (a top-k per partition, then
    a merge of those); the total is a scalar subquery.
    """
    counts = change_counts_per_key(changes)
    total = counts.agg(F.sum("n_changes")).scalar()
    top = counts.orderBy(F.col("n_changes").desc(), F.col("id").asc()).limit(int(k))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_changes").desc(), F.col("id").asc())))
    return ranked.select(F.col("rank").cast("int"), "id", F.col("n_changes").cast("bigint"),
                         (F.col("n_changes") / total).cast("double").alias("share"))


def orphan_changes(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Valid updates and deletes whose id matches no row of ``target``."""
    held = target.where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias("id")).distinct()
    aimed = distinct_changes(valid_changes(changes).where(F.col("op_norm").isin("update", "delete")))
    return (aimed.join(held, on="id", how="left_anti")
            .select("change_id", "id", F.col("op_norm").alias("op")))


def change_failure(max_name_length: int = 1000, names_of_all_ops: bool = False) -> Column:
    """The first rule a change breaks, NULL when it can be applied.

    In order: 'null_id', 'bad_op', 'id_out_of_range', and 'name_too_long' for
    an insert or update whose name exceeds ``max_name_length`` code points
    (for every op when ``names_of_all_ops`` is set, as a merge that stores
    the name requires).
    """
    op = normalized_op("op")
    long_name = F.length("first_name") > F.lit(max_name_length)
    if not names_of_all_ops:
        long_name = op.isin("insert", "update") & long_name
    return (F.when(F.col("id").isNull(), F.lit("null_id"))
            .when(~is_valid_op(op), F.lit("bad_op"))
            .when(~F.col("id").between(F.lit(INT32_MIN), F.lit(INT32_MAX)), F.lit("id_out_of_range"))
            .when(long_name, F.lit("name_too_long")))


def bad_changes(changes: DataFrame, max_name_length: int = 1000) -> DataFrame:
    """Distinct changes that cannot be applied, all columns plus ``reason``."""
    failure = change_failure(max_name_length)
    return distinct_changes(changes.where(failure.isNotNull())).withColumn("reason", failure)


def rejected_changes(changes: DataFrame, max_name_length: int = 1000) -> DataFrame:
    """Distinct changes a merge sets aside, all columns plus ``reason``."""
    failure = change_failure(max_name_length, names_of_all_ops=True)
    return distinct_changes(changes.where(failure.isNotNull())).withColumn("reason", failure)


def applicable_changes(changes: DataFrame, max_name_length: int = 1000) -> DataFrame:
    """Changes a merge can apply, with ``op_norm`` added."""
    return (with_normalized_op(changes)
            .where(change_failure(max_name_length, names_of_all_ops=True).isNull()))


def merge_winners(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply one winning change per id to a keyless target.

    A delete removes every target row of its id; an insert or update
    replaces all rows of its id by one row. Rows of other ids, NULL-id rows
    and their repeats stay as they are. NULL-id rows never match a change,
    so they bypass the join instead of all hashing to one partition.
    """
    rows = target.select(F.col("id").cast("int").alias("id"), "first_name")
    keyed = rows.where(F.col("id").isNotNull())
    untouched = keyed.join(winners.select(F.col("id").cast("int").alias("id")), on="id", how="left_anti")
    kept = (winners.where(F.col("op_norm") != "delete")
            .select(F.col("id").cast("int").alias("id"), "first_name"))
    return untouched.unionByName(rows.where(F.col("id").isNull())).unionByName(kept)


def change_winners(changes: DataFrame, max_name_length: int = 1000) -> DataFrame:
    """Per id, the latest applicable change: ``id, op_norm, first_name, changed_at, change_id``."""
    w = (applicable_changes(changes, max_name_length)
         .groupBy("id").agg(winner().alias("w")))
    return w.select("id", F.col("w.op_norm").alias("op_norm"), F.col("w.first_name").alias("first_name"),
                    F.col("w.changed_at").alias("changed_at"), F.col("w.change_id").alias("change_id"))


def apply_changes(target: DataFrame, changes: DataFrame, max_name_length: int = 1000) -> DataFrame:
    """The target after merging the change feed; applying it twice equals once."""
    return merge_winners(target, change_winners(changes, max_name_length))


def merge_preview(target: DataFrame, changes: DataFrame, max_name_length: int = 1000) -> DataFrame:
    """What merging the feed would do, before anything is written.

    Per action, the keys and the target rows it touches: 'insert' (a winning
    insert or update for a key the target lacks), 'replace' (for a key it
    holds), 'delete' (a winning delete for a held key) and 'noop_delete' (a
    winning delete for a key it lacks).
    """
    held = (target.where(F.col("id").isNotNull())
            .groupBy(F.col("id").cast("bigint").alias("id")).agg(F.count(F.lit(1)).alias("n_target")))
    joined = change_winners(changes, max_name_length).join(held, on="id", how="left")
    n_target = F.coalesce(F.col("n_target"), F.lit(0))
    action = (F.when((F.col("op_norm") == "delete") & (n_target > 0), F.lit("delete"))
              .when(F.col("op_norm") == "delete", F.lit("noop_delete"))
              .when(n_target > 0, F.lit("replace"))
              .otherwise(F.lit("insert")))
    return (joined.groupBy(action.alias("action"))
            .agg(F.count(F.lit(1)).alias("n_keys"), F.sum(n_target).cast("bigint").alias("n_target_rows")))
