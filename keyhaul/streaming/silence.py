"""Busy keys that fall silent while the change feed streams.

A key falls silent at ``t`` when it changed then, at least ``busy`` of its
changes lie in the day before (``t`` included), and no other follows within
``silence``. The stream keeps the changes in keyed state and sets a timer for
the end of the next silence that has begun: the timer reports the key without
waiting for its next change. A change that arrives late is set in its place,
and reports that it disproves or alters are sent again, so the last report on
each ``t`` holds.

State is kept per span of time and share of the keys, not per key: feeds have
millions of keys with a change or two each, and every group costs a few calls
between Python and the state store. Cutting by time as well spreads the changes
of a hot key over many groups. A change near the edge of a span also goes to
the next one, so that each group can judge its own span alone.

The clock that runs the timers is the latest time of arrival so far. It only
says when a silence has ended: no change is too late to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from keyhaul.operators.blocks import duration_micros, ntz_micros
from keyhaul.sinks.files import committed_units, read_units, write_once
from keyhaul.streaming.jobs import StreamRun, event_time

DAY = duration_micros("1 day")
# Into how many shares the keys are dealt; a stream keeps the number it started with.
SHARES = 64
REPORT = "id bigint, at bigint, n_changes bigint, is_silent boolean"
SILENT = "id bigint, silent_since timestamp_ntz, n_changes bigint"
# Timers need state that is kept in RocksDB.
STATE = {"spark.sql.streaming.stateStore.providerClass":
         "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def span_micros(silence: int) -> int:
    """Length of the spans of time: long enough that only one change in four also bears on a neighbouring span."""
    return 4 * (DAY + silence)


class SilenceWatch(StatefulProcessor):
    """Per span of time and share of the keys: its changes, its open reports, and a timer for the next silence to end."""

    def __init__(self, busy: int, silence: int):
        self.busy, self.silence = busy, silence

    def init(self, handle) -> None:
        self.handle = handle
        # Rows of three 64-bit integers: id, time and number of each change in ascending order; id, time and count of each report.
        self.changes = handle.getValueState("changes", "packed binary")
        self.reports = handle.getValueState("reports", "packed binary")

    def close(self) -> None:
        pass

    @staticmethod
    def _load(state) -> np.ndarray:
        return np.frombuffer((state.get() or (b"",))[0], np.int64).reshape(-1, 3)

    def _silences(self, changes: np.ndarray, span: int) -> np.ndarray:
        """Id, time and count of every silence of a busy key that begins in ``span``, ended or not."""
        ids, at = changes[:, 0], changes[:, 1]
        same = ids[1:] == ids[:-1]
        followed = np.append(same & (at[1:] <= at[:-1] + self.silence), False)
        last = np.flatnonzero(~followed & (at // span_micros(self.silence) == span))
        # Numbers that ascend with (id, time) find the first change of the day before each silence.
        times, place = np.unique(at, return_inverse=True)
        base = np.append(0, np.cumsum(~same)) * len(times)
        first = np.searchsorted(base + place, base[last] + np.searchsorted(times, at[last] - DAY))
        found = np.column_stack([ids[last], at[last], last + 1 - first])
        return found[found[:, 2] >= self.busy]

    def _judge(self, changes: np.ndarray, span: int, now: int) -> pd.DataFrame:
        """Reports that are new, altered or withdrawn at ``now``; sets the timer for the next silence to end."""
        begun = self._silences(changes, span)
        due = (begun[:, 1] + self.silence) // 1000 + 1  # the first millisecond after the silence
        if (due > now).any():
            self.handle.registerTimer(int(due[due > now].min()))
        told = {(key, at): n for key, at, n in self._load(self.reports).tolist()}
        silent = {(key, at): n for key, at, n in begun[due <= now].tolist()}
        out = [(*moment, n, True) for moment, n in silent.items() if told.get(moment) != n]
        out += [(*moment, n, False) for moment, n in told.items() if moment not in silent]
        if out:
            self.reports.update((begun[due <= now].tobytes(),))
        return pd.DataFrame(out, columns=["id", "at", "n_changes", "is_silent"])

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self._load(self.changes)
        changes = np.concatenate([held, *(frame[["id", "at", "change_id"]].to_numpy(np.int64) for frame in rows)])
        changes = changes[np.lexsort(changes.T[::-1])]
        changes = changes[np.append(True, (changes[1:] != changes[:-1]).any(axis=1))]
        if len(changes) > len(held):
            self.changes.update((changes.tobytes(),))
            yield self._judge(changes, key[0], timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs())
        yield self._judge(self._load(self.changes), key[0], now)


def silent_keys_stream(changes: DataFrame, run: StreamRun, busy: int = 3, silence: str = "6 hours"
                       ) -> tuple[StreamingQuery, StreamingQuery]:
    """Watch the feed for busy keys that fall silent; two queries on it.

    The first writes the reports of each micro-batch to ``out_dir/reports``, the
    second the latest event time so far to ``out_dir/clock``;
    ``read_silent_keys`` puts them together.
    """
    spark, quiet = changes.sparkSession, duration_micros(silence)
    timed = changes.select("id", "change_id", ntz_micros("changed_at").alias("at"), event_time("received_at").alias("arrived"))
    # Changes without an id belong to no span; they only move the clock.
    # ``arrived`` drives the clock and goes no further: Spark drops rows behind the clock where it finds that column.
    # A change can end the silences that began up to ``quiet`` before it, and counts for those of the day after it.
    length = F.lit(span_micros(quiet))
    first, last = (F.call_function("div", at - F.pmod(at, length), length) for at in (F.col("at") - F.lit(quiet), F.col("at") + F.lit(DAY)))
    spread = timed.withWatermark("arrived", "0 seconds").select(
        F.explode(F.when(F.col("id").isNotNull(), F.sequence(first, last))).alias("span"),
        F.pmod(F.xxhash64("id"), F.lit(SHARES)).alias("share"), "id", "at", "change_id")
    reports = spread.groupBy("span", "share").transformWithStateInPandas(
        SilenceWatch(int(busy), quiet), outputStructType=REPORT, outputMode="Update", timeMode="EventTime")

    def write(name: str):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            write_once(batch.withColumn("batch", F.lit(batch_id).cast("bigint")), f"{run.out_dir}/{name}/batch={batch_id}")
        return write_batch

    before = {name: spark.conf.get(name, None) for name in STATE}
    for name, value in STATE.items():
        spark.conf.set(name, value)
    try:
        watch = StreamRun(f"{run.checkpoint}/reports", run.out_dir, run.available_now, run.interval).start(
            reports.writeStream.outputMode("update").foreachBatch(write("reports")))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    clock = StreamRun(f"{run.checkpoint}/clock", run.out_dir, run.available_now, run.interval).start(
        changes.agg(F.max("changed_at").alias("latest")).writeStream.outputMode("complete").foreachBatch(write("clock")))
    return watch, clock


def read_silent_keys(spark: SparkSession, out_dir: str, silence: str = "6 hours") -> DataFrame:
    """``id``, ``silent_since`` and ``n_changes`` of every silence found so far, as last reported."""
    if not committed_units(spark, f"{out_dir}/clock"):
        return spark.createDataFrame([], SILENT)
    clock = read_units(spark, f"{out_dir}/clock", "latest timestamp_ntz, batch bigint").agg(F.max("latest")).scalar()
    last = read_units(spark, f"{out_dir}/reports", f"{REPORT}, batch bigint").groupBy("id", "at").agg(
        F.max_by(F.struct("n_changes", "is_silent"), "batch").alias("last"))
    ended = F.col("at") + F.lit(duration_micros(silence)) < ntz_micros(clock)
    since = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (F.col("at") / F.lit(1_000_000)).cast("decimal(18,6)"))
    return last.where(F.col("last.is_silent") & ended).select("id", since.alias("silent_since"), F.col("last.n_changes").alias("n_changes"))


def silent_keys(changes: DataFrame, busy: int = 3, silence: str = "6 hours") -> DataFrame:
    """The same silences from one calculation over the whole feed."""
    span = duration_micros(silence)
    latest = changes.agg(F.max("changed_at")).scalar()
    times = (changes.where(F.col("id").isNotNull()).dropDuplicates(["id", "change_id"])
             .groupBy("id", "changed_at").agg(F.count(F.lit(1)).alias("n")).withColumn("at", ntz_micros("changed_at")))
    key = Window.partitionBy("id").orderBy("at")
    found = times.select("id", F.col("changed_at").alias("silent_since"), "at",
                         F.sum("n").over(key.rangeBetween(-DAY, 0)).alias("n_changes"), F.lead("at").over(key).alias("following"))
    quiet = F.col("following").isNull() | (F.col("following") > F.col("at") + span)
    return found.where((F.col("n_changes") >= int(busy)) & quiet & (F.col("at") + span < ntz_micros(latest))).select(
        "id", "silent_since", "n_changes")
