"""Structured Streaming pipelines.

Each ``start_*`` function takes a streaming DataFrame and starts a checkpointed query.

* Ingest streams (readings, weather, mode events) use ``foreachBatch`` and append only
  keys the target table does not hold yet.  The de-duplication state is the table
  itself (read back only for the day partitions a batch touches), so it does not grow
  in executor memory, a copy arriving days later is still dropped, and a batch replayed
  after a failure appends nothing twice.
* Per-site state (valve register, failsafe latch, thermostat status) lives in a table
  hash-partitioned into buckets by site; a batch rewrites only the buckets it touches.
* The daily log uses the file sink, whose commit log makes appends exactly-once.
* The windowed tick average keeps the readings of each open window as state and emits
  the window once, when arrivals have passed its close.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from hearth.operators import modes as mode_ops
from hearth.operators import register as reg_ops
from hearth.operators import reports as rep
from hearth.sources import readings as rd
from hearth.sources import weather as wx
from hearth.sources.tables import (
    CHANNELS, FLAGS, LOG_DOUBLES, OUTPUTS, append_missing, nan_to_null, table_exists, with_nan_as_null,
)

STATE_BUCKETS = 64


def _writer(stream: DataFrame, checkpoint: str, trigger: dict | None):
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "10 seconds"}))


def _foreach(stream: DataFrame, checkpoint: str, trigger: dict | None,
             handler: Callable[[DataFrame, int], None]) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return _writer(stream, checkpoint, trigger).foreachBatch(run).start()


def start_ingest_readings(stream: DataFrame, sites: DataFrame, table: str, quarantine: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Clean readings appended by day; one row per (site_id, ts), earliest copy kept."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = rd.ingest_readings(batch, sites)
        append_missing(good, table, ["site_id", "ts"], by_day=True)
        bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine)

    return _foreach(stream, checkpoint, trigger, handle)


def start_ingest_weather(stream: DataFrame, sites: DataFrame, observations: str, errors: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Observations (first valid attempt per poll) and quarantined invalid attempts, both
    partitioned by ``day``, the date of ``polled_at``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both tables are partitioned by the poll's day, so the key check of a batch reads
        # only the days it touches.
        day = F.to_date("polled_at").alias("day")
        append_missing(wx.weather_observations(batch, sites).select("*", day), observations,
                       ["site_id", "polled_at"], by_day=True)
        append_missing(wx.weather_payload_errors(batch, sites).select("*", day), errors,
                       ["site_id", "polled_at", "attempt"], by_day=True)

    return _foreach(stream, checkpoint, trigger, handle)


def start_mode_events(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Accepted mode requests appended once per (site_id, seq)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_missing(mode_ops.accepted_requests(batch), table, ["site_id", "seq"])

    return _foreach(stream, checkpoint, trigger, handle)


def _bucket(site: Column) -> Column:
    return F.pmod(F.xxhash64(site), F.lit(STATE_BUCKETS)).cast("int")


def merge_site_state(updates: DataFrame, path: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Fold ``updates`` into the per-site state table at ``path``.

    ``combine`` reduces the union of old state rows and updates (same schema) to one
    state row per key.  Only buckets present in ``updates`` are read and rewritten; the
    merged rows are staged first so a bucket is never read and replaced by one job.
    """
    spark = updates.sparkSession
    upd = updates.withColumn("bucket", _bucket(F.col("site_id")))
    rows = upd
    if table_exists(spark, path):
        old = spark.read.parquet(path).join(upd.select("bucket").distinct(), "bucket", "left_semi")
        rows = old.unionByName(upd)
    merged = combine(rows.drop("bucket")).withColumn("bucket", _bucket(F.col("site_id")))
    staging = path.rstrip("/") + "__staging"
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def _register_updates(events: DataFrame) -> DataFrame:
    ev = reg_ops.distinct_events(events)
    return ev.select(
        "site_id", F.col("ts").alias("last_ts"),
        *[reg_ops.field_struct(f).alias(f"s_{f}") for f in [*FLAGS, *OUTPUTS]],
    )


def _combine_register(rows: DataFrame) -> DataFrame:
    return rows.groupBy("site_id").agg(
        F.max("last_ts").alias("last_ts"), *[F.max(f"s_{f}").alias(f"s_{f}") for f in [*FLAGS, *OUTPUTS]]
    )


def read_valve_register(spark: SparkSession, path: str) -> DataFrame:
    """Current register per site: latest event time and each field's latest value (else 0)."""
    st = spark.read.parquet(path)
    return st.select("site_id", F.col("last_ts").alias("ts"),
                     *[F.coalesce(F.col(f"s_{f}.v"), F.lit(0)).cast("int").alias(f) for f in [*FLAGS, *OUTPUTS]])


def start_valve_register(stream: DataFrame, state: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_site_state(_register_updates(batch), state, _combine_register)

    return _foreach(stream, checkpoint, trigger, handle)


def _combine_failsafe(rows: DataFrame) -> DataFrame:
    """State rows carry the site's last exit event, its halt start and last event time;
    they are turned back into events, folded with the batch and summarised again."""
    as_events = rows.select(
        "site_id",
        F.explode(F.array(
            F.struct(F.col("exit_ts").alias("ts"), F.col("exit_flag")),
            F.struct(F.col("since").alias("ts"), F.when(F.col("since").isNotNull(), F.lit(1)).alias("exit_flag")),
            F.struct(F.col("last_event_ts").alias("ts"), F.lit(None).cast("int").alias("exit_flag")),
        )).alias("e"),
    ).select("site_id", "e.ts", "e.exit_flag").filter(F.col("ts").isNotNull())
    state = reg_ops.failsafe_state(as_events)
    last_exit = as_events.filter(F.col("exit_flag").isNotNull()).groupBy("site_id").agg(
        F.max_by(F.struct(F.col("ts").alias("exit_ts"), "exit_flag"), "ts").alias("x"))
    return state.join(last_exit, "site_id", "left").select(
        "site_id", F.col("x.exit_ts").alias("exit_ts"), F.col("x.exit_flag").alias("exit_flag"),
        F.col("halted_since").alias("since"), "last_event_ts",
    )


def read_failsafe(spark: SparkSession, path: str) -> DataFrame:
    st = spark.read.parquet(path)
    halted = F.coalesce(F.col("exit_flag") == 1, F.lit(False))
    return st.select("site_id", halted.alias("halted"), F.when(halted, F.col("since")).alias("halted_since"),
                     "last_event_ts")


def start_failsafe(stream: DataFrame, state: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        ev = reg_ops.distinct_events(batch)
        updates = ev.select("site_id", F.col("ts").alias("exit_ts"), "exit_flag",
                            F.lit(None).cast("timestamp").alias("since"), F.col("ts").alias("last_event_ts"))
        merge_site_state(updates, state, _combine_failsafe)

    return _foreach(stream, checkpoint, trigger, handle)


_STATUS_COLS = ["channel", "ts", "currentTemperature", "targetTemperature", "currentHeatingCoolingState",
                "targetHeatingCoolingState"]


def _combine_status(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("site_id", "channel").agg(F.max_by(F.struct(*_STATUS_COLS), "ts").alias("r"))
    return best.select("site_id", *[F.col(f"r.{c}").alias(c) for c in _STATUS_COLS])


def start_thermostat_status(stream: DataFrame, state: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Per site and channel, the status of the latest-``ts`` log row seen so far; a
    late-arriving older row never replaces a newer one."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        status = rep.thermostat_status(with_nan_as_null(batch, LOG_DOUBLES))
        merge_site_state(status, state, _combine_status)

    return _foreach(stream, checkpoint, trigger, handle)


def start_daily_log(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append log rows to day partitions through the exactly-once file sink."""
    rows = with_nan_as_null(stream, LOG_DOUBLES)
    return _writer(rows, checkpoint, trigger).format("parquet").partitionBy("day").outputMode("append").start(path)


def tick_average_stream(stream: DataFrame, delay_s: float = 0.0, width_s: int = 120,
                        disorder_s: int = 60) -> DataFrame:
    """Windowed channel means over readings that arrived before their window closed.

    A reading counts when ``received_at < window_end + delay``; of copies the earliest received
    counts.  A window is emitted once, when arrivals have passed its close by ``disorder_s``, the
    most by which readings may come out of the order of ``received_at``.  Time moves with
    arrivals, not with the sites' own clocks, so a fast clock closes no other site's window.
    The state is the readings of a site's open windows, kept together for each day, so that one call
    handles many windows."""
    win = F.window("ts", f"{width_s} seconds")
    open_us = width_s * 1_000_000 + int(delay_s * 1_000_000)
    fields = ["start_us", "ts_us", "received_us", *CHANNELS]
    counted = stream.withWatermark("received_at", f"{disorder_s} seconds").select(
        "site_id", "received_at", F.to_date(win.start).alias("day"), F.unix_micros(win.start).alias("start_us"),
        F.unix_micros("ts").alias("ts_us"), F.unix_micros("received_at").alias("received_us"), *CHANNELS,
    ).filter(F.col("received_us") < F.col("start_us") + F.lit(open_us))

    def fold(key, batches, state):
        rows = np.frombuffer(state.get[0]).reshape(-1, len(fields)) if state.exists else np.empty((0, len(fields)))
        if not state.hasTimedOut:
            rows = np.concatenate([rows, *(b[fields].to_numpy("float64") for b in batches)])
            rows = rows[np.lexsort((rows[:, 2], rows[:, 1]))]
            rows = rows[np.diff(rows[:, 1], prepend=-np.inf) > 0]
        now = state.getCurrentWatermarkMs()
        # No reading that still arrives can count in these.
        closed = rows[:, 0] + open_us <= now * 1000
        if closed.all():
            state.remove()
        else:
            state.update((rows[~closed].tobytes(),))
            state.setTimeoutTimestamp(max(int(rows[~closed, 0].min() + open_us) // 1000, now + 1))
        if closed.any():
            windows = pd.DataFrame(rows[closed], columns=fields).groupby("start_us")
            means = windows[CHANNELS].mean().assign(n_readings=windows.size()).reset_index()
            yield means.astype({"start_us": "int64"}).assign(site_id=key[0])

    schema = "site_id BIGINT, start_us BIGINT, " + ", ".join(f"{c} DOUBLE" for c in CHANNELS) + ", n_readings BIGINT"
    means = counted.groupBy("site_id", "day").applyInPandasWithState(
        fold, schema, "readings BINARY", "append", GroupStateTimeout.EventTimeTimeout)
    return means.select(
        "site_id", F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(width_s * 1_000_000)).alias("window_end"),
        *[nan_to_null(c).alias(c) for c in CHANNELS], "n_readings")


def start_tick_average(stream: DataFrame, path: str, checkpoint: str, delay_s: float = 0.0,
                       trigger: dict | None = None) -> StreamingQuery:
    out = tick_average_stream(stream, delay_s)
    return _writer(out, checkpoint, trigger).format("parquet").outputMode("append").start(path)
