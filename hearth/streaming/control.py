"""The controller as a stream: per site and tick, average what has arrived, decide, log.

All inputs arrive on one stream of tagged events, each stamped with the time it
reaches the controller (``at``): ticks and valve events at their time, readings when
received, weather responses when polled, mode requests when requested.  A reading
counts for a tick only when it was received by the tick; one arriving later is never
counted, and emitted rows are never revised.

Each micro-batch computes the log rows of its own ticks with the batch plan
(``control_log_frame``).  The history those rows need is kept small:

* readings and mode requests are appended to state tables; a batch reads back only the
  readings at or after its earliest interval start (day partitions prune the rest);
* everything else is one row per site in a state snapshot: the last tick, the latest
  weather observation and, per register field, the latest value with its time,
  automatic commands included.

Snapshots are versioned by batch id and a batch always starts from the snapshot of an
earlier batch, so a batch replayed after a failure recomputes the same rows and the
log, which only appends new (site_id, ts) keys, gains nothing twice.  The last few are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearth.operators.register import COMMAND_ORDER, EVENT_ORDER, REGISTER
from hearth.operators.ticks import tick_intervals
from hearth.plans.control import control_log_frame
from hearth.sources.tables import CHANNELS, OUTPUTS, append_missing, nan_to_null, table_exists
from hearth.sources.weather import OBS_COLUMNS, weather_observations
from hearth.streaming.pipelines import _foreach

# One schema for every controller input; ``kind`` says which columns a row fills.
EVENT_SCHEMA = (
    "kind STRING, site_id BIGINT, at TIMESTAMP, ts TIMESTAMP, received_at TIMESTAMP, "
    + ", ".join(f"{c} DOUBLE" for c in CHANNELS)
    + ", seq BIGINT, requested_at TIMESTAMP, value STRING, source STRING, "
    "polled_at TIMESTAMP, attempt INT, body STRING, event_kind STRING, "
    "override INT, exit_flag INT, v1u INT, v2m INT, v3g INT, v4e INT"
)
# Snapshots of the sites' state that are kept.
SNAPSHOTS = 3
EVENT_KINDS = ["tick", "reading", "request", "weather", "valve"]
_FIELD = "STRUCT<t: TIMESTAMP, o: INT, v: INT>"


def tag_inputs(ticks: DataFrame, readings: DataFrame, requests: DataFrame, payloads: DataFrame,
               valve_events: DataFrame) -> DataFrame:
    """The five controller inputs as one event table in ``EVENT_SCHEMA``."""
    parts = [
        ticks.select(F.lit("tick").alias("kind"), "site_id", F.col("ts").alias("at"), "ts"),
        readings.select(F.lit("reading").alias("kind"), "site_id", F.col("received_at").alias("at"), "ts",
                        "received_at", *CHANNELS),
        requests.select(F.lit("request").alias("kind"), "site_id", F.col("requested_at").alias("at"), "seq",
                        "requested_at", "value", "source"),
        payloads.select(F.lit("weather").alias("kind"), "site_id", F.col("polled_at").alias("at"), "polled_at",
                        "attempt", "body"),
        valve_events.select(F.lit("valve").alias("kind"), "site_id", F.col("ts").alias("at"), "ts",
                            F.col("kind").alias("event_kind"), "override", "exit_flag", *OUTPUTS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    names = [f.split(" ")[0] for f in EVENT_SCHEMA.split(", ")]
    types = {f.split(" ")[0]: f.split(" ")[1] for f in EVENT_SCHEMA.split(", ")}
    return out.select(*[F.col(n).cast(types[n]).alias(n) for n in names])


def _state_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The newest snapshot from before ``batch_id``; a replayed batch starts from the same one."""
    if not table_exists(spark, path):
        return None
    prior = spark.read.parquet(path).filter(F.col("batch_id") < batch_id)
    last = prior.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") == last).drop("batch_id", "slot")


def _field(order: int, field: str, value: Column | None = None) -> Column:
    v = F.col(field) if value is None else value
    return F.when(v.isNotNull(), F.struct(F.col("ts").alias("t"), F.lit(order).alias("o"), v.cast("int").alias("v")))


def _state_row(site: Column, last_tick: Column | None = None, obs: Column | None = None,
               fields: dict[str, Column] | None = None) -> list[Column]:
    fields = fields or {}
    obs_type = "STRUCT<polled_at: TIMESTAMP, attempt: INT, wt_time: TIMESTAMP, wt_sta: STRING, wt_out: DOUBLE, " \
               "wt_app: DOUBLE, wt_clouds: DOUBLE, wt_solarrad: DOUBLE, wt_cond: INT, wt_wind: DOUBLE, wt_rh: DOUBLE>"
    return [
        site.alias("site_id"),
        (last_tick if last_tick is not None else F.lit(None).cast("timestamp")).alias("last_tick"),
        (obs if obs is not None else F.lit(None).cast(obs_type)).alias("obs"),
        *[(fields[f] if f in fields else F.lit(None).cast(_FIELD)).alias(f"s_{f}") for f in REGISTER],
    ]


def _events_from_state(state: DataFrame) -> DataFrame:
    """Register snapshot as valve-event rows: one row per field with its own time."""
    rows = None
    for f in REGISTER:
        part = state.filter(F.col(f"s_{f}").isNotNull()).select(
            "site_id", F.col(f"s_{f}.t").alias("ts"), F.lit("state").alias("kind"),
            *[(F.col(f"s_{f}.v") if g == f else F.lit(None).cast("int")).alias(g) for g in REGISTER])
        rows = part if rows is None else rows.unionByName(part)
    return rows


def start_control(stream: DataFrame, schedule: DataFrame, sites: DataFrame, state_dir: str, log_path: str,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    spark = stream.sparkSession
    readings_path, requests_path, state_path = (f"{state_dir}/readings", f"{state_dir}/requests",
                                                f"{state_dir}/sites")

    def handle(batch: DataFrame, batch_id: int) -> None:
        cached = []

        def keep(df: DataFrame) -> DataFrame:
            """``df`` cached until the batch ends: the plan reads its steps several times."""
            cached.append(df.persist())
            return cached[-1]

        try:
            advance(batch, batch_id, keep)
        finally:
            for df in cached:
                df.unpersist()

    def advance(batch: DataFrame, batch_id: int, keep: Callable[[DataFrame], DataFrame]) -> None:
        kind = F.col("kind")
        ticks = batch.filter(kind == "tick").select("site_id", "ts").dropDuplicates()
        reads = batch.filter(kind == "reading").select("site_id", "ts", "received_at", *CHANNELS)
        requests = batch.filter(kind == "request").select("site_id", "seq", "requested_at", "value", "source")
        payloads = batch.filter(kind == "weather").select("site_id", "polled_at", "attempt", "body")
        events = batch.filter(kind == "valve").select(
            "site_id", "ts", F.col("event_kind").alias("kind"), *REGISTER).dropDuplicates()

        held_reads = append_missing(reads.withColumn("day", F.to_date("ts")), readings_path,
                                    ["site_id", "ts", "received_at"], by_day=True)
        held_requests = append_missing(requests, requests_path, ["site_id", "seq"])
        state = _state_before(spark, state_path, batch_id)
        obs_b = keep(weather_observations(payloads, sites))

        log = None
        if ticks.limit(1).count() > 0:
            prev = None if state is None else state.filter(F.col("last_tick").isNotNull()).select(
                "site_id", F.col("last_tick").alias("ts"))
            all_ticks = ticks if prev is None else ticks.unionByName(prev)
            iv = keep(tick_intervals(all_ticks).join(ticks, ["site_id", "ts"], "left_semi"))
            lo = iv.agg(F.min("interval_start")).first()[0]
            rd = held_reads.filter(
                (F.col("day") >= F.lit(lo.date())) & (F.col("ts") >= F.lit(lo)))
            rd = rd.select("site_id", "ts", "received_at", *[nan_to_null(c).alias(c) for c in CHANNELS])
            obs = obs_b
            ev = events
            if state is not None:
                obs = obs.unionByName(state.filter(F.col("obs").isNotNull()).select(
                    "site_id", *[F.col(f"obs.{c}").alias(c) for c in ["polled_at", "attempt", *OBS_COLUMNS]]))
                ev = ev.unionByName(_events_from_state(state))
            log = keep(control_log_frame(ticks, rd, held_requests, schedule, ev, None, None, observations=obs,
                                         intervals=iv, counted_by_arrival=True, materialize=keep))
            append_missing(log, log_path, ["site_id", "ts"], by_day=True)

        updates = [events.select(*_state_row(F.col("site_id"),
                                             fields={f: _field(EVENT_ORDER, f) for f in REGISTER}))]
        updates.append(obs_b.select(*_state_row(F.col("site_id"), obs=F.struct(
            "polled_at", "attempt", *OBS_COLUMNS))))
        if log is not None:
            auto = log.filter(F.col("override") == 0)
            updates.append(ticks.select(*_state_row(F.col("site_id"), last_tick=F.col("ts"))))
            updates.append(auto.select(*_state_row(F.col("site_id"), fields={
                o: _field(COMMAND_ORDER, o) for o in OUTPUTS})))
        if state is not None:
            updates.append(state.select("site_id", "last_tick", "obs", *[f"s_{f}" for f in REGISTER]))
        rows = updates[0]
        for u in updates[1:]:
            rows = rows.unionByName(u)
        snapshot = rows.groupBy("site_id").agg(
            F.max("last_tick").alias("last_tick"), F.max("obs").alias("obs"),
            *[F.max(f"s_{f}").alias(f"s_{f}") for f in REGISTER])
        # Slots are used in turn, so that the last few snapshots stay and no more.
        (snapshot.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % SNAPSHOTS)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(state_path))

    return _foreach(stream, checkpoint, trigger, handle)
