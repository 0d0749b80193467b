"""The fleet control log: one row per site and controller tick.

For every tick the plan averages the readings of the interval the tick closes, looks
up the operating mode, the weather last received and the valve register flags in one
as-of pass, resolves the zone targets from the broadcast schedule, decides the valves,
folds the register outputs (events plus earlier automatic commands) in a second as-of
pass, and drops ticks halted by the exit flag.  All lookups are keyed by site and
time bucket, so no task holds a site's whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.asof import DEFAULT_BUCKET_SECONDS, AsofSide, asof_lookup
from hearth.operators.decisions import decide
from hearth.operators.modes import DEFAULT_MODE, accepted_requests
from hearth.operators.register import attach_outputs, flag_sides, is_automatic, resolve_flags
from hearth.operators.setpoints import attach_setpoints
from hearth.operators.ticks import CONTROL_PERIOD_S, grid_ticks, tick_average, tick_intervals
from hearth.session import checkpoint_dir, scratch_dir
from hearth.sources.readings import assemble_readings
from hearth.sources.tables import LOG_COLUMNS, OUTPUTS, day_files, read_table, readings, table_exists, written
from hearth.sources.weather import OBS_COLUMNS, weather_observations


def materialized(df: DataFrame, on: bool | Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` checkpointed into ``spark.checkpoint.dir`` when ``on``, or kept by ``on`` if that is a function.

    The tick-grain intermediates of the control log are read twice by each as-of pass;
    a checkpoint computes them once and cuts the lineage back to the raw readings, so a
    lost executor recomputes from the checkpoint, not from the whole input."""
    if not on:
        return df
    if callable(on):
        return on(df)
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class FleetInputs:
    """The raw tables a control-log run reads, loaded lazily from one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def ticks(self) -> DataFrame:
        return self.table("control_ticks")

    @property
    def readings(self) -> DataFrame:
        return readings(self.spark, self.folder)

    @property
    def mode_requests(self) -> DataFrame:
        return self.table("mode_requests")

    @property
    def schedule(self) -> DataFrame:
        return self.table("setpoint_schedule")

    @property
    def valve_events(self) -> DataFrame:
        return self.table("valve_events")

    @property
    def payloads(self) -> DataFrame:
        return self.table("weather_payloads")

    @property
    def sites(self) -> DataFrame:
        return self.table("sites")


def tick_context(ticks: DataFrame, readings_df: DataFrame, mode_requests: DataFrame, schedule: DataFrame,
                 valve_events: DataFrame | None = None, observations: DataFrame | None = None,
                 period_s: int = CONTROL_PERIOD_S, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 intervals: DataFrame | None = None, counted_by_arrival: bool = False,
                 apart_by: tuple[str, ...] = (),
                 materialize: bool | Callable[[DataFrame], DataFrame] = False) -> DataFrame:
    """Per distinct tick: interval means, mode, targets and, when given, register
    flags and the latest weather observation (``_w`` struct) in one as-of pass.
    With ``materialize`` the interval means and observations are checkpointed first, or kept by it
    if it is a function."""
    avg = materialized(tick_average(readings_df, ticks, period_s, bucket_seconds, intervals, counted_by_arrival, apart_by),
                       materialize)
    if observations is not None:
        observations = materialized(observations, materialize)
    acc = accepted_requests(mode_requests)
    sides = [AsofSide(acc, "ts", {"_m": F.struct("seq", "mode")}, inclusive=False)]
    if observations is not None:
        sides.append(AsofSide(observations, "polled_at",
                              {"_w": F.struct("polled_at", *OBS_COLUMNS)}, inclusive=True))
    if valve_events is not None:
        sides.extend(flag_sides(valve_events))
    looked = asof_lookup(avg, sides, ["site_id"], "ts", bucket_seconds=bucket_seconds)
    if valve_events is not None:
        looked = resolve_flags(looked)
    looked = looked.withColumn("mode", F.coalesce(F.col("_m.mode"), F.lit(DEFAULT_MODE))).withColumn(
        "mode_seq", F.col("_m.seq")).drop("_m")
    return attach_setpoints(looked, schedule)


def heating_decisions_frame(ticks: DataFrame, readings_df: DataFrame, mode_requests: DataFrame,
                            schedule: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    ctx = tick_context(ticks, readings_df, mode_requests, schedule, bucket_seconds=bucket_seconds)
    return decide(ctx).select(
        "site_id", "ts", "mode", "ta_u", "ta_m", "ta_g", "ta_u_tg", "ta_m_tg", "ta_g_tg",
        "v1u", "v2m", "v3g", "v4e", "garage_demand", "garage_suppressed",
    )


def register_frame(ticks: DataFrame, readings_df: DataFrame, mode_requests: DataFrame, schedule: DataFrame,
                   valve_events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   observations: DataFrame | None = None, **context) -> DataFrame:
    """Ticks with context, automatic decisions (``auto_*``) and held outputs (``held_*``)."""
    ctx = tick_context(ticks, readings_df, mode_requests, schedule, valve_events, observations,
                       bucket_seconds=bucket_seconds, **context)
    dec = materialized(decide(ctx, prefix="auto_"), context.get("materialize", False))
    return attach_outputs(dec, valve_events, {o: f"auto_{o}" for o in OUTPUTS}, bucket_seconds)


def control_log_frame(ticks: DataFrame, readings_df: DataFrame, mode_requests: DataFrame, schedule: DataFrame,
                      valve_events: DataFrame, payloads: DataFrame | None, sites: DataFrame | None,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS, observations: DataFrame | None = None,
                      **context) -> DataFrame:
    """The control log in table column order (see ``LOG_COLUMNS``).

    ``observations`` replaces parsing ``payloads``; ``context`` passes ``intervals``,
    ``counted_by_arrival`` and ``apart_by`` through to the tick averages."""
    obs = observations if observations is not None else weather_observations(payloads, sites)
    reg = register_frame(ticks, readings_df, mode_requests, schedule, valve_events, bucket_seconds, obs, **context)
    automatic = F.col("override") == 0
    cols = {o: F.when(automatic, F.col(f"auto_{o}")).otherwise(F.col(f"held_{o}")).cast("int") for o in OUTPUTS}
    for sfx, valve in (("u", "v1u"), ("m", "v2m"), ("g", "v3g")):
        cols[f"ta_{sfx}_mode"] = F.lit(3)
        cols[f"tf_{sfx}_mode"] = F.when(automatic & (F.col(f"auto_{valve}") == 1), F.lit(2)).otherwise(F.lit(0))
    for c in OBS_COLUMNS:
        cols[c] = F.col(f"_w.{c}")
    cols["day"] = F.to_date("ts")
    out = reg.filter(~F.coalesce(F.col("exit_flag") == 1, F.lit(False))).withColumns(cols)
    return out.select(*LOG_COLUMNS)


def control_log(spark: SparkSession, folder: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    t = FleetInputs(spark, folder)
    return control_log_frame(t.ticks, t.readings, t.mode_requests, t.schedule, t.valve_events,
                             t.payloads, t.sites, bucket_seconds, materialize=True)


def control_log_grid_frame(ticks: DataFrame, readings_df: DataFrame, mode_requests: DataFrame,
                           schedule: DataFrame, valve_events: DataFrame, payloads: DataFrame, sites: DataFrame,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Control log on the default two-minute grid for sites with readings but no ticks;
    sites that kept a tick table are left out."""
    # A table of one column of sites: Spark sees its size and need not shuffle the readings.
    with_ticks = written(ticks.select("site_id").distinct(), "sites-with-ticks")
    own = readings_df.join(with_ticks, "site_id", "left_anti")
    return control_log_frame(grid_ticks(own), own, mode_requests, schedule, valve_events, payloads, sites,
                             bucket_seconds, materialize=True)


def control_log_grid(spark: SparkSession, folder: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    t = FleetInputs(spark, folder)
    return control_log_grid_frame(t.ticks, t.readings, t.mode_requests, t.schedule, t.valve_events, t.payloads,
                                  t.sites, bucket_seconds)


def gateway_control_log(inputs: FleetInputs) -> DataFrame:
    """The control log of sites that send single probe reads through a gateway and keep no tick table.

    Each sweep, put together from its reads, is one reading; ticks lie on the default grid."""
    sweeps = assemble_readings(inputs.table("device_samples"), inputs.table("sensor_devices"))
    sweeps = written(sweeps.withColumn("received_at", F.col("ts")), "sweeps")
    return control_log_frame(grid_ticks(sweeps), sweeps, inputs.mode_requests, inputs.schedule, inputs.valve_events,
                             inputs.payloads, inputs.sites, apart_by=("sweep_id",), materialize=True)


def automatic_ticks(ticks: DataFrame, valve_events: DataFrame) -> DataFrame:
    """The distinct ticks at which the controller itself commands the valves, with the flags in force."""
    looked = asof_lookup(ticks.select("site_id", "ts").dropDuplicates(), flag_sides(valve_events), ["site_id"], "ts")
    return resolve_flags(looked).filter(is_automatic(F.col("override"), F.col("exit_flag")))


def readings_of(inputs: FleetInputs, ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The intervals that some of the ticks close, and the readings of the site days they touch."""
    intervals = written(tick_intervals(inputs.ticks).join(ticks, ["site_id", "ts"], "left_semi"), "intervals")
    first, last = intervals.agg(F.min("interval_start"), F.max("ts")).first()
    days = F.explode(F.sequence(F.to_date("interval_start"), F.to_date("ts"))).alias("_day")
    read = inputs.readings.filter((F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(last))).withColumn("_day", F.to_date("ts"))
    return intervals, read.join(intervals.select("site_id", days).distinct(), ["site_id", "_day"], "left_semi").drop("_day")


def backfilled_log(inputs: FleetInputs, start_day: dt.date | str, end_day: dt.date | str) -> DataFrame:
    """The control log of the days in [start_day, end_day), as the whole computation gives it.

    A site's log resumes from its state before the range.  Modes, weather and register events are
    looked up from their own tables; of earlier automatic commands only the last one still
    matters, so that tick is computed along.  Readings are read for the computed ticks alone."""
    start, end = (F.lit(str(day)).cast("timestamp") for day in (start_day, end_day))
    ticks = inputs.ticks.select("site_id", "ts")
    wanted = ticks.filter((F.col("ts") >= start) & (F.col("ts") < end))
    earlier = ticks.filter(F.col("ts") < start).join(wanted, "site_id", "left_semi")
    resumed = automatic_ticks(earlier, inputs.valve_events).groupBy("site_id").agg(F.max("ts").alias("ts"))
    computed = written(wanted.unionByName(resumed), "ticks")
    intervals, read = readings_of(inputs, computed)
    log = control_log_frame(computed, read, inputs.mode_requests, inputs.schedule, inputs.valve_events,
                            inputs.payloads.filter(F.col("polled_at") < end), inputs.sites, intervals=intervals, materialize=True)
    return log.filter(F.col("ts") >= start)


def write_daily_log(log: DataFrame, path: str) -> None:
    """Merge log rows into the day partitions of the table at ``path``.

    Rows replace those of the same site and tick; all other rows stay, so a second site or
    a later half of a day adds to it and a rerun changes nothing.  Only days present in
    ``log`` are rewritten, each by several tasks."""
    rows = log
    if table_exists(log.sparkSession, path):
        rows = written(log, "log-rows")
        held = log.sparkSession.read.parquet(path).join(rows.select("day").distinct(), "day", "left_semi")
        kept = held.join(rows, ["site_id", "ts"], "left_anti").select(*log.columns)
        rows = written(kept.unionByName(rows), "log-days")
    (day_files(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def logged(log: DataFrame, table: str | None = None) -> DataFrame:
    """Merge ``log`` into the log table at ``table``, by default a new one in the shared
    checkpoint folder, and return the table."""
    table = table or scratch_dir(log.sparkSession, "control-log")
    write_daily_log(log, table)
    return log.sparkSession.read.schema(log.schema).parquet(table)


def valve_snapshot(inputs: FleetInputs) -> DataFrame:
    """Current command per site: that of its last tick in the log that is not under override.

    Only that tick is computed, from the readings of its own interval."""
    last = automatic_ticks(inputs.ticks, inputs.valve_events).groupBy("site_id").agg(F.max("ts").alias("ts"))
    last = written(last, "last-ticks")
    intervals, read = readings_of(inputs, last)
    decided = decide(tick_context(last, read, inputs.mode_requests, inputs.schedule, inputs.valve_events, intervals=intervals))
    return decided.select("site_id", "ts", "override", "exit_flag", *OUTPUTS)


def weather_asof(ticks: DataFrame, payloads: DataFrame, sites: DataFrame,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Latest received observation at or before each distinct tick, however old.

    The observations are checkpointed, so each payload is parsed once."""
    t = ticks.select("site_id", "ts").dropDuplicates()
    obs = materialized(weather_observations(payloads, sites), True)
    out = asof_lookup(t, [AsofSide(obs, "polled_at", {"_w": F.struct("polled_at", *OBS_COLUMNS)})],
                      ["site_id"], "ts", bucket_seconds=bucket_seconds)
    return out.select("site_id", "ts", "_w.polled_at", *[f"_w.{c}" for c in OBS_COLUMNS])

