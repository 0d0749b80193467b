"""Control-pipeline jobs over a folder of fleet tables: ``job(spark, folder) -> DataFrame``.

Each job reads the raw tables it needs from ``folder`` and returns its result.  Jobs that
feed a table write it first and return the table; it lies at the path given as ``table``, or
else in a new folder under ``spark.checkpoint.dir``.  Jobs built
on the full control plan (control log, backfill, snapshot, register) checkpoint their
tick-grain intermediates when called; the rest are fully lazy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import load, weather_gaps
from hearth.operators import modes as mode_ops
from hearth.operators import register as reg_ops
from hearth.operators import ticks as tick_ops
from hearth.operators.setpoints import setpoint_asof as setpoint_lookup
from hearth.plans import control as plan
from hearth.session import scratch_dir
from hearth.sources import weather as weather_src
from hearth.sources.tables import CHANNELS, OUTPUTS, append_missing, replace_days, written

# Backfill window used when a job is run without explicit days: the second week of
# the table span (Monday to Monday).
DEFAULT_BACKFILL = (dt.date(2024, 12, 9), dt.date(2024, 12, 16))


def tick_average(spark: SparkSession, folder: str) -> DataFrame:
    """Channel means and reading counts of the interval each tick closes."""
    t = plan.FleetInputs(spark, folder)
    return tick_ops.tick_average(t.readings, t.ticks).select(
        "site_id", "ts", "interval_start", *CHANNELS, "n_readings"
    )


def mode_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Operating mode in force at every distinct tick."""
    t = plan.FleetInputs(spark, folder)
    return mode_ops.mode_asof(t.ticks, t.mode_requests)


def setpoint_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Air and floor targets per zone at every tick, from the schedule of the mode in force."""
    t = plan.FleetInputs(spark, folder)
    return setpoint_lookup(mode_ops.mode_asof(t.ticks, t.mode_requests), t.schedule)


def weather_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Latest received weather observation at every tick."""
    t = plan.FleetInputs(spark, folder)
    return plan.weather_asof(t.ticks, t.payloads, t.sites)


def heating_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic valve decisions at every tick (demand, garage priority, eco flag)."""
    t = plan.FleetInputs(spark, folder)
    return plan.heating_decisions_frame(t.ticks, t.readings, t.mode_requests, t.schedule)


def register_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Override flag, exit flag and valve outputs held in the register at every tick."""
    t = plan.FleetInputs(spark, folder)
    reg = plan.register_frame(t.ticks, t.readings, t.mode_requests, t.schedule, t.valve_events, materialize=True)
    return reg.select("site_id", "ts", "override", "exit_flag",
                      *[F.col(f"held_{o}").alias(o) for o in OUTPUTS])


def halted_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks that produce no command because the site's exit flag is set."""
    t = plan.FleetInputs(spark, folder)
    return reg_ops.halted_ticks(t.ticks, t.valve_events)


def valve_register_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full register state after every valve event time."""
    return reg_ops.valve_register_history(plan.FleetInputs(spark, folder).valve_events)


def halt_periods(spark: SparkSession, folder: str) -> DataFrame:
    return reg_ops.halt_periods(plan.FleetInputs(spark, folder).valve_events)


def override_periods(spark: SparkSession, folder: str) -> DataFrame:
    return reg_ops.override_periods(plan.FleetInputs(spark, folder).valve_events)


def control_log(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The fleet control log, one row per site and non-halted tick."""
    return plan.logged(plan.control_log(spark, folder), table)


def control_log_grid(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return plan.logged(plan.control_log_grid(spark, folder), table)


def gateway_control_log(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The control log of gateway sites, from single probe reads to valve commands."""
    return plan.logged(plan.gateway_control_log(plan.FleetInputs(spark, folder)), table)


def fleet_heating_load(spark: SparkSession, folder: str) -> DataFrame:
    """How many zones of the whole fleet heat at once, by the hour."""
    log = plan.control_log(spark, folder).select("site_id", "ts", "v1u", "v2m", "v3g")
    return load.fleet_heating_load(written(log, "commands"), plan.FleetInputs(spark, folder).sites)


def fill_weather_gaps(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Polls without usable weather, each with what another site got from the same weather station.

    The weather observation table at ``table`` gets all observations it lacks, with the site they
    came from in ``from_site`` (NULL for a site's own).  Returns the gaps, filled or not."""
    t, table = plan.FleetInputs(spark, folder), table or scratch_dir(spark, "weather-observations")
    own = written(weather_src.weather_observations(t.payloads, t.sites), "own-weather")
    gaps = written(weather_gaps.fill_weather_gaps(t.payloads.select("site_id", "polled_at"), own, t.sites), "weather-gaps")
    filled = gaps.filter("from_site IS NOT NULL")
    append_missing(own.unionByName(filled, allowMissingColumns=True), table, ["site_id", "polled_at"])
    return gaps


def backfill_control_log(spark: SparkSession, folder: str, start_day: dt.date = DEFAULT_BACKFILL[0],
                         end_day: dt.date = DEFAULT_BACKFILL[1], table: str | None = None) -> DataFrame:
    """Compute the log of the days in [start_day, end_day) anew and put it in place of what the
    log table at ``table`` holds for them; other days stay.  Returns the new rows."""
    table = table or scratch_dir(spark, "control-log")
    log = plan.backfilled_log(plan.FleetInputs(spark, folder), start_day, end_day)
    held = replace_days(written(log, "backfill"), table, start_day, end_day)
    return held.filter(F.col("day").between(F.lit(str(start_day)).cast("date"), F.date_sub(F.lit(str(end_day)).cast("date"), 1)))


def valve_snapshot(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The current valve command of every site, in place of what the table at ``table`` held."""
    commands = plan.valve_snapshot(plan.FleetInputs(spark, folder))
    table = table or scratch_dir(spark, "valve-snapshot")
    commands.write.mode("overwrite").parquet(table)
    return spark.read.schema(commands.schema).parquet(table)


def grid_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return tick_ops.grid_ticks(plan.FleetInputs(spark, folder).readings)


def tick_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tick_ops.tick_gaps(plan.FleetInputs(spark, folder).ticks)


def weather_observations(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    t = plan.FleetInputs(spark, folder)
    return append_missing(weather_src.weather_observations(t.payloads, t.sites),
                          table or scratch_dir(spark, "weather-observations"), ["site_id", "polled_at"])


def parse_weather_attempts(spark: SparkSession, folder: str) -> DataFrame:
    t = plan.FleetInputs(spark, folder)
    return weather_src.parse_weather_attempts(t.payloads, t.sites)


def weather_payload_errors(spark: SparkSession, folder: str) -> DataFrame:
    t = plan.FleetInputs(spark, folder)
    return weather_src.weather_payload_errors(t.payloads, t.sites)


def accept_mode_requests(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    return mode_ops.append_mode_events(plan.FleetInputs(spark, folder).mode_requests,
                                       table or scratch_dir(spark, "mode-events"))


def rejected_mode_requests(spark: SparkSession, folder: str) -> DataFrame:
    return mode_ops.rejected_requests(plan.FleetInputs(spark, folder).mode_requests)


def mode_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return mode_ops.mode_timeline(plan.FleetInputs(spark, folder).mode_requests)


# Time used by the mode-state job when none is given: noon on the span's last day.
DEFAULT_AS_OF = dt.datetime(2025, 1, 12, 12, 0, 0)


def mode_state(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = plan.FleetInputs(spark, folder)
    return mode_ops.mode_state(t.sites, t.mode_requests, as_of)
