"""Reporting and archive jobs over the control log: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import reports as rep
from hearth.operators import runs
from hearth.session import scratch_dir
from hearth.sources import log_archive as arch
from hearth.sources.tables import heating_log, read_table, written

# Date range read by the range-scan job when none is given: four weeks inside the span.
DEFAULT_RANGE = (dt.date(2024, 12, 9), dt.date(2025, 1, 6))
# Day delivered twice by the merge job when none is given.
DEFAULT_CUT_DAY = dt.date(2024, 12, 20)


def log_of_day(spark: SparkSession, folder: str, day: dt.date | str | None) -> DataFrame:
    """The archived log, of one day (``day``) or whole."""
    log = heating_log(spark, folder)
    return log if day is None else log.filter(log.day == F.lit(str(day)).cast("date"))


def water_delta(spark: SparkSession, folder: str) -> DataFrame:
    return rep.water_delta(heating_log(spark, folder))


def day_chart_series(spark: SparkSession, folder: str, day: dt.date | str | None = None) -> DataFrame:
    return rep.day_chart_series(log_of_day(spark, folder, day))


def chart_panels(spark: SparkSession, folder: str, day: dt.date | str | None = None) -> DataFrame:
    return rep.chart_panels(rep.day_chart_series(log_of_day(spark, folder, day)))


def chart_series_json(spark: SparkSession, folder: str, day: dt.date | str | None = None) -> DataFrame:
    return rep.chart_series_json(rep.day_chart_series(log_of_day(spark, folder, day)))


def latest_records(spark: SparkSession, folder: str, day: dt.date | str | None = None) -> DataFrame:
    return rep.latest_records(log_of_day(spark, folder, day))


def home_table(spark: SparkSession, folder: str, day: dt.date | str | None = None) -> DataFrame:
    return rep.home_table(rep.latest_records(log_of_day(spark, folder, day)))


def thermostat_status(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return rep.thermostat_status(heating_log(spark, folder), as_of)


def thermostat_status_json(spark: SparkSession, folder: str) -> DataFrame:
    return rep.thermostat_status_json(rep.thermostat_status(heating_log(spark, folder)))


def audit_log_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return rep.audit_log_decisions(heating_log(spark, folder))


def daily_valve_duty(spark: SparkSession, folder: str) -> DataFrame:
    return rep.daily_valve_duty(heating_log(spark, folder))


def heating_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """When each zone heated, for how long, and what it did to the air."""
    rows = heating_log(spark, folder).select("site_id", "ts", "ta_out", *[c for _, v, a in runs.ZONES for c in (v, a)])
    return runs.heating_cycles(written(rows.dropDuplicates(["site_id", "ts"]), "log-rows"))


def setpoint_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """How long each zone took to reach a raised target."""
    rows = heating_log(spark, folder).select("site_id", "ts", "ta_out", *[c for _, a, t in runs.TARGETS for c in (a, t)])
    return runs.setpoint_recovery(written(rows.dropDuplicates(["site_id", "ts"]), "log-rows"))


def publish_dashboard(spark: SparkSession, folder: str, today: dt.date | str | None = None, path: str | None = None) -> DataFrame:
    """Publish each site's dashboard of ``today``, by default of its last day in the log.

    Each document lies under ``path`` in a folder of its own, ``site=<site_id>/document=<name>``,
    in place of the one published before."""
    documents = written(rep.dashboard(heating_log(spark, folder), today), "dashboard")
    (documents.select(F.col("site_id").alias("site"), "document", "body").repartition("site", "document").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("site", "document").text(path or scratch_dir(spark, "dashboard-pages")))
    return documents


def log_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rep.log_day_summary(read_table(spark, folder, "heating_log"))


def scan_log_range(spark: SparkSession, folder: str, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    return arch.scan_log_range(read_table(spark, folder, "heating_log"), start, end)


def upsert_log_archive(spark: SparkSession, folder: str, cut_day=DEFAULT_CUT_DAY, table: str | None = None) -> DataFrame:
    """Merge a re-delivered batch (days from ``cut_day``) into the archive table at ``table``, to
    which the days up to ``cut_day`` were delivered before.  Returns the archive."""
    log, table = read_table(spark, folder, "heating_log"), table or scratch_dir(spark, "log-archive")
    arch.upsert_archive(log.filter(log.day <= str(cut_day)), table)
    return arch.upsert_archive(log.filter(log.day >= str(cut_day)), table)
