"""Ingestion jobs over raw tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import runs
from hearth.session import scratch_dir
from hearth.sources import readings as rd
from hearth.sources import weather as wx
from hearth.sources.tables import read_table, written


def ingest_readings(spark: SparkSession, folder: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Clean readings: one row per (site_id, ts), earliest copy, NaN as NULL, known sites only.

    They are appended to the readings table at ``table``, which is returned; rejected rows go to
    ``quarantine`` with their reason.  Both default to new folders under ``spark.checkpoint.dir``."""
    good, bad = rd.ingest_readings(read_table(spark, folder, "sensor_readings"), read_table(spark, folder, "sites"))
    rd.append_rejected(bad, quarantine or scratch_dir(spark, "rejected-readings"))
    return rd.append_new_readings(good, table or scratch_dir(spark, "readings"))


def probe_outages(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches during which a site's probe gave no value."""
    return runs.probe_outages(written(rd.earliest_copies(read_table(spark, folder, "sensor_readings")), "readings"))


def assemble_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rd.assemble_readings(read_table(spark, folder, "device_samples"), read_table(spark, folder, "sensor_devices"))


def retain_recent_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rd.retain_recent_readings(read_table(spark, folder, "sensor_readings"))


def retain_recent_weather(spark: SparkSession, folder: str) -> DataFrame:
    obs = wx.weather_observations(read_table(spark, folder, "weather_payloads"), read_table(spark, folder, "sites"))
    return rd.retain_recent(obs, "polled_at").select("site_id", "polled_at", "attempt", *wx.OBS_COLUMNS, "rank")


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings too late for their window, written to a quarantine table."""
    return written(rd.late_readings(read_table(spark, folder, "sensor_readings")), "late-readings")
