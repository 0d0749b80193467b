"""Declared schemas and readers for the fleet tables.

Each table lives as ``<folder>/<name>.parquet``.  Readers declare the schema rather
than inferring it, select only the columns a query asks for (so the Parquet scan
prunes the rest) and turn NaN channel values into NULL, because ``20.0 < NaN`` is
true in Spark and a NaN would silently open a valve.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import scratch_dir

# Tasks, and so files, that write one day of a table.
TASKS_PER_DAY = 16
# Nine temperature channels of a sweep, in log order.
CHANNELS = ["ta_u", "tf_u", "ta_m", "tf_m", "ta_g", "tf_g", "tw_in", "tw_out", "ta_out"]
# Register fields: two flags and four valve outputs.
FLAGS = ["override", "exit_flag"]
OUTPUTS = ["v1u", "v2m", "v3g", "v4e"]
MODE_CODES = ["ta_u_mode", "tf_u_mode", "ta_m_mode", "tf_m_mode", "ta_g_mode", "tf_g_mode"]
TARGETS = ["ta_u_tg", "tf_u_tg", "ta_m_tg", "tf_m_tg", "ta_g_tg", "tf_g_tg"]
WEATHER = ["wt_time", "wt_sta", "wt_out", "wt_app", "wt_clouds", "wt_solarrad", "wt_cond", "wt_wind", "wt_rh"]

SCHEMAS = {
    "sites": "site_id BIGINT, site_code STRING, name STRING, station STRING, "
    "utc_offset_min INT, commissioned_at TIMESTAMP",
    "sensor_readings": "site_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, "
    + ", ".join(f"{c} DOUBLE" for c in CHANNELS),
    "sensor_devices": "device_id STRING, site_id BIGINT, channel STRING, installed_at TIMESTAMP",
    "device_samples": "sweep_id BIGINT, site_id BIGINT, ts TIMESTAMP, device_id STRING, "
    "attempt INT, value DOUBLE",
    "control_ticks": "site_id BIGINT, ts TIMESTAMP",
    "weather_payloads": "site_id BIGINT, polled_at TIMESTAMP, attempt INT, body STRING",
    "mode_requests": "site_id BIGINT, seq BIGINT, requested_at TIMESTAMP, value STRING, source STRING",
    "valve_events": "site_id BIGINT, ts TIMESTAMP, kind STRING, override INT, exit_flag INT, "
    "v1u INT, v2m INT, v3g INT, v4e INT",
    "heating_log": "site_id BIGINT, ts TIMESTAMP, "
    + ", ".join(f"{c} DOUBLE" for c in CHANNELS)
    + ", n_readings BIGINT, "
    + ", ".join(f"{c} INT" for c in MODE_CODES)
    + ", "
    + ", ".join(f"{c} DOUBLE" for c in TARGETS)
    + ", override INT, exit_flag INT, v1u INT, v2m INT, v3g INT, v4e INT, "
    "wt_time TIMESTAMP, wt_sta STRING, wt_out DOUBLE, wt_app DOUBLE, wt_clouds DOUBLE, "
    "wt_solarrad DOUBLE, wt_cond INT, wt_wind DOUBLE, wt_rh DOUBLE, mode STRING, day DATE",
    "day_file_lines": "site_id BIGINT, file_day DATE, line_no BIGINT, line STRING",
    "setpoint_schedule": "mode STRING, day_type STRING, zone STRING, slot_time STRING, "
    "ta_tg DOUBLE, tf_tg DOUBLE",
}

# Columns of the control log, in table order (the archive adds nothing else).
LOG_COLUMNS = [
    "site_id", "ts", *CHANNELS, "n_readings", *MODE_CODES, *TARGETS, *FLAGS, *OUTPUTS,
    *WEATHER, "mode", "day",
]
# Double columns of the log that may hold NaN in stored files.
LOG_DOUBLES = [*CHANNELS, *TARGETS, "wt_out", "wt_app", "wt_clouds", "wt_solarrad", "wt_wind", "wt_rh"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one fleet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value (85.0 and -127.0 included) is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def no_table(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written at the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor sweeps as received, NaN read as NULL (copies still present)."""
    df = read_table(spark, folder, "sensor_readings")
    return with_nan_as_null(df, CHANNELS)


def heating_log(spark: SparkSession, folder: str) -> DataFrame:
    """The archived daily control logs as stored, NaN read as NULL."""
    return with_nan_as_null(read_table(spark, folder, "heating_log"), LOG_DOUBLES)


def table_exists(spark: SparkSession, path: str, form: str = "parquet") -> bool:
    try:
        spark.read.format(form).load(path)
        return True
    except AnalysisException as error:
        if not no_table(error):
            raise
        return False


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared checkpoint folder and return that table."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_missing(rows: DataFrame, path: str, keys: list[str], by_day: bool = False) -> DataFrame:
    """Append ``rows`` whose keys the table at ``path`` does not hold, and return the table.

    A table kept ``by_day`` is partitioned by its ``day`` column: only the days in ``rows``
    are read back, and each day is written by at most TASKS_PER_DAY tasks."""
    spark = rows.sparkSession
    new = rows
    if table_exists(spark, path):
        held = spark.read.parquet(path)
        if by_day:
            held = held.join(rows.select("day").distinct(), "day", "left_semi")
        new = rows.join(held.select(*keys), keys, "left_anti").select(*rows.columns)
    if by_day:
        day_files(new).write.mode("append").partitionBy("day").parquet(path)
    else:
        new.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def replace_days(rows: DataFrame, path: str, start, end) -> DataFrame:
    """Put ``rows`` in place of the days in [start, end) of the table at ``path``, partitioned by day.

    Other days are not touched.  Days that ``rows`` no longer have are written empty, so a rerun
    gives the same table.  ``rows`` must not be read from the table itself."""
    spark = rows.sparkSession
    inside = (F.col("day") >= F.lit(str(start)).cast("date")) & (F.col("day") < F.lit(str(end)).cast("date"))
    rows, gone = rows.filter(inside), []
    if table_exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).filter(inside).select("day").distinct()
        gone = [r.day for r in held.join(rows.select("day").distinct(), "day", "left_anti").collect()]
    for day in gone:
        rows.drop("day").limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day}")
    (day_files(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return spark.read.schema(rows.schema).parquet(path)


def day_files(rows: DataFrame) -> DataFrame:
    """``rows`` dealt so that a day is written by several tasks, but not by all of them."""
    return rows.repartition("day", F.pmod(F.hash("site_id"), F.lit(TASKS_PER_DAY)))
