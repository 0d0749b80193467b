"""Sensor readings: cleaning sweeps, assembling device attempts, rolling buffers.

Copies of a sweep share ``(site_id, ts)`` and channel values; the copy kept is the
earliest received.  Grouping keys always include ``ts`` (or the sweep), and tables of
sites are joined after the grouping, so the hot campus spreads over all tasks instead
of landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.timefns import seconds_between
from hearth.sources.tables import CHANNELS, append_missing, nan_to_null, table_exists

# Probe channel names in the device table and the reading column each fills.
DEVICE_CHANNELS = {c.upper(): c for c in CHANNELS}
BUFFER_ROWS = 98


def classify_readings(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Raw sweeps with ``reject_reason``: 'null_key', 'unknown_site' or NULL."""
    known = sites.select("site_id").dropDuplicates().withColumn("_known", F.lit(True))
    df = raw.join(known, "site_id", "left")
    reason = (F.when(F.col("site_id").isNull() | F.col("ts").isNull(), F.lit("null_key"))
              .when(F.col("_known").isNull(), F.lit("unknown_site")))
    return df.withColumn("reject_reason", reason).drop("_known")


def earliest_copies(df: DataFrame) -> DataFrame:
    """One row per (site_id, ts): the earliest received copy, NaN channels as NULL."""
    best = df.groupBy("site_id", "ts").agg(F.min(F.struct("received_at", *CHANNELS)).alias("_r"))
    return best.select("site_id", "ts", "_r.received_at", *[nan_to_null(F.col(f"_r.{c}")).alias(c) for c in CHANNELS])


def ingest_readings(raw: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean readings (with ``day``) and the quarantined rows with their reason."""
    good = earliest_copies(raw.filter("site_id IS NOT NULL AND ts IS NOT NULL"))
    good = good.join(sites.select("site_id"), "site_id", "left_semi").withColumn("day", F.to_date("ts"))
    bad = classify_readings(raw, sites).filter(F.col("reject_reason").isNotNull())
    return good, bad


def append_new_readings(clean: DataFrame, path: str) -> DataFrame:
    """Append rows whose (site_id, ts) is not yet in the day-partitioned table at ``path``;
    returns the table."""
    return append_missing(clean, path, ["site_id", "ts"], by_day=True)


def append_rejected(rejected: DataFrame, path: str) -> DataFrame:
    """Append rejected rows to the quarantine table at ``path``.  They may lack a key, so whole
    rows are compared: a rerun adds none, and copies within one delivery all stay."""
    spark = rejected.sparkSession
    new = rejected.exceptAll(spark.read.parquet(path)) if table_exists(spark, path) else rejected
    new.write.mode("append").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def assemble_readings(samples: DataFrame, devices: DataFrame) -> DataFrame:
    """One nine-channel reading per sweep from per-device read attempts.

    Each channel takes the lowest attempt of its device whose value is neither NULL nor
    NaN; samples of unmapped devices only contribute their time to the sweep's ``ts``.
    """
    mapping = devices.select("site_id", "device_id", "channel").dropDuplicates(["site_id", "device_id"])
    s = samples.join(mapping, ["site_id", "device_id"], "left")
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    agg = [F.max("ts").alias("ts")]
    for name, col in DEVICE_CHANNELS.items():
        agg.append(F.min(F.when((F.col("channel") == name) & ok, F.struct("attempt", "value"))).alias(f"_{col}"))
    per_sweep = s.groupBy("site_id", "sweep_id").agg(*agg)
    return per_sweep.select("site_id", "sweep_id", "ts", *[F.col(f"_{c}.value").alias(c) for c in CHANNELS])


def retain_recent(df: DataFrame, time_col: str, n: int = BUFFER_ROWS) -> DataFrame:
    """Rows of the newest ``n`` distinct times of every site, ``rank`` 1 for the newest.

    ``dense_rank <= n`` lets Spark apply the limit on the map side (WindowGroupLimit)
    before the shuffle, so a site with a huge history ships only ``n`` times per task.
    Rows sharing a time keep the same rank."""
    w = Window.partitionBy("site_id").orderBy(F.col(time_col).desc())
    top = df.withColumn("rank", F.dense_rank().over(w)).filter(F.col("rank") <= n)
    return top.withColumn("rank", F.col("rank").cast("int"))


def retain_recent_readings(raw: DataFrame, n: int = BUFFER_ROWS) -> DataFrame:
    """The newest ``n`` readings per site; copies collapse to the earliest received."""
    top = retain_recent(raw.select("site_id", "ts", "received_at", *CHANNELS), "ts", n)
    first = top.groupBy("site_id", "ts", "rank").agg(F.min(F.struct("received_at", *CHANNELS)).alias("_r"))
    return first.select("site_id", "ts", *[nan_to_null(F.col(f"_r.{c}")).alias(c) for c in CHANNELS], "rank")


def window_bounds(ts, width_s: int = 120):
    w = F.window(ts, f"{width_s} seconds")
    return w.start, w.end


def late_readings(raw: DataFrame, delay_s: float = 0.0, width_s: int = 120) -> DataFrame:
    """Readings whose earliest copy arrived at or after their window's end plus ``delay_s``."""
    first = raw.groupBy("site_id", "ts").agg(F.min("received_at").alias("received_at"))
    start, end = window_bounds(F.col("ts"), width_s)
    df = first.withColumn("window_end", end)
    late = F.unix_micros("received_at") >= F.unix_micros("window_end") + F.lit(int(delay_s * 1_000_000))
    return df.filter(late).select("site_id", "ts", "received_at", "window_end",
                                  seconds_between("received_at", "window_end").alias("lateness_s"))


def windowed_average(raw: DataFrame, delay_s: float = 0.0, width_s: int = 120) -> DataFrame:
    """Per site and tumbling window, means over readings that arrived in time (batch form
    of the streaming tick average)."""
    first = raw.groupBy("site_id", "ts").agg(F.min(F.struct("received_at", *CHANNELS)).alias("_r"))
    start, end = window_bounds(F.col("ts"), width_s)
    df = first.select("site_id", "ts", start.alias("window_start"), end.alias("window_end"), "_r.received_at",
                      *[nan_to_null(F.col(f"_r.{c}")).alias(c) for c in CHANNELS])
    counted = df.filter(F.unix_micros("received_at") < F.unix_micros("window_end") + F.lit(int(delay_s * 1_000_000)))
    return counted.groupBy("site_id", "window_start", "window_end").agg(
        *[F.avg(c).alias(c) for c in CHANNELS], F.count(F.lit(1)).alias("n_readings")
    )
