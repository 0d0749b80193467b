"""Controller ticks: interval bounds, per-interval sensor averages, default grids, gaps.

A tick closes the interval ``[previous tick, tick)``; a site's first tick closes
``[tick - period, tick)``.  Intervals are listed in every time bucket they touch, so a
reading finds its tick inside its own (site, bucket): readings are read and shuffled
once, never windowed per site, and averaged with a partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.timefns import plus_seconds, seconds_between, time_bucket
from hearth.operators.asof import DEFAULT_BUCKET_SECONDS, AsofSide, asof_lookup
from hearth.sources.tables import CHANNELS

CONTROL_PERIOD_S = 120


def tick_intervals(ticks: DataFrame, period_s: int = CONTROL_PERIOD_S,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct ticks with ``interval_start``: the previous tick of the site, or
    ``ts - period`` for its first tick."""
    t = ticks.select("site_id", "ts").dropDuplicates()
    prev = asof_lookup(
        t,
        [AsofSide(t, "ts", {"_prev": F.col("ts")}, inclusive=False)],
        ["site_id"],
        "ts",
        bucket_seconds=bucket_seconds,
    )
    return prev.select(
        "site_id", "ts", F.coalesce("_prev", plus_seconds("ts", -period_s)).alias("interval_start")
    )


def with_closing_tick(readings: DataFrame, intervals: DataFrame, bucket_seconds: int) -> DataFrame:
    """``readings`` that lie in one of the ``intervals`` (site_id, ts, interval_start), with
    the tick that closes it as ``_tick`` and their time bucket as ``_bucket``.

    The result is partitioned by (site_id, _bucket), which a later grouping can reuse."""
    tick = F.struct(F.col("ts").alias("tick"), F.col("interval_start").alias("start"))
    last = F.timestamp_micros(F.unix_micros("ts") - 1)
    buckets = F.sequence(time_bucket("interval_start", bucket_seconds), time_bucket(last, bucket_seconds))
    spans = intervals.filter("interval_start < ts").select(
        "site_id", F.explode(buckets).alias("_bucket"), F.col("ts").alias("_at"), tick.alias("_tick"))
    rows = readings.filter("site_id IS NOT NULL AND ts IS NOT NULL").select(
        "*", time_bucket("ts", bucket_seconds).alias("_bucket"), F.col("ts").alias("_at"))
    # From late to early; a reading at a tick's own time belongs to the tick after it.
    later = (Window.partitionBy("site_id", "_bucket").orderBy(F.col("_at").desc(), F.col("_tick").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.unionByName(spans, allowMissingColumns=True).withColumn("_tick", F.min("_tick").over(later))
    return found.filter("ts >= _tick.start").drop("_at")


def tick_average(readings: DataFrame, ticks: DataFrame, period_s: int = CONTROL_PERIOD_S,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, intervals: DataFrame | None = None,
                 counted_by_arrival: bool = False, apart_by: tuple[str, ...] = ()) -> DataFrame:
    """Average each channel over the interval every tick closes.

    ``readings`` must already have NaN as NULL; repeated (site_id, ts) rows are one
    reading, and when copies disagree the earliest received copy counts.  Means skip
    NULL values; ``n_readings`` counts readings in the interval, NULL channels
    included.  An empty interval still gives a row (NULL means, 0).

    ``intervals`` (site_id, ts, interval_start) replaces the intervals derived from
    ``ticks``.  With ``counted_by_arrival`` a reading counts only when its earliest copy
    was received at or before the tick; a later one is counted nowhere.  ``apart_by`` names columns
    that tell readings of one site and time apart, which then all count.
    """
    iv = intervals if intervals is not None else tick_intervals(ticks, period_s, bucket_seconds)
    r = readings.select("site_id", "ts", "received_at", *CHANNELS, *apart_by)
    assigned = with_closing_tick(r, iv, bucket_seconds)
    # Copies of a sweep share (site_id, ts) and therefore a bucket: the dedup below
    # reuses the lookup's partitioning instead of shuffling the readings again.
    first = (
        assigned.groupBy("site_id", "_bucket", "ts", *apart_by)
        .agg(F.min(F.struct("received_at", *CHANNELS, F.col("_tick.tick").alias("tick"))).alias("_r"))
    )
    if counted_by_arrival:
        first = first.filter(F.col("_r.received_at") <= F.col("_r.tick"))
    counted = first.groupBy("site_id", F.col("_r.tick").alias("ts")).agg(
        *[F.avg(f"_r.{c}").alias(c) for c in CHANNELS], F.count(F.lit(1)).alias("n_readings")
    )
    return (
        iv.join(counted, ["site_id", "ts"], "left")
        .select(
            "site_id", "ts", "interval_start", *CHANNELS,
            F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
        )
    )


def grid_ticks(readings: DataFrame, period_s: int = CONTROL_PERIOD_S) -> DataFrame:
    """Default tick table: for every site and date with readings, ticks at midnight
    plus k * period for k = 1 .. 86400/period (the last is the next midnight).

    Days share no tick, so only days are made distinct, never their ticks.  Readings without a
    time give a site one tick without a time."""
    per_day = F.when(F.col("d").isNull(), 1).otherwise(86_400 // period_s)
    days = readings.select("site_id", F.to_date("ts").alias("d")).distinct()
    # Given a number of partitions, adaptive execution does not merge the few days into one
    # task, which would then make all the ticks.
    parts = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return days.repartition(parts, "site_id", "d").select(
        "site_id", "d", F.explode(F.sequence(F.lit(1), per_day)).alias("k")
    ).select(
        "site_id",
        F.timestamp_micros(
            F.unix_micros(F.col("d").cast("timestamp")) + F.col("k").cast("bigint") * F.lit(period_s * 1_000_000)
        ).alias("ts"),
    )


def tick_gaps(ticks: DataFrame, limit_s: float = 240.0,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive ticks of a site more than ``limit_s`` apart (controller outages)."""
    t = ticks.select("site_id", "ts").dropDuplicates()
    prev = asof_lookup(t, [AsofSide(t, "ts", {"gap_start": F.col("ts")}, inclusive=False)],
                       ["site_id"], "ts", bucket_seconds=bucket_seconds)
    return (
        prev.filter(F.col("gap_start").isNotNull())
        .select("site_id", "gap_start", F.col("ts").alias("gap_end"),
                seconds_between("ts", "gap_start").alias("gap_s"))
        .filter(F.col("gap_s") > F.lit(float(limit_s)))
    )
