"""The fleet's heating load: how many zones heat at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.timefns import MICROS_PER_SECOND
from hearth.operators.asof import AsofSide, asof_lookup
from hearth.sources.weather import DEFAULT_UTC_OFFSET_MIN

# A log row holds no longer than this.
HOLD_S = 240
MINUTE_US = 60 * MICROS_PER_SECOND


def fleet_heating_load(log: DataFrame, sites: DataFrame, hold_s: int = HOLD_S) -> DataFrame:
    """Peak and mean number of heating zones in each UTC hour in which some log row holds.

    ``log`` (site_id, ts, v1u, v2m, v3g) has one row for each site and time.  A row holds until the
    site's next one, for ``hold_s`` at most.  What it adds is cut at full minutes, so that each minute
    of the fleet can be added up on its own, and ``log`` rows that change the load at the same instant
    are summed before they are shuffled."""
    following = asof_lookup(log, [AsofSide(log, "ts", {"_next": F.col("ts")}, inclusive=False)], ["site_id"], "ts", direction="forward")
    offsets = sites.select("site_id", "utc_offset_min").dropDuplicates(["site_id"])
    shift = F.coalesce("utc_offset_min", F.lit(DEFAULT_UTC_OFFSET_MIN)).cast("bigint") * MINUTE_US
    zones = sum((F.coalesce(F.col(v) == 1, F.lit(False)).cast("bigint") for v in ("v1u", "v2m", "v3g")), F.lit(0))
    start, longest = F.unix_micros("ts"), F.lit(hold_s * MICROS_PER_SECOND)
    held = following.join(offsets, "site_id", "left").select(
        (start - shift).alias("start"), (F.least(F.unix_micros("_next"), start + longest) - shift).alias("end"), zones.alias("zones"))

    minutes = F.sequence(F.floor(F.col("start") / MINUTE_US), F.floor((F.col("end") - 1) / MINUTE_US))
    pieces = held.select("*", F.explode(minutes).alias("minute")).select(
        "minute", "zones", F.greatest("start", F.col("minute") * MINUTE_US).alias("start"), F.least("end", (F.col("minute") + 1) * MINUTE_US).alias("end"))
    changes = F.array(F.struct(F.col("start").alias("at"), F.col("zones").alias("change")), F.struct(F.col("end").alias("at"), (-F.col("zones")).alias("change")))
    changes = pieces.select("minute", F.inline(changes)).groupBy("minute", "at").agg(F.sum("change").alias("change"))

    # Each change counts from its instant to the end of the minute, which adds up to zones times time.
    left = (F.col("minute") + 1) * MINUTE_US - F.col("at")
    running = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    by_minute = changes.select("minute", "at", running.alias("load"), (F.col("change") * left).alias("held")).groupBy("minute").agg(
        F.max(F.struct("load", (-F.col("at")).alias("at"))).alias("peak"), F.sum("held").alias("held"))
    hour = F.floor(F.col("minute") / 60) * 60 * MINUTE_US
    by_hour = by_minute.groupBy(hour.alias("hour")).agg(F.max("peak").alias("peak"), F.sum("held").alias("held"))
    # Without any heating the load is at its peak, none, from the start of the hour.
    peak_at = F.when(F.col("peak.load") > 0, -F.col("peak.at")).otherwise(F.col("hour"))
    return by_hour.select(F.timestamp_micros("hour").alias("hour"), F.col("peak.load").alias("peak_zones"), F.timestamp_micros(peak_at).alias("peak_at"),
                          (F.col("held") / F.lit(3600.0 * MICROS_PER_SECOND)).alias("mean_zones"))
