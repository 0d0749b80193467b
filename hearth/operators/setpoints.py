"""Setpoint lookup: air and floor targets of each zone from the schedule in force.

For a tick, the schedule of its mode and day type applies; per zone the slot with the
latest time of day strictly before the tick's is taken, and before the first slot of
the day the last slot of the same day type applies (a cyclic as-of join).

The schedule is a small dimension whose size does not grow with the fleet: after
validation it folds into at most one row per valid mode and day type (4 rows) holding
a sorted slot array per zone, so it is broadcast and the lookup is a pure
column expression evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.timefns import day_type, slot_time_us, time_of_day_us
from hearth.operators.modes import VALID_MODES

# Zones of a building and the suffix of their columns.
ZONES = [("Upstair", "u"), ("Main", "m"), ("Garage", "g")]
DAY_TYPES = ["Week", "WeekEnd"]


def slot_arrays(schedule: DataFrame) -> DataFrame:
    """One row per (mode, day_type) with a time-sorted slot array per zone."""
    slots = (
        schedule.dropDuplicates(["mode", "day_type", "zone", "slot_time"])
        .filter(F.col("mode").isin(*VALID_MODES) & F.col("day_type").isin(*DAY_TYPES))
        .select(
            "mode", "day_type", "zone",
            F.struct(slot_time_us("slot_time").alias("us"), "ta_tg", "tf_tg").alias("slot"),
        )
    )
    return slots.groupBy("mode", "day_type").agg(
        *[
            F.array_sort(F.collect_list(F.when(F.col("zone") == zone, F.col("slot")))).alias(f"slots_{sfx}")
            for zone, sfx in ZONES
        ]
    )


def _zone_lookup(slots: Column, tod: Column) -> tuple[Column, Column]:
    earlier = F.filter(slots, lambda s: s["us"] < tod)
    has_earlier = F.size(earlier) > 0
    chosen = F.when(has_earlier, F.element_at(earlier, -1)).otherwise(F.try_element_at(slots, F.lit(-1)))
    wrap = F.coalesce(~has_earlier & (F.size(slots) > 0), F.lit(False))
    return chosen, wrap


def attach_setpoints(ticks_with_mode: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add day_type, the six targets and three wrap flags to rows with ``ts`` and ``mode``."""
    arrays = F.broadcast(slot_arrays(schedule))
    df = ticks_with_mode.withColumn("day_type", day_type("ts")).join(arrays, ["mode", "day_type"], "left")
    tod = time_of_day_us("ts")
    cols = {}
    wraps = {}
    for _, sfx in ZONES:
        chosen, wrap = _zone_lookup(F.col(f"slots_{sfx}"), tod)
        cols[f"ta_{sfx}_tg"] = chosen["ta_tg"]
        cols[f"tf_{sfx}_tg"] = chosen["tf_tg"]
        wraps[f"wrap_{sfx}"] = wrap
    df = df.withColumns({**cols, **wraps})
    return df.drop(*[f"slots_{sfx}" for _, sfx in ZONES])


def setpoint_asof(ticks_with_mode: DataFrame, schedule: DataFrame) -> DataFrame:
    out = attach_setpoints(ticks_with_mode, schedule)
    return out.select(
        "site_id", "ts", "mode", "day_type",
        "ta_u_tg", "tf_u_tg", "ta_m_tg", "tf_m_tg", "ta_g_tg", "tf_g_tg",
        "wrap_u", "wrap_m", "wrap_g",
    )
