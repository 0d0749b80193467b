"""Automatic heating decisions of one tick.

A zone calls for heat when its mean air temperature is strictly below its air target
(a missing value gives no heat; there is no hysteresis and floor values play no
part).  The garage heats only when neither upstairs nor main does, because the boiler
cannot feed all three.  The eco flag of the main floor convector is on when the main
air target is at most 20 degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ECO_TARGET_MAX = 20.0


def heat_demand(air: Column, target: Column) -> Column:
    return F.coalesce(air < target, F.lit(False))


def decide(df: DataFrame, eco_threshold: float = ECO_TARGET_MAX, prefix: str = "") -> DataFrame:
    """Add ``<prefix>v1u``, ``v2m``, ``v3g``, ``v4e`` (INT) plus garage_demand and
    garage_suppressed to rows carrying ta_u, ta_m, ta_g and their air targets."""
    up = heat_demand(F.col("ta_u"), F.col("ta_u_tg"))
    main = heat_demand(F.col("ta_m"), F.col("ta_m_tg"))
    garage = heat_demand(F.col("ta_g"), F.col("ta_g_tg"))
    v3g = garage & ~up & ~main
    eco = F.coalesce(F.col("ta_m_tg") <= F.lit(eco_threshold), F.lit(False))
    return df.withColumns(
        {
            f"{prefix}v1u": up.cast("int"),
            f"{prefix}v2m": main.cast("int"),
            f"{prefix}v3g": v3g.cast("int"),
            f"{prefix}v4e": eco.cast("int"),
            "garage_demand": garage,
            "garage_suppressed": garage & ~v3g,
        }
    )
