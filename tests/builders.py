"""Small hand-made tables with the fleet schemas; unspecified columns are NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from hearth.sources.tables import SCHEMAS

SITE = 1


def _value(v, dtype):
    if isinstance(dtype, TimestampType) and isinstance(v, str):
        return dt.datetime.fromisoformat(v)
    return v


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    data = [tuple(_value(r.get(f.name, SITE if f.name == "site_id" else None), f.dataType) for f in schema.fields)
            for r in rows]
    return spark.createDataFrame(data, schema)


def schedule(spark: SparkSession, slots: list[tuple]) -> DataFrame:
    """Slots as (mode, day_type, zone, slot_time, ta_tg, tf_tg)."""
    return table(spark, "setpoint_schedule", [
        dict(mode=m, day_type=d, zone=z, slot_time=t, ta_tg=a, tf_tg=f) for m, d, z, t, a, f in slots])


def flat_schedule(spark: SparkSession, target: float = 20.0) -> DataFrame:
    """Every mode, day type and zone at one air target from midnight (floor = air + 3)."""
    slots = [(m, d, z, "00:00:00", target, target + 3) for m in ("Schedule", "Away")
             for d in ("Week", "WeekEnd") for z in ("Upstair", "Main", "Garage")]
    return schedule(spark, slots)


def rows_of(df: DataFrame, *cols: str, order: str = "ts") -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.orderBy(order).collect()]
