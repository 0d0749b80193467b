"""Weather responses: parse stored service payloads into observations.

A payload is one attempt of a poll ``(site_id, polled_at)``; a poll retries up to
three times.  Bodies are parsed once into a VARIANT and fields are read with
``try_variant_get``, all inside the JVM.  An absent key invalidates the attempt, while
a key holding JSON null is present and gives NULL.  ``ob_time`` is a UTC minute and
is shifted to the site's local clock by its ``utc_offset_min``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.sources.tables import nan_to_null

DEFAULT_UTC_OFFSET_MIN = -300
# Keys every observation must carry (data[0].<key>), and the nested weather code.
REQUIRED_KEYS = ["ob_time", "station", "temp", "app_temp", "clouds", "solar_rad", "wind_spd", "rh"]
# Output column, JSON path under data[0], and type.
FIELD_MAP = [
    ("wt_sta", "station", "string"),
    ("wt_out", "temp", "double"),
    ("wt_app", "app_temp", "double"),
    ("wt_clouds", "clouds", "double"),
    ("wt_solarrad", "solar_rad", "double"),
    ("wt_cond", "weather.code", "int"),
    ("wt_wind", "wind_spd", "double"),
    ("wt_rh", "rh", "double"),
]
OBS_COLUMNS = ["wt_time", "wt_sta", "wt_out", "wt_app", "wt_clouds", "wt_solarrad", "wt_cond", "wt_wind", "wt_rh"]
OB_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def _present(path: str) -> Column:
    return F.expr(f"variant_get(_v, '$.data[0].{path}') IS NOT NULL")


def _get(path: str, dtype: str) -> Column:
    value = F.expr(f"try_variant_get(_v, '$.data[0].{path}', '{dtype}')")
    if dtype == "string":
        return value
    # true would read as 1, and the text "NaN" as a number.
    is_flag = F.expr(f"schema_of_variant(variant_get(_v, '$.data[0].{path}')) = 'BOOLEAN'")
    return F.when(~F.coalesce(is_flag, F.lit(False)), nan_to_null(value) if dtype == "double" else value)


def on_site_clock(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """``weather`` with ``wt_time`` shifted from UTC to each site's clock.

    This join comes last: a grouping after it would keep its layout by site, and a site
    with many polls would fill one task."""
    offsets = sites.select("site_id", "utc_offset_min").dropDuplicates(["site_id"])
    offset = F.coalesce(F.col("utc_offset_min"), F.lit(DEFAULT_UTC_OFFSET_MIN)).cast("bigint")
    local = F.timestamp_micros(F.unix_micros("wt_time") + offset * F.lit(60_000_000))
    return weather.join(offsets, "site_id", "left").withColumn("wt_time", local).drop("utc_offset_min")


def parse_attempts(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Every distinct attempt with ``valid``, ``reason`` (NULL when valid), the raw
    body and the nine typed weather columns (NULL for invalid attempts)."""
    return on_site_clock(_parsed(payloads), sites)


def _parsed(payloads: DataFrame) -> DataFrame:
    # Bodies are small but slow to parse.  Given a number of partitions, adaptive execution does not
    # merge them into a few tasks, and the attempts of a poll stay together for later groupings.
    parts = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p = payloads.repartition(parts, "site_id", "polled_at").dropDuplicates(["site_id", "polled_at", "attempt"])
    # Inside brackets, text after the object makes the whole unreadable or a second element.
    # A generator's output is computed once a row; a plain column would be parsed again for each field.
    p = p.select("*", F.explode(F.array(F.expr("try_parse_json(concat('[', body, ']'))"))).alias("_all"))
    whole = F.expr("CASE WHEN variant_get(_all, '$[1]') IS NULL THEN variant_get(_all, '$[0]') END")
    p = p.select("*", F.explode(F.array(whole)).alias("_v"))
    starts_object = F.regexp_like(F.col("body"), F.lit(r"^[ \t\r\n]*\{"))
    ob_time = _get("ob_time", "string")
    ob_ts = F.try_to_timestamp(ob_time, F.lit("yyyy-MM-dd HH:mm"))
    good_time = F.coalesce(ob_time.rlike(OB_TIME_PATTERN) & ob_ts.isNotNull(), F.lit(False))
    all_keys = F.lit(True)
    for key in [*REQUIRED_KEYS, "weather.code"]:
        all_keys = all_keys & _present(key)
    reason = (
        F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit("empty"))
        .when(F.col("_v").isNull() | ~F.coalesce(starts_object, F.lit(False)), F.lit("not_json"))
        .when(F.expr("variant_get(_v, '$.data[0]') IS NULL"), F.lit("no_data"))
        .when(~all_keys, F.lit("missing_field"))
        .when(~good_time, F.lit("bad_time"))
    )
    p = p.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    fields = {"wt_time": F.when(F.col("valid"), ob_ts)}
    for out, path, dtype in FIELD_MAP:
        fields[out] = F.when(F.col("valid"), _get(path, dtype))
    return p.withColumns(fields).select(
        "site_id", "polled_at", "attempt", "valid", "reason", "body", *OBS_COLUMNS
    )


def parse_weather_attempts(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    return parse_attempts(payloads, sites).select("site_id", "polled_at", "attempt", "valid", *OBS_COLUMNS)


def weather_observations(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """One observation per poll with a valid attempt: the lowest valid attempt."""
    valid = _parsed(payloads).filter("valid")
    first = valid.groupBy("site_id", "polled_at").agg(
        F.min(F.struct("attempt", *OBS_COLUMNS)).alias("_o")
    )
    first = first.select("site_id", "polled_at", "_o.attempt", *[f"_o.{c}" for c in OBS_COLUMNS])
    return on_site_clock(first, sites)


def weather_payload_errors(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Attempts that cannot be used, with the first reason that applies."""
    return (
        parse_attempts(payloads, sites).filter(~F.col("valid"))
        .select("site_id", "polled_at", "attempt", "reason", "body")
    )
