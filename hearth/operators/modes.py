"""Operating modes: validating requests and finding the mode in force.

A request is accepted only when its value is exactly 'Away' or 'Schedule' (case,
spaces and Unicode forms matter).  Among accepted requests dated strictly before a
time, the one appended last (largest ``seq``) wins even if another carries a later
timestamp; with none, 'Schedule' applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.asof import DEFAULT_BUCKET_SECONDS, AsofSide, asof_lookup
from hearth.sources.tables import append_missing

# The two valid operating modes, exactly as written.
VALID_MODES = ["Away", "Schedule"]
DEFAULT_MODE = "Schedule"


def _is_valid():
    return F.col("value").isNotNull() & F.col("value").isin(*VALID_MODES)


def accepted_requests(mode_requests: DataFrame) -> DataFrame:
    """Mode event table: one row per accepted (site_id, seq), stamped with its request time."""
    return (
        mode_requests.filter(_is_valid())
        .dropDuplicates(["site_id", "seq"])
        .select("site_id", "seq", F.col("requested_at").alias("ts"), F.col("value").alias("mode"), "source")
    )


def rejected_requests(mode_requests: DataFrame) -> DataFrame:
    """Requests failing validation, value kept exactly as received."""
    return (
        mode_requests.filter(~_is_valid())
        .dropDuplicates(["site_id", "seq"])
        .select("site_id", "seq", "requested_at", "value", "source")
    )


def append_mode_events(mode_requests: DataFrame, path: str) -> DataFrame:
    """Append accepted requests to the mode event table at ``path``, skipping
    (site_id, seq) already there; rejected rows are not written."""
    return append_missing(accepted_requests(mode_requests), path, ["site_id", "seq"])


def mode_asof(ticks: DataFrame, mode_requests: DataFrame,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Mode in force at each distinct tick and the seq of the request that set it."""
    t = ticks.select("site_id", "ts").dropDuplicates()
    acc = accepted_requests(mode_requests)
    out = asof_lookup(
        t,
        [AsofSide(acc, "ts", {"_m": F.struct("seq", "mode")}, inclusive=False)],
        ["site_id"], "ts", bucket_seconds=bucket_seconds,
    )
    return out.select(
        "site_id", "ts",
        F.coalesce(F.col("_m.mode"), F.lit(DEFAULT_MODE)).alias("mode"),
        F.col("_m.seq").alias("mode_seq"),
    )


def mode_state(sites: DataFrame, mode_requests: DataFrame, as_of) -> DataFrame:
    """For every site, whether the schedule mode is in force at ``as_of``: '1' or '0'."""
    at = F.lit(str(as_of)).cast("timestamp")
    acc = accepted_requests(mode_requests).filter(F.col("ts") < at)
    last = acc.groupBy("site_id").agg(F.max(F.struct("seq", "mode")).alias("_m"))
    return (
        sites.select("site_id").dropDuplicates()
        .join(last, "site_id", "left")
        .select(
            "site_id",
            at.alias("as_of"),
            F.coalesce(F.col("_m.mode"), F.lit(DEFAULT_MODE)).alias("mode"),
        )
        .withColumn("state", F.when(F.col("mode") == DEFAULT_MODE, F.lit("1")).otherwise(F.lit("0")))
    )


def mode_timeline(mode_requests: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Intervals (from_ts, to_ts] over which each mode is in force, one per change point."""
    acc = accepted_requests(mode_requests)
    points = acc.select("site_id", "ts").dropDuplicates()
    with_mode = asof_lookup(
        points,
        [AsofSide(acc, "ts", {"_m": F.struct("seq", "mode")}, inclusive=True)],
        ["site_id"], "ts", bucket_seconds=bucket_seconds,
    )
    nxt = asof_lookup(
        points, [AsofSide(points, "ts", {"to_ts": F.col("ts")}, inclusive=False)],
        ["site_id"], "ts", direction="forward", bucket_seconds=bucket_seconds,
    )
    return (
        with_mode.select("site_id", "ts", F.col("_m.mode").alias("mode"))
        .join(nxt, ["site_id", "ts"])
        .select("site_id", F.col("ts").alias("from_ts"), "to_ts", "mode")
    )
