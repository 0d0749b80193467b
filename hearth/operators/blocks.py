"""Forecast inputs: ten-record blocks, lagged features and two-hour-ahead labels.

Blocks are runs of ten consecutive log records per site (across midnights and gaps),
numbered from the first record in range.  Lags and labels are matched by time, not
by position: the block strictly within two minutes of ``ts - 1 h``, ``ts - 2 h`` and
``ts + 2 h``, nearest first, so a gap in the log leaves a lag missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.timefns import cut_seconds
from hearth.operators.band_join import nearest_within
from hearth.operators.numbering import number_rows
from hearth.sources.tables import LOG_DOUBLES, with_nan_as_null

BLOCK_SIZE = 10
BLOCK_MEANS = ["ta_u", "tf_u", "ta_m", "tf_m", "v1u", "v2m", "wt_out", "wt_solarrad", "wt_wind"]
# Per-shift inputs taken from the matched block, and the current weather inputs.
LAG_INPUTS = ["ta_u", "tf_u", "ta_m", "tf_m", "v1u", "v2m"]
WEATHER_INPUTS = ["wt_out", "wt_solarrad", "wt_wind"]
SHIFTS = {"0h": 0, "1h": -3600, "2h": -7200}
HORIZON_S = 7200
TOLERANCE_S = 120.0
# Mean record spacing must be strictly within 6 s of 120 s: over 9 gaps, a span in (1026, 1134) s.
CADENCE_SPAN = (1026, 1134)
MAX_WEATHER_AGE_S = 7200
FEATURES = [f"{c}_{s}" for s in SHIFTS for c in LAG_INPUTS] + WEATHER_INPUTS
LABELS = ["y_ta_u", "y_tf_u", "y_ta_m", "y_tf_m"]
TARGETS = LABELS


def select_log_range(log: DataFrame, start=None, end=None) -> DataFrame:
    """Log rows whose day lies in [start, end) (either bound optional), NaN as NULL."""
    out = log
    if start is not None:
        out = out.filter(F.col("day") >= F.lit(str(start)).cast("date"))
    if end is not None:
        out = out.filter(F.col("day") < F.lit(str(end)).cast("date"))
    return with_nan_as_null(out, LOG_DOUBLES)


def log_blocks(log: DataFrame, start=None, end=None, size: int = BLOCK_SIZE) -> DataFrame:
    rows = select_log_range(log, start, end).dropDuplicates(["site_id", "ts"])
    rows = rows.select("site_id", "ts", "wt_time", *BLOCK_MEANS).withColumn("cut", cut_seconds("ts"))
    numbered = number_rows(rows, ["site_id"], [F.col("cut"), F.col("ts")], F.to_date("cut"))
    full = numbered.filter(F.col("_rn") < F.floor(F.col("_n") / size) * size)
    full = full.withColumn("block", F.floor(F.col("_rn") / size).cast("bigint"))
    n = F.lit(size)
    agg = full.groupBy("site_id", "block").agg(
        F.sum(F.unix_seconds("cut")).alias("_sec"),
        F.min("cut").alias("_first"),
        F.max("cut").alias("_last"),
        F.sum(F.unix_micros("wt_time")).alias("_wt_us"),
        F.count("wt_time").alias("_wt_n"),
        *[F.when(F.count(c) == n, F.avg(F.col(c).cast("double"))).alias(c) for c in BLOCK_MEANS],
    )
    span = F.unix_seconds("_last") - F.unix_seconds("_first")
    return agg.select(
        "site_id", "block",
        F.timestamp_micros(F.expr(f"(_sec * 1000000) div {size}")).alias("ts"),
        F.expr(f"CASE WHEN _wt_n = {size} THEN _wt_us END").alias("_wt_sum"),
        *BLOCK_MEANS,
        ((span > CADENCE_SPAN[0]) & (span < CADENCE_SPAN[1])).alias("valid_cadence"),
    ).withColumn(
        "wt_time",
        F.timestamp_micros(F.expr(f"_wt_sum div {size} - CASE WHEN _wt_sum % {size} < 0 THEN 1 ELSE 0 END")),
    ).select("site_id", "block", "ts", "wt_time", *BLOCK_MEANS, "valid_cadence")


def _matches(blocks: DataFrame) -> DataFrame:
    """Per block, the nearest block at each lag shift and at the label horizon."""
    shifts = [(name, s) for name, s in SHIFTS.items()] + [("lead", HORIZON_S)]
    probes = blocks.select(
        "site_id", "block", "ts",
        F.explode(F.array(*[F.struct(F.lit(n).alias("shift"), F.lit(s).alias("s")) for n, s in shifts])).alias("_s"),
    ).select("site_id", "block", "ts", F.col("_s.shift").alias("shift"), F.col("_s.s").alias("s"))
    payload = F.struct("block", *LAG_INPUTS)
    target = F.timestamp_micros(F.unix_micros("ts") + F.col("s").cast("bigint") * F.lit(1_000_000))
    m = nearest_within(probes, blocks, ["site_id"], ["block", "shift"], target, F.col("ts"), payload, TOLERANCE_S)
    return m.groupBy("site_id", "block").agg(
        *[F.max(F.when(F.col("shift") == n, F.col("_match.p"))).alias(f"_m_{n}") for n, _ in shifts]
    )


def lag_and_lead(blocks: DataFrame) -> DataFrame:
    """Blocks with all matched structs ``_m_0h``, ``_m_1h``, ``_m_2h`` and ``_m_lead``."""
    return blocks.join(_matches(blocks), ["site_id", "block"], "left")


def _lag_columns() -> list[Column]:
    return [
        *[F.col(f"_m_{s}.{c}").alias(f"{c}_{s}") for s in SHIFTS for c in LAG_INPUTS],
        *[F.col(c) for c in [*WEATHER_INPUTS, "wt_time"]],
        F.col("_m_1h").isNotNull().alias("matched_1h"),
        F.col("_m_2h").isNotNull().alias("matched_2h"),
        F.col("valid_cadence"),
    ]


def _lead_columns() -> list[Column]:
    return [
        F.col("_m_lead.block").alias("label_block"),
        *[F.col(f"_m_lead.{c}").alias(f"y_{c}") for c in ("ta_u", "tf_u", "ta_m", "tf_m")],
        F.col("_m_lead").isNotNull().alias("has_label"),
    ]


def lag_features(blocks: DataFrame) -> DataFrame:
    return lag_and_lead(blocks).select("site_id", "block", "ts", *_lag_columns())


def lead_labels(blocks: DataFrame) -> DataFrame:
    return lag_and_lead(blocks).select("site_id", "block", "ts", *_lead_columns())


def weather_fresh(ts: Column, wt_time: Column) -> Column:
    age = F.abs(F.unix_micros(wt_time) - F.unix_micros(ts))
    return F.coalesce(age <= F.lit(MAX_WEATHER_AGE_S * 1_000_000), F.lit(True))


def training_set(blocks: DataFrame, require_cadence: bool = False, require_label: bool = True) -> DataFrame:
    """Blocks with complete inputs and fresh weather, and a block two hours later to learn from.

    Without ``require_label``, blocks near the log's end are kept, from which to forecast."""
    both = lag_and_lead(blocks).select("site_id", "block", "ts", *_lag_columns(), *_lead_columns())
    keep = F.col("matched_1h") & F.col("matched_2h") & weather_fresh(F.col("ts"), F.col("wt_time"))
    for c in FEATURES:
        keep = keep & F.col(c).isNotNull()
    if require_label:
        keep = keep & F.col("has_label")
    if require_cadence:
        keep = keep & F.col("valid_cadence")
    return both.filter(keep).select("site_id", "block", "ts", *FEATURES, *LABELS)


def block_quality_report(log_rows: DataFrame, blocks: DataFrame, require_cadence: bool = False) -> DataFrame:
    """Per site with log rows: blocks and the reasons they miss the training set."""
    incomplete = F.lit(False)
    for c in BLOCK_MEANS:
        incomplete = incomplete | F.col(c).isNull()
    both = lag_and_lead(blocks).select(
        "site_id", "block", "ts", *_lag_columns(), *_lead_columns(),
        incomplete.alias("_incomplete"),
        (F.col("wt_time").isNotNull() & ~weather_fresh(F.col("ts"), F.col("wt_time"))).alias("_stale"),
    )
    keep = F.col("matched_1h") & F.col("matched_2h") & F.col("has_label") & weather_fresh(F.col("ts"), F.col("wt_time"))
    for c in FEATURES:
        keep = keep & F.col(c).isNotNull()
    if require_cadence:
        keep = keep & F.col("valid_cadence")
    null_label = F.lit(False)
    for c in LABELS:
        null_label = null_label | F.col(c).isNull()
    stats = both.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count(F.when(~F.col("valid_cadence"), 1)).alias("n_bad_cadence"),
        F.count(F.when(F.col("_incomplete"), 1)).alias("n_incomplete"),
        F.count(F.when(F.col("_stale"), 1)).alias("n_stale_weather"),
        F.count(F.when(~(F.col("matched_1h") & F.col("matched_2h")), 1)).alias("n_no_lag"),
        F.count(F.when(~F.col("has_label"), 1)).alias("n_no_label"),
        F.count(F.when(keep, 1)).alias("n_training"),
        F.count(F.when(keep & null_label, 1)).alias("n_null_label"),
    )
    sites = log_rows.select("site_id").distinct()
    counts = ["n_blocks", "n_bad_cadence", "n_incomplete", "n_stale_weather", "n_no_lag", "n_no_label",
              "n_training", "n_null_label"]
    return sites.join(stats, "site_id", "left").select(
        "site_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
