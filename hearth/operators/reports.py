"""Dashboard reports over the control log.

Every report works per site-day or per site.  Site-day reports repartition the log
once by ``(site_id, day)``; the de-duplication, windows and aggregations that follow
all reuse that partitioning, so each report costs a single shuffle.  A site-day holds
at most one day of ticks, so no group grows with the fleet's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.timefns import epoch_ms, seconds_between, ts_text
from hearth.operators.decisions import ECO_TARGET_MAX
from hearth.sources.tables import LOG_COLUMNS, written

# Dashboard chart series: position order, label shown, and source column.
CHART_SERIES = [
    ("TA_M (C)", "ta_m"), ("TF_M (C)", "tf_m"), ("TA_M_TG (C)", "ta_m_tg"), ("V2M", "v2m"),
    ("TA_U (C)", "ta_u"), ("TF_U (C)", "tf_u"), ("TA_U_TG (C)", "ta_u_tg"), ("V1U", "v1u"),
    ("TA_G (C)", "ta_g"), ("TF_G (C)", "tf_g"), ("TA_G_TG (C)", "ta_g_tg"), ("V3G", "v3g"),
    ("TA_OUT (C)", "ta_out"), ("WT_OUT (C)", "wt_out"), ("TW_IN (C)", "tw_in"), ("TW_OUT (C)", "tw_out"),
    ("TW_dT (C)", "tw_dt"), ("TW_dTon (C)", "tw_dt_on"),
]
# Dashboard panels by position range, and the positions drawn on the second (valve) axis.
PANELS = [(0, 3, "main"), (4, 7, "upstairs"), (8, 11, "garage"), (12, 13, "outdoor"), (14, 15, "water"),
          (16, 17, "water_drop")]
VALVE_POSITIONS = [3, 7, 11]
# Zone channels reported to the home-automation bridge.
STATUS_CHANNELS = ["TA_U", "TF_U", "TA_M", "TF_M", "TA_G", "TF_G"]


def by_site_day(log: DataFrame) -> DataFrame:
    """Distinct log rows, hash-partitioned by (site_id, day) for the site-day reports."""
    return log.repartition("site_id", "day").dropDuplicates(["site_id", "day", "ts"])


def with_water_delta(log: DataFrame) -> DataFrame:
    """Add tw_dt = tw_in - tw_out and tw_dt_on, blanked when all three zone valves are 0."""
    all_closed = F.coalesce((F.col("v1u") == 0) & (F.col("v2m") == 0) & (F.col("v3g") == 0), F.lit(False))
    tw_dt = F.col("tw_in") - F.col("tw_out")
    return log.withColumn("tw_dt", tw_dt).withColumn(
        "tw_dt_on", F.when(all_closed, F.lit(None).cast("double")).otherwise(F.col("tw_dt"))
    )


def water_delta(log: DataFrame) -> DataFrame:
    return with_water_delta(log.dropDuplicates(["site_id", "ts"])).select("site_id", "ts", "tw_dt", "tw_dt_on")


def day_chart_series(log: DataFrame) -> DataFrame:
    """The 18 labelled series of every site-day, points sorted by epoch milliseconds."""
    df = with_water_delta(by_site_day(log))
    points = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(label).alias("label"), F.col(c).cast("double").alias("value"))
        for i, (label, c) in enumerate(CHART_SERIES)
    ])
    long = df.select("site_id", "day", epoch_ms("ts").alias("epoch_ms"), F.inline(points))
    return long.groupBy("site_id", "day", "position", "label").agg(
        F.array_sort(F.collect_list(F.struct("epoch_ms", "value"))).alias("data")
    )


def panel_of(position: Column) -> Column:
    expr = None
    for lo, hi, name in PANELS:
        cond = position.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def chart_panels(series: DataFrame) -> DataFrame:
    return series.select(
        "site_id", "day", "position", "label",
        panel_of(F.col("position")).alias("panel"),
        F.when(F.col("position").isin(*VALVE_POSITIONS), F.lit(2)).otherwise(F.lit(1)).alias("axis"),
        "data",
    )


def chart_series_json(series: DataFrame) -> DataFrame:
    """One JSON document per site-day: [{"label": ..., "data": [[epoch_ms, value], ...]}, ...]."""
    obj = F.to_json(
        F.struct(
            F.col("label"),
            F.transform("data", lambda p: F.array(p["epoch_ms"].cast("variant"), p["value"].cast("variant"))).alias(
                "data"),
        )
    )
    per_series = series.select("site_id", "day", F.struct("position", obj.alias("j")).alias("s"))
    return per_series.groupBy("site_id", "day").agg(
        F.concat(F.lit("["), F.array_join(F.transform(F.array_sort(F.collect_list("s")), lambda s: s["j"]), ","),
                 F.lit("]")).alias("json")
    )


def latest_records(log: DataFrame, n: int = 3) -> DataFrame:
    """Up to the last ``n`` rows of every site-day, numbered from the oldest of them.

    Copies share a rank, so Spark can cut each site-day to ``n`` times before the shuffle."""
    newest = Window.partitionBy("site_id", "day").orderBy(F.col("ts").desc())
    oldest = Window.partitionBy("site_id", "day").orderBy(F.col("ts").asc())
    kept = log.withColumn("_rank", F.dense_rank().over(newest)).filter(F.col("_rank") <= n).drop("_rank")
    kept = kept.dropDuplicates(["site_id", "day", "ts"])
    out = kept.withColumn("rec", F.row_number().over(oldest)).withColumn("ts_text", ts_text("ts"))
    rest = [c for c in LOG_COLUMNS if c not in ("site_id", "day", "ts")]
    return out.select("site_id", "day", "rec", "ts_text", "ts", *rest)


def _as_text(c: str) -> Column:
    if c == "ts":
        return F.col("ts_text")
    return F.col(c).cast("string")


def home_table(records: DataFrame) -> DataFrame:
    """Transpose the latest records: one row per log field, one text column per record."""
    fields = [c for c in LOG_COLUMNS if c not in ("site_id", "day")]
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("field_pos"), F.lit(c).alias("field"), _as_text(c).alias("text"))
        for i, c in enumerate(fields)
    ])
    long = records.select("site_id", "day", "rec", F.inline(cells))
    return long.groupBy("site_id", "day", "field_pos", "field").agg(
        *[F.max(F.when(F.col("rec") == k, F.col("text"))).alias(f"rec_{k}") for k in (1, 2, 3)]
    )


def thermostat_status(log: DataFrame, as_of=None) -> DataFrame:
    """Per site and zone channel, current and target temperature and state code from
    the site's latest log row (at or before ``as_of`` when given)."""
    df = log
    if as_of is not None:
        df = df.filter(F.col("ts") <= F.lit(str(as_of)).cast("timestamp"))
    cols = ["ts"]
    for ch in STATUS_CHANNELS:
        c = ch.lower()
        cols += [c, f"{c}_tg", f"{c}_mode"]
    last = df.groupBy("site_id").agg(F.max_by(F.struct(*cols), "ts").alias("_r"))
    rows = F.array(*[
        F.struct(
            F.lit(ch).alias("channel"),
            F.col(f"_r.{ch.lower()}").alias("currentTemperature"),
            F.col(f"_r.{ch.lower()}_tg").alias("targetTemperature"),
            F.col(f"_r.{ch.lower()}_mode").alias("currentHeatingCoolingState"),
            F.col(f"_r.{ch.lower()}_mode").alias("targetHeatingCoolingState"),
        )
        for ch in STATUS_CHANNELS
    ])
    out = last.select("site_id", F.col("_r.ts").alias("ts"), F.inline(rows))
    return out.select("site_id", "channel", "ts", "currentTemperature", "targetTemperature",
                      "currentHeatingCoolingState", "targetHeatingCoolingState")


def thermostat_status_json(status: DataFrame) -> DataFrame:
    doc = F.to_json(
        F.struct("targetHeatingCoolingState", "targetTemperature", "currentHeatingCoolingState", "currentTemperature"),
        {"ignoreNullFields": "false"},
    )
    return status.select("site_id", "channel", doc.alias("json"))


def audit_log_decisions(log: DataFrame) -> DataFrame:
    """Logged valve commands that differ from what the control rules give for the row's own
    means and targets.  Rows under manual override are not checked."""
    def below(zone: str) -> Column:
        return F.coalesce(F.col(f"ta_{zone}") < F.col(f"ta_{zone}_tg"), F.lit(False))

    due = {"v1u": below("u"), "v2m": below("m"), "v3g": below("g") & ~below("u") & ~below("m"),
           "v4e": F.coalesce(F.col("ta_m_tg") <= ECO_TARGET_MAX, F.lit(False))}
    compared = {"v1u": ("ta_u", "ta_u_tg"), "v2m": ("ta_m", "ta_m_tg"), "v3g": ("ta_g", "ta_g_tg"), "v4e": (None, "ta_m_tg")}
    valves = F.array(*[
        F.struct(F.lit(v.upper()).alias("valve"), (F.col(air) if air else F.lit(None).cast("double")).alias("air"),
                 F.col(target).alias("target"), F.col(v).alias("logged"), due[v].cast("int").alias("due"))
        for v, (air, target) in compared.items()
    ])
    rows = log.filter("override = 0").dropDuplicates(["site_id", "ts"])
    return rows.select("site_id", "ts", F.inline(valves)).filter(~F.col("logged").eqNullSafe(F.col("due")))


def daily_valve_duty(log: DataFrame) -> DataFrame:
    """Share of each site-day's log rows with each valve open."""
    return by_site_day(log).groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.col(v).cast("double")).alias(f"{v}_duty") for v in ("v1u", "v2m", "v3g", "v4e")],
    )


def log_day_summary(log: DataFrame) -> DataFrame:
    """Records, repeats, empty intervals, override, away time and largest gap per site-day."""
    per_ts = (
        log.repartition("site_id", "day")
        .groupBy("site_id", "day", "ts")
        .agg(F.count(F.lit(1)).alias("_copies"), F.first("n_readings").alias("n_readings"),
             F.first("override").alias("override"), F.first("mode").alias("mode"))
    )
    w = Window.partitionBy("site_id", "day").orderBy("ts")
    gaps = per_ts.withColumn("_gap", seconds_between(F.col("ts"), F.lag("ts").over(w)))
    return gaps.groupBy("site_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.count(F.when(F.col("n_readings") == 0, 1)).alias("n_empty"),
        F.count(F.when(F.col("override") != 0, 1)).alias("n_override"),
        F.count(F.when(F.col("mode") == "Away", 1)).alias("n_away"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("_gap").alias("max_gap_s"),
    )


def dashboard(log: DataFrame, today=None) -> DataFrame:
    """(site_id, document, day, body): the JSON documents that a site's dashboard page fetches.

    ``home`` lists the day's latest records, ``graph`` and ``graph_yesterday`` hold the charts,
    ``status`` the thermostat of each channel.  The day is ``today``, or each site's last one.
    Every site of the log has all four; a day without rows gives an empty document."""
    given = F.lit(None if today is None else str(today)).cast("date")
    sites = written(log.groupBy("site_id").agg((F.max("day") if today is None else given).alias("today")), "dashboard-sites")
    if today is not None:
        log = log.filter(F.col("day").between(F.date_sub(given, 1), given))
    log = written(log.join(sites, "site_id").filter(F.col("day").between(F.date_sub("today", 1), F.col("today"))), "dashboard-rows")
    shown = log.filter("day = today").drop("today")
    record = F.to_json(F.struct("ts_text", *[c for c in LOG_COLUMNS if c not in ("site_id", "day", "ts")]),
                       {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss"})
    parts = latest_records(shown).select("site_id", F.lit("home").alias("document"), F.col("rec").alias("place"), record.alias("part"))
    status = thermostat_status_json(thermostat_status(shown))
    parts = parts.unionByName(status.select("site_id", F.lit("status").alias("document"), F.lit(0).alias("place"),
                                            F.concat(F.lit('"'), "channel", F.lit('":'), "json").alias("part")))
    lists = parts.groupBy("site_id", "document").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "part"))), lambda p: p["part"]), ",").alias("body"))
    lists = lists.withColumn("body", F.when(F.col("document") == "status", F.concat(F.lit("{"), "body", F.lit("}")))
                             .otherwise(F.concat(F.lit("["), "body", F.lit("]"))))
    charts = chart_series_json(day_chart_series(log.drop("today"))).join(sites, "site_id").select(
        "site_id", F.when(F.col("day") == F.col("today"), "graph").otherwise("graph_yesterday").alias("document"), F.col("json").alias("body"))
    names = F.explode(F.array(*[F.lit(d) for d in ("home", "graph", "graph_yesterday", "status")])).alias("document")
    day = F.when(F.col("document") == "graph_yesterday", F.date_sub("today", 1)).otherwise(F.col("today"))
    empty = F.when(F.col("document") == "status", "{}").otherwise("[]")
    return sites.select("site_id", "today", names).join(lists.unionByName(charts), ["site_id", "document"], "left").select(
        "site_id", "document", day.alias("day"), F.coalesce("body", empty).alias("body"))
