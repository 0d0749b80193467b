"""Runs of consecutive rows in which something holds: heating cycles, probe outages, steady targets.

A plain window over a site would send its whole history to one task.  Here rows are looked at in
time buckets; what a bucket must know of those before it (their last row, and where the run began
that it may continue) comes from one summary row for each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.timefns import seconds_between, time_bucket
from hearth.operators.asof import DEFAULT_BUCKET_SECONDS
from hearth.sources.tables import CHANNELS

# Log rows further apart than this don't belong to one run.
NEIGHBOUR_S = 240
ZONES = [("Upstair", "v1u", "ta_u"), ("Main", "v2m", "ta_m"), ("Garage", "v3g", "ta_g")]
# Zone, its air temperature and its target.
TARGETS = [("Upstair", "ta_u", "ta_u_tg"), ("Main", "ta_m", "ta_m_tg"), ("Garage", "ta_g", "ta_g_tg")]


def mark_runs(rows: DataFrame, states: dict[str, Column], max_gap_s: float | None = None,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS, steady: dict[str, str] | None = None) -> DataFrame:
    """``rows`` (site_id, ts, ...; one for each site and time) with, for each state, the run they belong to.

    A run is a longest stretch of a site's consecutive rows in which the state is true; rows more
    than ``max_gap_s`` apart end it.  ``run_<state>`` holds the time at which the run began, for
    its rows and for the row that ends it, where the state is false again.  ``before`` is the
    site's row before.  ``steady`` may name a column for a state: where its value changes, a new run
    begins.  ``rows`` are read twice, so pass a stored table."""
    own = F.struct("ts", *[c for c in rows.columns if c not in ("site_id", "ts")], *[F.coalesce(s, F.lit(False)).alias(f"is_{n}") for n, s in states.items()])
    marked = rows.select("site_id", F.col("ts").alias("_ts"), time_bucket("ts", bucket_seconds).alias("_bucket"), own.alias("_row"))
    local = Window.partitionBy("site_id", "_bucket").orderBy("_ts")
    marked = marked.withColumn("_lag", F.lag("_row").over(local))

    def joined(before: str, row: str) -> Column:
        near = F.lit(True) if max_gap_s is None else seconds_between(f"{row}.ts", f"{before}.ts") <= F.lit(float(max_gap_s))
        return F.col(before).isNotNull() & near

    def start(state: str, before: str, row: str) -> Column:
        """The row's time if a run begins with it."""
        continues = joined(before, row) & F.col(f"{before}.is_{state}")
        if value := (steady or {}).get(state):
            continues &= F.col(f"{before}.{value}").eqNullSafe(F.col(f"{row}.{value}"))
        continues = F.coalesce(continues, F.lit(False))
        return F.when(F.col(f"{row}.is_{state}") & ~continues, F.col(f"{row}.ts"))

    inside = F.col("_lag").isNotNull()
    marked = marked.withColumns({f"_in_{s}": F.max(F.when(inside, start(s, "_lag", "_row"))).over(local) for s in states})

    buckets = marked.groupBy("site_id", "_bucket").agg(
        F.min_by("_row", "_ts").alias("_first"), F.max_by("_row", "_ts").alias("_last"), *[F.max(f"_in_{s}").alias(f"_in_{s}") for s in states])
    along = Window.partitionBy("site_id").orderBy("_bucket")
    buckets = buckets.withColumn("_prior", F.lag("_last").over(along))
    buckets = buckets.withColumns({f"_begun_{s}": start(s, "_prior", "_first") for s in states})
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("site_id", "_bucket", "_prior", *[
        F.coalesce(f"_begun_{s}", F.max(F.coalesce(f"_in_{s}", f"_begun_{s}")).over(earlier)).alias(f"_from_{s}") for s in states])

    found = marked.join(buckets, ["site_id", "_bucket"]).withColumn("before", F.coalesce("_lag", "_prior"))
    runs = []
    for s in states:
        ends = joined("before", "_row") & F.col(f"before.is_{s}")
        runs.append(F.when(F.col(f"_row.is_{s}") | ends, F.coalesce(f"_in_{s}", f"_from_{s}")).alias(f"run_{s}"))
    return found.select("site_id", *[F.col(f"_row.{c}").alias(c) for c in rows.columns if c != "site_id"], "before", *runs)


def heating_cycles(log: DataFrame, max_gap_s: float = NEIGHBOUR_S) -> DataFrame:
    """One row for each time a zone heated, from log rows (one for each site and time, NaN as NULL).

    A cycle ends with the first row that finds the valve closed, or, if the log breaks off
    before, with its own last row: it is then not ``closed``."""
    rows = log.select("site_id", "ts", "ta_out", *[c for _, v, a in ZONES for c in (v, a)])
    marked = mark_runs(rows, {v: F.col(v) == 1 for _, v, _ in ZONES}, max_gap_s)
    zones = F.array(*[F.struct(F.lit(z).alias("zone"), F.col(f"run_{v}").alias("start_ts"), (F.col(v) == 1).alias("heats"), F.col(a).alias("air"))
                      for z, v, a in ZONES])
    marked = marked.select("site_id", "ts", "ta_out", F.inline(zones)).filter("start_ts IS NOT NULL")
    cycles = marked.groupBy("site_id", "zone", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.max(~F.coalesce("heats", F.lit(False))).alias("closed"),
        F.min_by("air", "ts").alias("air_start"), F.max_by("air", "ts").alias("air_end"), F.avg(F.when(F.col("heats"), F.col("ta_out"))).alias("out_mean"))
    return cycles.select("site_id", "zone", "start_ts", "end_ts", "closed", seconds_between("end_ts", "start_ts").alias("duration_s"),
                         "air_start", "air_end", "out_mean")


def setpoint_recovery(log: DataFrame, max_gap_s: float = NEIGHBOUR_S) -> DataFrame:
    """One row for each time a zone's target rose, from log rows (one for each site and time, NaN as NULL).

    A rise shows between neighbouring log rows.  It lasts as long as the target stays the same,
    over gaps too; ``reached_ts`` is when the air got there, NULL if it did not.  A rise still in
    force when the site's log stops is not ``ended``."""
    rows = log.select("site_id", "ts", "ta_out", *[c for _, a, t in TARGETS for c in (a, t)])
    marked = mark_runs(rows, {t: F.col(t).isNotNull() for _, _, t in TARGETS}, steady={t: t for _, _, t in TARGETS})
    near = seconds_between("ts", "before.ts") <= F.lit(float(max_gap_s))
    zones = F.array(*[F.struct(F.lit(z).alias("zone"), F.col(f"run_{t}").alias("rise_ts"), F.col(t).alias("target"), F.col(a).alias("air"),
                               F.when(near, F.col(f"before.{t}")).alias("target_before")) for z, a, t in TARGETS])
    marked = marked.select("site_id", "ts", "ta_out", F.inline(zones)).filter("target IS NOT NULL")
    first = F.min_by(F.struct("target_before", "target", F.col("air").alias("air_start"), F.col("ta_out").alias("out_start")), "ts")
    rises = marked.groupBy("site_id", "zone", "rise_ts").agg(
        first.alias("_first"), F.min(F.when(F.col("air") >= F.col("target"), F.col("ts"))).alias("reached_ts"), F.max("ts").alias("_last"))
    stops = rows.groupBy("site_id").agg(F.max("ts").alias("_stop"))
    rises = rises.filter("_first.target > _first.target_before").join(stops, "site_id")
    return rises.select("site_id", "zone", "rise_ts", "_first.*", "reached_ts", seconds_between("reached_ts", "rise_ts").alias("duration_s"),
                        (F.col("_last") < F.col("_stop")).alias("ended"))


def probe_outages(readings: DataFrame) -> DataFrame:
    """One row for each stretch of readings (one for each site and time, NaN as NULL) in which a probe gave no value.

    Time without readings neither begins nor ends an outage.  ``end_ts`` is the first reading with
    a value again, ``last_value`` the value before the outage; both are NULL where there is none."""
    marked = mark_runs(readings.select("site_id", "ts", *CHANNELS), {c: F.col(c).isNull() for c in CHANNELS})
    probes = F.array(*[F.struct(F.lit(c.upper()).alias("channel"), F.col(f"run_{c}").alias("start_ts"), F.col(c).isNull().alias("missed"),
                                F.col(f"before.{c}").alias("value")) for c in CHANNELS])
    marked = marked.select("site_id", "ts", F.inline(probes)).filter("start_ts IS NOT NULL")
    return marked.groupBy("site_id", "channel", "start_ts").agg(
        F.max(F.when(~F.col("missed"), F.col("ts"))).alias("end_ts"), F.count_if("missed").alias("n_missed"), F.min_by("value", "ts").alias("last_value"))
