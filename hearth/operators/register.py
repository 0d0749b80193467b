"""Valve register: folding partial valve updates into full state.

Valve events carry NULL for "unchanged".  The register at a time is, per field, the
latest non-NULL value written at or before it (else 0).  Each field is carried as a
struct ``(ts, order, value)`` through the as-of operator, so a NULL field never masks
an older value and a whole-row lookup never fills a field from the wrong row.

Automatic tick commands also write the four outputs: a tick commands when its own
override is exactly 0 and its exit flag is not 1, and the command is seen by later
ticks only.  Because automatic decisions never depend on earlier valve state, no
recursion is needed: flags come from events, decisions from readings and targets,
then outputs from events and earlier commands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.timefns import seconds_between
from hearth.operators.asof import DEFAULT_BUCKET_SECONDS, AsofSide, asof_lookup
from hearth.sources.tables import FLAGS, OUTPUTS

REGISTER = [*FLAGS, *OUTPUTS]
# Processing order at one instant: valve events, then the tick, then its own command.
EVENT_ORDER = 0
COMMAND_ORDER = 2


def distinct_events(valve_events: DataFrame) -> DataFrame:
    """Valve events with exact copies counted once."""
    return valve_events.dropDuplicates()


def field_struct(field: str, order: int = EVENT_ORDER, value: Column | None = None) -> Column:
    v = F.col(field) if value is None else value
    return F.when(v.isNotNull(), F.struct(F.col("ts").alias("t"), F.lit(order).alias("o"), v.alias("v")))


def _held(name: str) -> Column:
    return F.coalesce(F.col(f"_r_{name}.v"), F.lit(0)).cast("int")


def valve_register_history(valve_events: DataFrame,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Register state after every distinct event time of each site."""
    ev = distinct_events(valve_events)
    times = ev.select("site_id", "ts").dropDuplicates()
    out = asof_lookup(
        times,
        [AsofSide(ev, "ts", {f"_r_{f}": field_struct(f) for f in REGISTER}, inclusive=True)],
        ["site_id"], "ts", bucket_seconds=bucket_seconds,
    )
    return out.select("site_id", "ts", *[_held(f).alias(f) for f in REGISTER])


def flag_sides(valve_events: DataFrame) -> list[AsofSide]:
    ev = distinct_events(valve_events)
    return [AsofSide(ev, "ts", {f"_r_{f}": field_struct(f) for f in FLAGS}, inclusive=True)]


def resolve_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({f: _held(f) for f in FLAGS}).drop(*[f"_r_{f}" for f in FLAGS])


def is_automatic(override: Column, exit_flag: Column) -> Column:
    """A tick commands automatically when override is exactly 0 and exit_flag is not 1."""
    return F.coalesce(override == 0, F.lit(False)) & ~F.coalesce(exit_flag == 1, F.lit(False))


def attach_outputs(ticks: DataFrame, valve_events: DataFrame, command_cols: dict[str, str],
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add the four outputs held in the register at each tick.

    ``ticks`` has site_id, ts, override, exit_flag and, per output, the column named in
    ``command_cols`` with the tick's automatic decision.  Outputs are the latest
    non-NULL value among events at or before the tick and automatic commands of
    strictly earlier ticks, else 0; they are returned as ``held_<output>``.
    """
    ev = distinct_events(valve_events)
    auto = is_automatic(F.col("override"), F.col("exit_flag"))
    own = {f"_r_{o}": F.when(auto, field_struct(o, COMMAND_ORDER, F.col(command_cols[o]).cast("int")))
           for o in OUTPUTS}
    out = asof_lookup(
        ticks,
        [AsofSide(ev, "ts", {f"_r_{o}": field_struct(o) for o in OUTPUTS}, inclusive=True)],
        ["site_id"], "ts", bucket_seconds=bucket_seconds, left_values=own,
    )
    return out.withColumns({f"held_{o}": _held(o) for o in OUTPUTS}).drop(*[f"_r_{o}" for o in OUTPUTS])


def _transitions(history: DataFrame, active: Column, bucket_seconds: int) -> DataFrame:
    """Start and end times of the periods where ``active`` holds over the history rows."""
    h = history.withColumn("_active", active)
    prev = asof_lookup(
        h, [AsofSide(h, "ts", {"_prev": F.struct("ts", "_active")}, inclusive=False)],
        ["site_id"], "ts", bucket_seconds=bucket_seconds,
    )
    starts = prev.filter(F.col("_active") & ~F.coalesce(F.col("_prev._active"), F.lit(False)))
    inactive = h.filter(~F.col("_active")).select("site_id", "ts")
    ends = asof_lookup(
        starts, [AsofSide(inactive, "ts", {"end_ts": F.col("ts")}, inclusive=False)],
        ["site_id"], "ts", direction="forward", bucket_seconds=bucket_seconds,
    )
    return ends.withColumnRenamed("ts", "start_ts").withColumn(
        "duration_s", seconds_between("end_ts", "start_ts")
    )


def halt_periods(valve_events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Periods from the event setting exit_flag to 1 to the first later event where it is not 1."""
    hist = valve_register_history(valve_events, bucket_seconds)
    p = _transitions(hist, F.col("exit_flag") == 1, bucket_seconds)
    return p.select("site_id", "start_ts", "end_ts", "duration_s")


def override_periods(valve_events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Periods under manual override, with the register outputs at their start."""
    hist = valve_register_history(valve_events, bucket_seconds)
    p = _transitions(hist, F.col("override") != 0, bucket_seconds)
    return p.select("site_id", "start_ts", "end_ts", *OUTPUTS, "duration_s")


def halt_starts(valve_events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Event times where a site's exit flag turns to 1 after any other non-NULL value (or none)."""
    ev = distinct_events(valve_events).filter(F.col("exit_flag").isNotNull()).select("site_id", "ts", "exit_flag")
    prev = asof_lookup(
        ev, [AsofSide(ev, "ts", {"_prev": F.struct("ts", "exit_flag")}, inclusive=False)],
        ["site_id"], "ts", bucket_seconds=bucket_seconds,
    )
    return prev.filter((F.col("exit_flag") == 1) & ~F.coalesce(F.col("_prev.exit_flag") == 1, F.lit(False))).select(
        "site_id", "ts"
    )


def halted_ticks(ticks: DataFrame, valve_events: DataFrame,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Ticks whose exit flag in force is 1, with the time the halt began."""
    t = ticks.select("site_id", "ts").dropDuplicates()
    starts = halt_starts(valve_events, bucket_seconds)
    out = asof_lookup(
        t,
        [*flag_sides(valve_events), AsofSide(starts, "ts", {"halted_since": F.col("ts")}, inclusive=True)],
        ["site_id"], "ts", bucket_seconds=bucket_seconds,
    )
    out = resolve_flags(out)
    return out.filter(F.col("exit_flag") == 1).select("site_id", "ts", "halted_since")


def failsafe_state(valve_events: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Final halt latch per site: halted, since when, and the latest event time."""
    ev = distinct_events(valve_events)
    last_exit = ev.filter(F.col("exit_flag").isNotNull()).groupBy("site_id").agg(
        F.max_by("exit_flag", "ts").alias("_exit")
    )
    since = halt_starts(valve_events, bucket_seconds).groupBy("site_id").agg(F.max("ts").alias("_since"))
    last = ev.groupBy("site_id").agg(F.max("ts").alias("last_event_ts"))
    halted = F.coalesce(F.col("_exit") == 1, F.lit(False))
    return (
        last.join(last_exit, "site_id", "left").join(since, "site_id", "left")
        .select("site_id", halted.alias("halted"), F.when(halted, F.col("_since")).alias("halted_since"),
                "last_event_ts")
    )
