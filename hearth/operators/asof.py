"""As-of lookup: for each left row, the latest (or next) right row of the same key.

Spark has no as-of join, and a plain range condition plans as a nested loop.  This
operator instead unions both sides and carries right-side values along time order
with a running ``max`` (backward) or ``min`` (forward) of structs whose first field
orders them.  Because a running max is associative, the work splits in two levels so
that no task ever holds a whole key's history:

1. Rows are partitioned by ``(key, time bucket)`` and each bucket is scanned in time
   order (one shuffle, one sort; a hot key is spread over all of its buckets).
2. Each bucket's total (one row per key and bucket, taken from the windowed rows) is
   folded along the key's buckets to give each bucket the value carried in from
   earlier buckets, and joined back on ``(key, bucket)``, the partitioning of step 1.

Ties: a right row at the same instant as a left row counts when its side is
``inclusive`` and does not when it is strict.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.timefns import time_bucket

DEFAULT_BUCKET_SECONDS = 3600


@dataclass
class AsofSide:
    """One right-hand input of an as-of lookup.

    ``values`` maps an output name to an expression over ``df``; a NULL expression
    value is skipped, so per-field "latest non-NULL" lookups need no extra work.
    """

    df: DataFrame
    time: str | Column
    values: dict[str, Column] = field(default_factory=dict)
    inclusive: bool = True


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asof_lookup(
    left: DataFrame,
    sides: list[AsofSide],
    keys: list[str],
    left_time: str | Column,
    *,
    direction: str = "backward",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    left_values: dict[str, Column] | None = None,
) -> DataFrame:
    """Attach to every left row the max (backward) or min (forward) of each side's
    values over that side's rows of the same keys at or before (after) the left time.

    ``left_values`` lets left rows feed values of their own (NULL for none) that count
    for left rows strictly later (earlier, forward) than them; they travel as extra rows
    of the same single pass, so the left input is computed once.

    Returns the left columns plus one column per value name.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    agg = F.max if direction == "backward" else F.min
    pick = F.greatest if direction == "backward" else F.least
    own = left_values or {}

    left_cols = left.columns
    value_types: dict[str, str] = {}
    for side in sides:
        for name, expr in side.values.items():
            value_types[name] = side.df.select(expr.alias(name)).schema[name].dataType.simpleString()
    for name, expr in own.items():
        value_types[name] = left.select(expr.alias(name)).schema[name].dataType.simpleString()
    names = list(value_types)

    def nulls(except_names: set[str]) -> list[Column]:
        return [F.lit(None).cast(value_types[n]).alias(n) for n in names if n not in except_names]

    t_left = _col(left_time)
    left_ext = left.select(
        "*",
        F.unix_micros(t_left).alias("_asof_t"),
        time_bucket(t_left, bucket_seconds).alias("_asof_bucket"),
        *[e.alias(f"_own_{n}") for n, e in own.items()],
    )
    if own:
        # Each left row also yields one row carrying its own values, ordered after every
        # left row at the same instant; its left columns are blanked.
        left_ext = left_ext.withColumn("_asof_o", F.explode(F.array(F.lit(1), F.lit(2))))
        is_left = F.col("_asof_o") == 1
        left_ext = left_ext.select(
            *[F.col(c) if c in keys else F.when(is_left, F.col(c)).alias(c) for c in left_cols],
            "_asof_t", "_asof_o", "_asof_bucket",
            is_left.alias("_asof_left"),
            *[F.when(~is_left, F.col(f"_own_{n}")).alias(n) if n in own else F.lit(None).cast(value_types[n]).alias(n)
              for n in names],
        )
        left_ext = left_ext.filter(F.col("_asof_left") | F.coalesce(*[F.col(n).isNotNull() for n in own]))
    else:
        left_ext = left_ext.select(*left_cols, "_asof_t", F.lit(1).alias("_asof_o"), "_asof_bucket",
                                   F.lit(True).alias("_asof_left"), *nulls(set()))
    rights = []
    for side in sides:
        t = _col(side.time)
        rights.append(
            side.df.select(
                *keys,
                F.unix_micros(t).alias("_asof_t"),
                F.lit(0 if side.inclusive else 2).alias("_asof_o"),
                time_bucket(t, bucket_seconds).alias("_asof_bucket"),
                F.lit(False).alias("_asof_left"),
                *[e.alias(n) for n, e in side.values.items()],
                *nulls(set(side.values)),
            )
        )
    unioned = left_ext
    for r in rights:
        unioned = unioned.unionByName(r, allowMissingColumns=True)

    # Level 1: running aggregate inside each (key, bucket).
    t_order = F.col("_asof_t").asc() if direction == "backward" else F.col("_asof_t").desc()
    w = (
        Window.partitionBy(*keys, "_asof_bucket")
        .orderBy(t_order, F.col("_asof_o").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = unioned.select(
        *left_cols,
        "_asof_bucket",
        "_asof_left",
        *[agg(n).over(w).alias(f"_in_{n}") for n in names],
    )

    # Level 2: each bucket's total (the running value of its last row) folded along the
    # buckets of the key gives what every bucket inherits from earlier (later) ones.
    # The totals come from the windowed rows themselves, so the inputs are read once.
    totals = within.groupBy(*keys, "_asof_bucket").agg(
        *[agg(f"_in_{n}").alias(f"_t_{n}") for n in names],
        F.max(F.col("_asof_left").cast("int")).alias("_has_left"),
    )
    b_order = F.col("_asof_bucket").asc() if direction == "backward" else F.col("_asof_bucket").desc()
    ws = Window.partitionBy(*keys).orderBy(b_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        totals.select(*keys, "_asof_bucket", "_has_left", *[agg(f"_t_{n}").over(ws).alias(f"_c_{n}") for n in names])
        .filter(F.col("_has_left") == 1)
        .drop("_has_left")
    )

    joined = within.filter("_asof_left").join(carry, [*keys, "_asof_bucket"], "left")
    return joined.select(*left_cols, *[pick(F.col(f"_in_{n}"), F.col(f"_c_{n}")).alias(n) for n in names])
