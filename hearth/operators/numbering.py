"""Row numbering per key without a whole-key window.

A plain ``row_number().over(Window.partitionBy(key).orderBy(t))`` sends all of a key's
rows to one task.  Here rows are numbered inside ``(key, day)`` partitions, a small
per-(key, day) count table is prefix-summed along days, and the offsets are joined
back on ``(key, day)`` (the partitioning the local numbering already produced).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, keys: list[str], order: list[Column], day: Column) -> DataFrame:
    """Add ``_rn`` (0-based position in ``order`` within ``keys``) and ``_n`` (rows of the key).

    ``day`` must be monotone in ``order`` (rows of an earlier day come first)."""
    d = df.withColumn("_part", day)
    local = Window.partitionBy(*keys, "_part").orderBy(*order)
    d = d.withColumn("_local", F.row_number().over(local) - 1)
    counts = d.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_cnt"))
    along = Window.partitionBy(*keys).orderBy("_part")
    offsets = counts.select(
        *keys, "_part",
        F.coalesce(F.sum("_cnt").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"),
    )
    out = d.join(offsets, [*keys, "_part"])
    return out.withColumn("_rn", F.col("_off") + F.col("_local")).drop("_part", "_local", "_off")
