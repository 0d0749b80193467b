"""Nearest match within a time tolerance (band join) without a nested loop.

A pure range condition plans as a nested-loop join.  Candidates are instead hashed
into buckets of width ``2 * tolerance``; each probe lists the (at most two) buckets
overlapping ``[target - tolerance, target + tolerance]`` and is equi-joined on
``(key, bucket)``, then the strict test and a nearest-then-earliest pick run on the
matched pairs.  Per bucket there are only a handful of candidates, so the work stays
linear and a hot key spreads over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_within(probes: DataFrame, candidates: DataFrame, keys: list[str], probe_id: list[str],
                   target: Column, cand_time: Column, payload: Column, tolerance_s: float) -> DataFrame:
    """For each probe row, the candidate of the same keys whose time lies strictly within
    ``tolerance_s`` of ``target``; the nearest wins, then the earlier.

    Returns ``keys + probe_id`` and ``_match`` (struct with ``t`` micros and ``p`` payload),
    only for probes with a match.
    """
    tol = int(round(tolerance_s * 1_000_000))
    width = 2 * tol
    c = candidates.select(
        *keys,
        F.unix_micros(cand_time).alias("_ct"),
        payload.alias("_p"),
    ).withColumn("_bk", F.floor(F.col("_ct") / F.lit(width)).cast("bigint"))
    p = probes.select(*keys, *probe_id, F.unix_micros(target).alias("_pt"))
    p = p.withColumn(
        "_bk",
        F.explode(F.sequence(F.floor((F.col("_pt") - F.lit(tol)) / F.lit(width)).cast("bigint"),
                             F.floor((F.col("_pt") + F.lit(tol)) / F.lit(width)).cast("bigint"))),
    )
    pairs = p.join(c, [*keys, "_bk"]).withColumn("_d", F.abs(F.col("_ct") - F.col("_pt")))
    pairs = pairs.filter(F.col("_d") < F.lit(tol))
    return pairs.groupBy(*keys, *probe_id).agg(
        F.min(F.struct("_d", F.col("_ct").alias("t"), F.col("_p").alias("p"))).alias("_match")
    )
