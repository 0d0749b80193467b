"""The custom operators equal their brute-force definitions on random inputs, across
bucket boundaries, empty buckets and a dominant key."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hearth.operators.asof import AsofSide, asof_lookup
from hearth.operators.band_join import nearest_within
from hearth.operators.numbering import number_rows

BASE = dt.datetime(2024, 12, 2)


def _times(rng, n, span_s):
    return [BASE + dt.timedelta(seconds=rng.randrange(span_s)) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("direction,inclusive", [("backward", True), ("backward", False), ("forward", False)])
def test_asof_matches_brute_force(spark, seed, direction, inclusive):
    rng = random.Random(seed)
    # Key 1 dominates; times span many 10-minute buckets, some empty on one side.
    left = [(rng.choice([1, 1, 1, 2, 3]), t) for t in _times(rng, 300, 6 * 3600)]
    right = [(rng.choice([1, 1, 2, 4]), t, rng.randrange(100)) for t in _times(rng, 120, 6 * 3600)]
    right += [(k, t, 7) for k, t in left[:20]]  # ties with left times
    ldf = spark.createDataFrame(left, "k long, t timestamp").dropDuplicates()
    rdf = spark.createDataFrame(right, "k long, t timestamp, v int")
    out = asof_lookup(ldf, [AsofSide(rdf, "t", {"m": F.struct("t", "v")}, inclusive=inclusive)], ["k"], "t",
                      direction=direction, bucket_seconds=600)
    got = {(r.k, r.t): (None if r.m is None else (r.m.t, r.m.v)) for r in out.collect()}

    def expect(k, t):
        if direction == "backward":
            c = [(rt, v) for rk, rt, v in right if rk == k and (rt <= t if inclusive else rt < t)]
            return max(c) if c else None
        c = [(rt, v) for rk, rt, v in right if rk == k and (rt >= t if inclusive else rt > t)]
        return min(c) if c else None

    assert got == {(k, t): expect(k, t) for k, t in set(left)}


def test_band_join_matches_naive(spark):
    rng = random.Random(5)
    cands = [(rng.choice([1, 2]), t, i) for i, t in enumerate(_times(rng, 200, 4 * 3600))]
    probes = [(rng.choice([1, 2]), i, t) for i, t in enumerate(_times(rng, 200, 4 * 3600))]
    cdf = spark.createDataFrame(cands, "k long, t timestamp, id int")
    pdf = spark.createDataFrame(probes, "k long, pid int, t timestamp")
    out = nearest_within(pdf, cdf, ["k"], ["pid"], F.col("t"), F.col("t"), F.col("id"), 120.0)
    got = {r.pid: r._match.p for r in out.collect()}
    exp = {}
    for k, pid, t in probes:
        c = [(abs((ct - t).total_seconds()), ct, cid) for ck, ct, cid in cands
             if ck == k and abs((ct - t).total_seconds()) < 120]
        if c:
            exp[pid] = min(c)[2]
    assert got == exp


def test_band_join_tolerance_is_strict(spark):
    cdf = spark.createDataFrame([(1, BASE + dt.timedelta(seconds=119), 1), (1, BASE + dt.timedelta(seconds=-120), 2)],
                                "k long, t timestamp, id int")
    pdf = spark.createDataFrame([(1, 0, BASE)], "k long, pid int, t timestamp")
    out = nearest_within(pdf, cdf, ["k"], ["pid"], F.col("t"), F.col("t"), F.col("id"), 120.0).collect()
    assert [r._match.p for r in out] == [1]


def test_row_numbers_span_days(spark):
    rng = random.Random(9)
    rows = [(rng.choice([1, 1, 2]), t) for t in _times(rng, 400, 5 * 86400)]
    df = spark.createDataFrame(rows, "k long, t timestamp").dropDuplicates()
    out = number_rows(df, ["k"], [F.col("t")], F.to_date("t"))
    got = {(r.k, r.t): (r._rn, r._n) for r in out.collect()}
    exp = {}
    for k in {k for k, _ in set(rows)}:
        ts = sorted(t for kk, t in set(rows) if kk == k)
        exp.update({(k, t): (i, len(ts)) for i, t in enumerate(ts)})
    assert got == exp
