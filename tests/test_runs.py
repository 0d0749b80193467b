"""Runs against a plain loop over made-up rows, one site holding most of them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hearth.operators.runs import heating_cycles, probe_outages
from hearth.plans import ingest_jobs
from hearth.sources.tables import CHANNELS, read_table
from tests.builders import table

START = dt.datetime(2024, 12, 3, 21)


def random_rows(rng, site, n, gaps, values):
    ts, rows = START, []
    for _ in range(n):
        ts += dt.timedelta(seconds=rng.choice(gaps), microseconds=rng.randint(0, 9))
        rows.append({"site_id": site, "ts": ts, **{c: rng.choice(v) for c, v in values.items()}})
    return rows


@pytest.mark.parametrize("seed", range(2))
def test_heating_cycles_equal_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    values = {"v1u": [1, 1, 1, 0, None], "v2m": [1], "v3g": [0, 1], "ta_u": [20.0, None, 21.5], "ta_m": [19.0, 18.0], "ta_g": [5.0], "ta_out": [-3.0, None, 4.0]}
    log = [r for site, n in ((1, 700), (2, 1), (3, 40)) for r in random_rows(rng, site, n, [60, 119, 120, 121, 239, 7000], values)]
    wanted = []
    for site in (1, 2, 3):
        own = [r for r in log if r["site_id"] == site]
        for zone, valve, air in (("Upstair", "v1u", "ta_u"), ("Main", "v2m", "ta_m"), ("Garage", "v3g", "ta_g")):
            at = 0
            while at < len(own):
                if own[at][valve] != 1:
                    at += 1
                    continue
                cycle, end = [own[at]], None
                while end is None and at + 1 < len(own) and own[at + 1]["ts"] - own[at]["ts"] <= dt.timedelta(seconds=240):
                    at += 1
                    if own[at][valve] == 1:
                        cycle.append(own[at])
                    else:
                        end = own[at]
                at += 1
                last, out = end or cycle[-1], [r["ta_out"] for r in cycle if r["ta_out"] is not None]
                wanted.append((site, zone, cycle[0]["ts"], last["ts"], end is not None, (last["ts"] - cycle[0]["ts"]).total_seconds(),
                               cycle[0][air], last[air], pytest.approx(sum(out) / len(out)) if out else None))
    found = heating_cycles(table(spark, "heating_log", log)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:3]) == sorted(wanted, key=lambda r: r[:3])


def test_probe_outages_equal_a_plain_loop(spark):
    rng = random.Random(9)
    values = {c: [20.0, 85.0, None] for c in CHANNELS} | {"tw_out": [None], "ta_out": [1.0]}
    readings = [r for site, n in ((1, 900), (2, 30)) for r in random_rows(rng, site, n, [20, 20, 20, 90_000], values)]
    wanted = []
    for site in (1, 2):
        own = [r for r in readings if r["site_id"] == site]
        for c in CHANNELS:
            run = []
            for before, row in zip([None, *own], [*own, None]):
                if row is not None and row[c] is None:
                    run = run or [row["ts"], 0, before and before[c]]
                    run[1] += 1
                elif run:
                    wanted.append((site, c.upper(), run[0], row and row["ts"], run[1], run[2]))
                    run = []
    found = probe_outages(table(spark, "sensor_readings", readings)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:3]) == sorted(wanted, key=lambda r: r[:3])


def test_missed_readings_add_up(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    missed = {(r[0], r[1]): r[2] for r in ingest_jobs.probe_outages(spark, folder).groupBy("site_id", "channel").agg(F.sum("n_missed")).collect()}
    for r in ingest_jobs.rd.earliest_copies(read_table(spark, folder, "sensor_readings")).groupBy("site_id").agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in CHANNELS]).collect():
        assert {c: missed.get((r.site_id, c.upper()), 0) for c in CHANNELS} == {c: r[c] for c in CHANNELS}

