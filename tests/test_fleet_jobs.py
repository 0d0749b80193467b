"""Gateway log, heating load, filled weather and raised targets, against plain loops over made-up rows."""

import datetime as dt
import random

import pytest

from hearth.operators.load import fleet_heating_load
from hearth.operators.runs import setpoint_recovery
from hearth.operators.weather_gaps import fill_weather_gaps
from hearth.plans import control_jobs
from hearth.sources.tables import SCHEMAS
from tests.builders import flat_schedule, table
from tests.test_runs import START, random_rows

OBSERVED = "site_id BIGINT, polled_at TIMESTAMP, wt_time TIMESTAMP, wt_sta STRING, wt_out DOUBLE, wt_app DOUBLE, " \
           "wt_clouds DOUBLE, wt_solarrad DOUBLE, wt_cond INT, wt_wind DOUBLE, wt_rh DOUBLE"


@pytest.mark.parametrize("seed", range(2))
def test_rises_equal_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    targets = [18.0, 18.0, 18.0, 21.0, None]
    values = {"ta_u": [17.0, 19.0, None], "ta_m": [20.0, 22.0], "ta_g": [5.0], "ta_u_tg": targets, "ta_m_tg": targets[2:], "ta_g_tg": [5.0], "ta_out": [1.0, None]}
    log = [r for site, n in ((1, 600), (2, 1), (3, 40)) for r in random_rows(rng, site, n, [120, 120, 240, 241, 7000], values)]
    wanted = []
    for site in (1, 2, 3):
        own = [r for r in log if r["site_id"] == site]
        for zone, air, target in (("Upstair", "ta_u", "ta_u_tg"), ("Main", "ta_m", "ta_m_tg"), ("Garage", "ta_g", "ta_g_tg")):
            for i, (before, row) in enumerate(zip(own, own[1:]), 1):
                if None in (before[target], row[target]) or row[target] <= before[target] or row["ts"] - before["ts"] > dt.timedelta(seconds=240):
                    continue
                end = next((j for j in range(i, len(own)) if own[j][target] != row[target]), len(own))
                reached = next((r["ts"] for r in own[i:end] if r[air] is not None and r[air] >= row[target]), None)
                wanted.append((site, zone, row["ts"], before[target], row[target], row[air], row["ta_out"], reached,
                               reached and (reached - row["ts"]).total_seconds(), end < len(own)))
    found = setpoint_recovery(table(spark, "heating_log", log)).collect()
    assert len(wanted) > 50 and sorted(map(tuple, found), key=lambda r: r[:3]) == sorted(wanted, key=lambda r: r[:3])


def test_heating_load_equals_second_by_second_counts(spark):
    rng = random.Random(3)
    offsets, log = {1: -300, 2: -210, 3: 0}, []
    for site in (1, 2, 3, 4):
        ts = START + dt.timedelta(minutes=offsets.get(site, -300))
        for _ in range(60):
            ts += dt.timedelta(seconds=rng.choice([60, 119, 120, 300, 5000 if site > 2 else 120]))
            log.append({"site_id": site, "ts": ts, **{v: rng.choice([0, 1, None]) if ts.hour % 4 else 0 for v in ("v1u", "v2m", "v3g")}, "v4e": 1})
    load = {}
    for site in (1, 2, 3, 4):
        own = [r for r in log if r["site_id"] == site]
        for row, after in zip(own, [*own[1:], None]):
            held = min(240, int((after["ts"] - row["ts"]).total_seconds()) if after else 240)
            for s in range(held):
                at = row["ts"] - dt.timedelta(minutes=offsets.get(site, -300)) + dt.timedelta(seconds=s)
                load[at] = load.get(at, 0) + sum(row[v] == 1 for v in ("v1u", "v2m", "v3g"))
    wanted = []
    for hour in sorted({at.replace(minute=0, second=0) for at in load}):
        seconds = [load.get(hour + dt.timedelta(seconds=s), 0) for s in range(3600)]
        wanted.append((hour, max(seconds), hour + dt.timedelta(seconds=seconds.index(max(seconds))), pytest.approx(sum(seconds) / 3600)))
    sites = table(spark, "sites", [{"site_id": s, "utc_offset_min": o} for s, o in offsets.items()])
    found = sorted(map(tuple, fleet_heating_load(table(spark, "heating_log", log), sites).collect()))
    assert found == wanted and {0} < {r[1] for r in found}


@pytest.mark.parametrize("seed", range(3))
def test_filled_gaps_equal_a_search_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    sites = {1: ("A", -300), 2: ("A", -300), 3: ("A", -240), 4: ("B", 0), 5: (None, 0), 6: (None, 0), 7: ("A ", 0)}
    polls, seen = [], []
    for site in [*sites, 8]:
        offset = sites.get(site, (None, -300))[1]
        for n in range(60):
            # Site 1 alone is heard of for long stretches, so that others' weather lies far back.
            at = START + dt.timedelta(minutes=30 * n)
            if site in (2, 3) and n % 20 > 6:
                continue
            local = at + dt.timedelta(minutes=offset)
            polls.append((site, local))
            if rng.random() < 0.6:
                seen.append((site, local, local - dt.timedelta(minutes=7), f"s{site}", float(n), None, 1.0, 2.0, n, 3.0, 4.0))
    wanted, had = [], {r[:2] for r in seen}
    for site, local in set(polls) - had:
        station, offset = sites.get(site, (None, -300))
        best = None
        for row in seen:
            other, shift = sites.get(row[0], (None, -300))
            age = (local - dt.timedelta(minutes=offset)) - (row[1] - dt.timedelta(minutes=shift))
            if row[0] != site and station is not None and other == station and dt.timedelta(0) <= age <= dt.timedelta(hours=2):
                best = min(best or (age, row[0], row, shift), (age, row[0], row, shift), key=lambda b: b[:2])
        filled = [None] * 10 if best is None else [best[1], best[2][2] + dt.timedelta(minutes=offset - best[3]), *best[2][3:]]
        wanted.append((site, local, *filled))
    known = table(spark, "sites", [{"site_id": s, "station": st, "utc_offset_min": o} for s, (st, o) in sites.items()])
    found = fill_weather_gaps(spark.createDataFrame(polls + polls[:9], "site_id BIGINT, polled_at TIMESTAMP"), spark.createDataFrame(seen, OBSERVED), known)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(wanted, key=lambda r: r[:2])
    assert {r[2] for r in wanted} == {None, 1, 2, 3}


def test_filled_weather_joins_the_table_once(spark, data_dir, tmp_path):
    folder, path = f"{data_dir}/sf0.01", str(tmp_path / "weather")
    gaps = control_jobs.fill_weather_gaps(spark, folder, path)
    control_jobs.fill_weather_gaps(spark, folder, path)
    held = spark.read.parquet(path)
    own = control_jobs.weather_observations(spark, folder).count()
    filled = gaps.filter("from_site IS NOT NULL").count()
    assert filled > 0 and held.count() == own + filled and held.filter("from_site IS NOT NULL").count() == filled


def test_gateway_sweeps_of_one_time_all_count(spark, tmp_path):
    at = dt.datetime(2024, 12, 3, 10, 0, 30)
    reads = [(1, at, "a", 1, None), (1, at, "a", 2, 10.0), (2, at, "a", 1, 20.0), (2, at, "a", 1, 20.0), (3, at, "unknown", 1, 99.0)]
    tables = {"device_samples": [dict(sweep_id=s, ts=t, device_id=d, attempt=n, value=v) for s, t, d, n, v in reads],
              "sensor_devices": [{"device_id": "a", "channel": "TA_U"}]}
    for name in SCHEMAS:
        df = flat_schedule(spark, 18.0) if name == "setpoint_schedule" else table(spark, name, tables.get(name, []))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):
        log = control_jobs.gateway_control_log(spark, str(tmp_path), str(tmp_path / "log"))
    row, = log.filter("n_readings > 0").collect()
    assert log.count() == 720 and (row.ts, row.n_readings, row.ta_u, row.ta_m, row.v1u, row.v2m) == (at + dt.timedelta(seconds=90), 3, 15.0, None, 1, 0)
    assert (row.mode, row.override, row.exit_flag, row.wt_time) == ("Schedule", 0, 0, None)
