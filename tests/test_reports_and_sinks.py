"""Report shapes, ingestion rules and the idempotence of every sink."""

import datetime as dt
import json

from pyspark.sql import functions as F

from hearth.functions.timefns import cut_seconds, epoch_ms
from hearth.operators import modes
from hearth.operators import reports as rep
from hearth.plans.control import write_daily_log
from hearth.sources import log_archive as arch
from hearth.sources import readings as rd
from tests.builders import table

T = dt.datetime.fromisoformat


def _log_rows(spark, rows):
    base = dict(n_readings=5, override=0, exit_flag=0, v1u=0, v2m=0, v3g=0, v4e=0, mode="Schedule",
                ta_u_mode=3, tf_u_mode=0, ta_m_mode=3, tf_m_mode=0, ta_g_mode=3, tf_g_mode=0)
    out = []
    for r in rows:
        d = {**base, **r}
        d.setdefault("day", T(d["ts"]).date() if isinstance(d["ts"], str) else d["ts"].date())
        out.append(d)
    return table(spark, "heating_log", out)


def test_water_delta_blanks_only_when_all_zone_valves_closed(spark):
    log = _log_rows(spark, [dict(ts="2024-01-05 12:00:00", tw_in=40.0, tw_out=33.0),
                            dict(ts="2024-01-05 12:02:00", tw_in=40.0, tw_out=33.0, v2m=1),
                            dict(ts="2024-01-05 12:04:00", tw_in=40.0, tw_out=33.0, v2m=None)])
    got = [(r.tw_dt, r.tw_dt_on) for r in rep.water_delta(log).orderBy("ts").collect()]
    assert got == [(7.0, None), (7.0, 7.0), (7.0, 7.0)]


def test_time_cut_and_epoch_millis(spark):
    df = spark.createDataFrame([(T("2024-01-05 12:00:00.123999"),)], "ts timestamp")
    r = df.select(cut_seconds("ts").alias("c"), epoch_ms("ts").alias("m")).collect()[0]
    assert r.c == T("2024-01-05 12:00:00") and r.m == 1704456000123


def test_chart_json_keeps_integer_times_and_nulls(spark):
    log = _log_rows(spark, [dict(ts="2024-01-05 12:00:00", ta_m=float("nan"), tw_in=40.0, tw_out=33.0),
                            dict(ts="2024-01-05 12:02:00", ta_m=20.5)])
    series = rep.day_chart_series(log.withColumn("ta_m", F.nanvl("ta_m", F.lit(None).cast("double"))))
    assert series.count() == 18
    doc = json.loads(rep.chart_series_json(series).collect()[0].json)
    assert [s["label"] for s in doc][:4] == ["TA_M (C)", "TF_M (C)", "TA_M_TG (C)", "V2M"]
    first = doc[0]["data"]
    assert first == [[1704456000000, None], [1704456120000, 20.5]]
    assert isinstance(first[0][0], int)
    panels = {r.position: (r.panel, r.axis) for r in rep.chart_panels(series).collect()}
    assert panels[3] == ("main", 2) and panels[13] == ("outdoor", 1) and panels[17] == ("water_drop", 1)


def test_status_json_has_four_keys_and_nulls(spark):
    log = _log_rows(spark, [dict(ts="2024-01-05 12:00:00", ta_u=None, ta_u_tg=20.0)])
    docs = {r.channel: json.loads(r.json) for r in rep.thermostat_status_json(rep.thermostat_status(log)).collect()}
    assert docs["TA_U"] == {"targetHeatingCoolingState": 3, "targetTemperature": 20.0,
                            "currentHeatingCoolingState": 3, "currentTemperature": None}


def test_latest_records_number_from_oldest_and_home_table(spark):
    log = _log_rows(spark, [dict(ts=f"2024-01-05 12:0{i}:00.75") for i in range(5)])
    recs = rep.latest_records(log).orderBy("rec").collect()
    assert [(r.rec, r.ts_text) for r in recs] == [(1, "2024-01-05 12:02:00"), (2, "2024-01-05 12:03:00"),
                                                   (3, "2024-01-05 12:04:00")]
    home = {r.field: r for r in rep.home_table(rep.latest_records(log)).collect()}
    assert home["ts"].field_pos == 1 and home["ts"].rec_3 == "2024-01-05 12:04:00"
    assert home["mode"].rec_1 == "Schedule" and home["wt_sta"].rec_2 is None


def test_buffer_keeps_newest_98(spark):
    rows = [dict(ts=dt.datetime(2024, 1, 5) + dt.timedelta(seconds=20 * i),
                 received_at=dt.datetime(2024, 1, 5) + dt.timedelta(seconds=20 * i)) for i in range(150)]
    out = rd.retain_recent_readings(table(spark, "sensor_readings", rows + rows[-3:]))
    got = sorted((r.rank, r.ts) for r in out.collect())
    assert len(got) == 98 and got[0][1] == rows[-1]["ts"] and got[-1][1] == rows[52]["ts"]


def test_sweep_keeps_failed_device_as_null(spark):
    dev = table(spark, "sensor_devices", [dict(device_id="28-a", channel="TA_U", installed_at="2024-01-01 00:00:00"),
                                          dict(device_id="28-b", channel="TF_U", installed_at="2024-01-01 00:00:00")])
    smp = table(spark, "device_samples", [
        *[dict(sweep_id=9, ts=f"2024-01-05 12:00:0{a}", device_id="28-a", attempt=a, value=None) for a in range(1, 6)],
        dict(sweep_id=9, ts="2024-01-05 12:00:01", device_id="28-b", attempt=1, value=float("nan")),
        dict(sweep_id=9, ts="2024-01-05 12:00:02", device_id="28-b", attempt=2, value=22.5),
        dict(sweep_id=9, ts="2024-01-05 12:00:03", device_id="28-b", attempt=3, value=23.0),
        dict(sweep_id=9, ts="2024-01-05 12:00:09", device_id="28-zz", attempt=1, value=1.0)])
    r = rd.assemble_readings(smp, dev).collect()[0]
    assert (r.ta_u, r.tf_u, r.ts) == (None, 22.5, T("2024-01-05 12:00:09"))


def test_daily_log_rerun_and_backfill_replace_only_their_days(spark, tmp_path):
    path = str(tmp_path / "log")
    days = [_log_rows(spark, [dict(ts=f"2024-01-0{d} 12:00:00", ta_u=float(d))]) for d in (5, 6, 7)]
    full = days[0].unionByName(days[1]).unionByName(days[2])
    write_daily_log(full, path)
    write_daily_log(full, path)
    assert spark.read.parquet(path).count() == 3
    write_daily_log(_log_rows(spark, [dict(ts="2024-01-06 12:00:00", ta_u=60.0)]), path)
    got = {r.day.day: r.ta_u for r in spark.read.parquet(path).collect()}
    assert got == {5: 5.0, 6: 60.0, 7: 7.0}


def test_upsert_twice_changes_nothing(spark, tmp_path):
    archive = str(tmp_path / "archive")
    old = _log_rows(spark, [dict(ts="2024-01-05 12:00:00", ta_u=1.0), dict(ts="2024-01-06 12:00:00", ta_u=2.0)])
    write_daily_log(old, archive)
    batch = _log_rows(spark, [dict(ts="2024-01-06 12:00:00", ta_u=3.0), dict(ts="2024-01-06 12:00:00", ta_u=3.0),
                              dict(ts="2024-01-07 12:00:00", ta_u=4.0)])
    arch.upsert_archive(batch, archive)
    once = sorted((r.ts, r.ta_u) for r in spark.read.parquet(archive).collect())
    arch.upsert_archive(batch, archive)
    twice = sorted((r.ts, r.ta_u) for r in spark.read.parquet(archive).collect())
    assert once == twice == [(T("2024-01-05 12:00:00"), 1.0), (T("2024-01-06 12:00:00"), 3.0),
                             (T("2024-01-07 12:00:00"), 4.0)]


def test_legacy_reader_binds_by_name_and_quarantines_unknown_headers(spark, tmp_path):
    # Made-up day file: columns in an unusual order, a NaN cell and an empty cell.
    good = tmp_path / "7" / "20240105_log.csv"
    good.parent.mkdir(parents=True)
    good.write_text("TA_U (C),DateTime,dataAvg (Count),V1U\n19.5,2024-01-05 12:00:00.25,85.0,1\nnan,"
                    "2024-01-05 12:02:00,0.0,\n")
    # A made-up file with a header name the reader does not know.
    bad = tmp_path / "8" / "20240105_log.csv"
    bad.parent.mkdir(parents=True)
    bad.write_text("DateTime,TA_U [C]\n2024-01-05 12:00:00,19.5\n")
    rows, quarantine = arch.read_legacy_logs(spark, [str(good), str(bad)])
    got = sorted((r.site_id, r.ts, r.ta_u, r.n_readings, r.v1u, r.tw_out) for r in rows.collect())
    assert got == [(7, T("2024-01-05 12:00:00.25"), 19.5, 85, 1, None), (7, T("2024-01-05 12:02:00"), None, 0, None,
                                                                         None)]
    assert [r.file.endswith("8/20240105_log.csv") for r in quarantine.collect()] == [True]


def test_legacy_reader_finds_day_files_in_a_folder_and_reads_quoted_fields(spark, tmp_path):
    for site in (7, 8):
        f = tmp_path / "logs" / str(site) / "20240105_log.csv"
        f.parent.mkdir(parents=True)
        # Made-up lines; a quoted station name holds a comma.
        f.write_text('"DateTime",WT_STA (name),TA_U (C)\n2024-01-05 12:00:00,"Hill, north",19.5\n2024-01-05 12:02:00,Hill,\n')
    rows, aside = arch.read_legacy_logs(spark, str(tmp_path / "logs"))
    assert sorted((r.site_id, r.ts.minute, r.wt_sta, r.ta_u) for r in rows.collect()) == [
        (site, *rest) for site in (7, 8) for rest in ((0, "Hill, north", 19.5), (2, "Hill", None))]
    assert aside.count() == 0


def test_ingest_and_mode_appends_are_idempotent(spark, tmp_path):
    sites = table(spark, "sites", [dict(site_id=1, utc_offset_min=-300)])
    raw = table(spark, "sensor_readings", [
        dict(ts="2024-01-05 12:00:00", received_at="2024-01-05 12:00:05", ta_u=float("nan")),
        dict(ts="2024-01-05 12:00:00", received_at="2024-01-05 12:00:01", ta_u=float("nan")),
        dict(site_id=99, ts="2024-01-05 12:00:00", received_at="2024-01-05 12:00:01"),
        dict(site_id=None, ts="2024-01-05 12:00:00", received_at="2024-01-05 12:00:01")])
    good, bad = rd.ingest_readings(raw, sites)
    path = str(tmp_path / "readings")
    rd.append_new_readings(good, path)
    rd.append_new_readings(good, path)
    kept = spark.read.parquet(path).collect()
    assert [(r.received_at, r.ta_u) for r in kept] == [(T("2024-01-05 12:00:01"), None)]
    assert sorted(r.reject_reason for r in bad.collect()) == ["null_key", "unknown_site"]
    rq = table(spark, "mode_requests", [dict(seq=1, requested_at="2024-01-05 10:00:00", value="Away", source="http")])
    mpath = str(tmp_path / "modes")
    modes.append_mode_events(rq, mpath)
    assert modes.append_mode_events(rq, mpath).count() == 1


def test_legacy_reader_sets_damaged_lines_aside(spark, tmp_path):
    # The lines are damaged on purpose.
    lines = {
        "2024-01-05 12:00:00,nan,20.5": None, "2024-01-05 12:02:00,NaN,": None,
        "2024-01-05 12:0": "cut_off", "2024-01-05 12:04:00,20.1": "cut_off", "2024-01-05 12:0,1,2": "bad_value",
        "2024-02-30 12:00:00,1,2": "bad_value", "2024-01-05 12:06:00,1.2.3,4": "bad_value",
        "2024-01-05 12:08:00,1,2" + ",9" * 80: "unknown_header_or_width",
    }
    first, second = tmp_path / "7" / "20240105_log.csv", tmp_path / "8" / "20240105_log.csv"
    for f in (first, second):
        f.parent.mkdir()
    first.write_text("\n".join(["DateTime,TA_U (C),TF_U (C)", *lines]))
    second.write_text("DateTime,TA_U (C),TF_U (C)\n2024-01-05 12:00:00,1,2\nDateTime,TF_U (C),TA_U (C)\n2024-01-05 12:02:00,1,2\n")
    rows, aside = arch.read_legacy_logs(spark, [str(first), str(second)])
    assert {(r.site_id, r.ta_u, r.tf_u) for r in rows.collect()} == {(7, None, 20.5), (7, None, None)}
    found = aside.collect()
    assert {r.line: r.reason for r in found if "/7/" in r.file} == {k: v for k, v in lines.items() if v}
    assert sum("/8/" in r.file for r in found) == 2


def test_daily_log_keeps_rows_of_other_sites_and_times(spark, tmp_path):
    from hearth.plans.control import write_daily_log

    def rows(*found):
        return spark.createDataFrame(found, "site_id long, ts string, v int, day string").selectExpr(
            "site_id", "cast(ts as timestamp) ts", "v", "cast(day as date) day")

    path = str(tmp_path / "log")
    morning, evening = "2024-01-05 08:00:00", "2024-01-05 20:00:00"
    write_daily_log(rows((1, morning, 1, "2024-01-05"), (1, "2024-01-06 08:00:00", 1, "2024-01-06")), path)
    for _ in range(2):
        write_daily_log(rows((1, evening, 2, "2024-01-05"), (2, morning, 3, "2024-01-05")), path)
    write_daily_log(rows((1, morning, 9, "2024-01-05")), path)
    assert sorted((r.site_id, r.ts.day, r.ts.hour, r.v) for r in spark.read.parquet(path).collect()) == [
        (1, 5, 8, 9), (1, 5, 20, 2), (1, 6, 8, 1), (2, 5, 8, 3)]
