"""Arrival, buffer and sink rules of ingestion, on hand-worked rows."""

import datetime as dt

from hearth.operators import ticks
from hearth.session import scratch_dir
from hearth.sources import readings as rd
from tests.builders import rows_of, table

T = dt.datetime.fromisoformat


def test_reading_is_late_from_the_close_of_its_window(spark):
    raw = table(spark, "sensor_readings", [
        dict(ts="2024-01-05 12:00:30", received_at="2024-01-05 12:01:59"),
        dict(ts="2024-01-05 12:00:40", received_at="2024-01-05 12:02:00"),
        dict(ts="2024-01-05 12:00:50", received_at="2024-01-05 12:05:00"),
        dict(ts="2024-01-05 12:00:50", received_at="2024-01-05 12:01:00")])  # the earlier copy was in time
    assert rows_of(rd.late_readings(raw), "ts", "window_end", "lateness_s") == [
        (T("2024-01-05 12:00:40"), T("2024-01-05 12:02:00"), 0.0)]
    assert rd.late_readings(raw, delay_s=60).count() == 0


def test_buffer_keeps_the_newest_polls_of_each_site(spark):
    polls = spark.createDataFrame([(1, T(f"2024-01-05 12:{m}0:00")) for m in (0, 1, 2)] + [(2, T("2024-01-01 00:00:00"))],
                                  "site_id long, polled_at timestamp")
    got = rd.retain_recent(polls, "polled_at", 2).collect()
    assert sorted((r.site_id, r.polled_at.minute, r["rank"]) for r in got) == [(1, 10, 2), (1, 20, 1), (2, 0, 1)]


def test_gap_needs_more_than_the_limit(spark):
    tk = table(spark, "control_ticks", [dict(ts=f"2024-01-05 12:{t}") for t in ("00:00", "04:00", "08:01")])
    assert rows_of(ticks.tick_gaps(tk), "gap_start", "gap_end", "gap_s", order="gap_start") == [
        (T("2024-01-05 12:04:00"), T("2024-01-05 12:08:01"), 241.0)]


def test_interval_over_many_hours_counts_all_its_readings(spark):
    tk = table(spark, "control_ticks", [dict(ts="2024-01-05 01:30:00"), dict(ts="2024-01-05 06:00:00")])
    times = ["01:27:59", "01:28:00", "01:30:00", "03:10:00", "05:59:59", "06:00:00"]
    raw = table(spark, "sensor_readings", [dict(ts=f"2024-01-05 {t}", received_at=f"2024-01-05 {t}", ta_u=float(i))
                                           for i, t in enumerate(times)])
    assert rows_of(ticks.tick_average(raw, tk), "ta_u", "n_readings") == [(1.0, 1), (3.0, 3)]


def test_rejected_readings_are_set_aside_once(spark):
    raw = table(spark, "sensor_readings", [
        dict(site_id=1, ts="2024-01-05 12:00:00"), dict(site_id=9, ts="2024-01-05 12:00:00"),
        dict(site_id=None, ts="2024-01-05 12:00:00"), dict(site_id=None, ts="2024-01-05 12:00:00"), dict(site_id=1)])
    good, bad = rd.ingest_readings(raw, table(spark, "sites", [dict(site_id=1), dict(site_id=1)]))
    path = scratch_dir(spark, "rejected")
    rd.append_rejected(bad, path)
    again = rd.append_rejected(bad, path)
    assert good.count() == 1
    assert sorted(r.reject_reason for r in again.collect()) == ["null_key"] * 3 + ["unknown_site"]
