"""Boundary rules of the control pipeline, on small hand-worked inputs."""

import datetime as dt

from pyspark.sql import functions as F

from hearth.operators import modes, ticks
from hearth.operators.setpoints import setpoint_asof
from hearth.plans.control import control_log_frame, register_frame, weather_asof
from tests.builders import flat_schedule, rows_of, schedule, table

T = dt.datetime.fromisoformat


def _readings(spark, items):
    return table(spark, "sensor_readings", [dict(ts=t, received_at=t, ta_u=v, ta_m=v, ta_g=v) for t, v in items])


def test_tick_average_half_open_interval_and_null_skip(spark):
    tk = table(spark, "control_ticks", [dict(ts="2024-01-05 12:00:00"), dict(ts="2024-01-05 12:02:00")])
    rd = _readings(spark, [("2024-01-05 12:00:00", 18.0), ("2024-01-05 12:00:30", None),
                           ("2024-01-05 12:01:00", 20.0), ("2024-01-05 12:02:00", 99.0)])
    out = ticks.tick_average(rd, tk)
    got = rows_of(out, "ts", "ta_u", "n_readings")
    assert got[1] == (T("2024-01-05 12:02:00"), 19.0, 3)
    # The first tick closes [ts - 120 s, ts); nothing was read then.
    assert got[0] == (T("2024-01-05 12:00:00"), None, 0)


def test_empty_interval_keeps_row_with_closed_valves(spark):
    tk = table(spark, "control_ticks", [dict(ts="2024-01-05 12:00:00")])
    rd = _readings(spark, [("2024-01-05 13:00:00", 10.0)])
    log = control_log_frame(tk, rd, table(spark, "mode_requests", []), flat_schedule(spark, 25.0),
                            table(spark, "valve_events", []), table(spark, "weather_payloads", []),
                            table(spark, "sites", [dict(utc_offset_min=-300)]))
    r = log.collect()[0]
    assert (r.ta_u, r.n_readings, r.v1u, r.v2m, r.v3g) == (None, 0, 0, 0, 0)


def test_mode_request_applies_strictly_after_its_time(spark):
    tk = table(spark, "control_ticks", [dict(ts="2024-01-05 12:00:00"), dict(ts="2024-01-05 12:00:01")])
    rq = table(spark, "mode_requests", [dict(seq=1, requested_at="2024-01-05 12:00:00", value="Away", source="http")])
    assert [m for _, m in rows_of(modes.mode_asof(tk, rq), "ts", "mode")] == ["Schedule", "Away"]


def test_last_appended_mode_wins_over_later_timestamp(spark):
    tk = table(spark, "control_ticks", [dict(ts="2024-01-05 16:00:00")])
    rq = table(spark, "mode_requests", [
        dict(seq=1, requested_at="2024-01-05 15:00:00", value="Away", source="http"),
        dict(seq=2, requested_at="2024-01-05 10:00:00", value="Schedule", source="manual")])
    assert rows_of(modes.mode_asof(tk, rq), "mode", "mode_seq") == [("Schedule", 2)]


def test_mode_values_are_exact(spark):
    rq = table(spark, "mode_requests", [
        dict(seq=i, requested_at="2024-01-05 10:00:00", value=v, source="http")
        for i, v in enumerate(["Away", "away", "Schedule ", "Ａway", None, "Schedule"], start=1)])
    assert sorted(r.seq for r in modes.accepted_requests(rq).collect()) == [1, 6]
    assert sorted(r.seq for r in modes.rejected_requests(rq).collect()) == [2, 3, 4, 5]


def test_setpoint_slot_boundaries_and_weekend_wrap(spark):
    sch = schedule(spark, [
        ("Schedule", "Week", "Upstair", "06:00:00", 21.0, 24.0), ("Schedule", "Week", "Upstair", "22:00:00", 18.0, 21.0),
        ("Schedule", "WeekEnd", "Upstair", "08:00:00", 22.0, 25.0),
        ("Schedule", "WeekEnd", "Upstair", "23:00:00", 17.0, 20.0)])
    # 2024-01-05 is a Friday, 2024-01-06 a Saturday.
    tk = table(spark, "control_ticks", [dict(ts=t) for t in (
        "2024-01-05 05:00:00", "2024-01-05 06:00:00", "2024-01-05 06:00:00.5", "2024-01-06 01:00:00")])
    tm = tk.withColumn("mode", F.lit("Schedule"))
    got = rows_of(setpoint_asof(tm, sch), "ta_u_tg", "wrap_u", "ta_m_tg", "wrap_m")
    assert got == [(18.0, True, None, False), (18.0, True, None, False), (21.0, False, None, False),
                   (17.0, True, None, False)]


def _payload(ts, wind, attempt=1, ob="2024-01-05 17:00"):
    w = "null" if wind is None else str(wind)
    body = ('{"data": [{"ob_time": "%s", "station": "ST0", "temp": -4.5, "app_temp": -7.5, "clouds": 75, '
            '"solar_rad": 120, "weather": {"code": 803}, "wind_spd": %s, "rh": 68}]}' % (ob, w))
    return dict(polled_at=ts, attempt=attempt, body=body)


def test_weather_null_field_is_not_filled_from_older_poll(spark):
    tk = table(spark, "control_ticks", [dict(ts="2024-01-05 12:10:00")])
    wp = table(spark, "weather_payloads", [_payload("2024-01-05 12:00:00", 3), _payload("2024-01-05 12:10:00", None)])
    out = weather_asof(tk, wp, table(spark, "sites", [dict(utc_offset_min=-300)])).collect()[0]
    assert out.polled_at == T("2024-01-05 12:10:00") and out.wt_wind is None
    assert out.wt_time == T("2024-01-05 12:00:00")  # 17:00 UTC shifted by -300 minutes


def test_weather_validity_rules(spark):
    from hearth.sources.weather import parse_attempts
    sites = table(spark, "sites", [dict(utc_offset_min=-300)])
    # Made-up responses for the test, including an error page and a truncated body.
    bodies = {
        1: '{"data": []}',
        2: '{"data": [{"ob_time": "2024-01-05 17:00", "station": "S", "temp": 1, "app_temp": 1, "clouds": 1, '
           '"solar_rad": 1, "weather": {"code": 800}, "wind_spd": 1}]}',
        3: '{"data": [{"ob_time": "2024-01-05 17:00", "station": "S", "temp": 1, "app_temp": 1, "clouds": 1, '
           '"solar_rad": 1, "weather": {"code": 800}, "wind_spd": 1, "rh": null}]}',
        4: None, 5: "<html>502</html>", 6: '{"data": [{"ob_time": "2024-01-05T17:00"',
    }
    wp = table(spark, "weather_payloads", [dict(polled_at="2024-01-05 12:00:00", attempt=a, body=b)
                                           for a, b in bodies.items()])
    got = {r.attempt: (r.valid, r.reason, r.wt_rh) for r in parse_attempts(wp, sites).collect()}
    assert got[1] == (False, "no_data", None)
    assert got[2] == (False, "missing_field", None)
    assert got[3] == (True, None, None)
    assert got[4][1] == "empty" and got[5][1] == "not_json" and got[6][1] == "not_json"


def _control(spark, tk, rd, ev, target=20.0):
    return control_log_frame(tk, rd, table(spark, "mode_requests", []), flat_schedule(spark, target), ev,
                             table(spark, "weather_payloads", []), table(spark, "sites", [dict(utc_offset_min=-300)]))


def test_override_at_tick_holds_register_outputs(spark):
    tk = table(spark, "control_ticks", [dict(ts="2024-01-05 12:00:00")])
    rd = _readings(spark, [("2024-01-05 11:59:00", 30.0)])
    ev = table(spark, "valve_events", [dict(ts="2024-01-05 12:00:00", kind="manual", override=1, v1u=1, v2m=1, v3g=1)])
    r = _control(spark, tk, rd, ev).collect()[0]
    assert (r.override, r.v1u, r.v2m, r.v3g, r.tf_u_mode, r.tf_m_mode, r.tf_g_mode) == (1, 1, 1, 1, 0, 0, 0)


def test_partial_override_event_keeps_earlier_automatic_outputs(spark):
    # Tick 1 decides automatically: upstairs and eco on (cold upstairs, main target 20).
    tk = table(spark, "control_ticks", [dict(ts="2024-01-05 12:00:00"), dict(ts="2024-01-05 12:02:00")])
    rd = table(spark, "sensor_readings", [dict(ts="2024-01-05 11:59:00", received_at="2024-01-05 11:59:00",
                                               ta_u=10.0, ta_m=25.0, ta_g=25.0)])
    ev = table(spark, "valve_events", [dict(ts="2024-01-05 12:01:00", kind="manual", override=1)])
    reg = register_frame(tk, rd, table(spark, "mode_requests", []), flat_schedule(spark, 20.0), ev)
    got = rows_of(reg, "ts", "override", "held_v1u", "held_v2m", "held_v3g", "held_v4e")
    assert got[1] == (T("2024-01-05 12:02:00"), 1, 1, 0, 0, 1)


def test_demand_priority_and_eco_rules(spark):
    from hearth.operators.decisions import decide
    df = spark.createDataFrame(
        [(19.9, 20.0, 30.0, 20.0, 5.0, 10.0), (20.0, 20.0, 10.0, 20.5, 5.0, 10.0), (None, 20.0, 30.0, 20.0, 5.0, 10.0),
         (20.0, None, 30.0, 21.0, 5.0, 10.0)],
        "ta_u double, ta_u_tg double, ta_m double, ta_m_tg double, ta_g double, ta_g_tg double")
    got = [(r.v1u, r.v2m, r.v3g, r.v4e, r.garage_suppressed) for r in decide(df).collect()]
    assert [g[0] for g in got] == [1, 0, 0, 0]
    assert [g[2] for g in got] == [0, 0, 1, 1]  # garage only when upstairs and main are off
    assert [g[3] for g in got] == [1, 0, 1, 0]  # eco when the main target is at most 20
    assert [g[4] for g in got] == [True, True, False, False]


def test_halted_ticks_leave_the_log(spark):
    tk = table(spark, "control_ticks", [dict(ts=f"2024-01-05 12:{m:02d}:00") for m in range(0, 11, 2)])
    rd = _readings(spark, [("2024-01-05 11:59:00", 30.0)])
    ev = table(spark, "valve_events", [dict(ts="2024-01-05 12:03:00", kind="fault", exit_flag=1),
                                       dict(ts="2024-01-05 12:07:00", kind="restart", override=0, exit_flag=0)])
    minutes = [r.ts.minute for r in _control(spark, tk, rd, ev).collect()]
    assert sorted(minutes) == [0, 2, 8, 10]


def test_grid_log_covers_sites_without_ticks(spark):
    from hearth.plans.control import control_log_grid_frame

    # Site 2 has a tick table and is left out; site 1 gets the two-minute grid of its day.
    tk = table(spark, "control_ticks", [dict(site_id=2, ts="2024-01-05 12:00:00")])
    rd = table(spark, "sensor_readings", [
        dict(site_id=1, ts="2024-01-05 00:01:00", received_at="2024-01-05 00:01:00", ta_u=10.0, ta_m=30.0, ta_g=30.0),
        dict(site_id=2, ts="2024-01-05 11:59:00", received_at="2024-01-05 11:59:00", ta_u=10.0)])
    log = control_log_grid_frame(tk, rd, table(spark, "mode_requests", []), flat_schedule(spark, 20.0),
                                 table(spark, "valve_events", []), table(spark, "weather_payloads", []),
                                 table(spark, "sites", [dict(site_id=1, utc_offset_min=-300)]))
    rows = log.orderBy("ts").collect()
    assert {r.site_id for r in rows} == {1} and len(rows) == 720
    assert rows[0].ts == T("2024-01-05 00:02:00") and rows[-1].ts == T("2024-01-06 00:00:00")
    assert (rows[0].n_readings, rows[0].ta_u, rows[0].v1u, rows[0].v3g) == (1, 10.0, 1, 0)
    assert rows[1].n_readings == 0 and rows[1].v1u == 0


def test_default_ticks_are_made_after_the_last_grouping(spark):
    from hearth.operators.ticks import grid_ticks

    # Two readings on one day and one on the next; the ticks of a day need not be held or compared.
    ticks = grid_ticks(_readings(spark, [("2024-01-05 11:59:00", 1.0), ("2024-01-05 13:00:00", 1.0), ("2024-01-06 00:00:00", 1.0)]))
    assert ticks.count() == ticks.distinct().count() == 1440
    plan = ticks._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")


def test_damaged_weather_responses_stop_no_query(spark):
    from hearth.sources.weather import parse_attempts

    # The responses are made up for the test.
    good = ('{"data": [{"ob_time": "2024-01-05 10:00", "station": "X", "temp": %s, "app_temp": 1, "clouds": 1, '
            '"solar_rad": 1, "weather": {"code": 1}, "wind_spd": 1, "rh": 1}]}')
    bodies = [good % "1.5", good.replace("01-05", "02-30") % 1, good % 1 + " <html>502</html>", good % 1 + '{"data"', good % "true", good % '"NaN"']
    wp = spark.createDataFrame([(1, "2024-01-05 10:00:00", i, b) for i, b in enumerate(bodies)],
                               "site_id long, polled_at string, attempt int, body string").selectExpr(
        "site_id", "cast(polled_at as timestamp) polled_at", "attempt", "body")
    sites = spark.createDataFrame([(1, 0)], "site_id long, utc_offset_min int")
    got = {r.attempt: (r.reason, r.wt_out) for r in parse_attempts(wp, sites).collect()}
    assert got == {0: (None, 1.5), 1: ("bad_time", None), 2: ("not_json", None), 3: ("not_json", None), 4: (None, None), 5: (None, None)}
