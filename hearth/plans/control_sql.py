"""Reference SQL (DuckDB dialect) for the control-log queries.

Written in the plain form (range joins, ASOF JOIN, arg_max) over the raw tables
registered as views, so it shares no logic with the Spark plans and serves as their
test.  Timestamps are returned as naive TIMESTAMP, like Spark's.
"""

_CH = ["ta_u", "tf_u", "ta_m", "tf_m", "ta_g", "tf_g", "tw_in", "tw_out", "ta_out"]
# Stored NaN values do not all satisfy DuckDB's isnan, so NaN is detected as "neither
# finite nor infinite".


def nan_null(c: str) -> str:
    return f"(CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END)"


_CH_CLEAN = ", ".join(f"{nan_null(c)} AS {c}" for c in _CH)
_CH_ORDER = ", ".join(f"{c} NULLS FIRST" for c in _CH)
_CH_AVG = ", ".join(f"avg(r.{c}) AS {c}" for c in _CH)
_CH_LIST = ", ".join(_CH)
_WT = ["wt_time", "wt_sta", "wt_out", "wt_app", "wt_clouds", "wt_solarrad", "wt_cond", "wt_wind", "wt_rh"]

# Shared CTEs: distinct readings, ticks with their intervals, interval averages,
# accepted modes, the mode in force, and per-zone targets.
_BASE = f"""
rd AS (SELECT site_id, ts, {_CH_LIST} FROM (SELECT site_id, ts, received_at, {_CH_CLEAN} FROM sensor_readings)
       QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY received_at, {_CH_ORDER}) = 1),
tk AS (SELECT DISTINCT site_id, ts FROM control_ticks),
iv AS (SELECT site_id, ts,
              coalesce(lag(ts) OVER (PARTITION BY site_id ORDER BY ts), ts - INTERVAL 120 SECOND) AS interval_start
       FROM tk),
ta AS (SELECT iv.site_id, iv.ts, iv.interval_start, {_CH_AVG}, count(r.ts) AS n_readings
       FROM iv LEFT JOIN rd r ON r.site_id = iv.site_id AND r.ts >= iv.interval_start AND r.ts < iv.ts
       GROUP BY iv.site_id, iv.ts, iv.interval_start),
acc AS (SELECT DISTINCT site_id, seq, requested_at, value FROM mode_requests WHERE value IN ('Away', 'Schedule')),
md AS (SELECT tk.site_id, tk.ts, coalesce(arg_max(acc.value, acc.seq), 'Schedule') AS mode, max(acc.seq) AS mode_seq
       FROM tk LEFT JOIN acc ON acc.site_id = tk.site_id AND acc.requested_at < tk.ts
       GROUP BY tk.site_id, tk.ts),
sch AS (SELECT DISTINCT mode, day_type, zone, slot_time, ta_tg, tf_tg,
               split_part(trim(slot_time), ':', 1)::BIGINT * 3600000000
             + split_part(trim(slot_time), ':', 2)::BIGINT * 60000000
             + (split_part(trim(slot_time), ':', 3)::DECIMAL(12, 6) * 1000000)::BIGINT AS us
        FROM setpoint_schedule),
tm AS (SELECT md.*, CASE WHEN isodow(ts) <= 5 THEN 'Week' ELSE 'WeekEnd' END AS day_type,
              epoch_us(ts) % 86400000000 AS tod FROM md),
zsp AS (SELECT tm.site_id, tm.ts, z.zone,
               coalesce(arg_max(s.ta_tg, s.us) FILTER (WHERE s.us < tm.tod), arg_max(s.ta_tg, s.us)) AS ta_tg,
               coalesce(arg_max(s.tf_tg, s.us) FILTER (WHERE s.us < tm.tod), arg_max(s.tf_tg, s.us)) AS tf_tg,
               count(s.us) FILTER (WHERE s.us < tm.tod) = 0 AND count(s.us) > 0 AS wrap
        FROM tm CROSS JOIN (VALUES ('Upstair'), ('Main'), ('Garage')) z(zone)
        LEFT JOIN sch s ON s.mode = tm.mode AND s.day_type = tm.day_type AND s.zone = z.zone
        GROUP BY tm.site_id, tm.ts, z.zone),
sp AS (SELECT tm.site_id, tm.ts, tm.mode, tm.day_type,
              max(ta_tg) FILTER (WHERE zone = 'Upstair') AS ta_u_tg, max(tf_tg) FILTER (WHERE zone = 'Upstair') AS tf_u_tg,
              max(ta_tg) FILTER (WHERE zone = 'Main') AS ta_m_tg, max(tf_tg) FILTER (WHERE zone = 'Main') AS tf_m_tg,
              max(ta_tg) FILTER (WHERE zone = 'Garage') AS ta_g_tg, max(tf_tg) FILTER (WHERE zone = 'Garage') AS tf_g_tg,
              bool_or(wrap) FILTER (WHERE zone = 'Upstair') AS wrap_u, bool_or(wrap) FILTER (WHERE zone = 'Main') AS wrap_m,
              bool_or(wrap) FILTER (WHERE zone = 'Garage') AS wrap_g
       FROM tm JOIN zsp USING (site_id, ts) GROUP BY tm.site_id, tm.ts, tm.mode, tm.day_type),
dec AS (SELECT ta.site_id, ta.ts, sp.mode, ta.ta_u, ta.ta_m, ta.ta_g, sp.ta_u_tg, sp.ta_m_tg, sp.ta_g_tg,
               coalesce(ta.ta_u < sp.ta_u_tg, false) AS du, coalesce(ta.ta_m < sp.ta_m_tg, false) AS dm,
               coalesce(ta.ta_g < sp.ta_g_tg, false) AS garage_demand,
               coalesce(sp.ta_m_tg <= 20, false) AS eco
        FROM ta JOIN sp USING (site_id, ts)),
ev AS (SELECT DISTINCT * FROM valve_events),
fl AS (SELECT tk.site_id, tk.ts,
              coalesce(arg_max(ev.override, ev.ts) FILTER (WHERE ev.override IS NOT NULL), 0) AS override,
              coalesce(arg_max(ev.exit_flag, ev.ts) FILTER (WHERE ev.exit_flag IS NOT NULL), 0) AS exit_flag,
              arg_max(ev.v1u, ev.ts) FILTER (WHERE ev.v1u IS NOT NULL) AS e_v1u,
              max(ev.ts) FILTER (WHERE ev.v1u IS NOT NULL) AS e_v1u_ts,
              arg_max(ev.v2m, ev.ts) FILTER (WHERE ev.v2m IS NOT NULL) AS e_v2m,
              max(ev.ts) FILTER (WHERE ev.v2m IS NOT NULL) AS e_v2m_ts,
              arg_max(ev.v3g, ev.ts) FILTER (WHERE ev.v3g IS NOT NULL) AS e_v3g,
              max(ev.ts) FILTER (WHERE ev.v3g IS NOT NULL) AS e_v3g_ts,
              arg_max(ev.v4e, ev.ts) FILTER (WHERE ev.v4e IS NOT NULL) AS e_v4e,
              max(ev.ts) FILTER (WHERE ev.v4e IS NOT NULL) AS e_v4e_ts
       FROM tk LEFT JOIN ev ON ev.site_id = tk.site_id AND ev.ts <= tk.ts
       GROUP BY tk.site_id, tk.ts),
hd AS (SELECT dec.site_id, dec.ts, dec.mode, dec.ta_u, dec.ta_m, dec.ta_g, dec.ta_u_tg, dec.ta_m_tg, dec.ta_g_tg,
              du::INT AS v1u, dm::INT AS v2m, (garage_demand AND NOT du AND NOT dm)::INT AS v3g, eco::INT AS v4e,
              garage_demand, garage_demand AND (du OR dm) AS garage_suppressed
       FROM dec),
cmd AS (SELECT hd.site_id, hd.ts, hd.v1u, hd.v2m, hd.v3g, hd.v4e
        FROM hd JOIN fl USING (site_id, ts) WHERE fl.override = 0 AND fl.exit_flag <> 1),
rg AS (SELECT fl.site_id, fl.ts, fl.override, fl.exit_flag,
              CASE WHEN c.ts IS NULL OR (fl.e_v1u_ts IS NOT NULL AND fl.e_v1u_ts > c.ts) THEN coalesce(fl.e_v1u, c.v1u, 0) ELSE c.v1u END AS v1u,
              CASE WHEN c.ts IS NULL OR (fl.e_v2m_ts IS NOT NULL AND fl.e_v2m_ts > c.ts) THEN coalesce(fl.e_v2m, c.v2m, 0) ELSE c.v2m END AS v2m,
              CASE WHEN c.ts IS NULL OR (fl.e_v3g_ts IS NOT NULL AND fl.e_v3g_ts > c.ts) THEN coalesce(fl.e_v3g, c.v3g, 0) ELSE c.v3g END AS v3g,
              CASE WHEN c.ts IS NULL OR (fl.e_v4e_ts IS NOT NULL AND fl.e_v4e_ts > c.ts) THEN coalesce(fl.e_v4e, c.v4e, 0) ELSE c.v4e END AS v4e
       FROM fl ASOF LEFT JOIN cmd c ON fl.site_id = c.site_id AND fl.ts > c.ts),
po AS (SELECT DISTINCT site_id, polled_at, attempt, body FROM weather_payloads),
pj AS (SELECT po.*, coalesce(s.utc_offset_min, -300) AS off,
              CASE WHEN body IS NULL OR body = '' THEN 'empty'
                   WHEN NOT coalesce(json_valid(body), false) OR json_type(body::JSON) <> 'OBJECT' THEN 'not_json'
                   WHEN json_type(body::JSON, '$.data') IS DISTINCT FROM 'ARRAY'
                        OR json_array_length(body::JSON, '$.data') = 0 THEN 'no_data'
                   WHEN json_type(body::JSON, '$.data[0]') IS DISTINCT FROM 'OBJECT'
                        OR NOT (json_exists(body::JSON, '$.data[0].ob_time') AND json_exists(body::JSON, '$.data[0].station')
                        AND json_exists(body::JSON, '$.data[0].temp') AND json_exists(body::JSON, '$.data[0].app_temp')
                        AND json_exists(body::JSON, '$.data[0].clouds') AND json_exists(body::JSON, '$.data[0].solar_rad')
                        AND json_exists(body::JSON, '$.data[0].wind_spd') AND json_exists(body::JSON, '$.data[0].rh')
                        AND json_exists(body::JSON, '$.data[0].weather.code')) THEN 'missing_field'
                   WHEN NOT coalesce(regexp_full_match(json_extract_string(body::JSON, '$.data[0].ob_time'),
                                     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
                                     AND try_strptime(json_extract_string(body::JSON, '$.data[0].ob_time'), '%Y-%m-%d %H:%M') IS NOT NULL,
                                     false) THEN 'bad_time'
              END AS reason
       FROM po LEFT JOIN sites s USING (site_id)),
pa AS (SELECT site_id, polled_at, attempt, reason IS NULL AS valid, reason, body,
              CASE WHEN reason IS NULL THEN try_strptime(json_extract_string(body::JSON, '$.data[0].ob_time'), '%Y-%m-%d %H:%M')
                   + to_minutes(off::BIGINT) END AS wt_time,
              CASE WHEN reason IS NULL THEN json_extract_string(body::JSON, '$.data[0].station') END AS wt_sta,
              CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body::JSON, '$.data[0].temp') AS DOUBLE) END AS wt_out,
              CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body::JSON, '$.data[0].app_temp') AS DOUBLE) END AS wt_app,
              CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body::JSON, '$.data[0].clouds') AS DOUBLE) END AS wt_clouds,
              CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body::JSON, '$.data[0].solar_rad') AS DOUBLE) END AS wt_solarrad,
              CASE WHEN reason IS NULL THEN TRY_CAST(TRY_CAST(json_extract_string(body::JSON, '$.data[0].weather.code') AS DOUBLE) AS INTEGER) END AS wt_cond,
              CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body::JSON, '$.data[0].wind_spd') AS DOUBLE) END AS wt_wind,
              CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body::JSON, '$.data[0].rh') AS DOUBLE) END AS wt_rh
       FROM pj),
ob AS (SELECT * FROM pa WHERE valid QUALIFY row_number() OVER (PARTITION BY site_id, polled_at ORDER BY attempt) = 1),
wa AS (SELECT tk.site_id, tk.ts, ob.polled_at, {", ".join("ob." + c for c in _WT)}
       FROM tk ASOF LEFT JOIN ob ON tk.site_id = ob.site_id AND tk.ts >= ob.polled_at),
lg AS (SELECT ta.site_id, ta.ts, {", ".join("ta." + c for c in _CH)}, ta.n_readings,
              3 AS ta_u_mode, CASE WHEN rg.override = 0 AND hd.v1u = 1 THEN 2 ELSE 0 END AS tf_u_mode,
              3 AS ta_m_mode, CASE WHEN rg.override = 0 AND hd.v2m = 1 THEN 2 ELSE 0 END AS tf_m_mode,
              3 AS ta_g_mode, CASE WHEN rg.override = 0 AND hd.v3g = 1 THEN 2 ELSE 0 END AS tf_g_mode,
              sp.ta_u_tg, sp.tf_u_tg, sp.ta_m_tg, sp.tf_m_tg, sp.ta_g_tg, sp.tf_g_tg,
              rg.override, rg.exit_flag,
              CASE WHEN rg.override = 0 THEN hd.v1u ELSE rg.v1u END AS v1u,
              CASE WHEN rg.override = 0 THEN hd.v2m ELSE rg.v2m END AS v2m,
              CASE WHEN rg.override = 0 THEN hd.v3g ELSE rg.v3g END AS v3g,
              CASE WHEN rg.override = 0 THEN hd.v4e ELSE rg.v4e END AS v4e,
              {", ".join("wa." + c for c in _WT)}, sp.mode, CAST(ta.ts AS DATE) AS day
       FROM ta JOIN sp USING (site_id, ts) JOIN hd USING (site_id, ts) JOIN rg USING (site_id, ts)
       JOIN wa USING (site_id, ts)
       WHERE rg.exit_flag <> 1)
"""

_LOG_SELECT = (
    "site_id, ts::TIMESTAMP AS ts, " + _CH_LIST + ", n_readings, ta_u_mode, tf_u_mode, ta_m_mode, tf_m_mode, "
    "ta_g_mode, tf_g_mode, ta_u_tg, tf_u_tg, ta_m_tg, tf_m_tg, ta_g_tg, tf_g_tg, override, exit_flag, "
    "v1u, v2m, v3g, v4e, wt_time::TIMESTAMP AS wt_time, wt_sta, wt_out, wt_app, wt_clouds, wt_solarrad, "
    "wt_cond, wt_wind, wt_rh, mode, day"
)

TICK_AVERAGE_SQL = f"""WITH {_BASE}
SELECT site_id, ts::TIMESTAMP AS ts, interval_start::TIMESTAMP AS interval_start, {_CH_LIST}, n_readings FROM ta"""

MODE_ASOF_SQL = f"WITH {_BASE} SELECT site_id, ts::TIMESTAMP AS ts, mode, mode_seq FROM md"

SETPOINT_ASOF_SQL = f"""WITH {_BASE}
SELECT site_id, ts::TIMESTAMP AS ts, mode, day_type, ta_u_tg, tf_u_tg, ta_m_tg, tf_m_tg, ta_g_tg, tf_g_tg,
       wrap_u, wrap_m, wrap_g FROM sp"""

HEATING_DECISIONS_SQL = f"""WITH {_BASE}
SELECT site_id, ts::TIMESTAMP AS ts, mode, ta_u, ta_m, ta_g, ta_u_tg, ta_m_tg, ta_g_tg, v1u, v2m, v3g, v4e,
       garage_demand, garage_suppressed FROM hd"""

REGISTER_ASOF_SQL = f"""WITH {_BASE}
SELECT site_id, ts::TIMESTAMP AS ts, override, exit_flag, v1u, v2m, v3g, v4e FROM rg"""

WEATHER_ASOF_SQL = f"""WITH {_BASE}
SELECT site_id, ts::TIMESTAMP AS ts, polled_at::TIMESTAMP AS polled_at, wt_time::TIMESTAMP AS wt_time, wt_sta,
       wt_out, wt_app, wt_clouds, wt_solarrad, wt_cond, wt_wind, wt_rh FROM wa"""

WEATHER_OBSERVATIONS_SQL = f"""WITH {_BASE}
SELECT site_id, polled_at::TIMESTAMP AS polled_at, attempt, wt_time::TIMESTAMP AS wt_time, wt_sta, wt_out, wt_app,
       wt_clouds, wt_solarrad, wt_cond, wt_wind, wt_rh FROM ob"""

PARSE_WEATHER_ATTEMPTS_SQL = f"""WITH {_BASE}
SELECT site_id, polled_at::TIMESTAMP AS polled_at, attempt, valid, wt_time::TIMESTAMP AS wt_time, wt_sta, wt_out,
       wt_app, wt_clouds, wt_solarrad, wt_cond, wt_wind, wt_rh FROM pa"""

WEATHER_PAYLOAD_ERRORS_SQL = f"""WITH {_BASE}
SELECT site_id, polled_at::TIMESTAMP AS polled_at, attempt, reason, body FROM pa WHERE NOT valid"""

CONTROL_LOG_SQL = f"WITH {_BASE} SELECT {_LOG_SELECT} FROM lg"

HALTED_TICKS_SQL = f"""WITH {_BASE},
hs AS (SELECT site_id, ts, exit_flag,
              lag(exit_flag) OVER (PARTITION BY site_id ORDER BY ts) AS prev_exit
       FROM (SELECT DISTINCT site_id, ts, exit_flag FROM ev WHERE exit_flag IS NOT NULL)),
st AS (SELECT site_id, ts FROM hs WHERE exit_flag = 1 AND prev_exit IS DISTINCT FROM 1)
SELECT fl.site_id, fl.ts::TIMESTAMP AS ts, max(st.ts)::TIMESTAMP AS halted_since
FROM fl LEFT JOIN st ON st.site_id = fl.site_id AND st.ts <= fl.ts
WHERE fl.exit_flag = 1 GROUP BY fl.site_id, fl.ts"""

VALVE_SNAPSHOT_SQL = f"""WITH {_BASE}
SELECT site_id, max(ts)::TIMESTAMP AS ts, arg_max(override, ts) AS override, arg_max(exit_flag, ts) AS exit_flag,
       arg_max(v1u, ts) AS v1u, arg_max(v2m, ts) AS v2m, arg_max(v3g, ts) AS v3g, arg_max(v4e, ts) AS v4e
FROM lg WHERE override = 0 GROUP BY site_id"""

TICK_GAPS_SQL = """WITH tk AS (SELECT DISTINCT site_id, ts FROM control_ticks),
p AS (SELECT site_id, lag(ts) OVER (PARTITION BY site_id ORDER BY ts) AS gap_start, ts AS gap_end FROM tk)
SELECT site_id, gap_start::TIMESTAMP AS gap_start, gap_end::TIMESTAMP AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 240"""

GRID_TICKS_SQL = """SELECT DISTINCT site_id, (CAST(d AS TIMESTAMP) + to_seconds(120 * k))::TIMESTAMP AS ts
FROM (SELECT DISTINCT site_id, CAST(ts AS DATE) AS d FROM sensor_readings) s, range(1, 721) r(k)"""

ACCEPT_MODE_REQUESTS_SQL = """SELECT DISTINCT site_id, seq, requested_at::TIMESTAMP AS ts, value AS mode, source
FROM mode_requests WHERE value IN ('Away', 'Schedule')"""

REJECTED_MODE_REQUESTS_SQL = """SELECT DISTINCT site_id, seq, requested_at::TIMESTAMP AS requested_at, value, source
FROM mode_requests WHERE value IS NULL OR value NOT IN ('Away', 'Schedule')"""

MODE_TIMELINE_SQL = """WITH acc AS (SELECT DISTINCT site_id, seq, requested_at, value FROM mode_requests
                    WHERE value IN ('Away', 'Schedule')),
p AS (SELECT DISTINCT site_id, requested_at AS p FROM acc),
m AS (SELECT p.site_id, p.p, arg_max(acc.value, acc.seq) AS mode
      FROM p JOIN acc ON acc.site_id = p.site_id AND acc.requested_at <= p.p GROUP BY p.site_id, p.p)
SELECT site_id, p::TIMESTAMP AS from_ts, (lead(p) OVER (PARTITION BY site_id ORDER BY p))::TIMESTAMP AS to_ts, mode
FROM m"""

MODE_STATE_SQL = """WITH acc AS (SELECT DISTINCT site_id, seq, requested_at, value FROM mode_requests
                    WHERE value IN ('Away', 'Schedule') AND requested_at::TIMESTAMP < TIMESTAMP '2025-01-12 12:00:00'),
m AS (SELECT s.site_id, coalesce(arg_max(acc.value, acc.seq), 'Schedule') AS mode
      FROM (SELECT DISTINCT site_id FROM sites) s LEFT JOIN acc USING (site_id) GROUP BY s.site_id)
SELECT site_id, TIMESTAMP '2025-01-12 12:00:00' AS as_of, mode, CASE WHEN mode = 'Schedule' THEN '1' ELSE '0' END AS state
FROM m"""

_HISTORY = """ev AS (SELECT DISTINCT * FROM valve_events),
et AS (SELECT DISTINCT site_id, ts FROM ev),
h AS (SELECT et.site_id, et.ts,
             coalesce(arg_max(ev.override, ev.ts) FILTER (WHERE ev.override IS NOT NULL), 0) AS override,
             coalesce(arg_max(ev.exit_flag, ev.ts) FILTER (WHERE ev.exit_flag IS NOT NULL), 0) AS exit_flag,
             coalesce(arg_max(ev.v1u, ev.ts) FILTER (WHERE ev.v1u IS NOT NULL), 0) AS v1u,
             coalesce(arg_max(ev.v2m, ev.ts) FILTER (WHERE ev.v2m IS NOT NULL), 0) AS v2m,
             coalesce(arg_max(ev.v3g, ev.ts) FILTER (WHERE ev.v3g IS NOT NULL), 0) AS v3g,
             coalesce(arg_max(ev.v4e, ev.ts) FILTER (WHERE ev.v4e IS NOT NULL), 0) AS v4e
      FROM et JOIN ev ON ev.site_id = et.site_id AND ev.ts <= et.ts GROUP BY et.site_id, et.ts)"""

VALVE_REGISTER_HISTORY_SQL = f"""WITH {_HISTORY}
SELECT site_id, ts::TIMESTAMP AS ts, override, exit_flag, v1u, v2m, v3g, v4e FROM h"""


def _periods_sql(active: str, outputs: bool) -> str:
    extra = "v1u, v2m, v3g, v4e, " if outputs else ""
    return f"""WITH {_HISTORY},
a AS (SELECT *, {active} AS act, lag({active}) OVER (PARTITION BY site_id ORDER BY ts) AS prev_act FROM h),
s AS (SELECT * FROM a WHERE act AND NOT coalesce(prev_act, false)),
e AS (SELECT s.*, (SELECT min(x.ts) FROM a x WHERE x.site_id = s.site_id AND x.ts > s.ts AND NOT x.act) AS end_ts
      FROM s)
SELECT site_id, ts::TIMESTAMP AS start_ts, end_ts::TIMESTAMP AS end_ts,
       {extra}(epoch_us(end_ts) - epoch_us(ts)) / 1e6 AS duration_s
FROM e"""


HALT_PERIODS_SQL = _periods_sql("exit_flag = 1", False)
OVERRIDE_PERIODS_SQL = _periods_sql("override <> 0", True)

BACKFILL_CONTROL_LOG_SQL = (f"WITH {_BASE} SELECT {_LOG_SELECT} FROM lg "
                            "WHERE day >= DATE '2024-12-09' AND day < DATE '2024-12-16'")

# The log over sweeps put together from single reads, with ticks on the default grid: both stand
# in for the stored tables of the same name.  No two sweeps of a site may share a time.
_SWEEPS = ", ".join(f"arg_min(value, attempt) FILTER (WHERE channel = '{c.upper()}' AND isfinite(value)) AS {c}" for c in _CH)
GATEWAY_CONTROL_LOG_SQL = f"""WITH mapped AS (
SELECT s.*, d.channel FROM (SELECT DISTINCT * FROM device_samples) s LEFT JOIN sensor_devices d USING (site_id, device_id)),
sensor_readings AS (SELECT site_id, max(ts) AS ts, max(ts) AS received_at, {_SWEEPS} FROM mapped GROUP BY site_id, sweep_id),
control_ticks AS (SELECT DISTINCT site_id, (CAST(d AS TIMESTAMP) + to_seconds(120 * k))::TIMESTAMP AS ts
                  FROM (SELECT DISTINCT site_id, CAST(ts AS DATE) AS d FROM sensor_readings) s, range(1, 721) r(k)),
{_BASE} SELECT {_LOG_SELECT} FROM lg"""

# ``hl``: what each log row adds to the load, and from when to when, in UTC.
FLEET_HEATING_LOAD_SQL = f"""WITH {_BASE},
nx AS (SELECT site_id, ts::TIMESTAMP AS ts, lead(ts::TIMESTAMP) OVER (PARTITION BY site_id ORDER BY ts) AS next_ts,
              (coalesce(v1u = 1, false)::INT + coalesce(v2m = 1, false)::INT + coalesce(v3g = 1, false)::INT) AS zones FROM lg),
hl AS (SELECT ts - to_minutes(coalesce(utc_offset_min, -300)::BIGINT) AS a, zones,
              least(coalesce(next_ts, ts + INTERVAL 240 SECOND), ts + INTERVAL 240 SECOND) - to_minutes(coalesce(utc_offset_min, -300)::BIGINT) AS b
       FROM nx LEFT JOIN sites USING (site_id)),
hr AS (SELECT date_trunc('hour', a)::TIMESTAMP AS hour FROM hl UNION SELECT date_trunc('hour', b - INTERVAL 1 MICROSECOND)::TIMESTAMP FROM hl),
mo AS (SELECT hour, hour AS moment FROM hr UNION SELECT date_trunc('hour', a)::TIMESTAMP, a FROM hl),
ld AS (SELECT hour, moment, coalesce(sum(zones), 0)::BIGINT AS load FROM mo LEFT JOIN hl ON a <= moment AND moment < b GROUP BY hour, moment),
mn AS (SELECT hour, sum(zones * (epoch_us(least(b, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour)))) / 3.6e9 AS mean_zones
       FROM hr JOIN hl ON a < hour + INTERVAL 1 HOUR AND b > hour GROUP BY hour),
pk AS (SELECT * FROM ld QUALIFY row_number() OVER (PARTITION BY hour ORDER BY load DESC, moment) = 1)
SELECT hour, load AS peak_zones, moment AS peak_at, mean_zones FROM pk JOIN mn USING (hour)"""

# Every gap with every observation that might fill it.
FILL_WEATHER_GAPS_SQL = f"""WITH {_BASE},
st AS (SELECT p.site_id, p.polled_at, s.station, to_minutes(coalesce(s.utc_offset_min, -300)::BIGINT) AS off
       FROM (SELECT DISTINCT site_id, polled_at::TIMESTAMP AS polled_at FROM weather_payloads) p LEFT JOIN sites s USING (site_id)),
own AS (SELECT site_id, polled_at::TIMESTAMP AS polled_at, {", ".join(_WT)} FROM ob),
dn AS (SELECT own.*, st.station, st.off FROM own JOIN st USING (site_id, polled_at)),
pr AS (SELECT g.site_id, g.polled_at, d.site_id AS from_site, (d.wt_time - d.off + g.off)::TIMESTAMP AS wt_time, {", ".join("d." + c for c in _WT[1:])}
       FROM st g ANTI JOIN own USING (site_id, polled_at)
       LEFT JOIN dn d ON d.station = g.station AND d.site_id <> g.site_id AND d.polled_at - d.off <= g.polled_at - g.off
            AND d.polled_at - d.off >= g.polled_at - g.off - INTERVAL 2 HOUR
       QUALIFY row_number() OVER (PARTITION BY g.site_id, g.polled_at ORDER BY d.polled_at - d.off DESC NULLS LAST, d.site_id) = 1)
SELECT * FROM pr"""
