"""Reference SQL (DuckDB dialect) for the reporting and archive queries over heating_log."""

from hearth.plans.control_sql import nan_null

_DOUBLES = ["ta_u", "tf_u", "ta_m", "tf_m", "ta_g", "tf_g", "tw_in", "tw_out", "ta_out",
            "ta_u_tg", "tf_u_tg", "ta_m_tg", "tf_m_tg", "ta_g_tg", "tf_g_tg",
            "wt_out", "wt_app", "wt_clouds", "wt_solarrad", "wt_wind", "wt_rh"]
_ALL = ["site_id", "ts", "ta_u", "tf_u", "ta_m", "tf_m", "ta_g", "tf_g", "tw_in", "tw_out", "ta_out", "n_readings",
        "ta_u_mode", "tf_u_mode", "ta_m_mode", "tf_m_mode", "ta_g_mode", "tf_g_mode",
        "ta_u_tg", "tf_u_tg", "ta_m_tg", "tf_m_tg", "ta_g_tg", "tf_g_tg", "override", "exit_flag",
        "v1u", "v2m", "v3g", "v4e", "wt_time", "wt_sta", "wt_out", "wt_app", "wt_clouds", "wt_solarrad",
        "wt_cond", "wt_wind", "wt_rh", "mode", "day"]


def _clean_select() -> str:
    out = []
    for c in _ALL:
        if c in _DOUBLES:
            out.append(f"{nan_null(c)} AS {c}")
        elif c in ("ts", "wt_time"):
            out.append(f"{c}::TIMESTAMP AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


# Log rows as stored (NaN as NULL) and with repeated (site_id, ts) collapsed.
LOG_ROWS = f"lr AS (SELECT {_clean_select()} FROM heating_log)"
LOG_DISTINCT = f"{LOG_ROWS}, ld AS (SELECT DISTINCT * FROM lr)"

SCAN_LOG_RANGE_SQL = f"WITH {LOG_ROWS} SELECT * FROM lr WHERE day >= DATE '2024-12-09' AND day < DATE '2025-01-06'"

UPSERT_LOG_ARCHIVE_SQL = f"WITH {LOG_DISTINCT} SELECT * FROM ld"

WATER_DELTA_SQL = f"""WITH {LOG_DISTINCT}
SELECT site_id, ts, tw_in - tw_out AS tw_dt,
       CASE WHEN coalesce(v1u = 0 AND v2m = 0 AND v3g = 0, false) THEN NULL ELSE tw_in - tw_out END AS tw_dt_on
FROM ld"""

AUDIT_LOG_DECISIONS_SQL = f"""WITH {LOG_DISTINCT},
u AS (SELECT *, coalesce(ta_u < ta_u_tg, false) AS du, coalesce(ta_m < ta_m_tg, false) AS dm,
             coalesce(ta_g < ta_g_tg, false) AS dg FROM ld WHERE override = 0),
v AS (
  SELECT site_id, ts, 'V1U' AS valve, ta_u AS air, ta_u_tg AS target, v1u AS logged, du::INT AS due FROM u
  UNION ALL SELECT site_id, ts, 'V2M', ta_m, ta_m_tg, v2m, dm::INT FROM u
  UNION ALL SELECT site_id, ts, 'V3G', ta_g, ta_g_tg, v3g, (dg AND NOT du AND NOT dm)::INT FROM u
  UNION ALL SELECT site_id, ts, 'V4E', NULL, ta_m_tg, v4e, coalesce(ta_m_tg <= 20, false)::INT FROM u)
SELECT * FROM v WHERE logged IS DISTINCT FROM due"""

DAILY_VALVE_DUTY_SQL = f"""WITH {LOG_DISTINCT}
SELECT site_id, day, count(*) AS n_rows, avg(v1u) AS v1u_duty, avg(v2m) AS v2m_duty, avg(v3g) AS v3g_duty,
       avg(v4e) AS v4e_duty
FROM ld GROUP BY site_id, day"""

LOG_DAY_SUMMARY_SQL = f"""WITH {LOG_ROWS},
c AS (SELECT site_id, day, ts, count(*) AS copies, any_value(n_readings) AS n_readings,
             any_value(override) AS override, any_value(mode) AS mode FROM lr GROUP BY site_id, day, ts),
g AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY site_id, day ORDER BY ts))) / 1e6 AS gap FROM c)
SELECT site_id, day, count(*) AS n_rows, sum(copies) - count(*) AS n_repeated,
       count(*) FILTER (WHERE n_readings = 0) AS n_empty, count(*) FILTER (WHERE override <> 0) AS n_override,
       count(*) FILTER (WHERE mode = 'Away') AS n_away, min(ts) AS first_ts, max(ts) AS last_ts,
       max(gap) AS max_gap_s
FROM g GROUP BY site_id, day"""

LATEST_RECORDS_SQL = f"""WITH {LOG_DISTINCT},
k AS (SELECT *, row_number() OVER (PARTITION BY site_id, day ORDER BY ts DESC) AS rn,
             least(3, count(*) OVER (PARTITION BY site_id, day)) AS n FROM ld)
SELECT site_id, day, (n - rn + 1)::INTEGER AS rec, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text,
       {", ".join(c for c in _ALL if c not in ("site_id", "day"))}
FROM k WHERE rn <= 3"""

THERMOSTAT_STATUS_SQL = f"""WITH {LOG_DISTINCT},
last AS (SELECT * FROM ld QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY ts DESC) = 1)
SELECT site_id, ch.channel, ts,
       CASE ch.channel WHEN 'TA_U' THEN ta_u WHEN 'TF_U' THEN tf_u WHEN 'TA_M' THEN ta_m WHEN 'TF_M' THEN tf_m
                       WHEN 'TA_G' THEN ta_g ELSE tf_g END AS currentTemperature,
       CASE ch.channel WHEN 'TA_U' THEN ta_u_tg WHEN 'TF_U' THEN tf_u_tg WHEN 'TA_M' THEN ta_m_tg
                       WHEN 'TF_M' THEN tf_m_tg WHEN 'TA_G' THEN ta_g_tg ELSE tf_g_tg END AS targetTemperature,
       CASE ch.channel WHEN 'TA_U' THEN ta_u_mode WHEN 'TF_U' THEN tf_u_mode WHEN 'TA_M' THEN ta_m_mode
                       WHEN 'TF_M' THEN tf_m_mode WHEN 'TA_G' THEN ta_g_mode ELSE tf_g_mode END
            AS currentHeatingCoolingState,
       CASE ch.channel WHEN 'TA_U' THEN ta_u_mode WHEN 'TF_U' THEN tf_u_mode WHEN 'TA_M' THEN ta_m_mode
                       WHEN 'TF_M' THEN tf_m_mode WHEN 'TA_G' THEN ta_g_mode ELSE tf_g_mode END
            AS targetHeatingCoolingState
FROM last CROSS JOIN (VALUES ('TA_U'), ('TF_U'), ('TA_M'), ('TF_M'), ('TA_G'), ('TF_G')) ch(channel)"""

# Runs of rows in which a column ``x`` is true, numbered by the rows at which one begins.
HEATING_CYCLES_SQL = f"""WITH {LOG_DISTINCT},
z AS (SELECT site_id, ts, ta_out, zone, coalesce(v = 1, false) AS x, air FROM ld,
      LATERAL (VALUES ('Upstair', v1u, ta_u), ('Main', v2m, ta_m), ('Garage', v3g, ta_g)) t(zone, v, air)),
n AS (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 240000000, false) AS joined,
             coalesce(lag(x) OVER w, false) AS before FROM z WINDOW w AS (PARTITION BY site_id, zone ORDER BY ts)),
r AS (SELECT *, sum((x AND NOT (joined AND before))::INT) OVER (PARTITION BY site_id, zone ORDER BY ts) AS run
      FROM n WHERE x OR (joined AND before))
SELECT site_id, zone, min(ts) AS start_ts, max(ts) AS end_ts, bool_or(NOT x) AS closed,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s, arg_min_null(air, ts) AS air_start,
       arg_max_null(air, ts) AS air_end, avg(ta_out) FILTER (WHERE x) AS out_mean
FROM r GROUP BY site_id, zone, run"""

_PROBES = ["ta_u", "tf_u", "ta_m", "tf_m", "ta_g", "tf_g", "tw_in", "tw_out", "ta_out"]
PROBE_OUTAGES_SQL = f"""WITH c AS (SELECT site_id, ts::TIMESTAMP AS ts, {", ".join(_PROBES)} FROM sensor_readings
      QUALIFY row_number() OVER (PARTITION BY site_id, ts ORDER BY received_at, {", ".join(f"{p} NULLS FIRST" for p in _PROBES)}) = 1),
z AS (SELECT site_id, ts, channel, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM c,
      LATERAL (VALUES {", ".join(f"('{p.upper()}', {p})" for p in _PROBES)}) t(channel, v)),
n AS (SELECT *, coalesce(lag(v IS NULL) OVER w, false) AS before, lag(v) OVER w AS prior, lead(ts) OVER w AS next_ts
      FROM z WINDOW w AS (PARTITION BY site_id, channel ORDER BY ts)),
r AS (SELECT *, sum((NOT before)::INT) OVER (PARTITION BY site_id, channel ORDER BY ts) AS run FROM n WHERE v IS NULL)
SELECT site_id, channel, min(ts) AS start_ts, arg_max_null(next_ts, ts) AS end_ts, count(*) AS n_missed, arg_min_null(prior, ts) AS last_value
FROM r GROUP BY site_id, channel, run"""

# Stretches of an equal target, numbered by the rows at which it changes.
SETPOINT_RECOVERY_SQL = f"""WITH {LOG_DISTINCT},
z AS (SELECT site_id, ts, ta_out, zone, air, tg, max(ts) OVER (PARTITION BY site_id) AS stop FROM ld,
      LATERAL (VALUES ('Upstair', ta_u, ta_u_tg), ('Main', ta_m, ta_m_tg), ('Garage', ta_g, ta_g_tg)) t(zone, air, tg)),
n AS (SELECT *, lag(tg) OVER w AS before, epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 240000000 AS near
      FROM z WINDOW w AS (PARTITION BY site_id, zone ORDER BY ts)),
r AS (SELECT *, sum((tg IS DISTINCT FROM before)::INT) OVER (PARTITION BY site_id, zone ORDER BY ts) AS run FROM n),
g AS (SELECT site_id, zone, min(ts) AS rise_ts, arg_min_null(before, ts) AS target_before, min(tg) AS target, arg_min_null(air, ts) AS air_start,
             arg_min_null(ta_out, ts) AS out_start, min(ts) FILTER (WHERE air >= tg) AS reached_ts, max(ts) < max(stop) AS ended, arg_min_null(near, ts) AS near
      FROM r GROUP BY site_id, zone, run)
SELECT site_id, zone, rise_ts, target_before, target, air_start, out_start, reached_ts,
       (epoch_us(reached_ts) - epoch_us(rise_ts)) / 1e6 AS duration_s, ended
FROM g WHERE near AND target > target_before"""
