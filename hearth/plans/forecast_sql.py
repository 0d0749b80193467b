"""Reference SQL (DuckDB dialect) for the forecasting inputs over heating_log.

Blocks use one window over each site's whole log and matches use a plain range join,
the simple forms that the Spark plans avoid at scale.
"""

from hearth.plans.report_sql import LOG_DISTINCT

_MEANS = ["ta_u", "tf_u", "ta_m", "tf_m", "v1u", "v2m", "wt_out", "wt_solarrad", "wt_wind"]
_LAG = ["ta_u", "tf_u", "ta_m", "tf_m", "v1u", "v2m"]
_SHIFTS = [("0h", 0), ("1h", -3600), ("2h", -7200)]
_FEATURES = [f"{c}_{s}" for s, _ in _SHIFTS for c in _LAG] + ["wt_out", "wt_solarrad", "wt_wind"]
_LABELS = ["y_ta_u", "y_tf_u", "y_ta_m", "y_tf_m"]

_BLOCKS = f"""{LOG_DISTINCT},
r AS (SELECT site_id, ts, date_trunc('second', ts) AS cut, wt_time, {", ".join(_MEANS)},
             row_number() OVER (PARTITION BY site_id ORDER BY date_trunc('second', ts), ts) - 1 AS rn,
             count(*) OVER (PARTITION BY site_id) AS n FROM ld),
bk AS (SELECT site_id, (rn // 10)::BIGINT AS block,
              make_timestamp(((sum(epoch_us(cut) // 1000000) * 1000000) // 10)::BIGINT) AS ts,
              CASE WHEN count(wt_time) = 10 THEN make_timestamp((sum(epoch_us(wt_time)) // 10)::BIGINT) END AS wt_time,
              {", ".join(f"CASE WHEN count({c}) = 10 THEN avg({c}) END AS {c}" for c in _MEANS)},
              (epoch_us(max(cut)) - epoch_us(min(cut))) / 1e6 > 1026
                AND (epoch_us(max(cut)) - epoch_us(min(cut))) / 1e6 < 1134 AS valid_cadence
       FROM r WHERE rn < (n // 10) * 10 GROUP BY site_id, rn // 10),
sh AS (SELECT * FROM (VALUES ('0h', 0), ('1h', -3600), ('2h', -7200), ('lead', 7200)) s(name, sec)),
pr AS (SELECT b.site_id, b.block, sh.name, c.block AS m_block, {", ".join(f"c.{x} AS m_{x}" for x in _LAG)},
              row_number() OVER (PARTITION BY b.site_id, b.block, sh.name
                                 ORDER BY abs(epoch_us(c.ts) - epoch_us(b.ts) - sh.sec::BIGINT * 1000000), c.ts) AS rk
       FROM bk b CROSS JOIN sh JOIN bk c ON c.site_id = b.site_id
            AND abs(epoch_us(c.ts) - epoch_us(b.ts) - sh.sec::BIGINT * 1000000) < 120000000),
best AS (SELECT * FROM pr WHERE rk = 1),
lf AS (SELECT b.site_id, b.block, b.ts,
              {", ".join(f"m{s}.m_{c} AS {c}_{s}" for s, _ in _SHIFTS for c in _LAG)},
              b.wt_out, b.wt_solarrad, b.wt_wind, b.wt_time,
              m1h.block IS NOT NULL AS matched_1h, m2h.block IS NOT NULL AS matched_2h, b.valid_cadence
       FROM bk b
       LEFT JOIN best m0h ON m0h.site_id = b.site_id AND m0h.block = b.block AND m0h.name = '0h'
       LEFT JOIN best m1h ON m1h.site_id = b.site_id AND m1h.block = b.block AND m1h.name = '1h'
       LEFT JOIN best m2h ON m2h.site_id = b.site_id AND m2h.block = b.block AND m2h.name = '2h'),
ll AS (SELECT b.site_id, b.block, b.ts, ml.m_block AS label_block, ml.m_ta_u AS y_ta_u, ml.m_tf_u AS y_tf_u,
              ml.m_ta_m AS y_ta_m, ml.m_tf_m AS y_tf_m, ml.block IS NOT NULL AS has_label
       FROM bk b LEFT JOIN best ml ON ml.site_id = b.site_id AND ml.block = b.block AND ml.name = 'lead'),
tsx AS (SELECT lf.*, ll.label_block, {", ".join("ll." + c for c in _LABELS)}, ll.has_label,
               (wt_time IS NULL OR abs(epoch_us(wt_time) - epoch_us(lf.ts)) <= 7200000000) AS fresh,
               matched_1h AND matched_2h AND has_label
               AND (wt_time IS NULL OR abs(epoch_us(wt_time) - epoch_us(lf.ts)) <= 7200000000)
               AND {" AND ".join(f"{c} IS NOT NULL" for c in _FEATURES)} AS keep
        FROM lf JOIN ll USING (site_id, block))"""

LOG_BLOCKS_SQL = f"""WITH {_BLOCKS}
SELECT site_id, block, ts, wt_time, {", ".join(_MEANS)}, valid_cadence FROM bk"""

LAG_FEATURES_SQL = f"""WITH {_BLOCKS}
SELECT site_id, block, ts, {", ".join(_FEATURES)}, wt_time, matched_1h, matched_2h, valid_cadence FROM lf"""

LEAD_LABELS_SQL = f"""WITH {_BLOCKS}
SELECT site_id, block, ts, label_block, {", ".join(_LABELS)}, has_label FROM ll"""

TRAINING_SET_SQL = f"""WITH {_BLOCKS}
SELECT site_id, block, ts, {", ".join(_FEATURES)}, {", ".join(_LABELS)} FROM tsx WHERE keep"""

BLOCK_QUALITY_REPORT_SQL = f"""WITH {_BLOCKS},
q AS (SELECT tsx.site_id, count(*) AS n_blocks,
             count(*) FILTER (WHERE NOT tsx.valid_cadence) AS n_bad_cadence,
             count(*) FILTER (WHERE {" OR ".join(f"bk.{c} IS NULL" for c in _MEANS)}) AS n_incomplete,
             count(*) FILTER (WHERE bk.wt_time IS NOT NULL AND NOT fresh) AS n_stale_weather,
             count(*) FILTER (WHERE NOT (matched_1h AND matched_2h)) AS n_no_lag,
             count(*) FILTER (WHERE NOT has_label) AS n_no_label,
             count(*) FILTER (WHERE keep) AS n_training,
             count(*) FILTER (WHERE keep AND ({" OR ".join(f"{c} IS NULL" for c in _LABELS)})) AS n_null_label
      FROM tsx JOIN bk USING (site_id, block) GROUP BY tsx.site_id)
SELECT s.site_id, coalesce(n_blocks, 0) AS n_blocks, coalesce(n_bad_cadence, 0) AS n_bad_cadence,
       coalesce(n_incomplete, 0) AS n_incomplete, coalesce(n_stale_weather, 0) AS n_stale_weather,
       coalesce(n_no_lag, 0) AS n_no_lag, coalesce(n_no_label, 0) AS n_no_label,
       coalesce(n_training, 0) AS n_training, coalesce(n_null_label, 0) AS n_null_label
FROM (SELECT DISTINCT site_id FROM heating_log) s LEFT JOIN q USING (site_id)"""

PERSISTENCE_RMSE_SQL = f"""WITH {_BLOCKS},
tr AS (SELECT * FROM tsx WHERE keep),
p AS (SELECT site_id, 'y_ta_u' AS target, y_ta_u AS actual, ta_u_0h AS predicted FROM tr
      UNION ALL SELECT site_id, 'y_tf_u', y_tf_u, tf_u_0h FROM tr
      UNION ALL SELECT site_id, 'y_ta_m', y_ta_m, ta_m_0h FROM tr
      UNION ALL SELECT site_id, 'y_tf_m', y_tf_m, tf_m_0h FROM tr)
SELECT site_id, target, count(*) AS n_rows, sqrt(avg(power(predicted - actual, 2))) AS rmse
FROM p WHERE actual IS NOT NULL GROUP BY site_id, target"""
