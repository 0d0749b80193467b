"""Comparison of Spark results with DuckDB reference SQL over a folder of tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["sites", "sensor_readings", "sensor_devices", "device_samples", "control_ticks",
          "weather_payloads", "mode_requests", "valve_events", "heating_log", "setpoint_schedule"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    return tuple((0, 0) if v is None else (1, v if isinstance(v, (int, float)) else str(v)) for v in row)


def same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    s = spark_df.toPandas()
    d = con.execute(sql).fetchdf()
    cols = list(s.columns)
    if sorted(cols) != sorted(d.columns):
        return False, f"columns {cols} vs {list(d.columns)}"
    if len(s) != len(d):
        return False, f"rows {len(s)} vs {len(d)}"
    a = sorted((tuple(_norm(v) for v in r) for r in s[cols].itertuples(index=False, name=None)), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in d[cols].itertuples(index=False, name=None)), key=_sort_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9)
            elif hasattr(x, "year") and hasattr(y, "year"):
                ok = pd.Timestamp(x) == pd.Timestamp(y)
            else:
                ok = x == y
            if not ok:
                return False, f"{c}: {x!r} vs {y!r} in {ra[:3]}"
    return True, f"{len(s)} rows"
