"""Blocks, matching and the forecasting models on hand-made logs."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from hearth.operators import blocks as blk
from hearth.operators import forecast as fc
from tests.builders import table

BASE = dt.datetime(2024, 1, 5, 12, 0, 0)


def _log(spark, n, step_s=120, start=BASE, nulls=(), v1u_on=()):
    rows = []
    for i in range(n):
        t = start + dt.timedelta(seconds=i * step_s)
        rows.append(dict(ts=t, day=t.date(), ta_u=None if i in nulls else 20.0 + i / 16, tf_u=22.0, ta_m=21.0,
                         tf_m=23.0, v1u=1 if i in v1u_on else 0, v2m=0, wt_out=-5.0, wt_solarrad=0.0, wt_wind=1.0,
                         wt_time=t, n_readings=5, override=0, exit_flag=0, mode="Schedule"))
    return table(spark, "heating_log", rows)


def test_blocks_drop_tail_and_propagate_missing(spark):
    log = _log(spark, 25, nulls={2}, v1u_on={0, 1, 2, 3})
    b = blk.log_blocks(log).orderBy("block").collect()
    assert len(b) == 2
    assert b[0].ta_u is None and math.isclose(b[0].v1u, 0.4)
    assert b[0].ts == BASE + dt.timedelta(minutes=9)  # mean of 12:00 .. 12:18
    assert b[0].valid_cadence


def test_cadence_span_is_strict():
    lo, hi = blk.CADENCE_SPAN
    ok = [lo < s < hi for s in (1080, 1133, 1134)]
    assert ok == [True, True, False]


def test_weather_freshness_boundary(spark):
    df = spark.createDataFrame([(BASE, BASE + dt.timedelta(hours=2)), (BASE, BASE + dt.timedelta(hours=2, seconds=1)),
                                (BASE, None)], "ts timestamp, wt_time timestamp")
    assert [r[0] for r in df.select(blk.weather_fresh(F.col("ts"), F.col("wt_time"))).collect()] == [True, False, True]


def test_date_range_excludes_end_day(spark):
    log = _log(spark, 3 * 720, start=dt.datetime(2024, 1, 5))
    days = {r.day for r in blk.select_log_range(log, "2024-01-05", "2024-01-07").select("day").distinct().collect()}
    assert days == {dt.date(2024, 1, 5), dt.date(2024, 1, 6)}


def _synthetic_training(spark, n=300, seed=3):
    """Training rows whose labels are a known smooth function of the inputs."""
    rng = np.random.default_rng(seed)
    x = rng.uniform(-1, 1, size=(n, len(blk.FEATURES)))
    y = 20 + 2 * np.tanh(x[:, 0] - 0.5 * x[:, 7]) + 0.5 * x[:, 18]
    rows = [(7, i, BASE + dt.timedelta(minutes=20 * i), *map(float, x[i]), float(y[i]), float(y[i]) - 1,
             None if i % 50 == 0 else float(y[i]) + 1, float(y[i]) + 2) for i in range(n)]
    cols = ", ".join([f"{c} double" for c in blk.FEATURES + blk.LABELS])
    return spark.createDataFrame(rows, f"site_id long, block long, ts timestamp, {cols}")


def test_fit_recovers_known_function_and_is_repeatable(spark):
    tr = _synthetic_training(spark)
    m1 = {r.target: r for r in fc.fit_forecast_models(tr, epochs=60).collect()}
    m2 = {r.target: r for r in fc.fit_forecast_models(tr, epochs=60).collect()}
    assert set(m1) == set(blk.LABELS)
    assert m1["y_ta_m"].n_rows == 294 and m1["y_ta_u"].n_rows == 300
    for t, m in m1.items():
        assert len(m.weights) == fc.N_WEIGHTS
        assert m.weights == m2[t].weights
        assert m.rmse < 0.1  # the labels are an exact smooth function of the inputs


def test_scoring_reproduces_fit_error_and_respects_spread(spark):
    tr = _synthetic_training(spark)
    models = fc.fit_forecast_models(tr, epochs=20).cache()
    scored = fc.score_forecast(tr, models)
    err = {r.target: r for r in fc.forecast_rmse(scored).collect()}
    y = {t: np.array([r[t] for r in tr.collect() if r[t] is not None]) for t in blk.LABELS}
    for m in models.collect():
        assert math.isclose(err[m.target].rmse, m.rmse, rel_tol=1e-9)
        assert m.rmse <= y[m.target].std() + 1e-12


def test_validation_frame_includes_both_midnights(spark):
    scored = spark.createDataFrame(
        [(7, 1, dt.datetime(2024, 1, 6, 0, 0), "y_ta_u", 20.0, 20.5), (7, 2, dt.datetime(2024, 1, 5, 12, 0), "y_ta_u",
                                                                          19.0, 19.5)],
        "site_id long, block long, ts timestamp, target string, actual double, predicted double")
    training = spark.createDataFrame([(7, 1, *[1.0] * 18), (7, 2, *[2.0] * 18)],
                                     "site_id long, block long, " + ", ".join(
                                         f"{c} double" for c in blk.FEATURES[:18]))
    draws = spark.createDataFrame([(0, dt.date(2024, 1, 5)), (1, dt.date(2024, 1, 5))], "draw int, day date")
    out = fc.validation_frame(draws, training, scored)
    assert out.count() == 2 * 2 * 5  # two draws of the same day, two rows, five series


def test_fit_does_not_depend_on_row_order():
    import pandas as pd

    from hearth.operators.forecast import FEATURES, _fit_group

    r = np.random.RandomState(1)
    rows = pd.DataFrame(r.rand(60, len(FEATURES)), columns=FEATURES).assign(site_id=1, target="t", block=range(60), y=r.rand(60))
    one, two = (_fit_group(x, 5).iloc[0] for x in (rows, rows.sample(frac=1, random_state=2)))
    assert one["weights"] == two["weights"] and one["rmse"] == two["rmse"]
