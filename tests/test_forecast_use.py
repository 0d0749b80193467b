"""Using the forecasting models: tests on later data, and forecasts past the end of the log."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hearth.operators import blocks as blk
from hearth.operators import forecast as fc
from hearth.plans import forecast_jobs
from tests.test_forecast_rules import BASE, _log, _synthetic_training


def _split(training):
    return {(r.site_id, r.block): r.is_test for r in fc.split_by_time(training).collect()}


def test_split_leaves_two_hours_between_the_parts(spark):
    training = _synthetic_training(spark, n=103).unionByName(_synthetic_training(spark, n=4).withColumn("site_id", F.lit(8).cast("long")))
    split = _split(training)
    assert sorted(b for (s, b), test in split.items() if test) == list(range(83, 103))
    assert sorted(b for (s, b), test in split.items() if not test) == list(range(78))  # 20 minutes apart: 6 are too late
    assert {s for s, _ in split} == {7}


def test_test_labels_change_no_prediction(spark):
    training = _synthetic_training(spark, n=80)

    def tested(rows):
        rows = fc.split_by_time(rows)
        models = fc.fit_forecast_models(rows.filter("not is_test"), epochs=5)
        scored = fc.score_forecast(rows.filter("is_test"), models)
        return rows, models, scored, sorted((r.block, r.target, r.predicted) for r in scored.collect())

    rows, models, scored, found = tested(training)
    last = F.col("block") >= 64
    assert found == tested(training.withColumn("y_ta_u", F.when(last, F.col("y_ta_u") + 5).otherwise(F.col("y_ta_u"))))[3]
    by_target = {r.target: r for r in fc.backtest(rows, models, scored).collect()}
    assert sorted(by_target) == sorted(blk.LABELS)
    test = [r for r in training.collect() if r.block >= 64]
    row = by_target["y_ta_u"]
    assert row.n_test == 16 and row.n_train == 59 and row.test_from == BASE + dt.timedelta(minutes=20 * 64)
    assert math.isclose(row.rmse_persistence, math.sqrt(sum((r.y_ta_u - r.ta_u_0h) ** 2 for r in test) / 16))
    errors = [r.actual - r.predicted for r in scored.filter("target = 'y_ta_u'").collect()]
    assert math.isclose(row.rmse_model, math.sqrt(sum(e * e for e in errors) / 16))


def test_forecasts_start_where_labels_end(spark):
    blocks = blk.log_blocks(_log(spark, 300)).cache()
    models = fc.fit_forecast_models(blk.training_set(blocks), epochs=3)
    found = fc.next_hours(blocks, models).collect()
    last = blocks.agg(F.max("ts")).first()[0]
    labelled = {r.block for r in blk.training_set(blocks).collect()}
    assert {r.block for r in found} == set(range(24, 30)) and not labelled & {r.block for r in found}
    assert all(r.forecast_ts > last and r.forecast_ts - r.ts == dt.timedelta(hours=2) for r in found)
    assert {r.target for r in found} == set(blk.LABELS)
    now = {r.block: r.ta_u for r in blocks.collect()}
    assert all(r.current == now[r.block] for r in found if r.target == "y_ta_u")


def test_saved_artifacts_can_be_opened(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    once = forecast_jobs.forecast_season_artifacts(spark, folder, out_dir=str(tmp_path)).collect()
    again = forecast_jobs.forecast_season_artifacts(spark, folder, out_dir=str(tmp_path)).collect()
    assert once == again and {r.artifact for r in once} == {"blocks", "training_set", "models", "predictions"}
    counts = {r.artifact: r.n_rows for r in once}
    assert counts["blocks"] == forecast_jobs.log_blocks(spark, folder).count() and len({r.path for r in once}) == 4
    assert counts["predictions"] <= 4 * counts["training_set"]
    assert all(spark.read.parquet(r.path).count() == r.n_rows for r in once)


@pytest.mark.parametrize("job", [forecast_jobs.forecast_backtest, forecast_jobs.forecast_next_hours])
def test_jobs_run_on_stored_logs(spark, data_dir, job):
    rows = job(spark, f"{data_dir}/odd").collect()
    assert len({(r.site_id, r.target, getattr(r, "block", None) if "block" in r.__fields__ else 0) for r in rows}) == len(rows)
