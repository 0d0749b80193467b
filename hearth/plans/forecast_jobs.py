"""Forecasting jobs over the archived control log: ``job(spark, folder) -> DataFrame``.

The season job runs the whole chain and saves every artifact as a table under the
session's checkpoint folder (``spark.checkpoint.dir``), reading each back before the
next step so that lineage stays short and a lost executor only recomputes one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import blocks as blk
from hearth.operators import forecast as fc
from hearth.plans.control import materialized
from hearth.session import scratch_dir
from hearth.sources.tables import heating_log, written


def stored_blocks(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """The blocks, checkpointed: matching them to one another reads them three times."""
    return materialized(blk.log_blocks(heating_log(spark, folder), start, end), True)


def save_blocks(log: DataFrame, out_dir: str, start=None, end=None) -> dict[str, str]:
    """Write the blocks of the log's days in [start, end) under ``out_dir``, and beside them that
    range, on which they depend; returns the paths of both tables."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("blocks", "block_range")}
    days = blk.select_log_range(log, start, end).agg(F.min("day").alias("first"), F.date_add(F.max("day"), 1).alias("last"))
    given = [F.lit(None if day is None else str(day)).cast("date") for day in (start, end)]
    days.select(F.coalesce(given[0], "first").alias("range_start"), F.coalesce(given[1], "last").alias("range_end")).write.mode(
        "overwrite").parquet(paths["block_range"])
    blk.log_blocks(log, start, end).write.mode("overwrite").parquet(paths["blocks"])
    return paths


def log_blocks(spark: SparkSession, folder: str, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """Ten-record blocks of every site over the log's days in [start, end), by default all, written
    with these dates under ``out_dir``."""
    paths = save_blocks(heating_log(spark, folder), out_dir or scratch_dir(spark, "log-blocks"), start, end)
    return spark.read.parquet(paths["blocks"])


def lag_features(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return blk.lag_features(stored_blocks(spark, folder, start, end))


def lead_labels(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return blk.lead_labels(stored_blocks(spark, folder, start, end))


def training_set(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Lag features and labels of every block that has both, written as a table."""
    return written(blk.training_set(stored_blocks(spark, folder, start, end)), "training-set")


def block_quality_report(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    log = blk.select_log_range(heating_log(spark, folder), start, end)
    return blk.block_quality_report(log, stored_blocks(spark, folder, start, end))


def fit_forecast_models(spark: SparkSession, folder: str) -> DataFrame:
    """One model per site and target, written as a table."""
    return written(fc.fit_forecast_models(training_set(spark, folder)), "models")


def score_forecast(spark: SparkSession, folder: str) -> DataFrame:
    training = training_set(spark, folder)
    return written(fc.score_forecast(training, fc.fit_forecast_models(training)), "predictions")


def forecast_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return fc.forecast_rmse(score_forecast(spark, folder))


def persistence_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the no-change forecast per site and target, the baseline for the models."""
    return fc.persistence_rmse(training_set(spark, folder))


def _log_bounds(log: DataFrame) -> DataFrame:
    return log.agg(F.min("day").alias("start"), F.date_add(F.max("day"), 1).alias("end"))


def validation_frame(spark: SparkSession, folder: str, n_days: int = 10, seed: int = 7) -> DataFrame:
    """Current, lagged, actual and predicted series on ``n_days`` days sampled from the log span."""
    log = heating_log(spark, folder)
    training = training_set(spark, folder)
    scored = fc.score_forecast(training, fc.fit_forecast_models(training))
    draws = fc.sample_days(_log_bounds(log), n_days, seed)
    return fc.validation_frame(draws, training, scored)


def run_forecast_season(spark: SparkSession, log: DataFrame, out_dir: str, start=None, end=None,
                        epochs: int = fc.MAX_EPOCHS) -> dict[str, str]:
    """Compute and save blocks (with their date range), training set, models with
    errors and predictions under ``out_dir``; returns the table paths."""
    paths = save_blocks(log, out_dir, start, end)
    paths |= {name: f"{out_dir.rstrip('/')}/{name}" for name in ("training_set", "models", "predictions")}
    saved_blocks = spark.read.parquet(paths["blocks"])
    blk.training_set(saved_blocks).write.mode("overwrite").parquet(paths["training_set"])
    training = spark.read.parquet(paths["training_set"])
    fc.fit_forecast_models(training, epochs).write.mode("overwrite").parquet(paths["models"])
    models = spark.read.parquet(paths["models"])
    fc.score_forecast(training, models).write.mode("overwrite").parquet(paths["predictions"])
    return paths


def forecast_season(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Whole forecasting chain over a season; one row per site and target with a model."""
    out_dir = scratch_dir(spark, "forecast-season")
    paths = run_forecast_season(spark, heating_log(spark, folder), out_dir, start, end)
    blocks = spark.read.parquet(paths["blocks"]).groupBy("site_id").agg(F.count(F.lit(1)).alias("n_blocks"))
    models = spark.read.parquet(paths["models"])
    scored = fc.forecast_rmse(spark.read.parquet(paths["predictions"]))
    return (
        models.join(blocks, "site_id", "left")
        .join(scored.select("site_id", "target", F.col("rmse").alias("rmse_scored")), ["site_id", "target"], "left")
        .select("site_id", "target", F.coalesce("n_blocks", F.lit(0)).cast("bigint").alias("n_blocks"),
                F.col("n_rows").alias("n_train"), F.col("rmse").alias("rmse_fit"), "rmse_scored")
    )


def forecast_season_artifacts(spark: SparkSession, folder: str, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """Run the season job, open each artifact that it saved and tell where it lies and its rows."""
    paths = run_forecast_season(spark, heating_log(spark, folder), out_dir or scratch_dir(spark, "forecast-season"), start, end)
    found = None
    for name in ("blocks", "training_set", "models", "predictions"):
        row = spark.read.parquet(paths[name]).agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("artifact"), F.lit(paths[name]).alias("path"), "n_rows")
        found = row if found is None else found.unionByName(row)
    return found


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the models on the earlier part of each site's log and test them on the last fifth.

    The fitted models and the test rows' predictions are written as tables."""
    rows = written(fc.split_by_time(training_set(spark, folder)), "backtest-rows")
    models = written(fc.fit_forecast_models(rows.filter("not is_test")), "backtest-models")
    return fc.backtest(rows, models, written(fc.score_forecast(rows.filter("is_test"), models), "backtest-predictions"))


def forecast_next_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's temperatures for the two hours after the log ends, by models of the whole log.

    The models and the forecasts are written as tables."""
    blocks = stored_blocks(spark, folder)
    models = written(fc.fit_forecast_models(written(blk.training_set(blocks), "training-set")), "models")
    return written(fc.next_hours(blocks, models), "forecasts")
