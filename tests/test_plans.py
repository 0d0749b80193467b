"""Physical plan shape of the heavy queries: no nested loops, no whole-site windows
over raw facts, Python only in model fitting, pruning and pushdown at the scan."""

import os
import re

import pytest

from hearth.operators.blocks import log_blocks, training_set
from hearth.operators.forecast import fit_forecast_models
from hearth.plans import control, control_jobs, forecast_jobs, ingest_jobs, report_jobs
from hearth.sources.tables import heating_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _training(spark, folder):
    return training_set(forecast_jobs.stored_blocks(spark, folder))


@pytest.mark.parametrize("job", [control.control_log, control_jobs.tick_average, _training,
                                 report_jobs.day_chart_series, ingest_jobs.retain_recent_readings])
def test_no_nested_loop_or_python(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _blocks(spark, folder):
    return log_blocks(heating_log(spark, folder))


@pytest.mark.parametrize("job", [control.control_log, _blocks])
def test_whole_site_windows_run_only_over_summaries(spark, data_dir, job):
    """Fact rows are windowed by (site, time bucket) or (site, day); a window keyed by
    site alone only folds the small per-bucket (or per-day) summaries."""
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        keys = re.search(r"\], \[([^\]]*)\](?:, \[|\s*$)", line).group(1)
        names = [k.strip().split("#")[0] for k in keys.split(",")]
        if names == ["site_id"]:
            assert "_t_" in line or "_cnt" in line, line


def test_buffer_limit_runs_before_the_shuffle(spark, data_dir):
    plan = _plan(ingest_jobs.retain_recent_readings(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns_and_pushes_day_filter(spark, data_dir):
    df = report_jobs.scan_log_range(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df.select("site_id", "ts"))
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<site_id:bigint,ts:timestamp,day:date>" in scan


def test_model_fit_is_the_only_python_step(spark, data_dir):
    plan = _plan(fit_forecast_models(_training(spark, os.path.join(data_dir, "sf0.001"))))
    assert "FlatMapGroupsInPandas" in plan


@pytest.mark.parametrize("job", [report_jobs.day_chart_series, report_jobs.chart_series_json,
                                 report_jobs.latest_records, report_jobs.home_table])
def test_reports_of_one_day_read_that_day(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001"), "2024-12-20"))
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,2024-12-20)]" in plan


def test_training_set_matches_stored_blocks(spark, data_dir):
    plan = _plan(_training(spark, os.path.join(data_dir, "sf0.001")))
    assert "FileScan parquet" not in plan and "Scan ExistingRDD" in plan


def test_tick_average_reads_the_readings_once(spark, data_dir):
    plan = _plan(control_jobs.tick_average(spark, os.path.join(data_dir, "sf0.001")))
    assert sum("FileScan parquet" in line and "sensor_readings" in line for line in plan.splitlines()) == 1
