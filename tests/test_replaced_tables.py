"""Jobs that write tables put their rows in place of old ones, and nothing else changes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.plans import control, control_jobs, forecast_jobs, report_jobs
from hearth.sources.tables import LOG_COLUMNS, day_files, replace_days

START, END = dt.date(2024, 12, 9), dt.date(2024, 12, 16)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def whole_log(spark, folder):
    return control_jobs.control_log(spark, folder)


def rounded(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*LOG_COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("days", [(START, END), (dt.date(2024, 12, 4), dt.date(2024, 12, 5)), (dt.date(2024, 12, 20), dt.date(2025, 2, 1)),
                                  (dt.date(2030, 1, 1), dt.date(2030, 1, 2))])
def test_resumed_log_equals_the_whole_computation(spark, folder, whole_log, days):
    resumed = control.backfilled_log(control.FleetInputs(spark, folder), *days)
    assert rounded(resumed) == rounded(whole_log.filter(F.col("day").between(days[0], days[1] - dt.timedelta(1))))


def test_backfill_replaces_its_days_only(spark, folder, whole_log, tmp_path):
    path = str(tmp_path / "log")
    first, empty = whole_log.filter(F.col("day") >= START).orderBy("ts").limit(1), dt.date(2024, 12, 15)
    # Made-up leftovers: a tick that no table has, one inside the range and one outside.
    stale = first.withColumns({"ts": F.col("ts") + F.expr("INTERVAL 1 SECOND"), "site_id": F.lit(5).cast("long")})
    old = whole_log.filter(F.col("day") < START).unionByName(stale).unionByName(stale.withColumn("day", F.lit(END)))
    old = old.unionByName(stale.withColumn("day", F.lit(empty)))
    day_files(old).write.partitionBy("day").parquet(path)
    kept = rounded(old.filter((F.col("day") < START) | (F.col("day") >= END)))
    for _ in range(2):
        new = control_jobs.backfill_control_log(spark, folder, START, END, path)
        held = spark.read.parquet(path)
        inside = (F.col("day") >= START) & (F.col("day") < END)
        assert rounded(held.filter(inside)) == rounded(new) == rounded(whole_log.filter(inside))
        assert rounded(held.filter(~inside)) == kept


def test_a_day_that_became_empty_is_cleared(spark, whole_log, tmp_path):
    path, rows = str(tmp_path / "log"), whole_log.select("site_id", "ts", "day")
    days = [r.day for r in rows.select("day").distinct().orderBy("day").collect()][:3]
    day_files(rows).write.partitionBy("day").parquet(path)
    held = replace_days(rows.filter(F.col("day") == days[1]), path, days[0], days[1] + dt.timedelta(1))
    assert held.filter(F.col("day") == days[0]).count() == 0
    assert held.count() == spark.read.parquet(path).count() == rows.filter(F.col("day") > days[0]).count()


def test_snapshot_replaces_the_old_one(spark, folder, whole_log, tmp_path):
    path = str(tmp_path / "snapshot")
    columns = ["site_id", "ts", "override", "exit_flag", "v1u", "v2m", "v3g", "v4e"]
    whole_log.select(*columns).write.parquet(path)
    found = control_jobs.valve_snapshot(spark, folder, path)
    last = whole_log.filter("override = 0").groupBy("site_id").agg(F.max_by(F.struct(*columns[1:]), "ts").alias("s")).select("site_id", "s.*")
    assert sorted(found.collect()) == sorted(last.collect()) and spark.read.parquet(path).count() == last.count()


def test_second_delivery_leaves_other_days_alone(spark, data_dir, tmp_path):
    folder, path = f"{data_dir}/sf0.01", str(tmp_path / "archive")
    days = [r.day for r in spark.read.parquet(f"{folder}/heating_log.parquet").select("day").distinct().orderBy("day").collect()]
    cut = days[len(days) // 2]
    merged = report_jobs.upsert_log_archive(spark, folder, cut, path)
    files = {f for f in merged.inputFiles() if any(f"day={day}/" in f for day in days if day < cut)}
    again = report_jobs.arch.upsert_archive(merged.filter(F.col("day") >= cut), path)
    assert files and files <= set(again.inputFiles())
    assert again.count() == again.select("site_id", "ts").distinct().count() == spark.read.parquet(f"{folder}/heating_log.parquet").select("site_id", "ts").distinct().count()


def test_blocks_are_written_with_their_dates(spark, folder, tmp_path):
    blocks = forecast_jobs.log_blocks(spark, folder, START, None, str(tmp_path / "out"))
    assert blocks.count() == spark.read.parquet(f"{tmp_path}/out/blocks").count() > 0
    dates = spark.read.parquet(f"{tmp_path}/out/block_range").collect()
    last = spark.read.parquet(f"{folder}/heating_log.parquet").agg(F.max("day")).first()[0]
    assert [tuple(r) for r in dates] == [(START, last + dt.timedelta(1))]
