"""The streamed tick average loses no reading that arrived in time."""

from pyspark.sql import functions as F

from hearth.sources.tables import SCHEMAS
from hearth.streaming.pipelines import start_tick_average
from tests.builders import table


def test_fast_clock_and_differing_copies(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    batches = [
        # Site 2's clock runs a year fast.
        [dict(site_id=2, ts="2025-01-05 12:00:10", received_at="2024-01-05 12:00:10", ta_u=9.0),
         dict(ts="2024-01-05 12:00:20", received_at="2024-01-05 12:00:50", ta_u=99.0),
         dict(ts="2024-01-05 12:00:20", received_at="2024-01-05 12:00:21", ta_u=20.0)],
        [dict(ts="2024-01-05 12:01:00", received_at="2024-01-05 12:01:01", ta_u=22.0, ta_m=float("nan")),
         dict(ts="2024-01-05 12:00:20", received_at="2024-01-05 12:01:05", ta_u=50.0),
         dict(ts="2024-01-05 12:01:30", received_at="2024-01-05 12:02:00", ta_u=70.0)],
        [dict(site_id=3, ts="2024-01-05 13:00:00", received_at="2024-01-05 13:00:00", ta_u=1.0)],
    ]
    for rows in batches:
        table(spark, "sensor_readings", rows).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(source)
        start_tick_average(stream, out, checkpoint, trigger={"availableNow": True}).awaitTermination()
    got = spark.read.parquet(out).select("site_id", F.col("window_start").cast("string"), "ta_u", "ta_m", "n_readings")
    assert [tuple(r) for r in got.collect()] == [(1, "2024-01-05 12:00:00", 21.0, None, 2)]


def test_windows_of_a_day_are_kept_together(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    # Four windows of one day are open at once, and close in two steps.
    minutes = [dict(ts=f"2024-01-05 12:0{m}:00", received_at=f"2024-01-05 12:0{m}:01", ta_u=float(m)) for m in range(8)]
    for rows in (minutes, [dict(site_id=2, ts="2024-01-05 13:00:00", received_at="2024-01-05 13:00:00")]):
        table(spark, "sensor_readings", rows).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(source)
        query = start_tick_average(stream, out, checkpoint, trigger={"availableNow": True})
        query.awaitTermination()
        held = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
        assert held <= 2
    got = spark.read.parquet(out).orderBy("window_start").select(F.minute("window_start"), "ta_u", "n_readings")
    assert [tuple(r) for r in got.collect()] == [(m, m + 0.5, 2) for m in (0, 2, 4, 6)]
