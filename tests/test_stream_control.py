"""The controller stream on hand-made inputs, and sessions without a checkpoint folder of their own."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from hearth.session import scratch_dir
from hearth.streaming import control
from tests.builders import flat_schedule, table

# A response made up for these tests.
WEATHER = ('{"data": [{"ob_time": "2024-12-03 00:00", "station": "KXYZ", "temp": -3.5, "app_temp": -6, "clouds": 10, '
           '"solar_rad": 0, "wind_spd": 2.5, "rh": 80, "weather": {"code": 800}}]}')


def replayed(spark, batches):
    """The log after each of ``batches`` (tables by name), the stream restarting in between."""
    run = scratch_dir(spark, "control-test")
    names = ["control_ticks", "sensor_readings", "mode_requests", "weather_payloads", "valve_events"]
    for batch in batches:
        rows = control.tag_inputs(*(table(spark, n, batch.get(n, [])) for n in names))
        rows.coalesce(1).write.mode("append").parquet(f"{run}/source")
        query = control.start_control(spark.readStream.schema(control.EVENT_SCHEMA).parquet(f"{run}/source"), flat_schedule(spark),
                                      table(spark, "sites", [{"utc_offset_min": 0}]), f"{run}/state", f"{run}/log", f"{run}/checkpoint",
                                      {"availableNow": True})
        query.awaitTermination()
    return spark.read.parquet(f"{run}/log").orderBy("ts").collect(), spark.read.parquet(f"{run}/state/sites")


def test_ticks_before_any_reading_still_log(spark, monkeypatch):
    monkeypatch.setattr(control, "SNAPSHOTS", 2)
    reading = {"ts": "2024-12-03 00:02:30", "received_at": "2024-12-03 00:02:31", "ta_u": 15.0, "ta_m": 25.0}
    log, state = replayed(spark, [
        {"control_ticks": [{"ts": "2024-12-03 00:02:00"}]},
        {"sensor_readings": [reading], "control_ticks": [{"ts": "2024-12-03 00:04:00"}],
         "valve_events": [{"ts": "2024-12-03 00:05:00", "kind": "fault", "exit_flag": 1}]},
        {"control_ticks": [{"ts": "2024-12-03 00:06:00"}, {"ts": "2024-12-03 00:08:00"}],
         "valve_events": [{"ts": "2024-12-03 00:07:00", "kind": "restart", "exit_flag": 0, "override": 0}]},
    ])
    assert [(r.ts.minute, r.n_readings, r.ta_u, r.v1u) for r in log] == [(2, 0, None, 0), (4, 1, 15.0, 1), (8, 0, None, 0)]
    assert log[0].ts == dt.datetime(2024, 12, 3, 0, 2)
    assert sorted(r[0] for r in state.select("batch_id").distinct().collect()) == [1, 2]


def test_a_batch_parses_each_weather_response_once(spark, monkeypatch):
    parsed, observations = spark.sparkContext.accumulator(0), control.weather_observations

    def counted(payloads, sites):
        def note(batches):
            for batch in batches:
                parsed.add(batch.num_rows)
                yield batch

        found = observations(payloads, sites)
        return found.mapInArrow(note, found.schema)

    monkeypatch.setattr(control, "weather_observations", counted)
    times = [f"2024-12-03 00:{m:02d}:00" for m in (1, 3, 5)]
    log, _ = replayed(spark, [{"control_ticks": [{"ts": "2024-12-03 00:06:00"}],
                               "weather_payloads": [{"polled_at": t, "attempt": 1, "body": WEATHER} for t in times]}])
    assert (log[0].wt_sta, log[0].wt_out) == ("KXYZ", -3.5)
    assert parsed.value == 3
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_weather_bodies_are_parsed_once_and_by_many_tasks(spark):
    polls = [{"polled_at": f"2024-12-03 {h:02d}:{m:02d}:00", "attempt": 1, "body": WEATHER} for h in range(4) for m in range(60)]
    found = control.weather_observations(table(spark, "weather_payloads", polls), table(spark, "sites", [{"utc_offset_min": 0}]))
    assert found._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1
    assert found.select(F.spark_partition_id()).distinct().count() > 4


def test_a_session_without_checkpoint_folder_saves_tables(tmp_path):
    code = ("from hearth.session import local_session\nfrom hearth.sources.tables import written\n"
            "spark = local_session(2, 2)\nassert spark.conf.get('spark.checkpoint.dir', None) is None\n"
            "print('rows', written(spark.range(7), 'numbers').count() + written(spark.range(7), 'numbers').count())")
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.getcwd()}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=200)
    assert "rows 14" in done.stdout, done.stderr[-2000:]
