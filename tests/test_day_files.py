"""Daily log files: reading damaged ones, and writing ones that read back.  All lines are made up."""

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from hearth.plans import archive_jobs
from hearth.sources.day_files import FILE_COLUMNS, TYPES, file_lines, read_day_files, recovered_lines, write_day_files
from hearth.sources.log_archive import CSV_HEADERS
from hearth.sources.tables import SCHEMAS, read_table
from tests.builders import table

DAY = dt.date(2024, 12, 3)


def read(spark, *lines, day=DAY, first=1):
    rows = [(1, day, i, line) for i, line in enumerate(lines, first)]
    found = recovered_lines(spark.createDataFrame(rows[::-1], SCHEMAS["day_file_lines"])).orderBy("line_no").collect()
    return [(r.line_no, r.reason, r.ts and r.ts.strftime("%H:%M:%S"), r.ta_u, r.n_readings, r.wt_sta) for r in found]


def test_each_reason_and_a_second_header(spark):
    found = read(
        spark, "2024-12-03 00:00:00,1,2", "  DateTime , TA_U (C),dataAvg (Count)\r", "2024-12-03 00:02:00, 20.5\t,85.0", "",
        "2024-12-03 00:04:00,20.5", "2024-12-04 00:00:00,20.5,1", "2024-12-03 25:00:00,20.5,1", "2024-12-03 00:06:00,20.4.1,1",
        "2024-12-03 00:08:00,NaN,85.5", "2024-12-03 00:10:00.25,nAn,", "DateTime,WT_STA (name),Other,TA_U (C)", "2024-12-03 00:12:00,KXYZ,x,-1e1",
        "2024-12-03 00:14:00,\"a,b\",x,3", "DateTime", "2024-12-03 00:16:00")
    assert found == [
        (1, "no_header", None, None, None, None), (3, None, "00:02:00", 20.5, 85, None), (5, "field_count", None, None, None, None),
        (6, "bad_time", None, None, None, None), (7, "bad_time", None, None, None, None), (8, "bad_value", None, None, None, None),
        (9, "bad_value", None, None, None, None), (10, None, "00:10:00", None, None, None), (12, None, "00:12:00", -10.0, None, "KXYZ"),
        (13, "field_count", None, None, None, None), (15, None, "00:16:00", None, None, None)]


def test_a_header_counts_for_lines_far_below(spark):
    lines = ["DateTime,TA_U (C)"] + [f"2024-12-03 {i // 3600 % 24:02}:{i // 60 % 60:02}:{i % 60:02},{i}" for i in range(12_000)]
    found = read(spark, *lines)
    assert len(found) == 12_000 and found[-1][3] == 11_999.0 and not any(r[1] for r in found)


def plain(lines):
    """The same reading rules line by line, for one file: {line_no: (reason, values)}."""
    names, out = None, {}
    for no, line in sorted(lines):
        fields = [f.strip(" \t\r") for f in line.strip(" \t\r").split(",")]
        if fields == [""]:
            continue
        if fields[0] == "DateTime":
            names = fields
            continue
        reason = "no_header" if names is None else "field_count" if len(names) != len(fields) else None
        values = {}
        for c in FILE_COLUMNS if reason is None else []:
            text = dict(reversed(list(zip(names, fields)))).get(CSV_HEADERS[c], "")
            if text == "" or text.lower() == "nan":
                values[c] = None
                continue
            try:
                if TYPES[c] == "TIMESTAMP":
                    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text, re.A):
                        raise ValueError
                    values[c] = dt.datetime.fromisoformat(text)
                elif TYPES[c] == "STRING":
                    values[c] = text
                elif not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.A):
                    raise ValueError
                else:
                    values[c] = float(text)
                    if TYPES[c] != "DOUBLE" and values[c] % 1:
                        raise ValueError
            except ValueError:
                reason = "bad_time" if c == "ts" or reason == "bad_time" else "bad_value"
        if reason is None and values["ts"] is None:
            reason = "bad_time"
        out[no] = (reason, values)
    return out


def test_stored_files_equal_a_plain_reader(spark, data_dir):
    stored = read_table(spark, f"{data_dir}/sf0.001", "day_file_lines")
    files = {}
    for r in stored.collect():
        files.setdefault((r.site_id, r.file_day), set()).add((r.line_no, r.line))
    files = {k: (k[1], plain(v)) for k, v in files.items()}
    found = recovered_lines(stored).collect()
    assert len(found) == sum(len(f) for _, f in files.values())
    for r in found:
        day, lines = files[r.site_id, r.file_day]
        reason, values = lines[r.line_no]
        if reason in (None, "bad_value") and values["ts"].date() != day:
            reason = "bad_time"
        assert r.reason == reason, r.line
        assert [r[c] for c in FILE_COLUMNS] == [None if reason else values[c] for c in FILE_COLUMNS]


def test_deliveries_add_to_the_files(spark, tmp_path):
    odd = ['a,b', 'say "hi"', "two\nlines", " outer spaces ", "plain", None, "'", '"', "back\\slash", "\r"]
    rng = random.Random(3)
    rows = [{"site_id": s, "ts": f"2024-12-0{3 + s % 2} {h:02}:00:00.{rng.randint(0, 999999):06}", "day": dt.date(2024, 12, 3 + s % 2),
             "ta_u": rng.choice([rng.random() / 3, float("nan"), 1e-7, -0.5]), "n_readings": 2**60 + s, "wt_sta": rng.choice(odd)}
            for s in (1, 2, 3) for h in range(24)]
    rows += [rows[0], rows[0]]
    log, path = table(spark, "heating_log", rows), f"{tmp_path}/files"
    write_day_files(log.filter("hour(ts) < 12 AND site_id < 3"), path)
    before = {f.path: f.modificationTime for f in spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).collect()}
    write_day_files(log.filter("hour(ts) >= 12 AND site_id <> 2 OR site_id = 3"), path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).collect()
    header = ",".join(CSV_HEADERS.values())
    assert len(files) == 3 and all(f.content.decode().startswith(header + "\n") and f.content.decode().count("DateTime") == 1 for f in files)
    assert [f.path for f in files if "site=2" in f.path][0] in before
    found = read_day_files(spark, path)
    numbers = {s: [r.record_no for r in found.filter(F.col("site_id") == s).orderBy("record_no").collect()] for s in (1, 2, 3)}
    assert numbers == {1: [*range(1, 27)], 2: [*range(1, 13)], 3: [*range(1, 25)]}
    assert [r.ts for r in found.filter("site_id = 1").orderBy("record_no").collect()] == sorted(r.ts for r in log.filter("site_id = 1").collect())

    def values(df):
        return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.select("site_id", "day", *FILE_COLUMNS).collect()), key=repr)

    assert values(found) == values(log.filter("site_id <> 2 OR hour(ts) < 12"))


def test_exported_files_can_be_recovered(spark, data_dir, tmp_path):
    path = f"{tmp_path}/files"
    exported = archive_jobs.export_day_files(spark, f"{data_dir}/sf0.001", path)
    lines = recovered_lines(file_lines(spark, path))
    assert lines.filter("reason IS NOT NULL").count() == 0
    columns = ["site_id", *FILE_COLUMNS]
    log = read_table(spark, f"{data_dir}/sf0.001", "heating_log")
    assert exported.count() == log.count()
    assert lines.select(*columns).exceptAll(exported.select(*columns)).count() == 0


def test_recovery_twice_adds_nothing(spark, data_dir, tmp_path):
    tables = f"{tmp_path}/log", f"{tmp_path}/damaged"
    found = archive_jobs.recover_log_files(spark, f"{data_dir}/sf0.001", *tables)
    archive_jobs.recover_log_files(spark, f"{data_dir}/sf0.001", *tables)
    good, damaged = map(spark.read.parquet, tables)
    assert good.count() == found.filter("reason IS NULL").count() > 0
    assert damaged.count() == found.filter("reason IS NOT NULL").count() > 0
    assert good.filter("day <> to_date(ts)").count() == 0 and damaged.filter("line IS NULL").count() == 0
