"""Jobs over the daily log files of site controllers: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.session import scratch_dir
from hearth.sources.day_files import read_day_files, recovered_lines, write_day_files
from hearth.sources.tables import append_missing, read_table, written


def recover_log_files(spark: SparkSession, folder: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Every line of the day files found on controllers, typed or with the reason why it can't be read.

    Good rows are added to the log table at ``table``, partitioned by day, and damaged lines with
    their text to the table at ``quarantine``; both are new tables by default.  Lines that a table
    holds from an earlier run are not added again."""
    lines = written(recovered_lines(read_table(spark, folder, "day_file_lines")), "recovered-lines")
    line = ["site_id", "file_day", "line_no"]
    good = lines.filter("reason IS NULL").drop("reason", "line").withColumn("day", F.col("file_day"))
    append_missing(good, table or scratch_dir(spark, "recovered-log"), line, by_day=True)
    append_missing(lines.filter("reason IS NOT NULL").select(*line, "line", "reason"),
                   quarantine or scratch_dir(spark, "damaged-lines"), line)
    return lines.drop("line")


def export_day_files(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The archived log as CSV day files, delivered twice a day: the morning's rows, then the rest.

    Returns the records that the files then hold."""
    path = path or scratch_dir(spark, "day-files")
    log = read_table(spark, folder, "heating_log")
    for rows in (F.hour("ts") < 12, F.hour("ts") >= 12):
        write_day_files(log.filter(rows), path)
    return read_day_files(spark, path)
