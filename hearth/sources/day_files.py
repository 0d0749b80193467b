"""Daily control log files: one headered CSV file per site and day.

Controllers keep their log in such files, and the archive can be written as such files again.
Reading has to cope with what years of upgrades and power cuts leave behind: headers that change
within a file, columns in another order, lines cut off or run together.  Writing adds to the
files that are there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators.asof import AsofSide, asof_lookup
from hearth.sources.log_archive import CSV_HEADERS
from hearth.sources.tables import SCHEMAS, nan_to_null, table_exists, written

# Columns of a day file, in order, and their types in the log.
FILE_COLUMNS = list(CSV_HEADERS)
TYPES = dict(c.strip().split(" ") for c in SCHEMAS["heating_log"].split(","))
AROUND = " \t\r"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Lines of a file that one task reads in order; what a header further up says is carried over.
LINES_TOGETHER = 5000


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(site_id, file_day, line_no, line) of the day files under ``path``, as write_day_files() lays them out."""
    files = spark.read.schema("value STRING, site BIGINT, file_day STRING").option("wholetext", True).text(path)
    lines = F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n"))
    return files.select("site", F.to_date("file_day", "yyyyMMdd").alias("file_day"), lines).select(
        F.col("site").alias("site_id"), "file_day", (F.col("pos") + 1).cast("bigint").alias("line_no"), F.col("col").alias("line"))


def _typed(column: str) -> Column:
    """The value of a field from ``texts`` and ``numbers``, NULL if it doesn't fit the column's type."""
    at, kind = FILE_COLUMNS.index(column), TYPES[column]
    text, number = F.col("texts")[at], F.col("numbers")[at]
    if kind == "STRING":
        return text
    if kind == "TIMESTAMP":
        return F.when(text.rlike(TIME), F.try_to_timestamp(text))
    if kind == "DOUBLE":
        return number
    return F.when(number == F.floor(number), text.try_cast("decimal(38,6)").try_cast(kind))


def recovered_lines(lines: DataFrame) -> DataFrame:
    """One row for each line with data in ``lines`` (site_id, file_day, line_no, line): its typed
    log columns, or the ``reason`` why it can't be read (``no_header``, ``field_count``,
    ``bad_time`` or ``bad_value``), and the line itself.

    A line is read by the last header above it.  A line that comes twice under one number counts once."""
    lines = lines.dropDuplicates(["site_id", "file_day", "line_no"]).withColumn("line", F.btrim("line", F.lit(AROUND)))
    fields = F.transform(F.split("line", ","), lambda f: F.btrim(f, F.lit(AROUND)))
    lines = lines.filter("line <> ''").withColumns({"fields": fields, "at": F.timestamp_seconds("line_no")})
    is_header = F.col("fields")[0] == "DateTime"
    header = AsofSide(lines.filter(is_header), "at", {"header": F.struct("line_no", F.col("fields").alias("names"))})
    data = asof_lookup(lines.filter(~is_header), [header], ["site_id", "file_day"], "at", bucket_seconds=LINES_TOGETHER)

    # All fields in one array each: an expression for every column would outgrow compiled code.
    def field(name: Column) -> Column:
        text = F.get("fields", F.array_position("header.names", name).cast("int") - 1)
        return F.when((text != "") & (F.lower(text) != "nan"), text)

    place = ["site_id", "file_day", "line_no", "line"]
    names = F.array(*[F.lit(h) for h in CSV_HEADERS.values()])
    data = data.select(*place, F.size("header.names").alias("names"), F.size("fields").alias("width"), F.transform(names, field).alias("texts"))
    number = F.transform("texts", lambda t: F.when(t.rlike(NUMBER), t.try_cast("double")))
    data = data.withColumn("numbers", F.transform(number, lambda n: F.when(F.abs(n) < float("inf"), n)))
    data = data.select(*place, "names", "width", "texts", F.struct(*[_typed(c).alias(c) for c in FILE_COLUMNS]).alias("value"))
    unread = F.lit(False)
    for at, c in enumerate(FILE_COLUMNS[1:], 1):
        unread = unread | (F.col("texts")[at].isNotNull() & F.col(f"value.{c}").isNull())
    on_day = F.coalesce(F.to_date("value.ts") == F.col("file_day"), F.lit(False))
    reason = (F.when(F.coalesce("names", F.lit(-1)) < 0, "no_header").when(F.col("names") != F.col("width"), "field_count")
              .when(~on_day, "bad_time").when(unread, "bad_value"))
    data = data.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return data.select(*place[:3], "reason", *[F.when(good, F.col(f"value.{c}")).alias(c) for c in FILE_COLUMNS], "line")


def _as_text() -> list[Column]:
    """The columns of a day file; NULL and NaN become empty fields."""
    return [(nan_to_null(c) if TYPES[c] == "DOUBLE" else F.col(c)).cast("string").alias(CSV_HEADERS[c]) for c in FILE_COLUMNS]


CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": ""}


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all day files under ``path`` as text, numbered in file order."""
    schema = ", ".join(f"`{h}` STRING" for h in CSV_HEADERS.values()) + ", site BIGINT, file_day STRING"
    rows = spark.read.schema(schema).options(**CSV).option("multiLine", True).csv(path)
    # A file with line breaks in its texts is read by one task, so ids grow along it.
    order = Window.partitionBy("site", "file_day").orderBy("_id")
    rows = rows.withColumn("_id", F.monotonically_increasing_id())
    return rows.withColumn("record_no", F.row_number().over(order).cast("bigint")).drop("_id")


def write_day_files(log: DataFrame, path: str) -> None:
    """Add the rows of ``log`` to the day files under ``path``, one file for each site and day.

    Rows follow those that a file holds already, in order of ``ts``; repeated rows are written as
    often as they come.  A file is replaced whole, from a table of its old and new records: a task
    that runs twice adds nothing twice, and files without new rows stay as they are.  Files lie in
    folders ``site=<site_id>/file_day=<yyyyMMdd>``."""
    spark = log.sparkSession
    files = [F.col("site_id").alias("site"), F.date_format("day", "yyyyMMdd").alias("file_day")]
    new = log.select(*_as_text(), *files, F.lit(1).alias("delivery"), F.unix_micros("ts").alias("place"))
    rows = new
    if table_exists(spark, path, "csv"):
        touched = new.select("site", "file_day").distinct()
        held = _records(spark, path).join(touched, ["site", "file_day"], "left_semi")
        rows = held.withColumns({"delivery": F.lit(0), "place": F.col("record_no")}).select(*new.columns).unionByName(new)
    order = ["site", "file_day", "delivery", "place"]
    rows = written(rows, "day-file-records").repartition("site", "file_day").sortWithinPartitions(*order).drop("delivery", "place")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV)
     .partitionBy("site", "file_day").csv(path))


def read_day_files(spark: SparkSession, path: str) -> DataFrame:
    """(site_id, day, record_no, the log's columns without mode) of the day files under ``path``."""
    return _records(spark, path).select(
        F.col("site").alias("site_id"), F.to_date("file_day", "yyyyMMdd").alias("day"), "record_no",
        *[F.col(f"`{CSV_HEADERS[c]}`").cast(TYPES[c]).alias(c) for c in FILE_COLUMNS])
