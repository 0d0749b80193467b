"""The archived control log: day-partitioned storage, range scans, merges and legacy CSV.

The archive is a Parquet table partitioned by ``day`` (the date of ``ts``), so range
scans and merges touch only the day folders they name.  Legacy CSV day files carry
headers with units; their column order differs between files and some lack
``TW_OUT (C)``, so columns are bound by header name, never by position.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.tables import (
    LOG_COLUMNS, LOG_DOUBLES, MODE_CODES, day_files, table_exists, with_nan_as_null, written,
)

# Header of each log column in legacy CSV day files (the unit is part of the name).
CSV_HEADERS = {
    "ts": "DateTime",
    "ta_u": "TA_U (C)", "tf_u": "TF_U (C)", "ta_m": "TA_M (C)", "tf_m": "TF_M (C)",
    "ta_g": "TA_G (C)", "tf_g": "TF_G (C)", "tw_in": "TW_IN (C)", "tw_out": "TW_OUT (C)", "ta_out": "TA_OUT (C)",
    "n_readings": "dataAvg (Count)",
    "ta_u_mode": "TA_U_MODE", "tf_u_mode": "TF_U_MODE", "ta_m_mode": "TA_M_MODE", "tf_m_mode": "TF_M_MODE",
    "ta_g_mode": "TA_G_MODE", "tf_g_mode": "TF_G_MODE",
    "ta_u_tg": "TA_U_TG (C)", "tf_u_tg": "TF_U_TG (C)", "ta_m_tg": "TA_M_TG (C)", "tf_m_tg": "TF_M_TG (C)",
    "ta_g_tg": "TA_G_TG (C)", "tf_g_tg": "TF_G_TG (C)",
    "override": "Override", "exit_flag": "ExitFlag", "v1u": "V1U", "v2m": "V2M", "v3g": "V3G", "v4e": "V4E",
    "wt_time": "WT_TIME", "wt_sta": "WT_STA (name)", "wt_out": "WT_OUT (C)", "wt_app": "WT_APP (C)",
    "wt_clouds": "WT_CLOUDS (%)", "wt_solarrad": "WT_SOLARRAD (W/m^2)", "wt_cond": "WT_COND (code)",
    "wt_wind": "WT_WIND (m/s)", "wt_rh": "WT_RH (%)",
}
LEGACY_COLUMNS = [c for c in LOG_COLUMNS if c != "mode"]
INT_COLUMNS = [*MODE_CODES, "override", "exit_flag", "v1u", "v2m", "v3g", "v4e", "wt_cond"]
# Where a legacy file's site and day are read from its path: controller day files
# (.../<site_id>/<yyyyMMdd>_<name>.csv) or folder-partitioned exports
# (.../site=<site_id>/file_day=<yyyyMMdd>/<part>.csv).
LEGACY_PATH_PATTERNS = [
    r"/([0-9]+)/([0-9]{8})_[^/]*\.csv$",
    r"/site=([0-9]+)/file_day=([0-9]{8})/[^/]+$",
]
# Wider lines than any layout has are set aside unread.
MAX_CSV_COLUMNS = 64
# Found in every header line; only such lines are searched for column names.
NAMES_COLUMN = '(^|,)"?(?=[A-Za-z])(' + "|".join(re.escape(h) for h in CSV_HEADERS.values()) + ")"
CSV_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?$"


def scan_log_range(log: DataFrame, start, end) -> DataFrame:
    """Rows whose file day lies in [start, end), as stored, NaN read as NULL."""
    day = F.col("day")
    out = log.filter((day >= F.lit(str(start)).cast("date")) & (day < F.lit(str(end)).cast("date")))
    return with_nan_as_null(out, LOG_DOUBLES)


def merge_logs(archive: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a re-delivered batch into archive rows on (site_id, ts).

    A batch row replaces the archive row with the same key; repeated rows collapse.
    Only the archive days the batch touches are read back through the anti-join; other
    days pass through unchanged.
    """
    b = with_nan_as_null(batch, LOG_DOUBLES).dropDuplicates(["site_id", "ts"])
    a = with_nan_as_null(archive, LOG_DOUBLES).dropDuplicates(["site_id", "ts"])
    kept = a.join(b.select("site_id", "ts"), ["site_id", "ts"], "left_anti")
    return kept.unionByName(b).select(*LOG_COLUMNS)


def upsert_archive(batch: DataFrame, path: str) -> DataFrame:
    """Merge ``batch`` into the day-partitioned archive at ``path``, and return the archive.

    Only the day partitions present in the batch are rewritten (dynamic partition
    overwrite); merged rows are first stored elsewhere, so that the archive is never read
    and overwritten by the same job.  Running it twice changes nothing."""
    spark = batch.sparkSession
    batch = written(batch.select(*LOG_COLUMNS), "log-batch")
    held = batch.limit(0)
    if table_exists(spark, path):
        held = spark.read.schema(batch.schema).parquet(path).join(batch.select("day").distinct(), "day", "left_semi")
    merged = written(merge_logs(held.select(*LOG_COLUMNS), batch), "merged-log")
    (day_files(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return spark.read.schema(batch.schema).parquet(path)


def _with_csv_slots(lines: DataFrame) -> DataFrame:
    """Add ``slots``, the fields of each line; empty fields are NULL.

    Only lines with quotes need the CSV parser.  Its result passes through a lambda, and the slots
    through a generator: the optimizer would otherwise parse a line anew for every field read, and
    with a column for each slot the compiled code would grow too large for the JVM to optimize."""
    schema = ", ".join(f"c{i} STRING" for i in range(MAX_CSV_COLUMNS))
    options = {"mode": "PERMISSIVE", "maxColumns": str(MAX_CSV_COLUMNS + 1)}
    parsed = F.transform(F.array("line"), lambda line: F.from_csv(line, schema, options))
    quoted = F.transform(parsed, lambda row: F.array(*[row[f"c{i}"] for i in range(MAX_CSV_COLUMNS)]))[0]
    bare = F.transform(F.split("line", ","), lambda field: F.when(field != "", field))
    slots = F.when(F.col("commas") < MAX_CSV_COLUMNS, F.when(F.contains("line", F.lit('"')), quoted).otherwise(bare))
    return lines.select("*", F.explode(F.array(slots)).alias("slots"))


def read_legacy_logs(spark: SparkSession, paths: list[str] | str) -> tuple[DataFrame, DataFrame]:
    """Read legacy CSV day files into typed log rows (without ``mode``).

    Returns ``(rows, quarantine)``.  Each data line is joined to its own file's header
    and columns are looked up by header name.  A file whose header has a name outside
    ``CSV_HEADERS`` (or lacks DateTime) goes to quarantine with its lines, never read
    by position.  site_id and day come from the file path.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")).filter(F.length(F.trim("line")) > 0)
    lines = lines.withColumn("commas", F.length("line") - F.length(F.replace("line", F.lit(","), F.lit(""))))
    known = F.array(*[F.lit(h) for h in CSV_HEADERS.values()])
    # Header names are never empty, so a header's width is its count of non-NULL slots.
    fields = F.filter("slots", lambda x: x.isNotNull())
    # A header line holds column names, not values: DateTime or at least two known names.
    is_header = F.coalesce(F.when(F.col("line").rlike(NAMES_COLUMN), F.array_contains(fields, "DateTime")
                                  | (F.size(F.array_intersect(fields, known)) >= 2)), F.lit(False))
    headers = _with_csv_slots(lines.filter(F.col("line").rlike(NAMES_COLUMN))).filter(is_header).select("file", fields.alias("names"))
    headers = headers.withColumn(
        "bad_header",
        (F.size(F.array_except("names", known)) > 0) | ~F.array_contains("names", "DateTime")
        | (F.size("names") != F.size(F.array_distinct("names"))),
    )
    # One header a file: with a second one that differs, a line's layout is unknown.
    headers = headers.groupBy("file").agg(
        F.min("names").alias("names"), (F.max("bad_header") | (F.min("names") != F.max("names"))).alias("bad_header"))
    places = F.transform(known, lambda name: F.array_position("names", name).cast("int"))
    headers = headers.select("file", "bad_header", F.size("names").alias("width"), places.alias("places"))
    data = _with_csv_slots(lines.join(headers, "file", "left")).filter(~is_header)
    extra = F.exists(F.slice("slots", F.col("width") + 1, F.lit(MAX_CSV_COLUMNS)), lambda x: x.isNotNull())
    unknown = F.coalesce(F.col("bad_header") | extra | (F.col("commas") >= MAX_CSV_COLUMNS), F.lit(True))

    def cell(place: Column) -> Column:
        text = F.trim(F.get("slots", place - 1))
        return F.when((text != "") & (F.lower(text) != "nan"), text)

    no_number = [at for at, c in enumerate(CSV_HEADERS) if c in ("ts", "wt_time", "wt_sta")]

    def read(texts: Column) -> Column:
        numbers = F.transform(texts, lambda text, at: F.when(~at.isin(no_number), text.try_cast("double")))
        return F.struct(texts.alias("texts"), numbers.alias("numbers"))

    # All cells in one array, made inside a generator: each is then worked out once, not for every use.
    cells = F.transform(F.array(F.transform("places", cell)), read)
    data = data.select("file", "line", "commas", "width", unknown.alias("unknown"), F.inline(cells))
    cols = {}
    for at, c in enumerate(CSV_HEADERS):
        text, number = F.col("texts")[at], F.col("numbers")[at]
        if c in ("ts", "wt_time"):
            cols[c] = F.when(text.rlike(CSV_TIME), F.try_to_timestamp(text))
        elif c == "n_readings":
            cols[c] = number.try_cast("bigint")
        elif c in INT_COLUMNS:
            cols[c] = number.try_cast("int")
        else:
            cols[c] = text if c == "wt_sta" else number

    def from_path(group: int) -> Column:
        found = [F.nullif(F.regexp_extract("file", p, group), F.lit("")) for p in LEGACY_PATH_PATTERNS]
        return F.coalesce(*found)

    cols["site_id"] = from_path(1).cast("bigint")
    cols["day"] = F.to_date(from_path(2), "yyyyMMdd")
    unread = F.lit(False)
    for at, c in enumerate(CSV_HEADERS):
        unread = unread | (F.col("texts")[at].isNotNull() & cols[c].isNull())
    reason = (F.when(F.col("unknown"), "unknown_header_or_width").when(F.col("commas") + 1 < F.col("width"), "cut_off")
              .when(cols["ts"].isNull() | unread, "bad_value"))
    rows = data.filter(reason.isNull()).select(*[cols[c].alias(c) for c in LEGACY_COLUMNS])
    return rows, data.select("file", "line", reason.alias("reason")).filter("reason IS NOT NULL")
