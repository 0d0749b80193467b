"""Fill missing weather with what another site got from the same weather station.

A station may serve much of the fleet, so sites are never paired.  Per station and poll time at
most two observations are kept, of the two lowest sites.  A gap then needs two as-of lookups only:
the latest observation, and, should that be the site's own, the latest one of any other site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.timefns import plus_seconds, seconds_between
from hearth.operators.asof import AsofSide, asof_lookup
from hearth.sources.weather import DEFAULT_UTC_OFFSET_MIN, OBS_COLUMNS

# Weather older than this fills no gap.
MAX_AGE_S = 7200


def on_utc(polls: DataFrame, sites: DataFrame) -> DataFrame:
    """``polls`` with their site's ``station`` and ``offset_s``, and their time in UTC as ``at``."""
    known = sites.select("site_id", "station", (F.col("utc_offset_min") * 60).alias("offset_s")).dropDuplicates(["site_id"])
    polls = polls.join(known, "site_id", "left").withColumn("offset_s", F.coalesce("offset_s", F.lit(DEFAULT_UTC_OFFSET_MIN * 60)))
    return polls.withColumn("at", plus_seconds("polled_at", -F.col("offset_s")))


def fill_weather_gaps(polls: DataFrame, observations: DataFrame, sites: DataFrame, max_age_s: float = MAX_AGE_S) -> DataFrame:
    """One row for each of ``polls`` (site_id, polled_at) without an observation, with the weather that fills it.

    That is the observation polled last, ``max_age_s`` earlier at most, by another site (``from_site``)
    of the same station; of several polled at once, the lowest site's.  ``wt_time`` is moved to the
    gap site's clock.  ``from_site`` and the weather are NULL where there is none.  ``observations``
    are read several times, so pass a stored table."""
    gaps = on_utc(polls.distinct().join(observations, ["site_id", "polled_at"], "left_anti"), sites)
    given = F.struct("at", "site_id", plus_seconds("wt_time", -F.col("offset_s")).alias("wt_time"), *OBS_COLUMNS[1:])
    donors = on_utc(observations, sites).filter("station IS NOT NULL").select("station", "at", "site_id", given.alias("one"))
    lowest = donors.groupBy("station", "at").agg(F.min_by("one", "site_id").alias("one"), F.min("site_id").alias("site_id"))
    second = donors.join(lowest.select("station", "at", F.col("site_id").alias("_lowest")), ["station", "at"]).filter("site_id > _lowest")
    second = second.groupBy("station", "at").agg(F.min_by("one", "site_id").alias("two"))
    times = lowest.drop("site_id").join(second, ["station", "at"], "left")

    # ``other``: the latest observation by another site than ``one``'s, where it changes.
    before = asof_lookup(times, [AsofSide(times, "at", {"_before": F.struct("at", "one", "two")}, inclusive=False)], ["station"], "at")
    differs = F.col("_before.one.site_id") != F.col("one.site_id")
    other = F.coalesce("two", F.when(differs, F.col("_before.one")).otherwise(F.col("_before.two")))
    latest = before.select("station", "at", "one", other.alias("other"))
    found = asof_lookup(gaps, [AsofSide(latest, "at", {"_one": F.col("one"), "_other": F.when(F.col("other").isNotNull(), F.struct("at", "other"))})],
                        ["station"], "at")

    donor = F.when(F.col("_one.site_id") == F.col("site_id"), F.col("_other.other")).otherwise(F.col("_one"))
    found = found.withColumn("_donor", donor)
    found = found.withColumn("_donor", F.when(seconds_between("at", "_donor.at") <= F.lit(float(max_age_s)), F.col("_donor")))

    def copied(c: str) -> Column:
        return plus_seconds("_donor.wt_time", F.col("offset_s")).alias(c) if c == "wt_time" else F.col(f"_donor.{c}").alias(c)

    return found.select("site_id", "polled_at", F.col("_donor.site_id").alias("from_site"), *[copied(c) for c in OBS_COLUMNS])
