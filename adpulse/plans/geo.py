"""Grid-cell jobs: located events per cell, the area cache and its refresh,
and the funnel per business area.

Events are reduced to one row per cell (or per cell and user) before they
meet the cache, so a crowded cell never moves raw events through a join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import non_blank
from adpulse.operators.funnel import finish_money, funnel_partials, sum_partial_reports
from adpulse.operators.geo import cache_area_lists, located_events
from adpulse.operators.identity import with_user_key
from adpulse.operators.upserts import upsert_rows
from adpulse.plans.poi import RESPONSE_BUSINESS_AREAS_SQL, response_business_areas_of
from adpulse.plans.reports import FUNNEL_CORE_RULES
from adpulse.plans.sql_fragments import CACHE_NAMES_SQL, LOCATED_EVENTS_SQL, USER_KEY_SQL, non_blank_sql
from adpulse.sources.tables import ad_events, read_table


def _located(spark, data_dir):
    return located_events(ad_events(spark, data_dir))


def cell_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located events and distinct user keys per cell."""
    located = with_user_key(_located(spark, data_dir), keep_unkeyed=True)
    return located.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_key").alias("devices"))


def uncached_cells_of(located: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells of located events without a non-blank cache entry, each with its
    smallest (longitude, latitude) point and its event count."""
    per_cell = located.groupBy("geohash").agg(
        F.min(F.struct("longitude", "latitude")).alias("_point"), F.count(F.lit(1)).alias("events"))
    usable = cache.where(non_blank(F.col("areas"))).select("geohash")
    return per_cell.join(usable, "geohash", "left_anti").select(
        "geohash", F.col("_point.longitude").alias("longitude"),
        F.col("_point.latitude").alias("latitude"), "events")


def uncached_area_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of located events that need a geocoding request, one point per cell."""
    return uncached_cells_of(_located(spark, data_dir), read_table(spark, data_dir, "area_cache"))


def stored_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolves requested cells from stored answers: each cell takes its
    answer with the smallest ``response_id``; ``areas`` is the answer's
    business-area names, NULL when the cell has no (usable) answer."""
    first = (responses.where(F.col("geohash").isNotNull())
             .groupBy("geohash").agg(F.min("response_id").alias("response_id")))
    areas = response_business_areas_of(responses).select("response_id", "areas")
    return (requests.select("geohash").join(first, "geohash", "left")
            .join(areas, "response_id", "left").select("geohash", "areas"))


def refreshed_cache(cache: DataFrame, answers: DataFrame) -> DataFrame:
    """The cache after storing ``answers``: requested cells take their names
    joined by commas (empty text when there are none, so they are asked
    again next time); every other entry is kept as it was."""
    new = answers.select("geohash", F.coalesce(F.array_join("areas", ","), F.lit("")).alias("areas"))
    return upsert_rows(cache.select("geohash", "areas"), new, ["geohash"])


def refresh_area_cache_of(located: DataFrame, cache: DataFrame, resolver) -> DataFrame:
    """Requests each uncached cell once through ``resolver`` (a function of
    the request rows returning ``(geohash, areas)``) and merges the answers."""
    requests = uncached_cells_of(located, cache)
    return refreshed_cache(cache, resolver(requests))


def refresh_area_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area cache after answering its uncached cells from the stored answers."""
    responses = read_table(spark, data_dir, "geocode_responses")
    return refresh_area_cache_of(_located(spark, data_dir), read_table(spark, data_dir, "area_cache"),
                                 lambda requests: stored_answers(requests, responses))


def funnel_by_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core-rule funnel per business area.  Each located event counts once
    under each distinct name of its cell's entry; the log is first reduced
    to one partial funnel row per cell."""
    per_cell = _located(spark, data_dir).groupBy("geohash").agg(*funnel_partials("core"))
    names = cache_area_lists(read_table(spark, data_dir, "area_cache")).select(
        "geohash", F.explode(F.array_distinct("names")).alias("business_area"))
    return finish_money(sum_partial_reports(per_cell.join(names, "geohash"), ["business_area"]))


# ------------------------------------------------------------- reference SQL

CELL_EVENT_COUNTS_SQL = f"""
SELECT geohash, count(*) AS events, count(DISTINCT {USER_KEY_SQL}) AS devices
FROM ({LOCATED_EVENTS_SQL}) GROUP BY geohash"""

UNCACHED_AREA_CELLS_SQL = f"""
SELECT geohash, min({{'lo': longitude, 'la': latitude}}).lo AS longitude,
       min({{'lo': longitude, 'la': latitude}}).la AS latitude, count(*) AS events
FROM ({LOCATED_EVENTS_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM area_cache c WHERE c.geohash = e.geohash AND {non_blank_sql('c.areas')})
GROUP BY geohash"""

REFRESH_AREA_CACHE_SQL = f"""
WITH req AS (SELECT geohash FROM ({UNCACHED_AREA_CELLS_SQL})),
first AS (SELECT geohash, min(response_id) AS response_id FROM geocode_responses
          WHERE geohash IS NOT NULL GROUP BY geohash),
new AS (SELECT r.geohash, coalesce(array_to_string(a.areas, ','), '') AS areas
        FROM req r LEFT JOIN first f USING (geohash)
        LEFT JOIN ({RESPONSE_BUSINESS_AREAS_SQL}) a ON a.response_id = f.response_id)
SELECT geohash, areas FROM area_cache WHERE geohash NOT IN (SELECT geohash FROM new)
UNION ALL SELECT geohash, areas FROM new"""

FUNNEL_BY_BUSINESS_AREA_SQL = f"""
SELECT business_area, {FUNNEL_CORE_RULES} FROM ({LOCATED_EVENTS_SQL}) e
JOIN (SELECT DISTINCT geohash, name AS business_area FROM ({CACHE_NAMES_SQL})) c USING (geohash)
GROUP BY business_area"""
