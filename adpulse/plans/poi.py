"""Points of interest and business areas from stored geocoding answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.geocode import (
    classify_responses, explode_poi_areas, explode_poi_types, extract_business_areas,
    usable_responses,
)
from adpulse.sources.tables import read_table

# The text a field holding an empty JSON list reads as.
EMPTY_LIST_TEXT = "[]"


def _responses(spark, data_dir):
    return read_table(spark, data_dir, "geocode_responses")


def poi_area_counts_of(responses: DataFrame) -> DataFrame:
    """POIs per business area; ``[]`` values are dropped, NULL kept."""
    areas = explode_poi_areas(usable_responses(responses))
    return (areas.where(~F.col("business_area").eqNullSafe(EMPTY_LIST_TEXT))
            .groupBy("business_area").agg(F.count(F.lit(1)).alias("ct")))


def poi_type_counts_of(responses: DataFrame) -> DataFrame:
    """Occurrences of each POI type piece; ``[]`` pieces are dropped."""
    types = explode_poi_types(usable_responses(responses))
    return types.where(F.col("poi_type") != EMPTY_LIST_TEXT).groupBy("poi_type").agg(
        F.count(F.lit(1)).alias("ct"))


def poi_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """POIs per business area over the stored answers of ``data_dir``."""
    return poi_area_counts_of(_responses(spark, data_dir))


def poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each POI type over the stored answers of ``data_dir``."""
    return poi_type_counts_of(_responses(spark, data_dir))


def response_business_areas_of(responses: DataFrame) -> DataFrame:
    """``(response_id, geohash, areas)`` for each usable answer."""
    return extract_business_areas(usable_responses(responses)).select("response_id", "geohash", "areas")


def response_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area names of each usable answer."""
    return response_business_areas_of(_responses(spark, data_dir))


def geocode_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per outcome class."""
    return classify_responses(_responses(spark, data_dir)).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("answers"))


# ------------------------------------------------------------- reference SQL
# A usable answer, its POI objects and its business-area objects, with
# DuckDB's JSON functions.
USABLE_RESPONSES_SQL = """
SELECT response_id, geohash, body FROM (
  SELECT response_id, geohash, CASE WHEN json_valid(body) THEN body END AS body FROM geocode_responses)
WHERE json_type(body) = 'OBJECT'
  AND coalesce(TRY_CAST(json_extract_string(body, '$.status') AS DOUBLE), 0) <> 0
  AND json_type(body, '$.regeocode') = 'OBJECT' AND len(json_keys(body, '$.regeocode')) > 0"""

POIS_SQL = f"""
SELECT response_id, poi FROM (
  SELECT response_id, unnest(CASE WHEN json_type(body, '$.regeocode.pois') = 'ARRAY'
                                  THEN CAST(json_extract(body, '$.regeocode.pois') AS JSON[]) END) AS poi
  FROM ({USABLE_RESPONSES_SQL}))
WHERE json_type(poi) = 'OBJECT'"""

POI_AREA_COUNTS_SQL = f"""
SELECT business_area, count(*) AS ct FROM (
  SELECT json_extract_string(poi, '$.businessarea') AS business_area FROM ({POIS_SQL}))
WHERE business_area IS DISTINCT FROM '[]' GROUP BY ALL"""

POI_TYPE_COUNTS_SQL = f"""
SELECT poi_type, count(*) AS ct FROM (
  SELECT unnest(CASE WHEN t = '' THEN [''] WHEN regexp_replace(t, ';+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(t, ';+$', ''), ';') END) AS poi_type
  FROM (SELECT json_extract_string(poi, '$.type') AS t FROM ({POIS_SQL})) WHERE t IS NOT NULL)
WHERE poi_type <> '[]' GROUP BY ALL"""

RESPONSE_BUSINESS_AREAS_SQL = f"""
SELECT response_id, geohash, coalesce(list_filter(list_transform(
    list_filter(CASE WHEN json_type(body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
                     THEN CAST(json_extract(body, '$.regeocode.addressComponent.businessAreas') AS JSON[]) END,
                lambda x: json_type(x) = 'OBJECT'),
    lambda x: json_extract_string(x, '$.name')),
  lambda n: coalesce(regexp_matches(n, '[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{{1680}}\\x{{2000}}-\\x{{2006}}\\x{{2008}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{205F}}\\x{{3000}}]'), false)),
  []::VARCHAR[]) AS areas
FROM ({USABLE_RESPONSES_SQL})"""

GEOCODE_RESPONSE_AUDIT_SQL = """
SELECT outcome, count(*) AS answers FROM (
  SELECT CASE WHEN b IS NULL OR json_type(b) <> 'OBJECT' THEN 'unparsable'
              WHEN coalesce(TRY_CAST(json_extract_string(b, '$.status') AS DOUBLE), 0) = 0 THEN 'failed'
              WHEN json_type(b, '$.regeocode') IS DISTINCT FROM 'OBJECT'
                   OR len(json_keys(b, '$.regeocode')) = 0 THEN 'empty'
              ELSE 'usable' END AS outcome
  FROM (SELECT CASE WHEN json_valid(body) THEN body END AS b FROM geocode_responses)) GROUP BY ALL"""
