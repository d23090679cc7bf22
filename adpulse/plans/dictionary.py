"""App dictionary jobs: publishing names, conflicts, rejects, unknown apps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.upserts import upsert_rows
from adpulse.operators.dictionary import dictionary_rejects, latest_names, parse_app_dictionary
from adpulse.plans.sql_fragments import DICTIONARY_SQL
from adpulse.sources.tables import ad_events, read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "app_dictionary_lines")


def merge_published_names(apps: DataFrame, published: DataFrame) -> DataFrame:
    """The name store after the upsert: the newest dictionary line per app
    ID replaces its stored row; IDs absent from the dictionary keep theirs."""
    newest = latest_names(apps).select("appid", "appname", "seq")
    return upsert_rows(published.select("appid", "appname", "seq"), newest, ["appid"])


def publish_app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published name store after upserting the dictionary of ``data_dir``."""
    return merge_published_names(parse_app_dictionary(_lines(spark, data_dir)),
                                 read_table(spark, data_dir, "published_apps"))


def app_dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App IDs on two or more usable lines, their distinct names and the
    name of the newest line."""
    apps = parse_app_dictionary(_lines(spark, data_dir))
    return (
        apps.groupBy("appid")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sort_array(F.collect_set("appname")).alias("names"),
            F.max_by("appname", "seq").alias("winning_name"),
        )
        .where(F.col("lines") >= 2)
    )


def app_dictionary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary lines the parser ignores, with the fields they kept."""
    return dictionary_rejects(_lines(spark, data_dir))


def unknown_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per app ID that no usable dictionary line lists (exact match;
    NULL is its own group).  Events are counted per ID before the anti-join,
    so the join sees one row per ID."""
    per_app = ad_events(spark, data_dir).groupBy("appid").agg(F.count(F.lit(1)).alias("events"))
    known = parse_app_dictionary(_lines(spark, data_dir)).select("appid").distinct()
    return per_app.join(known, "appid", "left_anti")


PUBLISH_APP_DICTIONARY_SQL = f"""
WITH newest AS (SELECT appid, arg_max(appname, seq) AS appname, max(seq) AS seq FROM ({DICTIONARY_SQL}) GROUP BY appid)
SELECT appid, appname, seq FROM published_apps WHERE appid NOT IN (SELECT appid FROM newest)
UNION ALL SELECT appid, appname, seq FROM newest"""

APP_DICTIONARY_CONFLICTS_SQL = f"""
SELECT appid, count(*) AS lines, list_sort(list(DISTINCT appname)) AS names, arg_max(appname, seq) AS winning_name
FROM ({DICTIONARY_SQL}) GROUP BY appid HAVING count(*) >= 2"""

APP_DICTIONARY_REJECTS_SQL = """
SELECT line_no, line, CAST(len(fields) AS INTEGER) AS fields FROM (
  SELECT line_no, line,
    CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '\\t+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, '\\t+$', ''), chr(9)) END AS fields
  FROM app_dictionary_lines)
WHERE len(fields) < 5"""

UNKNOWN_APP_EVENTS_SQL = f"""
SELECT appid, count(*) AS events FROM ad_events e
WHERE NOT EXISTS (SELECT 1 FROM ({DICTIONARY_SQL}) d WHERE d.appid = e.appid) GROUP BY appid"""
