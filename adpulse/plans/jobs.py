"""Job entry points that deliver results to their sinks.

Each takes explicit input and output locations, so the same job runs on a
laptop folder, HDFS or object storage.  Inputs are the typed event log
(Parquet) and the lookups, as text files or Parquet tables; outputs are
relational tables (JDBC), exported folders and the keyed stores.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.dictionary import dictionary_rejects, parse_app_dictionary
from adpulse.operators.funnel import with_headings
from adpulse.operators.geo import located_events
from adpulse.operators.identity import with_user_key
from adpulse.operators.profiles import encode_profiles
from adpulse.operators.taggers import TAGGERS, apply_taggers
from adpulse.plans.dictionary import merge_published_names
from adpulse.operators.geocode import classify_responses, extract_business_areas, usable_responses
from adpulse.plans.geo import REFRESH_AREA_CACHE_SQL, refresh_area_cache_of, stored_answers
from adpulse.plans.ingest import INGEST_LOG_TEXT_SQL, kept_log_fields, short_log_lines, type_log_fields
from adpulse.plans.loads import load_log_lines, load_report
from adpulse.plans.poi import poi_area_counts_of, poi_type_counts_of
from adpulse.plans.profiles import DEFAULT_PROFILE_DATE, USER_PROFILES_SQL, event_tags, lookups
from adpulse.plans.reports import (
    channel_report_of, city_counts, location_report_of, network_report_of,
)
from adpulse.sources.files import read_partitioned_json, write_json_lines, write_partitioned_json
from adpulse.sources.jdbc import append_jdbc, insert_jdbc_positional
from adpulse.sources.stores import (
    append_new_rows, read_or_empty, read_profile_store, replace_table, upsert_profile_store,
)
from adpulse.sources.tables import read_events, read_table
from adpulse.sources.text import (
    read_app_dictionary_lines, read_geocode_responses, read_lines, read_lookup, read_stop_words,
)
from adpulse.session import fresh_dir

CITY_COUNTS_JSON_SCHEMA = "ct bigint, provincename string, cityname string"


def run_city_counts(spark: SparkSession, events_path: str, url: str, table: str = "cityCnt",
                    properties: dict = None) -> DataFrame:
    """Events per city, appended by column name to ``table``."""
    report = city_counts(read_events(spark, events_path))
    append_jdbc(report, url, table, properties)
    return report


def run_location_report(spark: SparkSession, events_path: str, url: str, table: str = "LocationRpt",
                        properties: dict = None, headings: dict = None) -> DataFrame:
    """SQL-rule location funnel, appended by column name to ``table``;
    ``headings`` renames the measures first (see ``MEASURE_HEADINGS``)."""
    report = location_report_of(read_events(spark, events_path), "sql")
    append_jdbc(with_headings(report, headings) if headings else report, url, table, properties)
    return report


def run_network_report(spark: SparkSession, events_path: str, url: str, table: str = "NetWork",
                       properties: dict = None, headings: dict = None) -> DataFrame:
    """SQL-rule network funnel (未知 shown as 其他), appended by column name."""
    report = network_report_of(read_events(spark, events_path), "sql", relabel=True)
    append_jdbc(with_headings(report, headings) if headings else report, url, table, properties)
    return report


def run_channel_report(spark: SparkSession, events_path: str, dictionary_lines_path: str, url: str,
                       table: str, properties: dict = None) -> DataFrame:
    """Channel (app-name) funnel inserted by position into an existing
    ten-column table."""
    apps = parse_app_dictionary(read_lookup(spark, dictionary_lines_path, read_app_dictionary_lines))
    report = channel_report_of(read_events(spark, events_path), apps)
    insert_jdbc_positional(spark, report, url, table, properties)
    return report


def export_city_counts_json(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Writes per-city counts partitioned by province then city and returns
    the folder read back."""
    write_partitioned_json(city_counts(events), path, ["provincename", "cityname"])
    return read_partitioned_json(spark, path, CITY_COUNTS_JSON_SCHEMA).select("provincename", "cityname", "ct")


def export_event_tags(spark: SparkSession, events: DataFrame, apps: DataFrame, stop_words: DataFrame,
                      cache: DataFrame, path: str) -> DataFrame:
    """Writes each identified event's tags as JSON lines; returns them read back."""
    write_json_lines(event_tags(with_user_key(events), apps, stop_words, cache), path)
    return spark.read.schema("user_key string, tags array<string>").json(path)


def run_publish_app_dictionary(spark: SparkSession, dictionary_lines: DataFrame, store_path: str) -> DataFrame:
    """Upserts the newest name of every dictionary app ID into the name
    store at ``store_path``; other IDs keep their rows."""
    store = read_or_empty(spark, store_path, "appid string, appname string, seq bigint")
    merged = merge_published_names(parse_app_dictionary(dictionary_lines), store)
    replace_table(spark, merged, store_path, "published-apps")
    return spark.read.parquet(store_path)


def run_dictionary_rejects(spark: SparkSession, dictionary_lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Writes the ignored dictionary lines to a quarantine table."""
    rejects = dictionary_rejects(dictionary_lines)
    rejects.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def run_poi_counts(spark: SparkSession, responses_path: str, out: str, by: str = "area") -> None:
    """Writes the POIs per business area, or per type with ``by="type"``, of
    geocoding answers stored one per line (or in their table)."""
    counts = {"area": poi_area_counts_of, "type": poi_type_counts_of}[by]
    counts(read_lookup(spark, responses_path, read_geocode_responses)).write.mode("errorifexists").parquet(out)


def run_log_load(spark: SparkSession, log_path: str, store_path: str, quarantine_path: str) -> DataFrame:
    """Adds the lines of the log files at ``log_path`` that the event store
    lacks; returns the load report."""
    load_log_lines(spark, read_lookup(spark, log_path, read_lines), store_path, quarantine_path)
    return load_report(spark, store_path, quarantine_path)


def run_user_profiles(spark: SparkSession, events_path: str, stop_words_path: str, dt: str,
                      store_path: str, dictionary_lines_path: str, cache_path: str,
                      taggers=TAGGERS) -> None:
    """Builds every user's profile for ``dt`` from the chosen taggers and
    upserts it into the dated store, creating the store if absent."""
    events = with_user_key(read_events(spark, events_path))
    weights = apply_taggers(
        events, taggers,
        apps=(parse_app_dictionary(read_lookup(spark, dictionary_lines_path, read_app_dictionary_lines))
              if "app" in taggers else None),
        stop_words=read_lookup(spark, stop_words_path, read_stop_words) if "keyword" in taggers else None,
        cache=spark.read.parquet(cache_path) if "business_area" in taggers else None,
        by_user=True,
    )
    upsert_profile_store(spark, encode_profiles(weights, dt), store_path, dt)


def run_ad_slot_profiles(spark: SparkSession, events_path: str, dt: str, store_path: str) -> None:
    """Ad-slot-only profiles for ``dt``, upserted into the dated store."""
    weights = apply_taggers(with_user_key(read_events(spark, events_path)), ("ad_slot",), by_user=True)
    upsert_profile_store(spark, encode_profiles(weights, dt), store_path, dt)


def located_answers(responses: DataFrame) -> DataFrame:
    """``responses``, if they can answer for cells.  Usable answers of which none names
    its cell are refused instead of finding no area in silence."""
    usable = usable_responses(responses)
    if usable.where(F.col("geohash").isNotNull()).isEmpty() and not usable.isEmpty():
        raise ValueError("none of the stored answers names the grid cell it was requested for")
    return responses


def run_refresh_area_cache(spark: SparkSession, events_path: str, cache_path: str,
                           responses: DataFrame, resolver=None) -> DataFrame:
    """Requests every uncached cell once and writes the refreshed cache.

    ``resolver`` maps the request rows ``(geohash, longitude, latitude,
    events)`` to ``(geohash, areas array<string>)``; by default the stored
    ``responses`` answer.  Answers are materialised once in the shared
    scratch folder before the merge, so task retries never ask again.
    """
    cache = read_or_empty(spark, cache_path, "geohash string, areas string")
    resolve = resolver or (lambda requests: stored_answers(requests, responses))

    def materialised(requests):
        path = fresh_dir(spark, "geocode-answers")
        resolve(requests).write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    merged = refresh_area_cache_of(located_events(read_events(spark, events_path)), cache, materialised)
    replace_table(spark, merged, cache_path, "area-cache")
    return spark.read.parquet(cache_path)


def service_resolver(fetch, parallel_calls: int = 64):
    """A resolver calling an outside geocoding service: ``fetch(longitude,
    latitude)`` returns the answer's JSON text.  Requests are dealt out
    to ``parallel_calls`` tasks; the answers are parsed like stored ones."""

    def call(batches):
        for pdf in batches:
            pdf = pdf.copy()
            pdf["body"] = [fetch(lon, lat) for lon, lat in zip(pdf["longitude"], pdf["latitude"])]
            yield pdf[["geohash", "body"]]

    def resolve(requests):
        answers = (requests.select("geohash", "longitude", "latitude").repartition(parallel_calls)
                   .mapInPandas(call, "geohash string, body string"))
        read = extract_business_areas(classify_responses(answers))
        return read.select("geohash", F.when(F.col("outcome") == "usable", F.col("areas")).alias("areas"))

    return resolve


def build_daily_profiles(spark: SparkSession, log_lines: DataFrame, dictionary_lines: DataFrame,
                         stop_words: DataFrame, responses: DataFrame, dt: str, cache_path: str,
                         store_path: str, quarantine_path: str, resolver=None, taggers=TAGGERS) -> None:
    """One day's profile build, from raw lines to the stored profiles of ``dt``.

    Log lines with too few fields and unusable dictionary lines are set aside
    in tables below ``quarantine_path``.  The area cache is refreshed for the
    day's events before they are tagged, from the stored ``responses`` or through
    ``resolver`` (see :func:`run_refresh_area_cache`).  A line delivered twice
    counts once, and a repeated run changes nothing.
    """
    append_new_rows(spark, short_log_lines(log_lines), quarantine_path + "/log_lines", ["file_name", "line_no"])
    append_new_rows(spark, dictionary_rejects(dictionary_lines), quarantine_path + "/dictionary_lines",
                    ["line_no", "line"])
    # The cache refresh and both tagger passes read the events, so they are typed once.
    events_path = fresh_dir(spark, "daily-events")
    once = log_lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    type_log_fields(kept_log_fields(once)).write.parquet(events_path)
    cache = run_refresh_area_cache(spark, events_path, cache_path, responses, resolver)
    weights = apply_taggers(with_user_key(read_events(spark, events_path)), taggers, apps=parse_app_dictionary(dictionary_lines),
                            stop_words=stop_words, cache=cache, by_user=True)
    upsert_profile_store(spark, encode_profiles(weights, dt), store_path, dt)


def run_daily_profiles(spark: SparkSession, log_path: str, dictionary_path: str, stop_words_path: str,
                       responses_path: str, dt: str, cache_path: str, store_path: str,
                       quarantine_path: str, resolver=None, taggers=TAGGERS) -> None:
    """:func:`build_daily_profiles` over text files: the day's logs, the app
    dictionary, the stop words and the geocoding answers (or their tables).  With a
    ``resolver`` no stored answers are read and their path may be None."""
    responses = None if resolver else located_answers(read_lookup(spark, responses_path, read_geocode_responses))
    build_daily_profiles(
        spark, read_lookup(spark, log_path, read_lines),
        read_lookup(spark, dictionary_path, read_app_dictionary_lines),
        read_lookup(spark, stop_words_path, read_stop_words),
        responses, dt, cache_path, store_path, quarantine_path, resolver, taggers)


def daily_profile_run(spark: SparkSession, data_dir: str, dt: str = DEFAULT_PROFILE_DATE) -> DataFrame:
    """Runs the daily build over the stored log lines of ``data_dir`` on copies
    of its area cache and profile store; returns the whole profile store."""
    root = fresh_dir(spark, "daily-profiles")
    read_table(spark, data_dir, "area_cache").write.parquet(root + "/cache")
    read_table(spark, data_dir, "profile_store").write.partitionBy("dt").parquet(root + "/store")
    tables = [read_table(spark, data_dir, name)
              for name in ("log_lines", "app_dictionary_lines", "stop_words", "geocode_responses")]
    build_daily_profiles(spark, *tables, dt, root + "/cache", root + "/store", root + "/rejects")
    return read_profile_store(spark, root + "/store").select("user_key", "dt", "tags", "encoded")


def city_counts_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the per-city counts of ``data_dir``'s log as partitioned JSON
    in a new folder below the shared scratch folder; returns it read back."""
    return export_city_counts_json(spark, read_table(spark, data_dir, "ad_events"),
                                   fresh_dir(spark, "city-counts-json"))


def event_tag_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports every identified event's tags as JSON lines in a new folder
    below the shared scratch folder; returns them read back."""
    tables = lookups(spark, data_dir)
    return export_event_tags(spark, read_table(spark, data_dir, "ad_events"), tables["apps"],
                             tables["stop_words"], tables["cache"], fresh_dir(spark, "event-tags"))


# ------------------------------------------------------------- reference SQL
# Read back from the partitioned folder, empty-text keys become NULL.
CITY_COUNTS_JSON_EXPORT_SQL = """
SELECT NULLIF(provincename, '') AS provincename, NULLIF(cityname, '') AS cityname, count(*) AS ct
FROM ad_events GROUP BY ad_events.provincename, ad_events.cityname"""

# The tables' own statements, over the day's events and the refreshed cache.
DAILY_PROFILE_RUN_SQL = f"""
WITH log_lines AS (SELECT DISTINCT file_name, line_no, line FROM main.log_lines),
ad_events AS ({INGEST_LOG_TEXT_SQL}),
refreshed AS ({REFRESH_AREA_CACHE_SQL})
SELECT * FROM (WITH area_cache AS (SELECT * FROM refreshed) SELECT * FROM ({USER_PROFILES_SQL}))"""
