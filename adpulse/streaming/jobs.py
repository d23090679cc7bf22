"""Streaming jobs over the ad event log and the raw log lines.

``start_*`` functions start a streaming query with a caller-given
checkpoint and sink folder and return it; the registered ``stream_*``
queries run one over a table folder to the end (``availableNow``) in fresh
folders below the shared scratch folder and return the final result.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.dictionary import parse_app_dictionary
from adpulse.operators.funnel import COUNT_MEASURES, finish_money, funnel_partials
from adpulse.operators.taggers import TAGGERS
from adpulse.plans.ingest import kept_log_fields, type_log_fields
from adpulse.plans.profiles import DEFAULT_PROFILE_DATE
from adpulse.plans.reports import CITY_KEYS
from adpulse.schema import LOG_SCHEMA
from adpulse.session import fresh_dir
from adpulse.sources.stores import read_profile_store
from adpulse.sources.tables import read_table, table_path
from adpulse.streaming.profiles import start_profile_upserts
from adpulse.streaming.sources import (
    changelog_writer, latest_rows, replay_days, run_to_end, snapshot, stream_parquet,
)
from adpulse.streaming.weights import (
    WEIGHT_SCHEMA, columns_to_tag, compact_weights, current_weights, partial_weights_writer,
)

CITY_COUNT_SCHEMA = "provincename string, cityname string, ct bigint"
REPORT_SCHEMA = ("provincename string, cityname string, " + ", ".join(m + " bigint" for m in COUNT_MEASURES)
                 + ", spend double, cost double")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# --------------------------------------------------------- stateful reports

def start_city_event_counts(events: DataFrame, checkpoint: str, sink: str,
                            available_now: bool = True, interval: str = "1 minute"):
    """Running events per city (stateful aggregation, update mode)."""
    counts = events.groupBy(*CITY_KEYS).agg(F.count(F.lit(1)).alias("ct"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(changelog_writer(sink)))
    return _trigger(writer, available_now, interval).start()


def start_location_report(events: DataFrame, checkpoint: str, sink: str,
                          available_now: bool = True, interval: str = "1 minute"):
    """Running SQL-rule location funnel; each batch publishes the updated
    report rows of the cities it touched."""
    report = finish_money(events.groupBy(*CITY_KEYS).agg(*funnel_partials("sql")))
    writer = (report.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(changelog_writer(sink)))
    return _trigger(writer, available_now, interval).start()


def current_city_counts(spark: SparkSession, sink: str, snapshots: str = None, last_batch: int = None) -> DataFrame:
    """The running city counts published so far."""
    return latest_rows(spark, sink, CITY_KEYS, CITY_COUNT_SCHEMA, snapshots, last_batch)


def current_location_report(spark: SparkSession, sink: str, snapshots: str = None, last_batch: int = None) -> DataFrame:
    """The running location funnel published so far."""
    return latest_rows(spark, sink, CITY_KEYS, REPORT_SCHEMA, snapshots, last_batch)


def compact_city_counts(spark: SparkSession, sink: str, snapshots: str) -> int:
    """Snapshots the running city counts so later reads skip old batches."""
    return snapshot(spark, sink, snapshots, lambda last: current_city_counts(spark, sink, snapshots, last))


def compact_location_report(spark: SparkSession, sink: str, snapshots: str) -> int:
    """Snapshots the running location funnel so later reads skip old batches."""
    return snapshot(spark, sink, snapshots, lambda last: current_location_report(spark, sink, snapshots, last))


# ------------------------------------------------------ tag weight partials

def start_user_tag_weights(events: DataFrame, apps: DataFrame, stop_words: DataFrame, cache: DataFrame,
                           checkpoint: str, sink: str, available_now: bool = True, interval: str = "1 minute",
                           taggers=TAGGERS):
    """Tags every micro-batch and stores its partial weights; the current
    weights are the sums over all partials (:func:`current_weights`)."""
    writer = (columns_to_tag(events, taggers).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(partial_weights_writer(sink, apps, stop_words, cache, taggers)))
    return _trigger(writer, available_now, interval).start()


# ---------------------------------------------------- watermarked log funnel

def hourly_funnel_stream(lines: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """SQL-rule funnel per request hour over streamed raw log lines.

    The event time is the request time; an hour is emitted once the
    watermark (latest request time seen minus ``lateness``) passes its end,
    and rows arriving later for a closed hour are dropped.  Lines whose
    request time is unreadable have no hour and are left out.
    """
    typed = type_log_fields(kept_log_fields(lines))
    timed = typed.withColumn("request_time", F.try_to_timestamp(F.col("requestdate"), F.lit("yyyy-MM-dd HH:mm:ss")))
    hourly = (timed.where(F.col("request_time").isNotNull())
              .withWatermark("request_time", lateness)
              .groupBy(F.window("request_time", "1 hour").alias("hour"))
              .agg(*funnel_partials("sql")))
    return finish_money(hourly).select(
        F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"),
        *[c for c in COUNT_MEASURES], "spend", "cost")


def start_hourly_funnel(lines: DataFrame, checkpoint: str, sink: str, lateness: str = "2 hours",
                        available_now: bool = True, interval: str = "1 minute", output_mode: str = "append"):
    """``append`` publishes each hour once, when the watermark closes it;
    ``update`` publishes the running values of open hours every batch (read
    them with :func:`current_hours`).  Either way rows arriving after their
    hour closed are dropped."""
    writer = (hourly_funnel_stream(lines, lateness).writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(changelog_writer(sink)))
    return _trigger(writer, available_now, interval).start()


HOUR_SCHEMA = ("hour_start timestamp, hour_end timestamp, " + ", ".join(m + " bigint" for m in COUNT_MEASURES)
               + ", spend double, cost double")


def current_hours(spark: SparkSession, sink: str) -> DataFrame:
    """The latest published values of every hour."""
    return latest_rows(spark, sink, ["hour_start", "hour_end"], HOUR_SCHEMA)


# ------------------------------------------------------ registered queries

def _event_stream(spark, data_dir):
    return stream_parquet(spark, table_path(data_dir, "ad_events"), LOG_SCHEMA)


def stream_city_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the log of ``data_dir`` through the running city counts; returns the final counts."""
    root = fresh_dir(spark, "stream-city-counts")
    run_to_end(start_city_event_counts(_event_stream(spark, data_dir), root + "/checkpoint", root + "/changes"))
    return current_city_counts(spark, root + "/changes")


def stream_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the log through the running location funnel; returns the final report."""
    root = fresh_dir(spark, "stream-location-report")
    run_to_end(start_location_report(_event_stream(spark, data_dir), root + "/checkpoint", root + "/changes"))
    return current_location_report(spark, root + "/changes")


def _lookups(spark, data_dir):
    return (parse_app_dictionary(read_table(spark, data_dir, "app_dictionary_lines")),
            read_table(spark, data_dir, "stop_words"), read_table(spark, data_dir, "area_cache"))


def stream_user_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the log through the taggers batch by batch; returns the merged weights."""
    root = fresh_dir(spark, "stream-tag-weights")
    apps, stop_words, cache = _lookups(spark, data_dir)
    run_to_end(start_user_tag_weights(_event_stream(spark, data_dir), apps, stop_words, cache,
                                      root + "/checkpoint", root + "/partials"))
    return current_weights(spark, root + "/partials")


def stream_profile_upserts(spark: SparkSession, data_dir: str, dt: str = DEFAULT_PROFILE_DATE) -> DataFrame:
    """Copies the stored profiles into a new dated store, streams the log
    into it batch by batch with per-user state, and returns the final store."""
    root = fresh_dir(spark, "stream-profiles")
    store = root + "/store"
    read_table(spark, data_dir, "profile_store").select("user_key", "tags", "encoded", "dt") \
        .write.partitionBy("dt").parquet(store)
    apps, stop_words, cache = _lookups(spark, data_dir)
    run_to_end(start_profile_upserts(_event_stream(spark, data_dir), apps, stop_words, cache,
                                     store, dt, root + "/checkpoint"))
    return read_profile_store(spark, store).select("user_key", "dt", "tags", "encoded")


LOG_LINES_SCHEMA = "file_name string, line_no bigint, line string, received_at timestamp"


def stream_hourly_funnel_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the stored log lines day by day of arrival through the
    watermarked hourly funnel.  Returns every hour with its latest values;
    ``open`` marks hours that later lines could still change."""
    root = fresh_dir(spark, "stream-hourly-funnel")
    closed = [datetime.min.replace(tzinfo=timezone.utc)]

    def run(path: str) -> None:
        source = spark.readStream.schema(LOG_LINES_SCHEMA).parquet(path)
        query = start_hourly_funnel(source, root + "/checkpoint", root + "/hours", output_mode="update")
        run_to_end(query)
        marks = [p["eventTime"]["watermark"] for p in query.recentProgress if "watermark" in p["eventTime"]]
        closed.extend(datetime.fromisoformat(m) for m in marks)

    arrivals = read_table(spark, data_dir, "log_lines").select("file_name", "line_no", "line", "received_at")
    replay_days(arrivals, F.to_date("received_at"), root, run)
    if arrivals.isEmpty():
        return spark.createDataFrame([], HOUR_SCHEMA + ", open boolean")
    last = max(closed)
    still_open = F.unix_timestamp("hour_end") > F.lit(int(last.timestamp()) if last.year > 1 else 0)
    return current_hours(spark, root + "/hours").withColumn("open", still_open)
