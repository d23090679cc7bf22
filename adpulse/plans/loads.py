"""Incremental load of raw log lines into an event store by request day.

A stored event carries its line's ``file_name`` and ``line_no``.  The rows and
the record of what was loaded are thus one write: a repeated or broken-off run
adds exactly the missing lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans.ingest import FIELDS, short_log_lines, type_log_fields, with_log_fields
from adpulse.plans.reports import request_day
from adpulse.schema import LOG_COLUMNS, LOG_FIELD_COUNT
from adpulse.session import fresh_dir
from adpulse.sources.stores import append_new_rows, stage, table_exists
from adpulse.sources.tables import read_table

LINE_KEY = ["file_name", "line_no"]
EVENT_STORE_SCHEMA = ", ".join(f"`{name}` {kind}" for name, kind in LOG_COLUMNS) + (
    ", file_name string, line_no bigint, request_day string")


def read_event_store(spark: SparkSession, path: str) -> DataFrame:
    """The event store; ``request_day`` stays text, NULL for unreadable dates."""
    return spark.read.schema(EVENT_STORE_SCHEMA).parquet(path)


def load_log_lines(spark: SparkSession, lines: DataFrame, store_path: str, quarantine_path: str) -> None:
    """Adds the lines ``(file_name, line_no, line)`` that were not loaded before.

    Lines with at least 85 fields become typed events, partitioned by request
    day; shorter ones go to the quarantine table.  A line always falls on the
    same day, so only the days of this batch are searched for it.
    """
    split = with_log_fields(lines.select(*LINE_KEY, "line"))
    day = F.when(F.col("field_count") >= LOG_FIELD_COUNT, request_day(F.get(F.col(FIELDS), 11)))
    # The lines are read and split once; what follows reads this copy.
    staged = stage(spark, split.select(*LINE_KEY, "line", "field_count", day.alias("request_day")), "log-lines")
    append_new_rows(spark, short_log_lines(staged.where(F.col("field_count") < LOG_FIELD_COUNT)), quarantine_path, LINE_KEY)
    new = staged.where(F.col("field_count") >= LOG_FIELD_COUNT)

    # Lines are compared with others only in files that came twice, now or before.
    doubtful = new.groupBy(*LINE_KEY).count().where(F.col("count") > 1).select("file_name")
    stored = None
    if table_exists(spark, store_path):
        # One value per calendar day at most.
        days = [row.request_day for row in new.select("request_day").distinct().collect()]
        stored = read_event_store(spark, store_path).where(
            F.col("request_day").isin([d for d in days if d]) | F.col("request_day").isNull()).select(*LINE_KEY)
        doubtful = doubtful.unionByName(stored.select("file_name").distinct())
    files = stage(spark, doubtful.distinct(), "repeated-files")
    again = new.join(files, "file_name", "left_semi").dropDuplicates(LINE_KEY)
    if stored is not None:
        again = again.join(stored, LINE_KEY, "left_anti")
    rows = new.join(files, "file_name", "left_anti").unionByName(again).drop("field_count", "request_day")
    events = type_log_fields(with_log_fields(rows), keep=LINE_KEY).withColumn("request_day", request_day(F.col("requestdate")))
    # Rebalancing gives each day files of a fair size and splits busy days.
    events.hint("rebalance", "request_day").write.mode("append").partitionBy("request_day").parquet(store_path)


def load_report(spark: SparkSession, store_path: str, quarantine_path: str) -> DataFrame:
    """Per log file: its distinct lines, those loaded as events and those rejected."""
    loaded = read_event_store(spark, store_path).select("file_name", F.lit(1).alias("event"))
    rejected = spark.read.parquet(quarantine_path).select("file_name", F.lit(0).alias("event"))
    return loaded.unionByName(rejected).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("event").alias("events"),
        F.sum(1 - F.col("event")).alias("rejected"))


def incremental_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the stored log lines into a new event store below the shared
    scratch folder; returns the load report."""
    root = fresh_dir(spark, "event-store")
    load_log_lines(spark, read_table(spark, data_dir, "log_lines"), root + "/events", root + "/rejects")
    return load_report(spark, root + "/events", root + "/rejects")


INCREMENTAL_LOG_LOAD_SQL = """
SELECT file_name, count(*) AS lines, count_if(fields >= 85) AS events, count_if(fields < 85) AS rejected
FROM (SELECT file_name, line_no, max(len(string_split(line, ','))) AS fields FROM log_lines GROUP BY ALL)
GROUP BY file_name"""
