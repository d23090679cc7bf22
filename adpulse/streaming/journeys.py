"""Streams of what users do over time: visits, and what became of each impression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.times import request_second, request_text
from adpulse.plans.journeys import clicked, shown, visit_parts, visits_of
from adpulse.session import fresh_dir
from adpulse.sources.tables import read_table
from adpulse.streaming.sources import BATCH_COLUMN, changelog_writer, changes_since, replay_days, run_to_end, snapshot

# -------------------------------------------------------------------- visits

VISIT_PART_SCHEMA = ("user_key string, slot bigint, first bigint, last bigint, events bigint, impressions bigint, "
                     "clicks bigint")


def start_user_sessions(events: DataFrame, checkpoint: str, sink: str, available_now: bool = True,
                        interval: str = "1 minute"):
    """Stores each batch's visit parts; :func:`current_sessions` joins them.

    Events may arrive in any order and however late: a late event can prolong a
    visit or join two, so no event is dropped.  A repeated batch replaces its parts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        changelog_writer(sink)(visit_parts(batch), batch_id)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def stored_parts(spark: SparkSession, sink: str, snapshots: str = None, last_batch: int = None) -> DataFrame:
    """The visit parts of all batches, from the newest snapshot on."""
    return changes_since(spark, sink, VISIT_PART_SCHEMA, snapshots, last_batch).drop(BATCH_COLUMN)


def current_sessions(spark: SparkSession, sink: str, snapshots: str = None) -> DataFrame:
    """The visits of all events that have arrived so far."""
    return visits_of(stored_parts(spark, sink, snapshots))


def compact_sessions(spark: SparkSession, sink: str, snapshots: str) -> int:
    """Merges the stored parts of equal half-hours, so later reads skip old batches."""
    def merged(last):
        return stored_parts(spark, sink, snapshots, last).groupBy("user_key", "slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last"),
            *[F.sum(c).cast("long").alias(c) for c in ("events", "impressions", "clicks")])

    return snapshot(spark, sink, snapshots, merged)


# ------------------------------------------------------------ clicks meet impressions

DELIVERY_SCHEMA = "delivery_id bigint, sessionid string, requestmode int, iseffective int, requestdate string"
OUTCOME_SCHEMA = "impression_id bigint, click_id bigint"
NOTICE_SCHEMA = "delivery_id bigint, sessionid string, second bigint, click boolean"
CLICK_SECONDS = 600
# Rows of one second may come in two batches, so a little later than the time says.
LATENESS_SECONDS = 60


def timed_notices(rows: DataFrame, which, click: bool) -> DataFrame:
    """The delivery notices that ``which`` selects, with their second."""
    second = request_second(F.col("requestdate"))
    return rows.where(which & second.isNotNull()).select(
        "delivery_id", "sessionid", second.cast("bigint").alias("second"), F.lit(click).alias("click"))


def time_reached(notices: DataFrame, lateness: int) -> tuple:
    """``(before, now)``: the second up to which both streams had come before the
    fresh notices and have come with them, less ``lateness``; None while one is silent.
    It follows the slower stream, so it doesn't matter which runs ahead."""
    def latest(which):
        sides = [F.max(F.when(which & (F.col("click") == side), F.col("second"))) for side in (False, True)]
        return F.when(sides[0].isNotNull() & sides[1].isNotNull(), F.least(*sides) - lateness)

    return tuple(notices.agg(latest(~F.col("fresh")), latest(F.lit(True))).first())


def impression_outcomes(notices: DataFrame, now: int, within: int = CLICK_SECONDS) -> DataFrame:
    """``(impression_id, click_id)``: the pairs with a fresh notice of an impression and a
    click of its session up to ``within`` seconds after it, and the impressions without
    any click whose time is over at second ``now``."""
    impressions = notices.where(~F.col("click")).select(
        F.col("delivery_id").alias("impression_id"), "sessionid", F.col("second").alias("shown"), F.col("fresh").alias("new"))
    clicks = notices.where("click").select(
        F.col("delivery_id").alias("click_id"), F.col("sessionid").alias("session"), "second", "fresh")
    met = impressions.join(clicks, (F.col("sessionid") == F.col("session"))
                           & F.col("second").between(F.col("shown"), F.col("shown") + within), "left")
    over = F.coalesce(F.col("shown") + within < F.lit(now), F.lit(False))
    return met.where(F.when(F.col("second").isNull(), over).otherwise(F.col("new") | F.col("fresh"))) \
        .select("impression_id", "click_id")


def start_impression_outcomes(impressions: DataFrame, clicks: DataFrame, checkpoint: str, sink: str,
                              within: int = CLICK_SECONDS, lateness: int = LATENESS_SECONDS,
                              available_now: bool = True, interval: str = "1 minute"):
    """Publishes outcomes batch by batch; a repeated batch replaces its rows.

    Both inputs are streams of delivery notices in order of request time.  Each batch
    is joined as a whole with the notices still waiting, and those of the last
    ``within`` seconds are stored beside the checkpoint for the next one.  By then an
    impression is settled, and older notices are forgotten.  Rows without a delivery
    ID only tell the time (see :func:`closing_notices`).
    """
    waiting = checkpoint + "/waiting/{0}={1}".format(BATCH_COLUMN, "{0}")

    def write(batch: DataFrame, batch_id: int) -> None:
        notices = batch.withColumn("fresh", F.lit(True))
        if batch_id:
            old = batch.sparkSession.read.schema(NOTICE_SCHEMA).parquet(waiting.format(batch_id - 1))
            notices = notices.unionByName(old.withColumn("fresh", F.lit(False)))
        before, now = time_reached(notices, lateness)
        if before is not None:
            # Later than promised: what it could have met may be forgotten.
            notices = notices.where(~F.col("fresh") | (F.col("second") >= before))
        outcomes = impression_outcomes(notices, now, within)
        changelog_writer(sink)(outcomes.where(F.col("impression_id").isNotNull()), batch_id)
        kept = notices if now is None else notices.where(F.col("second") >= now - within)
        kept.drop("fresh").write.mode("overwrite").parquet(waiting.format(batch_id))

    notices = timed_notices(impressions, shown(), False).unionByName(timed_notices(clicks, clicked(), True))
    writer = notices.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def published_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    """The outcomes published so far."""
    return changes_since(spark, sink, OUTCOME_SCHEMA).drop(BATCH_COLUMN)


def closing_notices(spark: SparkSession, last_second: int, within: int = CLICK_SECONDS) -> DataFrame:
    """Two notices that only tell both streams that time has passed.  A source that
    falls silent sends them, so that the last impressions need not wait for the next
    delivery.  They carry no delivery ID and sessions of their own."""
    later = request_text(F.lit(last_second + 2 * within + 3600).cast("long"))
    return spark.createDataFrame([("end of impressions", 2), ("end of clicks", 3)], "sessionid string, requestmode int") \
        .select(F.lit(None).cast("bigint").alias("delivery_id"), "sessionid", "requestmode",
                F.lit(1).alias("iseffective"), later.alias("requestdate"))


def stream_impression_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the stored deliveries as two streams, day by day, and returns what
    became of every impression."""
    root = fresh_dir(spark, "stream-outcomes")
    second = request_second(F.col("requestdate"))
    notices = read_table(spark, data_dir, "ad_deliveries").where(second.isNotNull()).select(
        "delivery_id", "sessionid", "requestmode", "iseffective", "requestdate")

    def run(path: str) -> None:
        feed = spark.readStream.schema(DELIVERY_SCHEMA).parquet(path)
        run_to_end(start_impression_outcomes(feed, feed, root + "/checkpoint", root + "/outcomes"))

    replay_days(notices, F.substring("requestdate", 1, 10), root, run)
    last = notices.agg(F.max(second).alias("last")).first().last
    if last is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    closing_notices(spark, last).write.mode("append").parquet(root + "/feed")
    run(root + "/feed")
    return published_outcomes(spark, root + "/outcomes")


IMPRESSION_OUTCOMES_SQL = """
WITH e AS (SELECT *, TRY_CAST(requestdate AS TIMESTAMP) AS ts FROM ad_deliveries WHERE iseffective = 1
           AND regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT i.delivery_id AS impression_id, c.delivery_id AS click_id
FROM (SELECT * FROM e WHERE requestmode = 2 AND ts IS NOT NULL) i
LEFT JOIN (SELECT * FROM e WHERE requestmode = 3) c
  ON i.sessionid = c.sessionid AND c.ts BETWEEN i.ts AND i.ts + INTERVAL 10 MINUTE"""
