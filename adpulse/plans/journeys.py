"""What a user did over time: visits, the ad seen before a click, requests that led
to an impression, and advertisers shown too often.

One device may send a third of the log.  No step here gathers all events of a user
in one task: events are first grouped by user and stretch of time, and only one
summary per stretch goes on to the steps that look across stretches.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.times import request_second, request_text
from adpulse.operators.funnel import measure_conditions
from adpulse.operators.identity import with_user_key
from adpulse.plans.sql_fragments import KEYED_EVENTS_SQL
from adpulse.sources.tables import ad_events

HALF_HOUR = 1800
HOUR = 3600
DAY = 86400


def timed_events(events: DataFrame) -> DataFrame:
    """The events that have a user key and a request time, with ``user_key`` and
    the time in seconds as ``at``."""
    return with_user_key(events).withColumn("at", request_second(F.col("requestdate"))).where(F.col("at").isNotNull())


def shown() -> Column:
    """Whether the row is an effective impression."""
    return (F.col("requestmode") == 2) & (F.col("iseffective") == 1)


def clicked() -> Column:
    """Whether the row is an effective click."""
    return (F.col("requestmode") == 3) & (F.col("iseffective") == 1)


def advertiser() -> Column:
    """The advertiser's ID; an event without one counts under 0."""
    return F.coalesce(F.col("advertisersid"), F.lit(0)).alias("advertisersid")


# -------------------------------------------------------------------- visits

def visit_parts(events: DataFrame) -> DataFrame:
    """One row per user and half-hour of the clock that holds events.

    Two events of one half-hour are less than 30 minutes apart, so they always
    belong to the same visit.  Parts of the same half-hour can be merged again,
    which lets a stream store them batch by batch.
    """
    rules = measure_conditions("sql")
    return timed_events(events).groupBy("user_key", F.floor(F.col("at") / HALF_HOUR).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(rules["impressions"]).alias("impressions"), F.count_if(rules["clicks"]).alias("clicks"))


def visits_of(parts: DataFrame) -> DataFrame:
    """Joins parts into visits: a new one starts after 30 minutes of silence."""
    def totals():
        return [F.sum(c).cast("long").alias(c) for c in ("events", "impressions", "clicks")]

    slots = parts.groupBy("user_key", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), *totals())
    in_order = Window.partitionBy("user_key").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= HALF_HOUR, F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(in_order))
    return numbered.groupBy("user_key", "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"), *totals()) \
        .select("user_key", request_text(F.col("first")).alias("started"), request_text(F.col("last")).alias("ended"),
                "events", "impressions", "clicks")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits, with their events, impressions and clicks."""
    return visits_of(visit_parts(ad_events(spark, data_dir)))


# --------------------------------------------------------------- attribution

def latest_before(rows: DataFrame, keys: list, time: str, found: Column, stretch: int = HOUR) -> DataFrame:
    """Adds ``latest``: the greatest ``found`` of the rows of the same ``keys``
    at or before the row's own time, NULL without one.

    ``found`` is a struct that begins with the time, or NULL where the row offers
    nothing.  Within a stretch of time the rows are ordered together and the value
    is carried forward.  What earlier stretches offer is one value for each.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col(time) / stretch)).withColumn("_found", found)
    inside = Window.partitionBy(*keys, "_stretch").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(*keys, "_stretch").agg(F.max("_found").alias("_own")) \
        .select(*keys, "_stretch", F.max("_own").over(before).alias("_earlier"))
    carried = rows.withColumn("_inside", F.max("_found").over(inside))
    return carried.join(earlier, [*keys, "_stretch"]) \
        .withColumn("latest", F.coalesce("_inside", "_earlier")).drop("_stretch", "_found", "_inside", "_earlier")


def credited_clicks(events: DataFrame) -> DataFrame:
    """One row per effective click with its user's latest impression at or before
    it.  Of impressions at the same second, the smallest advertiser ID counts."""
    rows = timed_events(events).where(shown() | clicked()).select(
        "user_key", "sessionid", "at", clicked().alias("is_click"), advertiser())
    seen = F.struct("at", (-F.col("advertisersid").cast("long")).alias("rank"))
    return latest_before(rows, ["user_key"], "at", F.when(~F.col("is_click"), seen)).where("is_click").select(
        "user_key", "sessionid", request_text(F.col("at")).alias("clicked_at"),
        request_text(F.col("latest.at")).alias("impression_at"), (-F.col("latest.rank")).cast("int").alias("advertisersid"))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits every click to the advertiser whose ad its user saw last."""
    return credited_clicks(ad_events(spark, data_dir))


# ---------------------------------------------------------------------- fill

def filled_requests(events: DataFrame, within: int = HALF_HOUR) -> DataFrame:
    """Ad requests per app, and how many of them the same user's next impression
    follows within ``within`` seconds.

    An interval join over stretches of that length: an impression can only fill
    requests of its own stretch or the one before, so it is put in both.  Requests
    and impressions of the same second are merged first.
    """
    timed = timed_events(events)
    stretch = F.floor(F.col("at") / within)
    requests = (timed.where((F.col("requestmode") == 1) & (F.col("processnode") >= 3))
                .groupBy("user_key", "at", "appid").agg(F.count(F.lit(1)).alias("n"))
                .select("user_key", stretch.alias("stretch"), "at", "appid", "n"))
    impressions = (timed.where(shown()).select("user_key", "at").distinct()
                   .select("user_key", F.explode(F.array(stretch - 1, stretch)).alias("stretch"), "at"))
    # Latest first, so that each row sees the earliest impression from its time on.
    onwards = Window.partitionBy("user_key", "stretch").orderBy(F.col("at").desc()) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.min(F.when(F.col("n").isNull(), F.col("at"))).over(onwards)
    met = requests.unionByName(impressions, allowMissingColumns=True).withColumn("next", following)
    return met.where(F.col("n").isNotNull()).groupBy("appid").agg(
        F.sum("n").cast("long").alias("requests"),
        F.sum(F.when(F.col("next") - F.col("at") <= within, F.col("n")).otherwise(0)).cast("long").alias("filled"))


def request_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad requests per app, and those filled within half an hour."""
    return filled_requests(ad_events(spark, data_dir))


# -------------------------------------------------------------- frequency caps

def impression_peaks(events: DataFrame, within: int = DAY) -> DataFrame:
    """The most impressions of an advertiser that a user saw within any ``within``
    seconds, and when the earliest such stretch begins.

    A window of this length touches two stretches of the calendar, so impressions
    go to their own and the one before.  How many fall into a window is the
    running total at its end less the one at its start.
    """
    seconds = (timed_events(events).where(shown()).groupBy(advertiser(), "user_key", "at")
               .agg(F.count(F.lit(1)).alias("n")))
    own = F.floor(F.col("at") / within)
    # Each impression counts from its time on; it opens a window in its own stretch,
    # which is read off once just before it begins and once just before it ends.
    uses = F.array(
        F.struct(own.alias("stretch"), F.col("at").alias("time"), F.col("n"), F.lit(-1).alias("sign"), F.col("at").alias("start")),
        F.struct((own - 1).alias("stretch"), F.col("at").alias("time"), F.col("n"), F.lit(0).alias("sign"), F.col("at").alias("start")),
        F.struct(own.alias("stretch"), (F.col("at") + within).alias("time"), F.lit(0).cast("long").alias("n"),
                 F.lit(1).alias("sign"), F.col("at").alias("start")))
    pair = ["advertisersid", "user_key"]
    before = Window.partitionBy(*pair, "stretch").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    totals = seconds.select(*pair, F.inline(uses)).withColumn("total", F.coalesce(F.sum("n").over(before), F.lit(0)))
    windows = totals.where(F.col("sign") != 0).groupBy(*pair, "stretch", "start").agg(
        F.sum(F.col("sign") * F.col("total")).alias("held"))
    return windows.groupBy(*pair).agg(F.max(F.struct("held", (-F.col("start")).alias("begins"))).alias("peak")).select(
        *pair, F.col("peak.held").alias("peak"), request_text(-F.col("peak.begins")).alias("peak_start"))


def frequency_cap_breaches(spark: SparkSession, data_dir: str, cap: int = 3) -> DataFrame:
    """Users who saw an advertiser more than ``cap`` times within 24 hours."""
    return impression_peaks(ad_events(spark, data_dir)).where(F.col("peak") > cap)


# ------------------------------------------------------------- reference SQL

TIMED_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN TRY_CAST(requestdate AS TIMESTAMP) END AS ts FROM ({KEYED_EVENTS_SQL}))
WHERE ts IS NOT NULL"""

USER_SESSIONS_SQL = f"""
WITH e AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS starts
           FROM ({TIMED_EVENTS_SQL}) WINDOW w AS (PARTITION BY user_key ORDER BY ts)),
v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_key, strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS started, strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS ended,
       count(*) AS events, count_if(requestmode = 2 AND coalesce(iseffective, 0) = 1) AS impressions,
       count_if(requestmode = 3 AND coalesce(iseffective, 0) = 1) AS clicks
FROM v GROUP BY user_key, visit"""

LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH e AS ({TIMED_EVENTS_SQL}),
shown AS (SELECT user_key, ts, min(coalesce(advertisersid, 0)) AS advertisersid FROM e
          WHERE requestmode = 2 AND iseffective = 1 GROUP BY ALL)
SELECT c.user_key, c.sessionid, c.requestdate AS clicked_at,
       strftime(s.ts, '%Y-%m-%d %H:%M:%S') AS impression_at, s.advertisersid
FROM (SELECT * FROM e WHERE requestmode = 3 AND iseffective = 1) c
ASOF LEFT JOIN shown s ON c.user_key = s.user_key AND c.ts >= s.ts"""

REQUEST_FILL_SQL = f"""
WITH e AS ({TIMED_EVENTS_SQL}),
shown AS (SELECT DISTINCT user_key, ts FROM e WHERE requestmode = 2 AND iseffective = 1)
SELECT r.appid, count(*) AS requests, count_if(coalesce(s.ts <= r.ts + INTERVAL 30 MINUTE, false)) AS filled
FROM (SELECT * FROM e WHERE requestmode = 1 AND processnode >= 3) r
ASOF LEFT JOIN shown s ON r.user_key = s.user_key AND r.ts <= s.ts
GROUP BY r.appid"""

FREQUENCY_CAP_BREACHES_SQL = f"""
WITH held AS (
  SELECT coalesce(advertisersid, 0) AS advertisersid, user_key, ts, count(*) OVER (
    PARTITION BY coalesce(advertisersid, 0), user_key ORDER BY ts
    RANGE BETWEEN CURRENT ROW AND INTERVAL '23 hours 59 minutes 59 seconds' FOLLOWING) AS n
  FROM ({TIMED_EVENTS_SQL}) WHERE requestmode = 2 AND iseffective = 1)
SELECT advertisersid, user_key, max(n) AS peak, strftime(arg_min(ts, (-n, ts)), '%Y-%m-%d %H:%M:%S') AS peak_start
FROM held GROUP BY ALL HAVING max(n) > 3"""
