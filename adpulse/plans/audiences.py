"""Who sees the ads: reach per advertiser, faded current profiles, and users
who resemble those that click."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.identity import with_user_key
from adpulse.operators.taggers import TAGGERS
from adpulse.plans.journeys import advertiser, shown
from adpulse.plans.profiles import DEFAULT_PROFILE_DATE, USER_TAG_WEIGHTS_SQL, keyed_events, tags_of
from adpulse.plans.sql_fragments import KEYED_EVENTS_SQL
from adpulse.plans.reports import request_day
from adpulse.session import fresh_dir, shared_dir
from adpulse.sources.tables import ad_events, read_table


def advertiser_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each advertiser by the number of its effective impressions they
    saw (``exposures``).  An impression without an advertiser counts under 0."""
    shown = keyed_events(spark, data_dir).where((F.col("requestmode") == 2) & (F.col("iseffective") == 1))
    per_user = (shown.groupBy(F.coalesce("advertisersid", F.lit(0)).alias("advertisersid"), "user_key")
                .agg(F.count(F.lit(1)).alias("exposures")))
    return per_user.groupBy("advertisersid", "exposures").agg(F.count(F.lit(1)).alias("users"))


# ------------------------------------------------------------ reach by sketch

# A sketch keeps up to 2^14 hashed users.  Its standard error is 0.8% of the people
# counted, and for an overlap 0.8% of those who saw at least one of the two.
SKETCH_LOG_SIZE = 14
REACH_SCHEMA = "advertisersid int, users binary, request_day string"


def daily_reach(events: DataFrame) -> DataFrame:
    """``(advertisersid, users, request_day)``: a theta sketch of the users who saw
    the advertiser on that day.  Sketches merge before the shuffle, so a busy
    advertiser sends one small row per task."""
    days = with_user_key(events).where(shown()).select(
        advertiser(), "user_key", request_day(F.col("requestdate")).alias("request_day"))
    return days.where(F.col("request_day").isNotNull()).groupBy("advertisersid", "request_day").agg(
        F.theta_sketch_agg("user_key", SKETCH_LOG_SIZE).alias("users")).select("advertisersid", "users", "request_day")


def store_daily_reach(events: DataFrame, path: str) -> None:
    """Writes the daily sketches to the table at ``path``; days that ``events``
    hold replace their earlier sketches, and other days stay."""
    (daily_reach(events).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("request_day").parquet(path))


def read_daily_reach(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily sketches; days stay text."""
    return spark.read.schema(REACH_SCHEMA).parquet(path)


def reach_between(sketches: DataFrame, from_day: str, to_day: str, chosen: int) -> DataFrame:
    """How many people each advertiser reached from ``from_day`` to ``to_day``, and
    how many of them the ``chosen`` advertiser reached too."""
    merged = (sketches.where(F.col("request_day").between(from_day, to_day)).groupBy("advertisersid")
              .agg(F.theta_union_agg("users", SKETCH_LOG_SIZE).alias("users")))
    # One row at most, so it is sent to every task.
    other = merged.where(F.col("advertisersid") == chosen).select(F.col("users").alias("others"), F.lit(True).alias("found"))
    paired = merged.withColumn("found", F.lit(True)).join(F.broadcast(other), "found", "left")
    both = F.theta_sketch_estimate(F.theta_intersection("users", "others"))
    return paired.select("advertisersid", F.theta_sketch_estimate("users").cast("double").alias("reach"),
                         F.coalesce(both, F.lit(0)).cast("double").alias("shared"))


def advertiser_reach(spark: SparkSession, data_dir: str, from_day: str = "2026-11-01", to_day: str = "2026-11-07",
                     chosen: int = 101) -> DataFrame:
    """Stores the daily sketches of the log in a new table below the shared scratch
    folder and answers one period from them."""
    path = fresh_dir(spark, "daily-reach")
    store_daily_reach(ad_events(spark, data_dir), path)
    return reach_between(read_daily_reach(spark, path), from_day, to_day, chosen)


# ----------------------------------------------------------- faded profiles

DAILY_KEEP = 0.9


def faded_profiles(store: DataFrame, as_of: str, keep: float = DAILY_KEEP) -> DataFrame:
    """``(user_key, tag, weight)`` over all stored dates up to ``as_of``; a
    weight loses ``1 - keep`` of itself per day.  Rows whose ``dt`` is no
    calendar date are left out, and so are entries without a tag or weight."""
    age = F.date_diff(F.lit(as_of).cast("date"), stored_day(F.col("dt")))
    entries = store.select("user_key", age.alias("age"), F.explode("tags").alias("t")).where(F.col("age") >= 0)
    kept = entries.where(F.col("t.tag").isNotNull() & F.col("t.weight").isNotNull())
    return kept.groupBy("user_key", F.col("t.tag").alias("tag")).agg(
        F.sum(F.col("t.weight") * F.pow(F.lit(float(keep)), F.col("age"))).alias("weight"))


def current_user_profiles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_PROFILE_DATE,
                          keep: float = DAILY_KEEP) -> DataFrame:
    """One current profile per user from all stored dates, older interests faded."""
    return faded_profiles(read_table(spark, data_dir, "profile_store"), as_of, keep)


def stored_day(dt: Column) -> Column:
    """The calendar date that a profile's label names, NULL for other labels."""
    return F.when(dt.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), dt.try_cast("date"))


def tag_runs(store: DataFrame) -> DataFrame:
    """``(user_key, tag, valid_from, valid_to, weight)``: the unbroken runs of days
    on which a user's stored profile has a tag.

    Days of one run all lie equally far from their place in the user's list of days
    for that tag.  A window holds one row per date, however many events there were.
    """
    entries = store.select("user_key", stored_day(F.col("dt")).alias("day"), F.explode("tags").alias("t")).where(
        F.col("day").isNotNull() & F.col("t.tag").isNotNull() & F.col("t.weight").isNotNull())
    days = entries.groupBy("user_key", F.col("t.tag").alias("tag"), "day").agg(F.sum("t.weight").alias("weight"))
    place = F.row_number().over(Window.partitionBy("user_key", "tag").orderBy("day"))
    return days.withColumn("run", F.date_sub("day", place)).groupBy("user_key", "tag", "run").agg(
        F.min("day").cast("string").alias("valid_from"), F.max("day").cast("string").alias("valid_to"),
        F.sum("weight").cast("long").alias("weight")).drop("run")


def tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For how long each user kept each tag over the stored profile dates."""
    return tag_runs(read_table(spark, data_dir, "profile_store"))


# -------------------------------------------------------- tags that go together

def common_tag_sets(weights: DataFrame, min_share: float) -> DataFrame:
    """``(tags, users, lift)``: pairs and triples of tags that at least
    ``min_share`` of all users carry together.

    ``weights`` has unique ``(user_key, tag)`` rows.  A set can only be common if
    all its tags are, so each user is reduced to the common ones, of which there are
    at most the mean number of tags per user divided by ``min_share``.  Users with
    equal reduced sets are counted as one row, and triples are only formed where all
    three pairs are common.
    """
    total = weights.agg(F.countDistinct("user_key").alias("n")).first().n
    least = min_share * total
    singles = (weights.groupBy("tag").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least)
               .checkpoint())
    sets = (weights.join(singles.select("tag"), "tag").groupBy("user_key").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
            .groupBy("tags").agg(F.count(F.lit(1)).alias("n")).checkpoint())

    def counted(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("tags").agg(F.sum("n").alias("users")).where(F.col("users") >= least)

    # Each tag is paired with those after it; a pair goes on with the tags after both.
    heads = sets.select("n", "tags", F.posexplode("tags").alias("at", "a"))
    after = heads.select("n", "a", F.slice("tags", F.col("at") + 2, F.size("tags")).alias("rest"))
    pairs = counted(after.select("n", F.explode(F.transform("rest", lambda b: F.array("a", b))).alias("tags"))).checkpoint()
    partners = pairs.groupBy(F.col("tags")[0].alias("a")).agg(F.collect_set(F.col("tags")[1]).alias("common"))
    # Only tags that are common beside the first one can be second or third.
    kept = after.join(partners, "a").select("n", "a", F.array_intersect("rest", "common").alias("rest"))
    seconds = kept.select("n", "a", "rest", F.posexplode("rest").alias("at", "b"))
    triples = counted(seconds.select("n", F.explode(F.transform(
        F.slice("rest", F.col("at") + 2, F.size("rest")), lambda c: F.array("a", "b", c))).alias("tags")))
    found = pairs.unionByName(triples)
    shares = found.select("tags", "users", F.explode("tags").alias("tag")).join(singles.select("tag", F.col("users").alias("own")), "tag")
    return shares.groupBy("tags", "users").agg(
        (F.first("users") / total / F.product(F.col("own") / total)).alias("lift")).select("tags", "users", "lift")


def tag_associations(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Pairs and triples of tags that many users share, and whether they occur
    together more often than by chance (``lift`` above 1)."""
    shared_dir(spark)
    weights = tags_of(spark, data_dir, TAGGERS).select("user_key", "tag").checkpoint()
    return common_tag_sets(weights, min_share)


# -------------------------------------------------------------- look-alikes

def resemblance(weights: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(user_key, score)`` for every user outside ``seeds``: the cosine
    between the user's tag weights and the mean of the seed users' vectors.

    ``weights`` has unique ``(user_key, tag)`` rows and ``seeds`` unique
    ``user_key`` rows.  Vectors are scaled to length 1 first, so each seed user
    counts alike.  Without seeds there are no rows.
    """
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight").cast("double")).over(Window.partitionBy("user_key")))
    # Written once: the seed profile and the scores both read the vectors.
    vectors = (weights.withColumn("part", F.col("weight") / length)
               .join(seeds.select("user_key", F.lit(True).alias("seed")), "user_key", "left")
               .select("user_key", "tag", "part", "seed").checkpoint())
    profile = vectors.where("seed").groupBy("tag").agg(F.sum("part").alias("pull"))
    profile_length = profile.agg(F.sqrt(F.sum(F.col("pull") * F.col("pull")))).scalar()
    along = (vectors.where(F.col("seed").isNull()).join(profile, "tag", "left")
             .groupBy("user_key").agg(F.coalesce(F.sum(F.col("part") * F.col("pull")), F.lit(0.0)).alias("along")))
    return (along.select("user_key", F.least(F.col("along") / profile_length, F.lit(1.0)).alias("score"),
                         profile_length.alias("length"))
            .where(F.col("length").isNotNull()).drop("length"))


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user without an effective click, scored by how closely their tags
    resemble those of the users who clicked."""
    shared_dir(spark)
    clicks = keyed_events(spark, data_dir).where((F.col("requestmode") == 3) & (F.col("iseffective") == 1))
    return resemblance(tags_of(spark, data_dir, TAGGERS, by_user=True), clicks.select("user_key").distinct())


# ------------------------------------------------------------- reference SQL

ADVERTISER_FREQUENCY_SQL = f"""
SELECT advertisersid, exposures, count(*) AS users FROM (
  SELECT coalesce(advertisersid, 0) AS advertisersid, user_key, count(*) AS exposures
  FROM ({KEYED_EVENTS_SQL}) WHERE requestmode = 2 AND iseffective = 1 GROUP BY ALL)
GROUP BY ALL"""

CURRENT_USER_PROFILES_SQL = f"""
SELECT user_key, t.tag AS tag, sum(t.weight * pow({DAILY_KEEP}, date_diff('day', day, DATE '{DEFAULT_PROFILE_DATE}'))) AS weight
FROM (SELECT user_key, unnest(tags) AS t,
             CASE WHEN regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(dt AS DATE) END AS day
      FROM profile_store)
WHERE day <= DATE '{DEFAULT_PROFILE_DATE}' AND t.tag IS NOT NULL AND t.weight IS NOT NULL
GROUP BY ALL"""

LOOKALIKE_AUDIENCE_SQL = f"""
WITH weights AS ({USER_TAG_WEIGHTS_SQL}),
vectors AS (SELECT user_key, tag, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_key)) AS part FROM weights),
seeds AS (SELECT DISTINCT user_key FROM ({KEYED_EVENTS_SQL}) WHERE requestmode = 3 AND iseffective = 1),
profile AS (SELECT tag, sum(part) AS pull FROM vectors WHERE user_key IN (SELECT user_key FROM seeds) GROUP BY tag)
SELECT v.user_key, least(coalesce(sum(part * pull), 0) / (SELECT sqrt(sum(pull * pull)) FROM profile), 1.0) AS score
FROM vectors v LEFT JOIN profile USING (tag)
WHERE v.user_key NOT IN (SELECT user_key FROM seeds) AND EXISTS (SELECT 1 FROM seeds)
GROUP BY v.user_key"""

TAG_HISTORY_SQL = """
WITH entries AS (SELECT user_key, TRY_CAST(dt AS DATE) AS day, unnest(tags) AS t FROM profile_store
                 WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
days AS (SELECT user_key, t.tag AS tag, day, sum(t.weight) AS weight FROM entries
         WHERE day IS NOT NULL AND t.tag IS NOT NULL AND t.weight IS NOT NULL GROUP BY ALL),
starts AS (SELECT *, coalesce(day - lag(day) OVER w > 1, true) AS starts FROM days WINDOW w AS (PARTITION BY user_key, tag ORDER BY day)),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_key, tag ORDER BY day ROWS UNBOUNDED PRECEDING) AS run FROM starts)
SELECT user_key, tag, min(day)::VARCHAR AS valid_from, max(day)::VARCHAR AS valid_to, sum(weight)::BIGINT AS weight
FROM runs GROUP BY user_key, tag, run"""

TAG_ASSOCIATIONS_SQL = f"""
WITH w AS ({USER_TAG_WEIGHTS_SQL}), total AS (SELECT count(DISTINCT user_key) AS n FROM w),
single AS (SELECT tag, count(*) AS users FROM w GROUP BY tag HAVING count(*) >= 0.05 * (SELECT n FROM total)),
c AS (SELECT user_key, tag FROM w WHERE tag IN (SELECT tag FROM single)),
pairs AS (SELECT a.tag AS a, b.tag AS b, count(*) AS users FROM c a JOIN c b ON a.user_key = b.user_key AND a.tag < b.tag
          GROUP BY ALL HAVING count(*) >= 0.05 * (SELECT n FROM total)),
triples AS (SELECT x.tag AS a, y.tag AS b, z.tag AS c, count(*) AS users
            FROM c x JOIN c y ON x.user_key = y.user_key AND x.tag < y.tag JOIN c z ON z.user_key = y.user_key AND y.tag < z.tag
            GROUP BY ALL HAVING count(*) >= 0.05 * (SELECT n FROM total))
SELECT [a, b] AS tags, p.users, p.users * n / s.users / t.users AS lift
FROM pairs p, total, single s, single t WHERE s.tag = a AND t.tag = b
UNION ALL SELECT [a, b, c], p.users, p.users * n * n / s.users / t.users / u.users
FROM triples p, total, single s, single t, single u WHERE s.tag = a AND t.tag = b AND u.tag = c"""

# The exact numbers; the query's are estimates.
EXACT_ADVERTISER_REACH_SQL = f"""
WITH seen AS (SELECT DISTINCT coalesce(advertisersid, 0) AS advertisersid, user_key FROM ({KEYED_EVENTS_SQL})
              WHERE requestmode = 2 AND iseffective = 1
                AND regexp_matches(requestdate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND substr(requestdate, 1, 10) BETWEEN '2026-11-01' AND '2026-11-07')
SELECT advertisersid, count(*) AS reach,
       count_if(user_key IN (SELECT user_key FROM seen WHERE advertisersid = 101)) AS shared
FROM seen GROUP BY ALL"""
