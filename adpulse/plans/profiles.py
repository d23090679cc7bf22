"""User keys, per-tagger tags, merged tag weights and dated profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.dictionary import parse_app_dictionary
from adpulse.operators.identity import with_user_key
from adpulse.operators.profiles import encode_profiles, upsert_profiles
from adpulse.operators.taggers import (
    TAGGERS, added_taggers, apply_taggers, event_atoms, lookup_table, resolved_tag, with_located_cell,
)
from adpulse.plans.sql_fragments import (
    CACHE_NAMES_SQL, KEYED_EVENTS_SQL, LATEST_NAMES_SQL, located_sql, non_blank_sql,
    utf16_length_sql,
)
from adpulse.sources.tables import ad_events, read_table

# Date label used when a profile job is run without one.
DEFAULT_PROFILE_DATE = "2026-11-03"


def lookups(spark: SparkSession, data_dir: str) -> dict:
    """The lookup tables of the taggers, read from ``data_dir``."""
    return {
        "apps": parse_app_dictionary(read_table(spark, data_dir, "app_dictionary_lines")),
        "stop_words": read_table(spark, data_dir, "stop_words"),
        "cache": read_table(spark, data_dir, "area_cache"),
    }


def keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events of ``data_dir`` that have a user key, with ``user_key``."""
    return with_user_key(ad_events(spark, data_dir))


# ------------------------------------------------------------------ user keys

def event_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per chosen user key."""
    return keyed_events(spark, data_dir).groupBy("user_key").agg(F.count(F.lit(1)).alias("events"))


def top_devices_by_events(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest user keys and their share of all events."""
    from pyspark.sql import Window

    order = [F.col("events").desc(), F.col("user_key").asc()]
    top = event_user_keys(spark, data_dir).orderBy(*order).limit(n)
    total = ad_events(spark, data_dir).agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    return (
        top.withColumn("_one", F.lit(1)).join(total, "_one")
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "user_key", "events", (F.col("events") / F.col("_total")).alias("share"),
        )
    )


def city_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user keys per (provincename, cityname)."""
    return keyed_events(spark, data_dir).groupBy("provincename", "cityname").agg(
        F.countDistinct("user_key").alias("devices")
    )


# ------------------------------------------------------------------- taggers

def tags_of(spark: SparkSession, data_dir: str, taggers, by_user: bool = False) -> DataFrame:
    """Merged weights of the chosen taggers over the events of ``data_dir``."""
    tables = lookups(spark, data_dir)
    return apply_taggers(keyed_events(spark, data_dir), taggers, by_user=by_user, **tables)


def ad_slot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot-type and slot-name tags per user."""
    return tags_of(spark, data_dir, ("ad_slot",))


def app_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """App tags per user, named from the log or the dictionary."""
    return tags_of(spark, data_dir, ("app",))


def channel_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-platform-provider tags per user."""
    return tags_of(spark, data_dir, ("channel",))


def device_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system, network and carrier tags per user."""
    return tags_of(spark, data_dir, ("device",))


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags per user, without stop words and odd lengths."""
    return tags_of(spark, data_dir, ("keyword",))


def region_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city tags per user."""
    return tags_of(spark, data_dir, ("region",))


def business_area_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area tags per user from the cached areas of their cells."""
    return tags_of(spark, data_dir, ("business_area",))


def user_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven taggers merged into one weighted tag list per user."""
    return tags_of(spark, data_dir, TAGGERS)


def keyword_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users carrying each keyword tag and its total weight."""
    return keyword_tags(spark, data_dir).groupBy("tag").agg(
        F.count(F.lit(1)).alias("users"), F.sum("weight").cast("long").alias("weight")
    )


# ------------------------------------------------------------------ profiles

def profiles_of(weights: DataFrame, store: DataFrame, dt: str) -> DataFrame:
    """The store after upserting the profiles built from ``weights`` for ``dt``."""
    return upsert_profiles(store, encode_profiles(weights, dt), dt)


def user_profiles(spark: SparkSession, data_dir: str, dt: str = DEFAULT_PROFILE_DATE) -> DataFrame:
    """The profile store after upserting every user's full profile for ``dt``."""
    return profiles_of(tags_of(spark, data_dir, TAGGERS, by_user=True),
                       read_table(spark, data_dir, "profile_store"), dt)


def ad_slot_profiles(spark: SparkSession, data_dir: str, dt: str = DEFAULT_PROFILE_DATE) -> DataFrame:
    """The profile store after upserting ad-slot-only profiles for ``dt``."""
    return profiles_of(tags_of(spark, data_dir, ("ad_slot",), by_user=True),
                       read_table(spark, data_dir, "profile_store"), dt)


def tag_user_counts(spark: SparkSession, data_dir: str, dt: str = "2026-10-31") -> DataFrame:
    """Audience size and total weight per tag on one stored date."""
    store = read_table(spark, data_dir, "profile_store").where(F.col("dt") == dt)
    return (
        store.select("tags", F.posexplode("tags").alias("at", "t"))
        # A list that repeats a tag counts once, at the tag's first place.
        .select("t", (F.array_position("tags.tag", F.col("t.tag")) == F.col("at") + 1).alias("first"))
        .groupBy(F.col("t.tag").alias("tag"))
        .agg(F.count_if("first").alias("users"), F.sum("t.weight").cast("long").alias("total_weight"))
    )


def profile_date_diff(spark: SparkSession, data_dir: str, from_dt: str = "2026-10-30",
                      to_dt: str = "2026-10-31") -> DataFrame:
    """Tags each user gained (``added``) or lost (``removed``) between two
    stored dates, from one grouped pass instead of a full outer join."""
    store = read_table(spark, data_dir, "profile_store").where(F.col("dt").isin(from_dt, to_dt))
    pairs = store.select("user_key", "dt", F.explode("tags.tag").alias("tag"))
    sides = pairs.groupBy("user_key", "tag").agg(
        F.max(F.col("dt") == from_dt).alias("_old"), F.max(F.col("dt") == to_dt).alias("_new")
    )
    return sides.where(F.col("_old") != F.col("_new")).select(
        "user_key", "tag", F.when(F.col("_new"), F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


# -------------------------------------------------------------- event export

def event_tags(keyed: DataFrame, apps: DataFrame, stop_words: DataFrame, cache: DataFrame,
               taggers=TAGGERS) -> DataFrame:
    """``(user_key, tags)`` per event: every tag of ``taggers`` for that single
    event, repeats kept, sorted by code point.

    Finished tags stay together in one array, which travels with the event's
    first lookup atom.  Only lookup atoms become rows of their own, and one
    grouping by event number brings them back.
    """
    numbered = with_located_cell(keyed).select(
        "user_key", F.monotonically_increasing_id().alias("_event"),
        F.transform(event_atoms(taggers, finished=True), lambda atom: atom["a"]).alias("finished"),
        event_atoms(taggers, finished=False).alias("atoms"))
    atoms = numbered.select("_event", "user_key", "finished", F.posexplode_outer("atoms").alias("at", "atom")).select(
        "_event", "user_key", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("finished")).alias("finished"),
        F.col("atom.kind").alias("kind"), F.col("atom.a").alias("a"))
    found = atoms.join(lookup_table(apps, stop_words, cache, added_taggers(taggers)), ["kind", "a"], "left")
    tags = F.concat(F.first("finished", ignorenulls=True), F.collect_list(resolved_tag()))
    return found.groupBy("_event", "user_key").agg(F.sort_array(tags).alias("tags")).select("user_key", "tags")


def event_tags_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event tag lists of the identified events of ``data_dir``."""
    return event_tags(keyed_events(spark, data_dir), **lookups(spark, data_dir))


# ------------------------------------------------------------- reference SQL

_KEYED = f"({KEYED_EVENTS_SQL})"

AD_SLOT_EMISSIONS_SQL = f"""
SELECT user_key, tag FROM (SELECT user_key, unnest([
  CASE WHEN coalesce(adspacetype, 0) >= 0 THEN 'LC' || CASE WHEN coalesce(adspacetype, 0) < 10 THEN '0'
       ELSE '' END || CAST(coalesce(adspacetype, 0) AS VARCHAR) END,
  CASE WHEN {non_blank_sql('adspacetypename')} THEN 'LN' || adspacetypename END]) AS tag FROM {_KEYED})
WHERE tag IS NOT NULL"""

APP_EMISSIONS_SQL = f"""
SELECT e.user_key, CASE WHEN e.appname IS NULL OR e.appname = ' ' THEN 'APP' || coalesce(n.appname, 'null')
                        ELSE 'APP' || e.appname END AS tag
FROM {_KEYED} e LEFT JOIN ({LATEST_NAMES_SQL}) n ON e.appid = n.appid"""

CHANNEL_EMISSIONS_SQL = f"""
SELECT user_key, 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR) AS tag FROM {_KEYED}"""

DEVICE_EMISSIONS_SQL = f"""
SELECT user_key, unnest([
  CASE coalesce(client, 0) WHEN 1 THEN 'Android D00010001' WHEN 2 THEN 'IOS D00010002'
       WHEN 3 THEN 'WinPhone D00010003' ELSE '其他 D00010004' END,
  CASE coalesce(networkmannerid, 0) WHEN 1 THEN 'WIFI D00020001' WHEN 2 THEN '4G D00020002'
       WHEN 3 THEN '3G D00020003' WHEN 4 THEN '2G D00020004' ELSE 'D00020005' END,
  CASE coalesce(ispid, 0) WHEN 1 THEN '移 动 D00030001' WHEN 2 THEN '联 通 D00030002 '
       WHEN 3 THEN '电 信 D00030003' ELSE 'D00030004' END]) AS tag
FROM {_KEYED}"""

KEYWORD_EMISSIONS_SQL = f"""
SELECT user_key, 'K' || piece AS tag FROM (
  SELECT user_key, unnest(string_split(coalesce(keywords, ''), '|')) AS piece FROM {_KEYED})
WHERE {utf16_length_sql('piece')} BETWEEN 3 AND 8 AND piece NOT IN (SELECT word FROM stop_words)"""

REGION_EMISSIONS_SQL = f"""
SELECT user_key, unnest(['ZP' || coalesce(provincename, 'null'), 'ZC' || coalesce(cityname, 'null')]) AS tag
FROM {_KEYED}"""

BUSINESS_AREA_EMISSIONS_SQL = f"""
SELECT e.user_key, c.name AS tag FROM ({located_sql(_KEYED)}) e JOIN ({CACHE_NAMES_SQL}) c USING (geohash)"""

ALL_EMISSIONS_SQL = "\nUNION ALL\n".join([
    AD_SLOT_EMISSIONS_SQL, APP_EMISSIONS_SQL, CHANNEL_EMISSIONS_SQL, DEVICE_EMISSIONS_SQL,
    KEYWORD_EMISSIONS_SQL, REGION_EMISSIONS_SQL, BUSINESS_AREA_EMISSIONS_SQL,
])


def _weights(emissions: str) -> str:
    return f"SELECT user_key, tag, count(*) AS weight FROM ({emissions}) GROUP BY ALL"


AD_SLOT_TAGS_SQL = _weights(AD_SLOT_EMISSIONS_SQL)
APP_TAGS_SQL = _weights(APP_EMISSIONS_SQL)
CHANNEL_TAGS_SQL = _weights(CHANNEL_EMISSIONS_SQL)
DEVICE_TAGS_SQL = _weights(DEVICE_EMISSIONS_SQL)
KEYWORD_TAGS_SQL = _weights(KEYWORD_EMISSIONS_SQL)
REGION_TAGS_SQL = _weights(REGION_EMISSIONS_SQL)
BUSINESS_AREA_TAGS_SQL = _weights(BUSINESS_AREA_EMISSIONS_SQL)
USER_TAG_WEIGHTS_SQL = _weights(ALL_EMISSIONS_SQL)

EVENT_USER_KEYS_SQL = f"SELECT user_key, count(*) AS events FROM {_KEYED} GROUP BY ALL"

CITY_UNIQUE_DEVICES_SQL = f"""
SELECT provincename, cityname, count(DISTINCT user_key) AS devices FROM {_KEYED} GROUP BY ALL"""

TOP_DEVICES_BY_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_key) AS INTEGER) AS rank, user_key, events,
       events / (SELECT count(*) FROM ad_events) AS share
FROM ({EVENT_USER_KEYS_SQL}) ORDER BY events DESC, user_key LIMIT 20"""

KEYWORD_POPULARITY_SQL = f"""
SELECT tag, count(*) AS users, sum(weight)::BIGINT AS weight FROM ({KEYWORD_TAGS_SQL}) GROUP BY tag"""


def _profiles_sql(weights: str, dt: str) -> str:
    return f"""
WITH new AS (
  SELECT user_key, '{dt}' AS dt, list({{'tag': tag, 'weight': weight}} ORDER BY tag) AS tags,
         string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS encoded
  FROM ({weights}) GROUP BY user_key)
SELECT user_key, dt, tags, encoded FROM profile_store s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.user_key = s.user_key AND n.dt = s.dt)
UNION ALL SELECT user_key, dt, tags, encoded FROM new"""


USER_PROFILES_SQL = _profiles_sql(USER_TAG_WEIGHTS_SQL, DEFAULT_PROFILE_DATE)
AD_SLOT_PROFILES_SQL = _profiles_sql(AD_SLOT_TAGS_SQL, DEFAULT_PROFILE_DATE)

TAG_USER_COUNTS_SQL = """
SELECT t.tag, count(*) AS users, sum(t.weight)::BIGINT AS total_weight
FROM (SELECT unnest(tags) AS t FROM profile_store WHERE dt = '2026-10-31') GROUP BY t.tag"""

PROFILE_DATE_DIFF_SQL = """
WITH a AS (SELECT DISTINCT user_key, unnest(tags).tag AS tag FROM profile_store WHERE dt = '2026-10-30'),
     b AS (SELECT DISTINCT user_key, unnest(tags).tag AS tag FROM profile_store WHERE dt = '2026-10-31')
SELECT user_key, tag, 'removed' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT user_key, tag, 'added' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM a)"""

EVENT_TAG_EXPORT_SQL = f"""
WITH ev AS (SELECT row_number() OVER () AS ev, * FROM {_KEYED}),
e AS (SELECT ev, user_key, unnest([
  CASE WHEN coalesce(adspacetype, 0) >= 0 THEN 'LC' || CASE WHEN coalesce(adspacetype, 0) < 10 THEN '0'
       ELSE '' END || CAST(coalesce(adspacetype, 0) AS VARCHAR) END,
  CASE WHEN {non_blank_sql('adspacetypename')} THEN 'LN' || adspacetypename END,
  'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR),
  CASE coalesce(client, 0) WHEN 1 THEN 'Android D00010001' WHEN 2 THEN 'IOS D00010002'
       WHEN 3 THEN 'WinPhone D00010003' ELSE '其他 D00010004' END,
  CASE coalesce(networkmannerid, 0) WHEN 1 THEN 'WIFI D00020001' WHEN 2 THEN '4G D00020002'
       WHEN 3 THEN '3G D00020003' WHEN 4 THEN '2G D00020004' ELSE 'D00020005' END,
  CASE coalesce(ispid, 0) WHEN 1 THEN '移 动 D00030001' WHEN 2 THEN '联 通 D00030002 '
       WHEN 3 THEN '电 信 D00030003' ELSE 'D00030004' END,
  'ZP' || coalesce(provincename, 'null'), 'ZC' || coalesce(cityname, 'null')]) AS tag FROM ev
  UNION ALL
  SELECT ev.ev, ev.user_key, CASE WHEN ev.appname IS NULL OR ev.appname = ' ' THEN 'APP' || coalesce(n.appname, 'null')
                        ELSE 'APP' || ev.appname END FROM ev LEFT JOIN ({LATEST_NAMES_SQL}) n ON ev.appid = n.appid
  UNION ALL
  SELECT ev, user_key, 'K' || piece FROM (
    SELECT ev, user_key, unnest(string_split(coalesce(keywords, ''), '|')) AS piece FROM ev)
  WHERE {utf16_length_sql('piece')} BETWEEN 3 AND 8 AND piece NOT IN (SELECT word FROM stop_words)
  UNION ALL
  SELECT l.ev, l.user_key, c.name FROM ({located_sql('ev')}) l JOIN ({CACHE_NAMES_SQL}) c USING (geohash))
SELECT user_key, list(tag ORDER BY tag) AS tags FROM e WHERE tag IS NOT NULL GROUP BY ev, user_key"""
