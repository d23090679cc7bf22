import pytest

from pyspark.sql import functions as F

from adpulse.plans import audiences as A
from adpulse.plans import deliveries as D
from adpulse.schema import USER_KEY_COLUMNS
from tests.oracle import assert_same, duck, rows_of

CASES = [
    (A.advertiser_frequency, A.ADVERTISER_FREQUENCY_SQL),
    (A.current_user_profiles, A.CURRENT_USER_PROFILES_SQL),
    (A.lookalike_audience, A.LOOKALIKE_AUDIENCE_SQL),
    (A.tag_history, A.TAG_HISTORY_SQL),
    (A.tag_associations, A.TAG_ASSOCIATIONS_SQL),
    (D.click_validation, D.CLICK_VALIDATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_query_matches_sql(spark, data_root, folder, query, sql):
    d = f"{data_root}/{folder}"
    assert_same(query(spark, d), duck(d), sql)


def test_older_weights_fade(spark):
    store = spark.createDataFrame([
        ("u", "2026-11-03", [("a", 2), (None, 9), ("b", None)]), ("u", "2026-11-01", [("a", 4), ("c", 8)]),
        ("u", "2026-11-04", [("a", 100)]), ("u", "2026-02-30", [("a", 100)]), ("u", "latest", [("a", 100)]),
    ], "user_key string, dt string, tags array<struct<tag:string,weight:bigint>>")
    assert rows_of(A.faded_profiles(store, "2026-11-03", 0.5)) == [("u", "a", 3.0), ("u", "c", 2.0)]
    assert rows_of(A.faded_profiles(store, "2026-11-03", 1)) == [("u", "a", 6.0), ("u", "c", 8.0)]


def test_resemblance_to_seed_users(spark):
    weights = spark.createDataFrame(
        [("s", "x", 3), ("s", "y", 4), ("same", "x", 30), ("same", "y", 40), ("part", "x", 7), ("other", "z", 1)],
        "user_key string, tag string, weight bigint")
    seeds = spark.createDataFrame([("s",)], "user_key string")
    assert rows_of(A.resemblance(weights, seeds)) == [("other", 0.0), ("part", 0.6), ("same", 1.0)]
    assert A.resemblance(weights, seeds.limit(0)).count() == 0


def test_click_verdicts(spark):
    # (delivery_id, sessionid, requestmode, iseffective)
    rows = [(1, "a", 3, 1), (2, "a", 2, 1), (3, "a", 3, 1), (4, "b", 3, 1), (5, "b", 2, 0), (6, "b", 3, 1),
            (7, "c", 2, 1), (8, "c", 3, 0), (9, "c", 3, 1), (10, None, 3, 1)]
    deliveries = spark.createDataFrame(rows, "delivery_id bigint, sessionid string, requestmode int, iseffective int")
    got = {r.delivery_id: (r.impression_id, r.verdict) for r in D.validate_clicks(deliveries).collect()}
    assert got == {1: (2, "valid"), 3: (2, "repeat"), 4: (None, "orphan"), 6: (None, "orphan"),
                   9: (7, "valid"), 10: (None, "orphan")}


def test_common_tag_sets(spark):
    carried = {"u1": "abc", "u2": "abc", "u3": "ab", "u4": "ad", "u5": "e"}
    weights = spark.createDataFrame([(user, tag) for user, tags in carried.items() for tag in tags], "user_key string, tag string")
    got = {tuple(r.tags): (r.users, round(r.lift, 4)) for r in A.common_tag_sets(weights, 0.4).collect()}
    assert got == {("a", "b"): (3, 1.25), ("a", "c"): (2, 1.25), ("b", "c"): (2, 1.6667), ("a", "b", "c"): (2, 2.0833)}


def test_tag_runs_end_at_gaps(spark):
    days = ["2026-10-30", "2026-10-31", "2026-11-01", "2026-11-03", "latest"]
    store = spark.createDataFrame([("u", day, [("a", 2), (None, 1), ("b", None)]) for day in days],
                                  "user_key string, dt string, tags array<struct<tag:string,weight:bigint>>")
    assert rows_of(A.tag_runs(store)) == [("u", "a", "2026-10-30", "2026-11-01", 6), ("u", "a", "2026-11-03", "2026-11-03", 2)]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_reach_is_exact_for_small_audiences(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(A.advertiser_reach(spark, d), duck(d), A.EXACT_ADVERTISER_REACH_SQL)


def test_reach_of_large_audiences_stays_within_its_error(spark, scratch):
    # Advertiser 1 reaches 60,000 people over two days, advertiser 2 a third of them.
    people = spark.range(60_000).select(F.col("id").cast("string").alias("imei"), F.col("id"))
    days = people.where("id < 40000").withColumn("day", F.lit("2026-11-01")).unionByName(
        people.where("id >= 20000").withColumn("day", F.lit("2026-11-02")))
    seen = days.withColumn("advertisersid", F.lit(1)).unionByName(days.where("id % 3 = 0").withColumn("advertisersid", F.lit(2)))
    blank = [F.lit("").alias(c) for c in USER_KEY_COLUMNS if c != "imei"]
    events = seen.select("imei", *blank, "advertisersid", F.lit(2).alias("requestmode"), F.lit(1).alias("iseffective"),
                         F.concat("day", F.lit(" 10:00:00")).alias("requestdate"))
    for _ in range(2):  # storing a day again replaces it
        A.store_daily_reach(events, scratch + "/reach")
    stored = A.read_daily_reach(spark, scratch + "/reach")
    assert stored.count() == 4
    both = {r.advertisersid: r for r in A.reach_between(stored, "2026-11-01", "2026-11-02", 2).collect()}
    assert both[1].reach == pytest.approx(60_000, rel=0.05) and both[2].reach == pytest.approx(20_000, rel=0.05)
    assert both[1].shared == pytest.approx(20_000, abs=3_000) and both[2].shared == both[2].reach
    first = {r.advertisersid: r for r in A.reach_between(stored, "2026-11-01", "2026-11-01", 9).collect()}
    assert first[1].reach == pytest.approx(40_000, rel=0.05) and first[1].shared == 0
