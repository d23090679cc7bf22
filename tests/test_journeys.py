"""Visits, attribution, fill and frequency caps against SQL and worked cases."""

import pytest
from pyspark.sql import functions as F

from adpulse.functions.times import request_second, request_text
from adpulse.plans import journeys as J
from tests.oracle import assert_same, duck, rows_of
from tests.test_edge_cases import events

CASES = [
    (J.user_sessions, J.USER_SESSIONS_SQL),
    (J.last_touch_attribution, J.LAST_TOUCH_ATTRIBUTION_SQL),
    (J.request_fill, J.REQUEST_FILL_SQL),
    (J.frequency_cap_breaches, J.FREQUENCY_CAP_BREACHES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_journey_query_matches_sql(spark, data_root, folder, query, sql):
    d = f"{data_root}/{folder}"
    assert_same(query(spark, d), duck(d), sql)


def _log(spark, rows):
    """Made-up events of one user: (time, requestmode, advertiser)."""
    return events(spark, [{"imei": "u", "requestdate": at, "requestmode": mode, "processnode": 3, "iseffective": 1,
                           "advertisersid": ad, "appid": "app", "sessionid": "s"} for at, mode, ad in rows])


def test_request_times(spark):
    good = ["2026-03-29 02:30:00", "1969-12-31 23:59:59", "2024-02-29 00:00:00"]
    bad = ["2026-02-29 10:00:00", "2026-11-01 24:00:00", "2026/11/01 10:00:00", "2026-11-01 10:00", " 2026-11-01 10:00:00", "", None]
    for zone in ("UTC", "Europe/Berlin"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            second = request_second(F.col("t"))
            got = spark.createDataFrame([(t,) for t in good + bad], "t string").select(second, request_text(second)).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert [r[1] for r in got] == good + [None] * len(bad)
        assert got[1][0] == -1


def test_half_an_hour_of_silence_ends_a_visit(spark):
    log = _log(spark, [("2026-11-01 23:50:00", 1, 0), ("2026-11-02 00:19:59", 2, 0), ("2026-11-02 00:49:59", 3, 0)])
    assert rows_of(J.visits_of(J.visit_parts(log))) == [
        ("u", "2026-11-01 23:50:00", "2026-11-02 00:19:59", 2, 1, 0),
        ("u", "2026-11-02 00:49:59", "2026-11-02 00:49:59", 1, 0, 1)]


def test_a_click_is_credited_across_days(spark):
    log = _log(spark, [("2026-11-01 10:00:00", 2, 7), ("2026-11-01 10:00:00", 2, 5), ("2026-11-04 09:00:00", 3, 9),
                       ("2026-11-04 09:00:01", 2, 8), ("2026-10-01 00:00:00", 3, 9)])
    assert [r[2:] for r in rows_of(J.credited_clicks(log))] == [
        ("2026-10-01 00:00:00", None, None), ("2026-11-04 09:00:00", "2026-11-01 10:00:00", 5)]


def test_requests_are_filled_up_to_half_an_hour_later(spark):
    log = _log(spark, [("2026-11-01 10:00:00", 1, 0), ("2026-11-01 10:29:59", 1, 0), ("2026-11-01 10:30:00", 2, 0),
                       ("2026-11-01 10:30:01", 1, 0), ("2026-11-01 09:59:59", 1, 0)])
    assert rows_of(J.filled_requests(log)) == [("app", 4, 2)]


def test_impressions_a_day_apart_are_not_in_one_day(spark):
    log = _log(spark, [("2026-11-01 12:00:00", 2, 1), ("2026-11-02 11:59:59", 2, 1), ("2026-11-02 12:00:00", 2, 1),
                       ("2026-11-05 00:00:00", 2, 1), ("2026-11-05 00:00:00", 2, 1)])
    assert rows_of(J.impression_peaks(log)) == [(1, "u", 2, "2026-11-01 12:00:00")]


def test_values_are_carried_across_stretches_of_time(spark):
    seconds = spark.range(5000).select(F.lit("u").alias("user_key"), (F.col("id") * 7).alias("at"), (F.col("id") % 5 == 0).alias("hit"))
    found = J.latest_before(seconds, ["user_key"], "at", F.when(F.col("hit"), F.struct("at")))
    assert found.where(F.col("latest.at") != F.floor(F.col("at") / 35) * 35).count() == 0 and found.count() == 5000
