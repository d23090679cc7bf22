"""Streamed visits and impression outcomes equal the batch results, whatever the
batches and restarts."""

from pyspark.sql import functions as F

from adpulse.plans import journeys as J
from adpulse.streaming import journeys as S
from adpulse.streaming.sources import run_to_end
from tests.oracle import assert_same, duck, rows_of
from tests.test_streaming import _run_in_two_waves


def test_streamed_visits_survive_restarts_and_disorder(spark, sf_dir, scratch):
    cp, sink, snaps = (f"{scratch}/{name}" for name in ("cp", "sink", "snaps"))
    _run_in_two_waves(spark, sf_dir, scratch, lambda s: S.start_user_sessions(s, cp, sink))
    con = duck(sf_dir)
    assert_same(S.current_sessions(spark, sink), con, J.USER_SESSIONS_SQL)
    assert S.compact_sessions(spark, sink, snaps) >= 0
    assert_same(S.current_sessions(spark, sink, snaps), con, J.USER_SESSIONS_SQL)


def test_replayed_deliveries_match_sql(spark, data_root):
    odd = data_root + "/odd"
    assert_same(S.stream_impression_outcomes(spark, odd), duck(odd), S.IMPRESSION_OUTCOMES_SQL)


def test_outcomes_come_once_their_time_is_over(spark, scratch):
    """Made-up deliveries in five batches with a restart after each; clicks run
    ahead of impressions in the second."""
    def notice(key, session, mode, time):
        return key, session, mode, 1, f"2026-11-01 {time}"

    batches = [
        [notice(1, "a", 2, "10:00:00"), notice(2, "b", 2, "10:00:00"), notice(3, "a", 3, "10:10:00")],
        [notice(4, "b", 3, "10:10:01"), notice(5, "c", 3, "10:20:00")],
        [notice(6, "c", 2, "10:10:00"), notice(7, "d", 2, "10:20:00")],
        [notice(8, "c", 3, "11:00:00"), notice(9, "e", 2, "11:00:00")],
    ]
    sink = scratch + "/outcomes"

    def deliver(rows):
        rows.write.mode("append").parquet(scratch + "/feed")
        feed = spark.readStream.schema(S.DELIVERY_SCHEMA).parquet(scratch + "/feed")
        run_to_end(S.start_impression_outcomes(feed, feed, scratch + "/cp", sink))

    for batch in batches:
        deliver(spark.createDataFrame(batch, S.DELIVERY_SCHEMA))
    # The last impression may still be clicked.
    assert rows_of(S.published_outcomes(spark, sink)) == [(1, 3), (2, None), (6, 5), (7, None)]
    last = spark.read.parquet(scratch + "/feed").agg(F.max(S.request_second(F.col("requestdate")))).first()[0]
    deliver(S.closing_notices(spark, last))
    assert rows_of(S.published_outcomes(spark, sink)) == [(1, 3), (2, None), (6, 5), (7, None), (9, None)]


def test_only_the_last_minutes_wait(spark, scratch):
    """Made-up deliveries: an impression an hour old is settled and forgotten, and a
    second click on a waiting one gives one more pair."""
    def deliver(*rows):
        spark.createDataFrame([(key, session, mode, 1, f"2026-11-01 {time}") for key, session, mode, time in rows],
                              S.DELIVERY_SCHEMA).write.mode("append").parquet(scratch + "/feed")
        feed = spark.readStream.schema(S.DELIVERY_SCHEMA).parquet(scratch + "/feed")
        run_to_end(S.start_impression_outcomes(feed, feed, scratch + "/cp", scratch + "/outcomes"))

    deliver((1, "a", 2, "10:00:00"), (2, "b", 3, "11:00:00"), (3, "c", 2, "11:00:00"), (4, "c", 3, "11:01:00"))
    deliver((5, "c", 3, "11:02:00"), (6, "d", 2, "11:02:00"))
    waiting = spark.read.parquet(scratch + "/cp/waiting")
    assert rows_of(waiting.where("batch_id = 1").select("delivery_id")) == [(2,), (3,), (4,), (5,), (6,)]
    assert rows_of(S.published_outcomes(spark, scratch + "/outcomes")) == [(1, None), (3, 4), (3, 5)]
