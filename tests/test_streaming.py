"""Streaming jobs end where the batch jobs do, whatever the batching.

The log is split into several files that arrive in two waves; the query
processes one file per micro-batch, stops after the first wave and resumes
from its checkpoint when the second wave lands.
"""

import os

from pyspark.sql import functions as F

from adpulse.operators.dictionary import parse_app_dictionary
from adpulse.plans import profiles, reports
from adpulse.schema import LOG_COLUMNS, LOG_SCHEMA
from adpulse.streaming import jobs as S
from adpulse.streaming.sources import run_to_end, snapshot
from tests.oracle import assert_same, duck, rows_of


def _waves(spark, sf_dir, folder, parts=6):
    events = spark.read.parquet(f"{sf_dir}/ad_events.parquet")
    chunks = events.withColumn("_c", F.abs(F.hash("sessionid", "requestdate", "adorderid")) % parts)
    for c in range(parts):
        target = os.path.join(folder, "first" if c < parts // 2 else "second")
        chunks.where(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(target)


def _stream(spark, folder):
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)


def _run_in_two_waves(spark, sf_dir, scratch, start):
    _waves(spark, sf_dir, os.path.join(scratch, "staged"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for name in sorted(os.listdir(os.path.join(scratch, "staged", "first"))):
        if name.endswith(".parquet"):
            os.link(os.path.join(scratch, "staged", "first", name), os.path.join(source, "a-" + name))
    run_to_end(start(_stream(spark, source)))
    for name in sorted(os.listdir(os.path.join(scratch, "staged", "second"))):
        if name.endswith(".parquet"):
            os.link(os.path.join(scratch, "staged", "second", name), os.path.join(source, "b-" + name))
    run_to_end(start(_stream(spark, source)))


def test_city_counts_survive_restart(spark, sf_dir, scratch):
    cp, sink = os.path.join(scratch, "cp"), os.path.join(scratch, "sink")
    _run_in_two_waves(spark, sf_dir, scratch, lambda s: S.start_city_event_counts(s, cp, sink))
    assert_same(S.current_city_counts(spark, sink), duck(sf_dir), reports.CITY_EVENT_COUNTS_SQL)


def test_location_report_survives_restart(spark, sf_dir, scratch):
    cp, sink = os.path.join(scratch, "cp"), os.path.join(scratch, "sink")
    _run_in_two_waves(spark, sf_dir, scratch, lambda s: S.start_location_report(s, cp, sink))
    assert_same(S.current_location_report(spark, sink), duck(sf_dir), reports.LOCATION_REPORT_SQL)


def test_tag_weights_survive_restart(spark, sf_dir, scratch):
    cp, sink = os.path.join(scratch, "cp"), os.path.join(scratch, "sink")
    apps = parse_app_dictionary(spark.read.parquet(f"{sf_dir}/app_dictionary_lines.parquet"))
    stop = spark.read.parquet(f"{sf_dir}/stop_words.parquet")
    cache = spark.read.parquet(f"{sf_dir}/area_cache.parquet")
    _run_in_two_waves(spark, sf_dir, scratch,
                      lambda s: S.start_user_tag_weights(s, apps, stop, cache, cp, sink))
    assert_same(S.current_weights(spark, sink), duck(sf_dir), profiles.USER_TAG_WEIGHTS_SQL)


def test_registered_stream_queries_match_batch(spark, sf_dir):
    con = duck(sf_dir)
    assert_same(S.stream_city_event_counts(spark, sf_dir), con, reports.CITY_EVENT_COUNTS_SQL)
    assert_same(S.stream_location_report(spark, sf_dir), con, reports.LOCATION_REPORT_SQL)
    assert_same(S.stream_profile_upserts(spark, sf_dir), con, profiles.USER_PROFILES_SQL)


def test_a_batch_published_during_compaction_survives(spark, scratch):
    sink, snaps = os.path.join(scratch, "sink"), os.path.join(scratch, "snaps")

    def publish(batch_id):
        spark.createDataFrame([("u", "t", 1)], S.WEIGHT_SCHEMA).write.parquet(f"{sink}/batch_id={batch_id}")

    def view(last):
        publish(1)
        return S.current_weights(spark, sink, snapshots=snaps, last_batch=last)

    publish(0)
    assert snapshot(spark, sink, snaps, view) == 0
    assert [r.weight for r in S.current_weights(spark, sink, snapshots=snaps).collect()] == [2]
    assert S.compact_weights(spark, sink, snaps) == 1
    publish(2)
    assert [r.weight for r in S.current_weights(spark, sink, snapshots=snaps).collect()] == [3]


def test_late_lines_are_dropped_and_open_hours_returned(spark, scratch):
    # Lines made up for the test: two at 10:00 and 20:00, then one for 10:30
    # that arrives a day later, when its hour has been closed.
    def line(when):
        values = {"requestmode": "1", "processnode": "1", "requestdate": when}
        return ",".join(values.get(name, "0") for name, _ in LOG_COLUMNS)

    rows = [("f", 1, line("2026-11-01 10:00:00"), "2026-11-01 10:00:00"), ("f", 2, line("2026-11-01 20:00:00"), "2026-11-01 20:00:00"),
            ("f", 3, line("2026-11-02 09:00:00"), "2026-11-02 09:00:00"), ("f", 4, line("2026-11-01 10:30:00"), "2026-11-03 10:00:00")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string, received_at string") \
        .withColumn("received_at", F.col("received_at").cast("timestamp")).write.parquet(f"{scratch}/log_lines.parquet")
    hours = S.stream_hourly_funnel_watermarked(spark, scratch).orderBy("hour_start").collect()
    assert [(r.hour_start.hour, r.raw_requests, r.open) for r in hours] == [(10, 1, False), (20, 1, False), (9, 1, True)]


def test_watermarked_hours_are_closed_hours(spark, sf_dir):
    hours = S.stream_hourly_funnel_watermarked(spark, sf_dir)
    rows = rows_of(hours)
    assert rows, "some hours close"
    starts = [r[0] for r in rows]
    assert len(starts) == len(set(starts)), "each hour is emitted once"
    for r in hours.collect():
        assert r.raw_requests >= r.valid_requests >= r.ad_requests


def test_snapshots_bound_what_reads_scan(spark, sf_dir, scratch):
    cp, sink, snaps = (os.path.join(scratch, n) for n in ("cp", "sink", "snaps"))
    apps = parse_app_dictionary(spark.read.parquet(f"{sf_dir}/app_dictionary_lines.parquet"))
    stop = spark.read.parquet(f"{sf_dir}/stop_words.parquet")
    cache = spark.read.parquet(f"{sf_dir}/area_cache.parquet")
    calls = []

    def start(source):
        if calls:
            # Compact between the two waves; reads then start from the snapshot.
            S.compact_weights(spark, sink, snaps)
            S.compact_city_counts(spark, sink + "-cities", snaps + "-cities")
        calls.append(1)
        run_to_end(S.start_city_event_counts(source, cp + "-cities", sink + "-cities"))
        return S.start_user_tag_weights(source, apps, stop, cache, cp, sink)

    _run_in_two_waves(spark, sf_dir, scratch, start)
    assert os.listdir(snaps)
    assert_same(S.current_weights(spark, sink, snapshots=snaps), duck(sf_dir), profiles.USER_TAG_WEIGHTS_SQL)
    assert_same(S.current_city_counts(spark, sink + "-cities", snaps + "-cities"), duck(sf_dir),
                reports.CITY_EVENT_COUNTS_SQL)
