"""Sinks and stores: relational tables, exports, upserts and reruns.

Relational tables use Derby embedded in memory, inside the Spark JVM: no
server and no port.
"""

import os
import uuid

from adpulse.plans import jobs, profiles, reports
from adpulse.sources.jdbc import append_jdbc, insert_jdbc_positional, read_jdbc
from tests.oracle import assert_same, duck

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _derby_url():
    return "jdbc:derby:memory:adpulse{0};create=true".format(uuid.uuid4().hex[:8])


def test_location_report_appends_by_name(spark, sf_dir):
    url = _derby_url()
    events = f"{sf_dir}/ad_events.parquet"
    jobs.run_location_report(spark, events, url, "LocationRpt", DERBY)
    jobs.run_location_report(spark, events, url, "LocationRpt", DERBY)
    stored = read_jdbc(spark, url, "LocationRpt", DERBY)
    assert stored.count() == 2 * reports.location_report(spark, sf_dir).count()
    assert set(stored.columns) == set(reports.location_report(spark, sf_dir).columns)


def test_city_counts_and_network_report_append(spark, sf_dir):
    url = _derby_url()
    events = f"{sf_dir}/ad_events.parquet"
    jobs.run_city_counts(spark, events, url, "cityCnt", DERBY)
    jobs.run_network_report(spark, events, url, "NetWork", DERBY)
    assert_same(read_jdbc(spark, url, "cityCnt", DERBY).select("provincename", "cityname", "ct"),
                duck(sf_dir), reports.CITY_EVENT_COUNTS_SQL)
    assert read_jdbc(spark, url, "NetWork", DERBY).count() == reports.network_report(spark, sf_dir).count()


def test_channel_report_inserts_by_position(spark, sf_dir):
    url = _derby_url()
    # An existing ten-column table whose names differ from the report's.
    template = spark.createDataFrame([], "c1 string, c2 bigint, c3 bigint, c4 bigint, c5 bigint, c6 bigint, "
                                         "c7 bigint, c8 bigint, c9 double, c10 double")
    append_jdbc(template, url, "app_channel", DERBY)
    jobs.run_channel_report(spark, f"{sf_dir}/ad_events.parquet", f"{sf_dir}/app_dictionary_lines.parquet",
                            url, "app_channel", DERBY)
    stored = read_jdbc(spark, url, "app_channel", DERBY)
    assert [c.lower() for c in stored.columns] == ["c1", "c2", "c3", "c4", "c5", "c6", "c7", "c8", "c9", "c10"]
    assert_same(stored, duck(sf_dir), reports.CHANNEL_REPORT_SQL)


def test_positional_insert_rejects_wrong_width(spark):
    url = _derby_url()
    append_jdbc(spark.createDataFrame([], "a string, b bigint"), url, "narrow", DERBY)
    df = spark.createDataFrame([("x", 1, 2)], "p string, q long, r long")
    try:
        insert_jdbc_positional(spark, df, url, "narrow", DERBY)
    except ValueError:
        return
    raise AssertionError("a three-column insert into a two-column table must fail")


def test_city_counts_json_export_reads_back_partitions(spark, sf_dir, scratch):
    out = os.path.join(scratch, "cities")
    back = jobs.export_city_counts_json(spark, spark.read.parquet(f"{sf_dir}/ad_events.parquet"), out)
    assert_same(back, duck(sf_dir), jobs.CITY_COUNTS_JSON_EXPORT_SQL)
    assert any(name.startswith("provincename=") for name in os.listdir(out))


def test_event_tag_export_writes_json_lines(spark, sf_dir, scratch):
    out = os.path.join(scratch, "tags")
    t = profiles.lookups(spark, sf_dir)
    back = jobs.export_event_tags(spark, spark.read.parquet(f"{sf_dir}/ad_events.parquet"),
                                  t["apps"], t["stop_words"], t["cache"], out)
    assert_same(back, duck(sf_dir), profiles.EVENT_TAG_EXPORT_SQL)


def test_publish_dictionary_replaces_only_listed_ids(spark, sf_dir, scratch):
    store = os.path.join(scratch, "published")
    spark.read.parquet(f"{sf_dir}/published_apps.parquet").write.parquet(store)
    lines = spark.read.parquet(f"{sf_dir}/app_dictionary_lines.parquet")
    jobs.run_publish_app_dictionary(spark, lines, store)
    from adpulse.plans.dictionary import PUBLISH_APP_DICTIONARY_SQL
    assert_same(spark.read.parquet(store), duck(sf_dir), PUBLISH_APP_DICTIONARY_SQL)
    jobs.run_publish_app_dictionary(spark, lines, store)
    assert_same(spark.read.parquet(store), duck(sf_dir), PUBLISH_APP_DICTIONARY_SQL)


def test_dictionary_rejects_go_to_quarantine(spark, sf_dir, scratch):
    from adpulse.plans.dictionary import APP_DICTIONARY_REJECTS_SQL
    lines = spark.read.parquet(f"{sf_dir}/app_dictionary_lines.parquet")
    back = jobs.run_dictionary_rejects(spark, lines, os.path.join(scratch, "quarantine"))
    assert_same(back, duck(sf_dir), APP_DICTIONARY_REJECTS_SQL)


def test_area_cache_refresh_asks_each_cell_once(spark, sf_dir, scratch):
    cache = os.path.join(scratch, "cache")
    spark.read.parquet(f"{sf_dir}/area_cache.parquet").write.parquet(cache)
    asked = spark.sparkContext.accumulator(0)
    responses = spark.read.parquet(f"{sf_dir}/geocode_responses.parquet")

    def resolver(requests):
        from adpulse.plans.geo import stored_answers
        counted = requests.rdd.map(lambda r: (asked.add(1), r)[1]).toDF(requests.schema)
        return stored_answers(counted, responses)

    from adpulse.plans.geo import REFRESH_AREA_CACHE_SQL, uncached_area_cells
    cells = uncached_area_cells(spark, sf_dir).count()
    refreshed = jobs.run_refresh_area_cache(spark, f"{sf_dir}/ad_events.parquet", cache, responses, resolver)
    assert asked.value == cells
    assert_same(refreshed, duck(sf_dir), REFRESH_AREA_CACHE_SQL)


def test_service_resolver_fills_uncached_cells(spark, sf_dir, scratch):
    from adpulse.plans.geo import uncached_area_cells

    def fetch(longitude, latitude):
        # A made-up geocoding service answering one area per point.
        return ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":'
                '[{"name":"near %.1f"}]}}}' % longitude)

    cache = os.path.join(scratch, "cache")
    spark.read.parquet(f"{sf_dir}/area_cache.parquet").write.parquet(cache)
    cells = {r.geohash: r.longitude for r in uncached_area_cells(spark, sf_dir).collect()}
    refreshed = jobs.run_refresh_area_cache(spark, f"{sf_dir}/ad_events.parquet", cache, None,
                                            jobs.service_resolver(fetch))
    got = {r.geohash: r.areas for r in refreshed.collect()}
    assert cells and all(got[g] == "near %.1f" % lon for g, lon in cells.items())
    assert len(got) == spark.read.parquet(f"{sf_dir}/area_cache.parquet").select("geohash").union(
        uncached_area_cells(spark, sf_dir).select("geohash")).distinct().count()


def test_reports_append_under_table_headings(spark, sf_dir):
    from adpulse.operators.funnel import MEASURE_HEADINGS
    url = _derby_url()
    jobs.run_location_report(spark, f"{sf_dir}/ad_events.parquet", url, "LocationRpt", DERBY, MEASURE_HEADINGS)
    stored = read_jdbc(spark, url, "LocationRpt", DERBY)
    assert stored.columns == ["provincename", "cityname"] + list(MEASURE_HEADINGS.values())
    back = stored.withColumnsRenamed({h: m for m, h in MEASURE_HEADINGS.items()})
    assert_same(back, duck(sf_dir), reports.LOCATION_REPORT_SQL)
