"""Answers worked out by hand for small made-up inputs."""

import random

import pytest
from pyspark.sql import functions as F

from adpulse.operators import components
from adpulse.operators.geocode import classify_responses, explode_poi_areas, extract_business_areas, usable_responses
from adpulse.operators.upserts import upsert_rows
from adpulse.plans import approx, models, profiles
from adpulse.schema import LOG_COLUMNS

BODY = '{"status": "1", "regeocode": %s}'


@pytest.mark.parametrize("body,outcome", [
    (BODY % '{"a": 1}', "usable"), (f"  {BODY % '{"a": 1}'} ", "usable"), (BODY % '{"a": 1}' + " trailing", "unparsable"),
    (BODY % '{"a": 1}' + "{}", "unparsable"), ("{'status': '1', 'regeocode': {'a': 1}}", "unparsable"), ("[]", "unparsable"), ('"{}"', "unparsable"),
    (BODY % r'"{\"a\": 1}"', "empty"), (BODY % "{}", "empty"), (BODY % "[1]", "empty"), ('{"status": "0", "regeocode": {"a": 1}}', "failed"),
])
def test_answers_are_classed_by_json_type(spark, body, outcome):
    row = spark.createDataFrame([(1, body)], "response_id long, body string")
    assert classify_responses(row).first().outcome == outcome


def test_names_and_points_must_have_their_json_type(spark):
    areas = r'[{"name": "A"}, {"name": []}, {"name": 5}, {"name": {"x": 1}}, {"name": " "}, "{\"name\": \"B\"}", 3, {"name": "A"}]'
    pois = r'[{"businessarea": "P"}, "{\"businessarea\": \"Q\"}", {"businessarea": []}, 7, {}]'
    body = BODY % ('{"addressComponent": {"businessAreas": %s}, "pois": %s}' % (areas, pois))
    usable = usable_responses(spark.createDataFrame([(1, body)], "response_id long, body string"))
    assert extract_business_areas(usable).first().areas == ["A", "A"]
    assert sorted(str(r.business_area) for r in explode_poi_areas(usable).collect()) == ["None", "P", "[]"]


def _log_line(**values):
    return ",".join(values.get(name, "0") for name, _ in LOG_COLUMNS)


def test_a_repeated_tag_counts_a_user_once(spark, scratch):
    rows = [("u1", "d", [("a", 2), ("a", 3), ("b", 1)]), ("u2", "d", [("a", 1)]), ("u3", "other", [("a", 9)])]
    spark.createDataFrame(rows, "user_key string, dt string, tags array<struct<tag:string,weight:bigint>>") \
        .write.parquet(f"{scratch}/profile_store.parquet")
    got = {r.tag: (r.users, r.total_weight) for r in profiles.tag_user_counts(spark, scratch, "d").collect()}
    assert got == {"a": (2, 6), "b": (1, 1)}


def test_upserts_replace_add_and_keep(spark):
    base = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    new = spark.createDataFrame([(None, "b"), (4, "c")], "v int, k string")
    assert sorted(map(tuple, upsert_rows(base, new, ["k"]).collect())) == [("a", 1), ("b", None), ("c", 4)]


def test_small_groups_are_counted_within_the_bound(spark):
    rows = spark.range(60_000).select((F.col("id") % 5000).alias("g"), F.concat(F.lit("user"), F.col("id")).alias("user_key"))
    got = rows.groupBy("g").agg(approx._distinct("user_key").alias("n"))
    assert got.where(F.abs(F.col("n") - 12) > 0.6).count() == 0


def test_a_hub_is_spread_and_its_group_found(spark, monkeypatch):
    monkeypatch.setattr(components._with_smallest, "__defaults__", (100,))
    edges = spark.range(1, 3001).select(F.lit(5000).cast("long").alias("u"), F.col("id").alias("v")) \
        .union(spark.createDataFrame([(9001, 9002)], "u long, v long"))
    nodes = edges.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    found = {r.id_value: r.component for r in components.connected_components(nodes, edges).collect()}
    assert found == {i: 1 for i in [*range(1, 3001), 5000]} | {9001: 9001, 9002: 9001}
    smallest = spark.createDataFrame([(5000, 1, 3000)], "u long, m long, n long")
    spread = components._with_smallest(edges.where("u = 5000"), smallest)
    assert spread.count() == 3000 and "_part" in spread._jdf.queryExecution().optimizedPlan().toString()


def test_the_click_model_learns_a_planted_signal(spark):
    rnd, rows = random.Random(3), []
    for i in range(3000):
        app = rnd.choice(["hot", "cold"])
        base = {"sessionid": str(i), "iseffective": 1, "client": 1, "devicetype": 1, "networkmannerid": 1, "ispid": 1, "adspacetype": 1,
                "adplatformproviderid": 1, "appid": app, "provincename": "p", "requestdate": "2026-11-01 10:00:00"}
        rows.append(base | {"requestmode": 2})
        if rnd.random() < (0.6 if app == "hot" else 0.05):
            rows.append(base | {"requestmode": 3})
    schema = "sessionid string, iseffective int, client int, devicetype int, networkmannerid int, ispid int, adspacetype int, " \
             "adplatformproviderid int, appid string, provincename string, requestdate string, requestmode int"
    model, data, held_out = models.click_model(spark.createDataFrame([tuple(r[f.split()[0]] for f in schema.split(", ")) for r in rows], schema))
    chance = {r.appid: r.p for r in model.transform(held_out).groupBy("appid").agg(
        F.avg(models.vector_to_array("probability")[1]).alias("p")).collect()}
    assert chance["hot"] > chance["cold"] + 0.15
