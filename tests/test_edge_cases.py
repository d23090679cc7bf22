"""Hand-worked cases on small made-up rows, one per quirk the jobs define."""

import math

import pytest
from pyspark.sql import functions as F

from adpulse.functions.numbers import lenient_double, lenient_int
from adpulse.functions.text import non_blank, split_drop_trailing, utf16_length
from adpulse.operators.dictionary import dictionary_rejects, parse_app_dictionary
from adpulse.operators.funnel import MEASURES, funnel_report
from adpulse.operators.geo import filter_bounding_box
from adpulse.operators.geocode import classify_responses, explode_poi_areas, explode_poi_types, usable_responses
from adpulse.operators.identity import with_user_key
from adpulse.operators.taggers import TAGGERS, apply_taggers
from adpulse.plans import reports
from adpulse.plans.jobs import located_answers
from adpulse.plans.reports import channel_report_of, labelled_report, network_report_of
from adpulse.functions.labels import DEVICE_TYPE_LABELS
from adpulse.schema import LOG_COLUMNS, LOG_SCHEMA
from adpulse.sources.text import read_geocode_responses


def events(spark, rows):
    """Made-up log rows: unlisted strings are '' and numbers 0."""
    defaults = {n: ("" if k == "string" else (0 if k == "int" else 0.0)) for n, k in LOG_COLUMNS}
    full = [tuple(r.get(n, defaults[n]) for n, _ in LOG_COLUMNS) for r in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


FUNNEL_ROWS = [
    # requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
    (1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 2, 1, 1, 1, 0, 5, 900, 900), (1, 3, 1, 1, 1, 1, 5, 2000, 1000),
    (1, 4, 1, 1, 1, 1, 0, 1000, 500), (2, 3, 1, 1, 0, 1, 0, 500, 250), (3, 3, 1, 1, 0, 1, 1, 500, 250),
    (2, 3, 0, 1, 1, 1, 5, 700, 700), (1, 0, 1, 0, 1, 1, 5, 800, 800),
]
FUNNEL_NAMES = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
                "winprice", "adpayment"]


@pytest.mark.parametrize("rules,expected", [
    ("sql", (4, 3, 2, 3, 2, 1, 1, 4.0, 2.0)),
    ("core", (4, 3, 1, 3, 3, 1, 1, 4.0, 2.0)),
])
def test_funnel_rule_sets(spark, rules, expected):
    rows = [dict(zip(FUNNEL_NAMES, [float(v) if i >= 7 else v for i, v in enumerate(r)])) for r in FUNNEL_ROWS]
    got = funnel_report(events(spark, rows), ["cityname"], rules).collect()
    assert len(got) == 1 and tuple(got[0][m] for m in MEASURES) == expected


def test_null_order_wins_only_under_core_rules(spark):
    df = events(spark, [dict(iseffective=1, isbilling=1, iswin=1, adorderid=None)])
    assert funnel_report(df, ["cityname"], "core").first().wins == 1
    assert funnel_report(df, ["cityname"], "sql").first().wins == 0


def test_one_tagged_event(spark):
    ev = events(spark, [dict(imei=" ", mac="m1", idfa="f1", adspacetype=3, adspacetypename="banner",
                             appname=" ", appid="a1", adplatformproviderid=100001, client=2,
                             networkmannerid=9, ispid=2, keywords="ab|news|news|spam|ninechars",
                             provincename="P0", cityname="", long="116.4074", lat="39.9042")])
    apps = spark.createDataFrame([(1, "x\tReader\tx\tx\ta1")], "line_no long, line string")
    stop = spark.createDataFrame([("spam",)], "word string")
    cache = spark.createDataFrame([("wx4g0b", "North,South")], "geohash string, areas string")
    got = {(r.user_key, r.tag): r.weight for r in apply_taggers(
        with_user_key(ev), TAGGERS, parse_app_dictionary(apps), stop, cache).collect()}
    ones = ["LC03", "LNbanner", "APPReader", "CN100001", "IOS D00010002", "D00020005",
            "联 通 D00030002 ", "ZPP0", "ZC", "North", "South"]
    assert got == {("m1", "Knews"): 2, **{("m1", t): 1 for t in ones}}


def test_lenient_numbers(spark):
    # Made-up malformed numbers, as found in dirty logs.
    df = spark.createDataFrame([("+1", " 1.5 "), (" 1", "1d"), ("1.5", "inf"), ("2147483648", "Infinity"),
                                (None, None), ("-7", "-NaN")], "i string, d string")
    got = df.select(lenient_int(F.col("i")).alias("i"), lenient_double(F.col("d")).alias("d")).collect()
    assert [r.i for r in got] == [1, 0, 0, 0, 0, -7]
    assert [r.d for r in got][:5] == [1.5, 1.0, 0.0, math.inf, 0.0] and math.isnan(got[5].d)


def test_user_key_priority_and_blank_ids(spark):
    # A no-break space is not Java white space, so it is a (made-up) key.
    df = events(spark, [dict(idfa="I", androidid="A"), dict(imei=" "), dict(imei="\t", mac="\u3000", idfa="x"),
                        dict(imei="\u00a0")])
    keyed = with_user_key(df, keep_unkeyed=True).select("user_key").collect()
    assert [r.user_key for r in keyed] == ["A", None, "x", "\u00a0"]


def test_bounding_box(spark):
    df = events(spark, [dict(long="73", lat="3"), dict(long="135", lat="54"), dict(long="72.999", lat="30"),
                        dict(long="n/a", lat="30")])
    assert [(r.long, r.lat) for r in filter_bounding_box(df).collect()] == [("73", "3"), ("135", "54")]


def test_dictionary_fan_out_and_newest_name(spark):
    lines = spark.createDataFrame([(1, "0\tOld\t2\t3\tapp1"), (2, "0\tNew\t2\t3\tapp1"), (3, "0\tX\t2\t3\t")],
                                  "line_no long, line string")
    apps = parse_app_dictionary(lines)
    ev = events(spark, [dict(appid="app1", appname=" ")])
    assert sorted(r.appname for r in reports.app_report_of(ev, apps).collect()) == ["New", "Old"]
    assert [r.appname for r in reports.channel_report_of(ev, apps).collect()] == ["New"]
    assert [r.line_no for r in dictionary_rejects(lines).collect()] == [3]


def test_missing_and_empty_app_names(spark):
    ev = events(spark, [dict(appid="nope", appname=" ", imei="u"), dict(appid="nope", appname="", imei="u")])
    apps = parse_app_dictionary(spark.createDataFrame([], "line_no long, line string"))
    names = {r.appname for r in channel_report_of(ev, apps).collect()}
    assert names == {"unknow", ""}
    tags = {r.tag for r in apply_taggers(with_user_key(ev), ("app",), apps=apps).collect()}
    assert tags == {"APPnull", "APP"}


def test_labels_merge_or_stay_apart(spark):
    net = events(spark, [dict(networkmannername="未知"), dict(networkmannername="其他")])
    assert [r.networkmannername for r in network_report_of(net).collect()] == ["其他", "其他"]
    dev = events(spark, [dict(devicetype=0), dict(devicetype=3)])
    merged = labelled_report(dev, "devicetype", DEVICE_TYPE_LABELS, "device_type", "core", True).collect()
    apart = labelled_report(dev, "devicetype", DEVICE_TYPE_LABELS, "device_type", "sql", False).collect()
    assert [r.device_type for r in merged] == ["其他"] and len(apart) == 2


def test_slot_tags_and_keyword_lengths(spark):
    ev = events(spark, [dict(imei="u", adspacetype=t) for t in (0, 9, 10, 123, -1)]
                + [dict(imei="u", adspacetype=-1, keywords="😀😀|ab|Spam|spam|汉字词|ninechars")])
    slots = {r.tag for r in apply_taggers(with_user_key(ev), ("ad_slot",)).collect()}
    assert slots == {"LC00", "LC09", "LC10", "LC123"}
    stop = spark.createDataFrame([("spam",)], "word string")
    words = {r.tag for r in apply_taggers(with_user_key(ev), ("keyword",), stop_words=stop).collect()}
    assert words == {"K😀😀", "KSpam", "K汉字词"}


def test_text_helpers(spark):
    df = spark.createDataFrame([("a;;a;",), ("",), (";",), ("😀😀",)], "s string")
    got = df.select(split_drop_trailing(F.col("s"), ";").alias("p"), utf16_length(F.col("s")).alias("n"),
                    non_blank(F.col("s")).alias("b")).collect()
    assert [r.p for r in got] == [["a", "", "a"], [""], [], ["😀😀"]]
    assert [r.n for r in got] == [5, 0, 1, 4]
    assert [r.b for r in got] == [True, False, True, True]


def test_poi_lists(spark):
    # Made-up geocoding answers; "{bad" is deliberately truncated JSON.
    body = ('{"status":"1","regeocode":{"pois":[{"businessarea":"A","type":"a;;a;"},7,'
            '{"businessarea":[]},{}]}}')
    resp = spark.createDataFrame([(1, "g", body), (2, "g", '{"status":"0"}'), (3, "g", "{bad")],
                                 "response_id long, geohash string, body string")
    usable = usable_responses(resp)
    areas = sorted((r.business_area or "<null>") for r in explode_poi_areas(usable).collect())
    assert areas == ["<null>", "A", "[]"]
    types = sorted(r.poi_type for r in explode_poi_types(usable).collect())
    assert types == ["", "a", "a"]


def test_cluster_settings_scale_with_input():
    from adpulse.session import cluster_settings
    small = cluster_settings(10 * 1024 ** 3, 4, 10)
    large = cluster_settings(100 * 1024 ** 4, 8, 1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(large["spark.sql.shuffle.partitions"]) > 400000 // 1
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_text_readers(spark, scratch):
    import os
    from adpulse.sources.text import read_app_dictionary_lines, read_geocode_responses, read_stop_words
    from adpulse.operators.dictionary import latest_names
    # Made-up dictionary, stop-word and answer files.
    d = os.path.join(scratch, "dict")
    os.makedirs(d)
    with open(os.path.join(d, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("0\tOld\t2\t3\tapp1\n0\tshort\n")
    with open(os.path.join(d, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("0\tNew\t2\t3\tapp1\n")
    lines = read_app_dictionary_lines(spark, d)
    assert sorted(r.line_no for r in lines.collect()) == [1, 2, 3]
    assert latest_names(parse_app_dictionary(lines)).first().appname == "New"
    sw = os.path.join(scratch, "stop.txt")
    with open(sw, "w", encoding="utf-8") as fh:
        fh.write("spam\nspam\nSpam \n")
    assert sorted(r.word for r in read_stop_words(spark, sw).collect()) == ["Spam ", "spam"]
    js = os.path.join(scratch, "answers.json")
    with open(js, "w", encoding="utf-8") as fh:
        fh.write('{"status":"1","regeocode":{"pois":[{"businessarea":"A"}]}}\n{bad\n')
    resp = read_geocode_responses(spark, js)
    assert resp.count() == 2 and usable_responses(resp).count() == 1


def test_one_event_through_reports_and_taggers(spark):
    ev = events(spark, [dict(requestmode=1, processnode=3, devicetype=2, client=9, networkmannername="未知", imei="u",
                             iseffective=1, isbilling=1, iswin=1, winprice=1500.0, long="116.4074", lat="39.9042",
                             keywords="spam|Spam|fine")])
    row = reports.location_report_of(ev, "core").first()
    assert (row.ad_requests, row.wins, row.spend) == (1, 1, 1.5)
    assert reports.network_report_of(ev, "sql", relabel=True).first()[0] == "其他"
    cache = spark.createDataFrame([("wx4g0b", "North, South,,North")], "geohash string, areas string")
    stop = spark.createDataFrame([("spam",)], "word string")
    tags = apply_taggers(with_user_key(ev), ("keyword", "business_area"), stop_words=stop, cache=cache)
    assert {r.tag: r.weight for r in tags.collect()} == {"KSpam": 1, "Kfine": 1, "North": 2, " South": 1}


def test_line_numbers_follow_file_order_across_splits(spark, scratch):
    import os
    from adpulse.sources.text import read_lines
    folder = os.path.join(scratch, "many")
    os.makedirs(folder)
    # Made-up lines; the second file is split into many small input blocks.
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as fh:
        fh.write("".join("a{0},x\n".format(i) for i in range(1, 6)))
    with open(os.path.join(folder, "b.log"), "w", encoding="utf-8") as fh:
        fh.write("".join("b{0},{1}\n".format(i, "y" * (i % 7)) for i in range(1, 3001)))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2048")
    try:
        lines = read_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 5
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set(key, before)
    want = {("a.log", i): "a{0},x".format(i) for i in range(1, 6)}
    want.update({("b.log", i): "b{0},{1}".format(i, "y" * (i % 7)) for i in range(1, 3001)})
    assert got == want


def test_text_after_an_answer_makes_it_unparsable(spark):
    good = '{"status":"1","regeocode":{"pois":[{"type":"a;b"}]}}'
    bodies = {good: "usable", f" {good} ": "usable", good + "]": "unparsable", good + "] x": "unparsable",
              good + "],[1": "unparsable", good + ",1": "unparsable", good + " x": "unparsable", f"[{good}]": "unparsable",
              '{"status":"1","regeocode":"{\\"a\\":1}"}': "empty"}
    answers = spark.createDataFrame([(i, None, body) for i, body in enumerate(bodies)], "response_id long, geohash string, body string")
    got = {r.body: r.outcome for r in classify_responses(answers).collect()}
    assert got == bodies


def test_text_answers_may_name_their_cell(spark, scratch):
    answer = '{"status":"1","regeocode":{"pois":[]}}'
    with open(scratch + "/answers.txt", "w") as out:
        out.write(f"wx4g0e\t{answer}\n{answer}\n")
    rows = read_geocode_responses(spark, scratch + "/answers.txt").orderBy("response_id")
    assert [(r.geohash, r.body) for r in rows.collect()] == [("wx4g0e", answer), (None, answer)]
    assert located_answers(rows) is rows
    with pytest.raises(ValueError):
        located_answers(rows.where("geohash IS NULL"))
