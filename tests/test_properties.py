"""Properties that hold for any log: equal totals across reports, a
monotone funnel, independence from partitioning, and tag accounting."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.operators.funnel import COUNT_MEASURES, MEASURES, funnel_report
from adpulse.plans import jobs, profiles, reports
from adpulse.schema import LOG_COLUMNS, LOG_SCHEMA


def _totals(df):
    row = df.agg(*[F.sum(m).alias(m) for m in MEASURES if m in df.columns]).first()
    return {k: (round(v, 6) if isinstance(v, float) else v) for k, v in row.asDict().items()}


def _daily_core(spark, sf_dir):
    events = spark.read.parquet(f"{sf_dir}/ad_events.parquet")
    return funnel_report(events, [reports.request_day(F.col("requestdate")).alias("d")], "core")


def test_core_reports_share_totals(spark, sf_dir):
    want = _totals(reports.carrier_report(spark, sf_dir))
    for q in (reports.location_report_core, reports.network_report_core, reports.device_type_report,
              reports.os_report, reports.channel_report, _daily_core):
        assert _totals(q(spark, sf_dir)) == want


def test_sql_reports_share_totals(spark, sf_dir):
    want = _totals(reports.location_report(spark, sf_dir))
    for q in (reports.carrier_report_sql, reports.network_report, reports.device_type_report_unmerged,
              reports.os_report_unmerged, reports.funnel_by_request_day, reports.funnel_by_request_hour):
        assert _totals(q(spark, sf_dir)) == want


def test_funnel_is_monotone(spark, sf_dir):
    for q in (reports.location_report, reports.location_report_core, reports.carrier_report):
        bad = q(spark, sf_dir).where(
            (F.col("raw_requests") < F.col("valid_requests")) | (F.col("valid_requests") < F.col("ad_requests")))
        assert bad.count() == 0


def test_reports_ignore_partitioning(spark, sf_dir):
    events = spark.read.parquet(f"{sf_dir}/ad_events.parquet")
    a = reports.location_report_of(events).orderBy("provincename", "cityname").collect()
    b = reports.location_report_of(events.repartition(13, "sessionid")).orderBy("provincename", "cityname").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:9] == y[:9] and abs(x.spend - y.spend) < 1e-6 and abs(x.cost - y.cost) < 1e-6


def test_weights_account_for_every_emitted_tag(spark, sf_dir):
    per_event = jobs.event_tag_export(spark, sf_dir)
    emitted = {r.user_key: r.n for r in per_event.groupBy("user_key").agg(F.sum(F.size("tags")).alias("n")).collect()}
    weights = {r.user_key: r.w for r in profiles.user_tag_weights(spark, sf_dir)
               .groupBy("user_key").agg(F.sum("weight").alias("w")).collect()}
    assert weights == emitted
    assert min(weights.values()) >= 7


_ROW = st.fixed_dictionaries({
    "requestmode": st.one_of(st.none(), st.integers(0, 4)),
    "processnode": st.one_of(st.none(), st.integers(0, 4)),
    "iseffective": st.integers(0, 1), "isbilling": st.integers(0, 1), "isbid": st.integers(0, 1),
    "iswin": st.integers(0, 1), "adorderid": st.one_of(st.none(), st.integers(0, 3)),
    "winprice": st.one_of(st.none(), st.floats(0, 5000, allow_nan=False)),
    "adpayment": st.one_of(st.none(), st.floats(0, 5000, allow_nan=False)),
    "cityname": st.sampled_from(["a", "b", None]),
})


def _brute(rows, rules):
    out = {}
    for r in rows:
        g = {k: (0 if v is None else v) for k, v in r.items()}
        mode, node = g["requestmode"], g["processnode"]
        billable = g["iseffective"] == 1 and g["isbilling"] == 1
        won = billable and g["iswin"] == 1
        flags = {
            "raw_requests": mode == 1 and node >= 1, "valid_requests": mode == 1 and node >= 2,
            "ad_requests": mode == 1 and (node >= 3 if rules == "sql" else node == 3),
            "bids": billable and g["isbid"] == 1,
            "wins": won and (g["adorderid"] != 0 if rules == "sql" else g["adorderid"] != 1),
            "impressions": mode == 2 and g["iseffective"] == 1, "clicks": mode == 3 and g["iseffective"] == 1,
        }
        acc = out.setdefault(r["cityname"], {m: 0 for m in MEASURES})
        for m in COUNT_MEASURES:
            acc[m] += int(flags[m])
        acc["spend"] += g["winprice"] / 1000.0 if won else 0.0
        acc["cost"] += g["adpayment"] / 1000.0 if won else 0.0
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_ROW, min_size=1, max_size=30), rules=st.sampled_from(["sql", "core"]))
def test_funnel_matches_brute_force(spark, rows, rules):
    names = [n for n, _ in LOG_COLUMNS]
    defaults = {n: ("" if k == "string" else (0 if k == "int" else 0.0)) for n, k in LOG_COLUMNS}
    data = [tuple(r.get(n, defaults[n]) for n in names) for r in rows]
    got = {r.cityname: r for r in funnel_report(spark.createDataFrame(data, LOG_SCHEMA), ["cityname"], rules).collect()}
    want = _brute(rows, rules)
    assert set(got) == set(want)
    for city, acc in want.items():
        for m in COUNT_MEASURES:
            assert got[city][m] == acc[m]
        for m in ("spend", "cost"):
            assert abs(got[city][m] - acc[m]) < 1e-6
