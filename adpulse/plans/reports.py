"""Funnel reports, city counts and their previews.

Every report is one ``groupBy().agg()`` over the event log: Catalyst prunes
the scan to the dozen columns the measures read, and the aggregate runs a
partial (map-side) stage before the shuffle, so a hot key only ever moves one
partial row per task.  Labelled reports either label before grouping (labels
merge) or group by the stored code and label afterwards (codes stay apart).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.labels import (
    DEVICE_TYPE_LABELS, OS_LABELS, OTHER, UNKNOWN, code_label,
)
from adpulse.operators.dictionary import (
    latest_names, missing_app_name, parse_app_dictionary,
)
from adpulse.operators.funnel import (
    COUNT_MEASURES, MEASURES, finish_money, funnel_partials, funnel_report, measure_conditions,
    sum_partial_reports,
)
from adpulse.plans.sql_fragments import DICTIONARY_SQL
from adpulse.sources.tables import ad_events, read_table

CITY_KEYS = ["provincename", "cityname"]

# Name given to events whose app is missing from the log and the dictionary.
UNKNOWN_APP_NAME = "unknow"


def _events(spark, data_dir):
    return ad_events(spark, data_dir)


def _dictionary(spark, data_dir):
    return parse_app_dictionary(read_table(spark, data_dir, "app_dictionary_lines"))


# ---------------------------------------------------------------- city counts

def city_counts(events: DataFrame) -> DataFrame:
    """Events per (provincename, cityname) as stored, NULL grouping with NULL."""
    return events.groupBy(*CITY_KEYS).agg(F.count(F.lit(1)).alias("ct"))


def city_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (provincename, cityname) of ``data_dir``."""
    return city_counts(_events(spark, data_dir))


# ------------------------------------------------------------- by-key reports

def location_report_of(events: DataFrame, rules: str = "sql") -> DataFrame:
    """Funnel per province and city under ``rules``."""
    return funnel_report(events, CITY_KEYS, rules)


def location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per province and city, SQL rules."""
    return location_report_of(_events(spark, data_dir), "sql")


def location_report_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per province and city, core rules."""
    return location_report_of(_events(spark, data_dir), "core")


def carrier_report_of(events: DataFrame, rules: str = "core") -> DataFrame:
    """Funnel per stored carrier name under ``rules``."""
    return funnel_report(events, ["ispname"], rules)


def carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per carrier name as stored, core rules."""
    return carrier_report_of(_events(spark, data_dir), "core")


def carrier_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per carrier name as stored, SQL rules."""
    return carrier_report_of(_events(spark, data_dir), "sql")


def network_report_of(events: DataFrame, rules: str = "sql", relabel: bool = True) -> DataFrame:
    """Funnel per stored network name.  With ``relabel``, the value 未知 is
    shown as 其他 after grouping, so two rows may read 其他."""
    report = funnel_report(events, ["networkmannername"], rules)
    if relabel:
        name = F.col("networkmannername")
        report = report.withColumn(
            "networkmannername", F.when(name == F.lit(UNKNOWN), F.lit(OTHER)).otherwise(name)
        )
    return report


def network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-rule funnel per stored network name, 未知 shown as 其他 after grouping."""
    return network_report_of(_events(spark, data_dir), "sql", relabel=True)


def network_report_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core-rule funnel per stored network name, without relabelling."""
    return network_report_of(_events(spark, data_dir), "core", relabel=False)


def labelled_report(events: DataFrame, code: str, labels: dict, out: str,
                    rules: str, merge_labels: bool) -> DataFrame:
    """Funnel per label of an integer code column.

    ``merge_labels`` labels each row before grouping, so every unlisted code
    merges into one 其他 row; otherwise rows are grouped by the stored code
    and labelled afterwards, so each unlisted code keeps its own row.
    """
    if merge_labels:
        return funnel_report(events, [code_label(F.col(code), labels, OTHER).alias(out)], rules)
    report = funnel_report(events, [code], rules)
    return report.select(code_label(F.col(code), labels, OTHER).alias(out), *MEASURES)


def device_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core-rule funnel per device-type label; other codes merge into 其他."""
    return labelled_report(_events(spark, data_dir), "devicetype", DEVICE_TYPE_LABELS,
                           "device_type", "core", merge_labels=True)


def device_type_report_unmerged(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-rule funnel per stored device-type code, labelled after grouping."""
    return labelled_report(_events(spark, data_dir), "devicetype", DEVICE_TYPE_LABELS,
                           "device_type", "sql", merge_labels=False)


def os_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core-rule funnel per operating-system label; other codes merge into 其他."""
    return labelled_report(_events(spark, data_dir), "client", OS_LABELS, "os", "core",
                           merge_labels=True)


def os_report_unmerged(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-rule funnel per stored client code, labelled after grouping."""
    return labelled_report(_events(spark, data_dir), "client", OS_LABELS, "os", "sql",
                           merge_labels=False)


# ------------------------------------------------------------ derived reports

def request_day(requestdate) -> object:
    """First ten characters of a ``yyyy-MM-dd...`` request date, else NULL."""
    return F.when(requestdate.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                  F.substring(requestdate, 1, 10))


def funnel_by_request_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel (SQL rules); unreadable dates form the NULL day."""
    events = _events(spark, data_dir)
    return funnel_report(events, [request_day(F.col("requestdate")).alias("request_day")], "sql")


def request_hour(requestdate) -> object:
    """``yyyy-MM-dd HH`` of a request date that starts that way, else NULL."""
    return F.when(requestdate.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}"),
                  F.substring(requestdate, 1, 13))


def funnel_by_request_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly funnel (SQL rules) over the whole log, however late rows came;
    unreadable dates form the NULL hour."""
    events = _events(spark, data_dir)
    return funnel_report(events, [request_hour(F.col("requestdate")).alias("request_hour")], "sql")


def rule_set_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities where the two rule sets disagree on ad requests or wins, from
    one pass over the log."""
    sql_c, core_c = measure_conditions("sql"), measure_conditions("core")
    both = _events(spark, data_dir).groupBy(*CITY_KEYS).agg(
        F.count_if(sql_c["ad_requests"]).alias("ad_requests_sql"),
        F.count_if(core_c["ad_requests"]).alias("ad_requests_core"),
        F.count_if(sql_c["wins"]).alias("wins_sql"),
        F.count_if(core_c["wins"]).alias("wins_core"),
    )
    return both.where(
        (F.col("ad_requests_sql") != F.col("ad_requests_core"))
        | (F.col("wins_sql") != F.col("wins_core"))
    )


LEVEL_KEYS = ["provincename", "cityname", "ispname", "devicetype"]


def funnel_levels(events: DataFrame, keys: list = None, rules: str = "sql") -> DataFrame:
    """The funnel for every subset of ``keys``, with all subtotals and the total.

    ``grouped_by`` names the subset, joined by commas, so a stored NULL is told
    from a subtotal.  One scan gives the finest level, and the subtotals are added
    up from its rows, not from the log.
    """
    keys = keys or LEVEL_KEYS
    finest = events.groupBy(*keys).agg(*funnel_partials(rules))
    sums = [(F.sum(m).cast("long") if m in COUNT_MEASURES else F.sum(m)).alias(m) for m in MEASURES]
    names = F.concat_ws(",", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])
    levels = finest.cube(*keys).agg(names.alias("grouped_by"), *sums)
    return finish_money(levels).select("grouped_by", *keys, *MEASURES)


def funnel_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-rule funnel for every combination of province, city, carrier and
    device type, with all subtotals and the grand total."""
    return funnel_levels(_events(spark, data_dir))


def preview(report: DataFrame, keys: list, n: int = 20) -> DataFrame:
    """The first ``n`` rows of ``report`` in ascending key order, NULL first.
    A top-k: each task keeps its own best ``n`` before one final merge."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of the location report in key order."""
    return preview(location_report(spark, data_dir), CITY_KEYS, 20)


# ------------------------------------------------------------- app reports

def app_report_of(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Funnel per dictionary name (core rules, without cost).

    The log is first reduced to one partial row per ``appid``; only those
    rows meet the dictionary, so the join is tiny and skew-free however hot
    an app is.  Each dictionary line of an ID counts the ID's events once.
    """
    per_app = events.groupBy("appid").agg(*funnel_partials("core"))
    paired = per_app.join(apps.select("appid", "appname"), "appid", "inner")
    report = finish_money(sum_partial_reports(paired, ["appname"]))
    return report.drop("cost")


def app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core-rule funnel (without cost) per dictionary app name."""
    return app_report_of(_events(spark, data_dir), _dictionary(spark, data_dir))


def channel_report_of(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Funnel per app name from the log, with the newest dictionary name (or
    ``unknow``) where the log's name is NULL or one space; core rules.

    Events are pre-aggregated per (appid, appname) before the lookup.
    """
    per_pair = events.groupBy("appid", "appname").agg(*funnel_partials("core"))
    names = latest_names(apps).select("appid", F.col("appname").alias("_dict_name"))
    resolved = per_pair.join(names, "appid", "left").withColumn(
        "appname",
        F.when(missing_app_name(F.col("appname")),
               F.coalesce(F.col("_dict_name"), F.lit(UNKNOWN_APP_NAME)))
        .otherwise(F.col("appname")),
    )
    return finish_money(sum_partial_reports(resolved, ["appname"]))


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core-rule funnel per app name from the log, with dictionary fallback."""
    return channel_report_of(_events(spark, data_dir), _dictionary(spark, data_dir))


def top_apps_by_spend(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` app names with the largest spend in the channel report."""
    order = [F.col("spend").desc(), F.col("appname").asc_nulls_last()]
    top = channel_report(spark, data_dir).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "appname", "spend", "wins", "clicks",
    )


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the reports return, over views named after the
# tables.  Tests compare each report with its statement.

def _funnel_sql(rules: str) -> str:
    ad_op = ">= 3" if rules == "sql" else "= 3"
    win_order = "coalesce(adorderid, 0) <> 0" if rules == "sql" else "coalesce(adorderid, 0) <> 1"
    won = "coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1"
    return f"""
  count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 1) AS raw_requests,
  count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 2) AS valid_requests,
  count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) {ad_op}) AS ad_requests,
  count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1) AS bids,
  count_if({won} AND {win_order}) AS wins,
  count_if(coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1) AS impressions,
  count_if(coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1) AS clicks,
  coalesce(sum(CASE WHEN {won} THEN coalesce(winprice, 0) ELSE 0 END), 0) / 1000.0 AS spend,
  coalesce(sum(CASE WHEN {won} THEN coalesce(adpayment, 0) ELSE 0 END), 0) / 1000.0 AS cost"""


FUNNEL_SQL_RULES = _funnel_sql("sql")
FUNNEL_CORE_RULES = _funnel_sql("core")

CITY_EVENT_COUNTS_SQL = """
SELECT provincename, cityname, count(*) AS ct FROM ad_events GROUP BY ALL"""

LOCATION_REPORT_SQL = f"""
SELECT provincename, cityname, {FUNNEL_SQL_RULES} FROM ad_events GROUP BY ALL"""

LOCATION_REPORT_CORE_SQL = f"""
SELECT provincename, cityname, {FUNNEL_CORE_RULES} FROM ad_events GROUP BY ALL"""

CARRIER_REPORT_SQL = f"SELECT ispname, {FUNNEL_CORE_RULES} FROM ad_events GROUP BY ALL"

CARRIER_REPORT_SQL_RULES_SQL = f"SELECT ispname, {FUNNEL_SQL_RULES} FROM ad_events GROUP BY ALL"

NETWORK_REPORT_SQL = f"""
SELECT CASE WHEN networkmannername = '未知' THEN '其他' ELSE networkmannername END
         AS networkmannername, * EXCLUDE (networkmannername)
FROM (SELECT networkmannername, {FUNNEL_SQL_RULES} FROM ad_events GROUP BY ALL)"""

NETWORK_REPORT_CORE_SQL = f"""
SELECT networkmannername, {FUNNEL_CORE_RULES} FROM ad_events GROUP BY ALL"""

DEVICE_TYPE_REPORT_SQL = f"""
SELECT CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_type,
  {FUNNEL_CORE_RULES}
FROM ad_events GROUP BY ALL"""

DEVICE_TYPE_REPORT_UNMERGED_SQL = f"""
SELECT CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device_type,
  * EXCLUDE (devicetype)
FROM (SELECT devicetype, {FUNNEL_SQL_RULES} FROM ad_events GROUP BY ALL)"""

OS_REPORT_SQL = f"""
SELECT CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'IOS' WHEN 3 THEN 'WindowsMobile'
         ELSE '其他' END AS os, {FUNNEL_CORE_RULES}
FROM ad_events GROUP BY ALL"""

OS_REPORT_UNMERGED_SQL = f"""
SELECT CASE client WHEN 1 THEN 'Android' WHEN 2 THEN 'IOS' WHEN 3 THEN 'WindowsMobile'
         ELSE '其他' END AS os, * EXCLUDE (client)
FROM (SELECT client, {FUNNEL_SQL_RULES} FROM ad_events GROUP BY ALL)"""

FUNNEL_BY_REQUEST_DAY_SQL = f"""
SELECT CASE WHEN regexp_matches(requestdate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN substr(requestdate, 1, 10) END AS request_day, {FUNNEL_SQL_RULES}
FROM ad_events GROUP BY ALL"""

FUNNEL_BY_REQUEST_HOUR_SQL = f"""
SELECT CASE WHEN regexp_matches(requestdate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}')
            THEN substr(requestdate, 1, 13) END AS request_hour, {FUNNEL_SQL_RULES}
FROM ad_events GROUP BY ALL"""

RULE_SET_RECONCILIATION_SQL = """
SELECT * FROM (
  SELECT provincename, cityname,
    count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 3) AS ad_requests_sql,
    count_if(coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS ad_requests_core,
    count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
             AND coalesce(adorderid, 0) <> 0) AS wins_sql,
    count_if(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
             AND coalesce(adorderid, 0) <> 1) AS wins_core
  FROM ad_events GROUP BY ALL)
WHERE ad_requests_sql <> ad_requests_core OR wins_sql <> wins_core"""

REPORT_PREVIEW_SQL = f"""
SELECT * FROM ({LOCATION_REPORT_SQL})
ORDER BY provincename ASC NULLS FIRST, cityname ASC NULLS FIRST LIMIT 20"""

APP_REPORT_SQL = f"""
SELECT d.appname, * EXCLUDE (appname, cost) FROM (
  SELECT d.appname, {FUNNEL_CORE_RULES}
  FROM ad_events e JOIN ({DICTIONARY_SQL}) d ON e.appid = d.appid GROUP BY d.appname) d"""

CHANNEL_REPORT_SQL = f"""
WITH names AS (SELECT appid, arg_max(appname, seq) AS dict_name FROM ({DICTIONARY_SQL}) GROUP BY appid)
SELECT CASE WHEN e.appname IS NULL OR e.appname = ' ' THEN coalesce(n.dict_name, 'unknow')
            ELSE e.appname END AS appname, {FUNNEL_CORE_RULES}
FROM ad_events e LEFT JOIN names n ON e.appid = n.appid GROUP BY 1"""

TOP_APPS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, appname ASC NULLS LAST) AS INTEGER) AS rank,
  appname, spend, wins, clicks
FROM ({CHANNEL_REPORT_SQL}) ORDER BY spend DESC, appname ASC NULLS LAST LIMIT 20"""

FUNNEL_ALL_LEVELS_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(provincename) = 0 THEN 'provincename' END,
                 CASE WHEN grouping(cityname) = 0 THEN 'cityname' END, CASE WHEN grouping(ispname) = 0 THEN 'ispname' END,
                 CASE WHEN grouping(devicetype) = 0 THEN 'devicetype' END) AS grouped_by,
       provincename, cityname, ispname, devicetype, {FUNNEL_SQL_RULES}
FROM ad_events GROUP BY CUBE (provincename, cityname, ispname, devicetype)"""
