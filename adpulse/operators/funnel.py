"""The nine-measure request, bid, win, impression, click and money funnel.

Two rule sets exist.  ``sql`` rules count ad requests at processnode >= 3 and
wins with adorderid <> 0; ``core`` rules count ad requests at processnode = 3
exactly and wins with adorderid <> 1.  NULL numbers count as 0 everywhere.
All measures are additive, so every report is one grouped aggregate whose
partial form runs before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_SETS = ("sql", "core")

COUNT_MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks",
]
MONEY_MEASURES = ["spend", "cost"]
MEASURES = COUNT_MEASURES + MONEY_MEASURES

# Money is stored in thousandths of a currency unit.
MONEY_SCALE = 1000.0

# Column headings of the nine measures in relational report tables, in
# output order: raw requests, valid requests, ad requests, bids, wins,
# impressions, clicks, spend and cost.
MEASURE_HEADINGS = {
    "raw_requests": "原始请求数", "valid_requests": "有效请求数", "ad_requests": "广告请求数",
    "bids": "参与竞价数", "wins": "竞价成功数", "impressions": "展示数", "clicks": "点击数",
    "spend": "DSP广告消费", "cost": "DSP广告成本",
}


def _n(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def measure_conditions(rules: str = "sql") -> dict:
    """Per-row predicates of the seven count measures under ``rules``."""
    if rules not in RULE_SETS:
        raise ValueError("rules must be one of {0}".format(RULE_SETS))
    mode, node = _n("requestmode"), _n("processnode")
    billable = (_n("iseffective") == 1) & (_n("isbilling") == 1)
    won = billable & (_n("iswin") == 1)
    order = _n("adorderid")
    return {
        "raw_requests": (mode == 1) & (node >= 1),
        "valid_requests": (mode == 1) & (node >= 2),
        "ad_requests": (mode == 1) & ((node >= 3) if rules == "sql" else (node == 3)),
        "bids": billable & (_n("isbid") == 1),
        "wins": won & ((order != 0) if rules == "sql" else (order != 1)),
        "impressions": (mode == 2) & (_n("iseffective") == 1),
        "clicks": (mode == 3) & (_n("iseffective") == 1),
        "_won": won,
    }


def funnel_partials(rules: str = "sql", weight: Column = None) -> list:
    """Aggregate expressions of the funnel: seven counts, raw money sums.

    With ``weight`` each row counts ``weight`` times (used after a pre-
    aggregation).  Money stays raw here; :func:`finish_money` divides it.
    """
    cond = measure_conditions(rules)
    won = cond.pop("_won")
    if weight is None:
        counts = [F.count_if(cond[m]).alias(m) for m in COUNT_MEASURES]
    else:
        counts = [F.sum(F.when(cond[m], weight).otherwise(0)).cast("long").alias(m)
                  for m in COUNT_MEASURES]
    money = [
        F.sum(F.when(won, F.coalesce(F.col("winprice"), F.lit(0.0))).otherwise(0.0)).alias("spend"),
        F.sum(F.when(won, F.coalesce(F.col("adpayment"), F.lit(0.0))).otherwise(0.0)).alias("cost"),
    ]
    return counts + money


def finish_money(report: DataFrame) -> DataFrame:
    """Divide the money sums by 1000 once, after summing."""
    return report.withColumns({m: F.col(m) / MONEY_SCALE for m in MONEY_MEASURES if m in report.columns})


def funnel_report(events: DataFrame, keys: list, rules: str = "sql") -> DataFrame:
    """One row per distinct key tuple (NULL groups with NULL) with the nine
    measures.  ``keys`` are column names or named Columns."""
    agg = events.groupBy(*keys).agg(*funnel_partials(rules))
    return finish_money(agg)


def sum_partial_reports(partials: DataFrame, keys: list) -> DataFrame:
    """Re-aggregate funnel rows (counts and raw money) to coarser keys."""
    present = [m for m in MEASURES if m in partials.columns]
    return partials.groupBy(*keys).agg(
        *[(F.sum(m).cast("long") if m in COUNT_MEASURES else F.sum(m)).alias(m) for m in present]
    )



def with_headings(report: DataFrame, headings: dict = None) -> DataFrame:
    """Renames the measure columns to ``headings`` (by default the relational
    tables' headings); key columns keep their names."""
    headings = MEASURE_HEADINGS if headings is None else headings
    return report.withColumnsRenamed({m: h for m, h in headings.items() if m in report.columns})
