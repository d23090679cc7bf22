"""Checks on the notices of delivered ads: impressions and their clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.tables import read_table


def validate_clicks(deliveries: DataFrame) -> DataFrame:
    """``(delivery_id, impression_id, verdict)`` per effective click.

    ``impression_id`` is the first effective impression of the click's session.
    The verdict is ``orphan`` without one, ``repeat`` when the session has an
    earlier click, and ``valid`` otherwise.  Sessions are reduced to one row
    before the clicks meet them, so a busy session stays cheap.
    """
    effective = deliveries.where(F.col("iseffective") == 1)
    is_click = F.col("requestmode") == 3
    sessions = (effective.where(F.col("requestmode").isin(2, 3)).groupBy("sessionid").agg(
        F.min(F.when(~is_click, F.col("delivery_id"))).alias("impression_id"),
        F.min(F.when(is_click, F.col("delivery_id"))).alias("first_click"))
        .where(F.col("first_click").isNotNull()))
    clicks = effective.where(is_click).select("sessionid", "delivery_id")
    return clicks.join(sessions, "sessionid", "left").select(
        "delivery_id", "impression_id",
        F.when(F.col("impression_id").isNull(), "orphan")
        .when(F.col("first_click") < F.col("delivery_id"), "repeat").otherwise("valid").alias("verdict"))


def click_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click of ``data_dir``'s deliveries with its verdict for billing."""
    return validate_clicks(read_table(spark, data_dir, "ad_deliveries"))


CLICK_VALIDATION_SQL = """
WITH e AS (SELECT * FROM ad_deliveries WHERE iseffective = 1),
clicks AS (SELECT *, row_number() OVER (PARTITION BY sessionid ORDER BY delivery_id) AS place FROM e WHERE requestmode = 3),
shown AS (SELECT sessionid, min(delivery_id) AS impression_id FROM e WHERE requestmode = 2 GROUP BY sessionid)
SELECT delivery_id, impression_id,
  CASE WHEN impression_id IS NULL THEN 'orphan' WHEN place > 1 THEN 'repeat' ELSE 'valid' END AS verdict
FROM clicks LEFT JOIN shown USING (sessionid)"""
