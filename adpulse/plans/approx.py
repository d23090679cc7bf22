"""Approximate audience and price statistics with bounded error.

Distinct counts use HyperLogLog sketches, which are exact for small groups,
and quantiles use Greenwald-Khanna summaries (Spark's ``hll_sketch_agg`` and
``percentile_approx``).  Both are mergeable partial aggregates: each task
builds a fixed-size sketch per group and only sketches cross the shuffle,
so memory per group stays constant however hot the group is.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.taggers import keyword_atoms
from adpulse.plans.profiles import keyed_events
from adpulse.session import shared_dir
from adpulse.sources.tables import ad_events, read_table

# Sketches of 2**14 registers have a relative standard deviation of about 0.8%,
# so the stated 5% bound is over six standard deviations.
SKETCH_BITS = 14
# Quantile summary accuracy: rank error at most rows / 10000.
QUANTILE_ACCURACY = 10000
QUANTILES = [0.5, 0.9, 0.99]


def _distinct(column: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double")


def approx_city_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct user keys per (provincename, cityname), within 5%."""
    return keyed_events(spark, data_dir).groupBy("provincename", "cityname").agg(
        _distinct("user_key").alias("devices"))


def approx_app_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct user keys per stored app ID, within 5%."""
    return keyed_events(spark, data_dir).groupBy("appid").agg(
        _distinct("user_key").alias("devices"))


def approx_winprice_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile winning price of billable wins."""
    wins = ad_events(spark, data_dir).where(
        (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
        & F.col("winprice").isNotNull())
    q = F.percentile_approx("winprice", QUANTILES, QUANTILE_ACCURACY)
    return wins.groupBy("ispname").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "ispname", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# Keyword tags reported by approx_top_keywords: at most this many, and only
# those above this share of all keyword emissions.
TOP_KEYWORDS = 50
TOP_KEYWORD_SHARE = 0.02


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags above 2% of all keyword emissions, largest first.

    Counts come from a grouped sum whose partial stage runs before the
    shuffle, so only (tag, partial count) pairs move; the estimate is the
    exact count, which is within any error bound.  The share threshold
    caps the answer at 49 tags.
    """
    shared_dir(spark)
    # Counted per keyword at once, without a step per user.  Materialised (one row per
    # distinct keyword), since both the total and the filter read it.
    words = keyed_events(spark, data_dir).select(F.explode(keyword_atoms()).alias("atom")).groupBy(F.col("atom.a").alias("word")).agg(
        F.count(F.lit(1)).alias("weight"))
    counts = words.join(read_table(spark, data_dir, "stop_words"), "word", "left_anti").select(
        F.concat(F.lit("K"), "word").alias("tag"), "weight").checkpoint()
    total = counts.agg(F.sum("weight").alias("_total")).withColumn("_one", F.lit(1))
    ranked = (counts.withColumn("_one", F.lit(1)).join(total, "_one")
              .where(F.col("weight") > F.col("_total") * TOP_KEYWORD_SHARE))
    return ranked.orderBy(F.col("weight").desc(), F.col("tag")).limit(TOP_KEYWORDS).select(
        "tag", F.col("weight").cast("double").alias("estimated_weight"))
