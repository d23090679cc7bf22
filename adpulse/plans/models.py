"""Models over the event log with Spark MLlib: user interest segments and
click propensity.  Features are built with built-in column functions and
MLlib transformers; training runs distributed in the JVM."""

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.plans.profiles import user_tag_weights
from adpulse.session import shared_dir
from adpulse.sources.tables import ad_events, read_table

# Slots for hashed tags and feature values; vectors are sparse, so that unused
# slots cost nothing and different values rarely share one.
INTEREST_SLOTS = 1 << 18
INTEREST_SEGMENTS = 8
SEED = 7


def interest_vectors(weights: DataFrame, slots: int = INTEREST_SLOTS) -> DataFrame:
    """``(user_key, features)``: each user's tags hashed into ``slots`` slots and
    scaled to unit length.  A tag counts once, and once more with each doubling
    of its weight."""
    times = (F.floor(F.log2("weight")) + 1).cast("int")
    tags = weights.groupBy("user_key").agg(F.flatten(F.collect_list(F.array_repeat("tag", times))).alias("tags"))
    hashed = HashingTF(inputCol="tags", outputCol="counts", numFeatures=slots).transform(tags)
    return Normalizer(inputCol="counts", outputCol="features").transform(hashed).select("user_key", "features")


def _distance_to(spark: SparkSession, centres: list):
    """The distance of a unit vector, given by its filled slots, to the centre of its segment."""
    shared = spark.sparkContext.broadcast(np.array(centres))

    @F.pandas_udf("double")
    def distance(segment: pd.Series, indices: pd.Series, values: pd.Series) -> pd.Series:
        lengths = (shared.value ** 2).sum(axis=1)
        return pd.Series([lengths[s] + v @ v - 2 * shared.value[s, i] @ v
                          for s, i, v in zip(segment, indices, values)]).clip(lower=0) ** 0.5

    return distance


def user_interest_clusters(spark: SparkSession, data_dir: str, k: int = INTEREST_SEGMENTS,
                           slots: int = INTEREST_SLOTS) -> DataFrame:
    """``(user_key, segment, distance)``: k-means segment of each user's
    tag vector and the distance to its centre."""
    shared_dir(spark)
    # Materialised once in the shared folder: k-means passes over the
    # vectors many times and must not re-run the tagging each time.
    vectors = interest_vectors(user_tag_weights(spark, data_dir), slots).checkpoint()
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment").fit(vectors)
    scored = model.transform(vectors).withColumn("vector", F.unwrap_udt("features"))
    distance = _distance_to(spark, model.clusterCenters())
    return scored.select("user_key", "segment", distance("segment", "vector.indices", "vector.values").alias("distance"))


CLICK_FEATURES = ["client", "devicetype", "networkmannerid", "ispid", "adspacetype",
                  "adplatformproviderid", "appid", "provincename", "request_hour"]
DELIVERY_FEATURES = ["adspacetype", "client", "devicetype", "networkmannerid", "ispid", "appid", "provincename",
                     "cityname", "request_hour"]


def impressions_with_clicks(events: DataFrame) -> DataFrame:
    """Effective impressions, labelled 1 when a click shares their session."""
    clicks = events.where((F.col("requestmode") == 3) & (F.col("iseffective") == 1)) \
        .select("sessionid").distinct().withColumn("label", F.lit(1.0))
    shown = events.where((F.col("requestmode") == 2) & (F.col("iseffective") == 1)).withColumn(
        "request_hour", F.substring("requestdate", 12, 2))
    return shown.join(clicks, "sessionid", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def _split(df: DataFrame, held_out_percent: int = 20):
    bucket = F.pmod(F.hash("sessionid"), F.lit(100))
    return df.where(bucket >= held_out_percent), df.where(bucket < held_out_percent)


CLICK_FEATURE_SLOTS = 1 << 18


def click_model(events: DataFrame, slots: int = CLICK_FEATURE_SLOTS, max_iterations: int = 50,
                features=CLICK_FEATURES, shrinkage: float = 0.3):
    """Fits logistic regression on the hashed ``features`` of the training
    sessions, in at most ``max_iterations`` steps.  More ``shrinkage`` keeps
    predictions closer to the overall click rate."""
    data = impressions_with_clicks(events).checkpoint()
    train, held_out = _split(data)
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=list(features), categoricalCols=list(features), outputCol="features",
                      numFeatures=slots),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iterations, regParam=shrinkage),
    ])
    return pipeline.fit(train), data, held_out


def _scored(model, data: DataFrame, *keys) -> DataFrame:
    held = F.pmod(F.hash("sessionid"), F.lit(100)) < 20
    return model.transform(data.withColumn("held_out", held)).select(
        *keys, "label", "held_out", vector_to_array("probability")[1].alias("click_probability"))


def click_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every effective impression with its click label, whether it was held
    out of training, and its predicted click probability."""
    shared_dir(spark)
    model, data, _ = click_model(ad_events(spark, data_dir))
    return _scored(model, data, "sessionid", "requestdate")


def delivery_click_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for the impressions of delivered ads, by ``delivery_id``."""
    shared_dir(spark)
    deliveries = read_table(spark, data_dir, "ad_deliveries")
    model, data, _ = click_model(deliveries, features=DELIVERY_FEATURES, shrinkage=0.001)
    return _scored(model, data, "delivery_id")
