"""Identity linking: device IDs seen together form one identity group, and
profiles can be merged per group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import non_blank
from adpulse.operators.components import connected_components, id_graph
from adpulse.plans.profiles import keyed_events, user_tag_weights
from adpulse.schema import USER_KEY_COLUMNS
from adpulse.session import shared_dir
from adpulse.sources.tables import ad_events


def device_id_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank device ID and the smallest ID of its linked group."""
    shared_dir(spark)
    nodes, edges = id_graph(ad_events(spark, data_dir))
    return connected_components(nodes, edges)


def merge_by_component(weights: DataFrame, components: DataFrame) -> DataFrame:
    """Sums tag weights over all user keys of one identity group."""
    keyed = weights.join(components.select(F.col("id_value").alias("user_key"), "component"), "user_key")
    return keyed.groupBy("component", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def merged_component_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights summed per identity group and tag."""
    return merge_by_component(user_tag_weights(spark, data_dir), device_id_components(spark, data_dir))


# ------------------------------------------------------------ hashed device IDs

PLAIN_ID_COLUMNS = [c for c in USER_KEY_COLUMNS if not c.endswith(("md5", "sha1"))]


def key_column() -> Column:
    """The name of the device-ID column that the event's user key comes from."""
    return F.coalesce(*[F.when(non_blank(F.col(c)), F.lit(c)) for c in USER_KEY_COLUMNS])


def plain_id_hashes(events: DataFrame) -> DataFrame:
    """``(source, digest, plain)``: the MD5 and SHA-1 of every distinct plain device
    ID, with the name of the column that would hold it."""
    ids = events.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.when(non_blank(F.col(c)), F.col(c)).alias("plain")) for c in PLAIN_ID_COLUMNS
    ])).alias("id")).select("id.*").where(F.col("plain").isNotNull()).distinct()
    return ids.select("plain", F.inline(F.array(
        F.struct(F.concat("kind", F.lit("md5")).alias("source"), F.md5("plain").alias("digest")),
        F.struct(F.concat("kind", F.lit("sha1")).alias("source"), F.sha1("plain").alias("digest")))))


def resolved_keys(keyed: DataFrame, events: DataFrame) -> DataFrame:
    """``(resolved_key, events, recovered)``: events per user, where a key that is
    the hash of a plain ID seen anywhere in ``events`` counts as that ID.

    Events are counted per key first, so a busy device joins as one row.
    """
    keys = keyed.groupBy("user_key", key_column().alias("source")).agg(F.count(F.lit(1)).alias("n"))
    found = keys.withColumn("digest", F.lower("user_key")).join(plain_id_hashes(events), ["source", "digest"], "left")
    return found.groupBy(F.coalesce("plain", "user_key").alias("resolved_key")).agg(
        F.sum("n").cast("long").alias("events"),
        F.sum(F.when(F.col("plain").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("recovered"))


def hashed_id_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per device, with hashed IDs traced back to plain ones."""
    return resolved_keys(keyed_events(spark, data_dir), ad_events(spark, data_dir))
