"""Profiles: a user's merged tag list, its encoding and the dated store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.upserts import upsert_rows


def encode_profiles(weights: DataFrame, dt: str) -> DataFrame:
    """One row per user: ``tags`` sorted by tag (code point order) and
    ``encoded`` as ``tag,weight,tag,weight,...`` without escaping.

    The list gathers a user's *distinct* tags after merging, never raw
    events, so its size is bounded by the tag vocabulary.
    """
    pairs = F.struct(F.col("tag"), F.col("weight").cast("long").alias("weight"))
    return (
        weights.groupBy("user_key")
        .agg(F.sort_array(F.collect_list(pairs)).alias("tags"))
        .select(
            "user_key",
            F.lit(dt).alias("dt"),
            "tags",
            F.array_join(
                F.transform("tags", lambda t: F.concat(t.tag, F.lit(","), t.weight.cast("string"))), ","
            ).alias("encoded"),
        )
    )


def upsert_profiles(store: DataFrame, profiles: DataFrame, dt: str = None) -> DataFrame:
    """The store after replacing each (user_key, dt) of ``profiles``; every
    other row survives and new users are added.

    With ``dt`` (the one date ``profiles`` carry), rows of other dates pass
    through untouched and only that date's slice is regrouped.
    """
    cols = ["user_key", "dt", "tags", "encoded"]
    store = store.select(*cols)
    profiles = profiles.select(*cols)
    if dt is None:
        return upsert_rows(store, profiles, ["user_key", "dt"])
    # One date on both sides: the user alone is the key, as in the shuffle that
    # built the profiles.
    same_day = upsert_rows(store.where(F.col("dt") == dt), profiles, ["user_key"])
    return store.where(~F.col("dt").eqNullSafe(dt)).unionByName(same_day)
