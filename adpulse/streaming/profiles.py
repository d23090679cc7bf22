"""Streaming profile upserts.

Each micro-batch is tagged like a batch run and leaves its merged tag weights
as a partial beside the checkpoint.  The weights of the users it touched are
then summed over all partials, and their full profiles replace the users' rows
for the date in the profile store.  A repeated batch replaces its own partial,
so nothing is lost or counted twice after a restart.
"""

from pyspark.sql import DataFrame

from adpulse.operators.profiles import encode_profiles
from adpulse.operators.taggers import TAGGERS
from adpulse.sources.stores import upsert_profile_store
from adpulse.streaming.sources import BATCH_COLUMN
from adpulse.streaming.weights import (
    WEIGHT_SCHEMA, columns_to_tag, compact_weights, current_weights, partial_weights_writer,
)

# After so many batches their partials are merged, so that later ones read few.
COMPACT_EVERY = 20


def start_profile_upserts(events: DataFrame, apps: DataFrame, stop_words: DataFrame, cache: DataFrame,
                          store_path: str, dt: str, checkpoint: str, available_now: bool = True,
                          interval: str = "1 minute", taggers=TAGGERS, compact_every: int = COMPACT_EVERY):
    """Streams the log into the dated profile store, one upsert per batch."""
    partials, snapshots = checkpoint + "/weights", checkpoint + "/weight-snapshots"
    store_partial = partial_weights_writer(partials, apps, stop_words, cache, taggers)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % compact_every == 0:
            compact_weights(spark, partials, snapshots)
        store_partial(batch, batch_id)
        weights = spark.read.schema(WEIGHT_SCHEMA).parquet("{0}/{1}={2}".format(partials, BATCH_COLUMN, batch_id))
        if batch_id:
            users = weights.select("user_key").distinct()
            weights = current_weights(spark, partials, users, snapshots, last_batch=batch_id)
        upsert_profile_store(spark, encode_profiles(weights, dt), store_path, dt)

    writer = (columns_to_tag(events, taggers).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
