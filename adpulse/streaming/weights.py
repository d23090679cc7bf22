"""Tag weights of a streamed log: every batch leaves its merged weights as a
partial, and the current weights are the sums over all partials."""

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.identity import with_user_key
from adpulse.operators.taggers import TAGGERS, apply_taggers, columns_read, merge_weights
from adpulse.schema import USER_KEY_COLUMNS
from adpulse.streaming.sources import BATCH_COLUMN, changes_since, snapshot

WEIGHT_SCHEMA = "user_key string, tag string, weight bigint"


def columns_to_tag(events: DataFrame, taggers=TAGGERS) -> DataFrame:
    """The streamed log with only the columns that ``taggers`` read, since both
    tagger passes read a batch's files."""
    return events.select(*USER_KEY_COLUMNS, *columns_read(taggers))


def partial_weights_writer(sink: str, apps: DataFrame, stop_words: DataFrame, cache: DataFrame,
                           taggers=TAGGERS):
    """``foreachBatch`` function: tags the batch's events with the batch
    taggers and writes their merged weights as the batch's partial."""
    def write(batch: DataFrame, batch_id: int) -> None:
        weights = apply_taggers(with_user_key(batch), taggers, apps=apps, stop_words=stop_words, cache=cache)
        weights.write.mode("overwrite").parquet("{0}/{1}={2}".format(sink, BATCH_COLUMN, batch_id))
    return write


def current_weights(spark: SparkSession, sink: str, users: DataFrame = None, snapshots: str = None,
                    last_batch: int = None) -> DataFrame:
    """Merged weights over all partials (starting from the newest snapshot
    when there is one), optionally only for ``users``."""
    partials = changes_since(spark, sink, WEIGHT_SCHEMA, snapshots, last_batch)
    if users is not None:
        partials = partials.join(users, "user_key", "left_semi")
    return merge_weights(partials.drop(BATCH_COLUMN))


def compact_weights(spark: SparkSession, sink: str, snapshots: str) -> int:
    """Snapshots the merged weights so later reads skip old partials."""
    return snapshot(spark, sink, snapshots,
                    lambda last: current_weights(spark, sink, snapshots=snapshots, last_batch=last))
