"""Choosing one user key per event from its fifteen device-ID columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import non_blank
from adpulse.schema import USER_KEY_COLUMNS


def user_key() -> Column:
    """The first non-blank device ID, verbatim, in priority order; NULL when
    every ID is blank (NULL, empty or only Java white space)."""
    return F.coalesce(*[F.when(non_blank(F.col(c)), F.col(c)) for c in USER_KEY_COLUMNS])


def filter_identified(events: DataFrame) -> DataFrame:
    """Keeps rows where some ID column differs from ''.  This OR of simple
    comparisons reaches the Parquet scan as a pushed filter; rows whose IDs
    are only white space still pass and get a NULL key later."""
    return events.where(reduce(lambda a, b: a | b, [F.col(c) != "" for c in USER_KEY_COLUMNS]))


def with_user_key(events: DataFrame, keep_unkeyed: bool = False) -> DataFrame:
    """Adds ``user_key``; drops events without one unless ``keep_unkeyed``."""
    keyed = events.withColumn("user_key", user_key())
    if keep_unkeyed:
        return keyed
    return filter_identified(keyed).where(F.col("user_key").isNotNull())
