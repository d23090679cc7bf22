"""The app dictionary: parsing its tab-separated lines and looking names up.

A line is split at tabs with trailing empty fields dropped; it is usable when
at least five fields remain.  Field 4 (from 0) is the app ID and field 1 the
name, both verbatim.  ``line_no`` orders the lines: the later line is newer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import split_drop_trailing

MIN_FIELDS = 5


def with_dictionary_fields(lines: DataFrame) -> DataFrame:
    """Adds ``fields``, the line's fields after dropping trailing empties."""
    return lines.withColumn("fields", split_drop_trailing(F.col("line"), "\t"))


def parse_app_dictionary(lines: DataFrame) -> DataFrame:
    """Every usable line as ``(appid, appname, seq)``; ``seq`` is its
    ``line_no``.  Repeated app IDs stay, one row per line."""
    return (
        with_dictionary_fields(lines)
        .where(F.size("fields") >= MIN_FIELDS)
        .select(
            F.get(F.col("fields"), 4).alias("appid"),
            F.get(F.col("fields"), 1).alias("appname"),
            F.col("line_no").cast("long").alias("seq"),
        )
    )


def dictionary_rejects(lines: DataFrame) -> DataFrame:
    """Lines the parser ignores, with the number of fields they kept."""
    return (
        with_dictionary_fields(lines)
        .where(F.size("fields") < MIN_FIELDS)
        .select(F.col("line_no").cast("long").alias("line_no"), "line",
                F.size("fields").cast("int").alias("fields"))
    )


def latest_names(apps: DataFrame) -> DataFrame:
    """One row per app ID: the name of its line with the largest ``seq``.

    A grouped ``max_by`` keeps the work a partial aggregate, so an app ID
    listed many times never gathers in one task.
    """
    return apps.groupBy("appid").agg(
        F.max_by("appname", "seq").alias("appname"), F.max("seq").alias("seq")
    )



def missing_app_name(name_col) -> object:
    """True where the log's app name counts as missing: NULL or one space."""
    return name_col.isNull() | (name_col == F.lit(" "))
