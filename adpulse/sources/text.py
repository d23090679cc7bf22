"""Line-oriented text inputs: log files and the tab-separated app dictionary.

``read_lines`` numbers the lines of each file from 1 without funnelling the
file through one task: lines are numbered within each input split, and each
split's offset is the running total of the (few) earlier splits' counts.  The
offsets are one small row per split and go to the lines, which stay where they
were read.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.sources.stores import stage


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files at
    ``path``.  ``file_name`` is the file's base name; ``line_no`` counts from
    1 within each file.  A trailing ``\\r`` stays part of the line."""
    raw = (
        spark.read.option("lineSep", "\n").text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    blocks = (
        raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.partitionBy("_path").orderBy("_block")
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_path", "_block", "_first", "_offset")
    )
    return (
        raw.join(stage(spark, blocks, "line-offsets"), ["_path", "_block"])
        .select(
            F.regexp_extract("_path", r"([^/]*)\z", 1).alias("file_name"),
            (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long").alias("line_no"),
            "line",
        )
    )


def read_app_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated app dictionary file(s) at ``path`` as
    ``(line_no, line)``; parse with
    :func:`adpulse.operators.dictionary.parse_app_dictionary`.  Numbers run
    on across files in path order, so later files count as newer."""
    lines = read_lines(spark, path)
    offsets = (lines.groupBy("file_name").agg(F.max("line_no").alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(
                   Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return lines.join(offsets.select("file_name", "_offset"), "file_name").select(
        (F.col("line_no") + F.col("_offset")).alias("line_no"), "line")


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """One stop word per line, untrimmed; repeated lines collapse."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("word")).distinct()


def read_geocode_responses(spark: SparkSession, path: str) -> DataFrame:
    """Reverse-geocoding answers stored one JSON document per line, as
    ``(response_id, geohash, body)``.  The ID follows the order of the lines.  A
    line may name the requested six-character cell first, followed by a tab; the
    cell of other lines is unknown (NULL)."""
    line, cell = F.col("value"), r"\A[0-9b-hjkmnp-z]{6}\t"
    return spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("response_id"),
        F.when(line.rlike(cell), F.substring(line, 1, 6)).alias("geohash"), F.regexp_replace(line, cell, "").alias("body"))


def read_lookup(spark: SparkSession, path: str, text_reader) -> DataFrame:
    """A lookup input: the Parquet table when ``path`` ends in ``.parquet``,
    else text files read with ``text_reader`` (one of the readers above)."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return text_reader(spark, path)
