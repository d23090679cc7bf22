"""File sinks: partitioned JSON exports and JSON-lines exports."""

from pyspark.sql import DataFrame, SparkSession


def write_partitioned_json(df: DataFrame, path: str, keys: list) -> None:
    """JSON records in a folder tree partitioned by ``keys`` in order.  Rows
    are first clustered by the keys so each partition folder is written by
    one task.  Empty-text and NULL keys both land in the default partition
    and read back as NULL."""
    df.repartition(*keys).write.mode("errorifexists").partitionBy(*keys).json(path)


def read_partitioned_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads a partitioned JSON folder with an explicit schema (partition
    columns included), so key values are never re-typed by inference."""
    return spark.read.schema(schema).json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON document per row."""
    df.write.mode("errorifexists").json(path)
