"""Relational sinks through Spark's JDBC writer (connections are opened
and batched per partition by Spark itself)."""

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict = None) -> None:
    """Appends ``df`` to ``table`` by column name, creating it if absent."""
    df.write.mode("append").jdbc(url, table, properties=dict(properties or {}))


def insert_jdbc_positional(spark: SparkSession, df: DataFrame, url: str, table: str,
                           properties: dict = None) -> None:
    """Inserts ``df`` into an existing ``table`` by position: the i-th column
    of ``df`` goes to the table's i-th column whatever the names."""
    target = spark.read.jdbc(url, table, properties=dict(properties or {})).columns
    if len(target) != len(df.columns):
        raise ValueError("{0} has {1} columns, the rows have {2}".format(table, len(target), len(df.columns)))
    append_jdbc(df.toDF(*target), url, table, properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict = None) -> DataFrame:
    """A relational table as a DataFrame."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
