"""Reading the named tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Jobs take the folder as an argument.
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` of ``data_dir`` is stored."""
    return "{0}/{1}.parquet".format(data_dir.rstrip("/"), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, path: str, view: str = None) -> DataFrame:
    """The typed ad event log at ``path``; optionally also a SQL view."""
    df = spark.read.parquet(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event log of ``data_dir``."""
    return read_table(spark, data_dir, "ad_events")
