"""Stream sources and the changelog sink shared by the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


# Input files of one micro-batch at most, so that a long log arrives in parts.
MAX_FILES_PER_BATCH = 1000


def stream_parquet(spark: SparkSession, path: str, schema, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """A file stream over the Parquet table at ``path``: a folder of part
    files, or a single file (then its folder is watched for that name)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files))
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())
    return reader.parquet(path)


def changelog_writer(sink_path: str):
    """A ``foreachBatch`` function writing each batch's rows to
    ``sink_path/batch_id=<id>``; a replayed batch overwrites its folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet("{0}/{1}={2}".format(sink_path, BATCH_COLUMN, batch_id))
    return write


SNAPSHOT_COLUMN = "upto"


def _log(spark: SparkSession, sink_path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema + ", {0} long".format(BATCH_COLUMN)).parquet(sink_path)


def newest_finished(spark: SparkSession, root: str, column: str):
    """The highest ID among the folders ``root/column=<id>`` that Spark has
    marked as complete, or None."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("{0}/{1}=*/_SUCCESS".format(root, column))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=None)


def latest_snapshot(spark: SparkSession, snapshot_root: str):
    """The batch ID the newest snapshot covers, or None without snapshots."""
    return newest_finished(spark, snapshot_root, SNAPSHOT_COLUMN) if snapshot_root else None


def changes_since(spark: SparkSession, sink_path: str, schema: str, snapshot_root: str = None,
                  last_batch: int = None) -> DataFrame:
    """Changelog rows, with everything up to the newest snapshot replaced by
    that snapshot (as one batch); the batch-ID filter prunes partitions.
    ``last_batch`` leaves out later batches."""
    log = _log(spark, sink_path, schema)
    if last_batch is not None:
        log = log.where(F.col(BATCH_COLUMN) <= last_batch)
    upto = latest_snapshot(spark, snapshot_root)
    if upto is None:
        return log
    snap = spark.read.schema(schema).parquet("{0}/{1}={2}".format(snapshot_root, SNAPSHOT_COLUMN, upto))
    return snap.withColumn(BATCH_COLUMN, F.lit(upto).cast("long")).unionByName(
        log.where(F.col(BATCH_COLUMN) > upto))


def latest_rows(spark: SparkSession, sink_path: str, keys: list, schema: str,
                snapshot_root: str = None, last_batch: int = None) -> DataFrame:
    """The current value of every key: its row from the latest batch that
    published it.  A grouped ``max_by`` over the batch ID, so the changelog
    is reduced map-side instead of sorted; NULL keys group together."""
    log = changes_since(spark, sink_path, schema, snapshot_root, last_batch)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_row"))
    return latest.select(*keys, *["_row." + c for c in values])


def snapshot(spark: SparkSession, sink_path: str, snapshot_root: str, view) -> int:
    """Writes a snapshot of the changelog; later reads start from it.

    The newest finished batch is fixed first, and ``view(last_batch)`` gives the
    reduced view up to it, so batches published meanwhile stay in the changelog.
    Old batch folders stay in place.  Returns the batch ID covered, -1 if none.
    """
    last = newest_finished(spark, sink_path, BATCH_COLUMN)
    if last is None:
        return -1
    if last == latest_snapshot(spark, snapshot_root):
        return last
    view(last).write.mode("overwrite").parquet("{0}/{1}={2}".format(snapshot_root, SNAPSHOT_COLUMN, last))
    return last


def run_to_end(query) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay_days(rows: DataFrame, day, root: str, run) -> None:
    """Delivers a stored table as it once arrived: the rows of each day are added to the
    folder ``root/feed``, and ``run(feed_path)`` processes them before the next day comes.

    One pass over the table deals the rows out by ``day``, and each day is then read from
    its own folder.
    """
    spark, schema = rows.sparkSession, T.StructType([*rows.schema.fields, T.StructField("_day", T.StringType())])
    rows.withColumn("_day", day.cast("string")).write.partitionBy("_day").parquet(root + "/days")
    staged = spark.read.schema(schema).parquet(root + "/days")
    for row in staged.select("_day").distinct().orderBy("_day").collect():
        staged.where(F.col("_day") == row["_day"]).drop("_day").write.mode("append").parquet(root + "/feed")
        run(root + "/feed")
