"""Session-level settings the jobs rely on."""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, ``spark.checkpoint.dir``.

    Jobs that stage intermediate tables or checkpoint lineage write below it,
    so it must be a folder every executor reaches (HDFS, object storage, a
    shared mount).  Only on a local master, where every executor shares the
    machine, is a fresh local folder taken when the setting is absent.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        path = tempfile.mkdtemp(prefix="adpulse-scratch-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the shared scratch folder."""
    return "{0}/adpulse-{1}-{2}".format(shared_dir(spark), purpose, uuid.uuid4().hex)


# Target bytes per shuffle partition after partial aggregation.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, executor_cores: int, executors: int) -> dict:
    """Session settings for a run over ``input_bytes`` of Parquet input.

    Adaptive execution re-plans joins at run time (broadcasting only sides
    it has measured as small), coalesces small shuffle partitions and splits
    skewed ones; the initial partition count gives ~256 MiB per partition so
    spills stay rare, and never fewer than two tasks per core.
    """
    cores = max(1, executor_cores * executors)
    partitions = max(2 * cores, int(input_bytes // SHUFFLE_PARTITION_BYTES) + 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
    }
