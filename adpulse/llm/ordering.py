"""Places of rows in a global order, without sorting any group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_key(column: str) -> Column:
    """A text that tells groups apart and is never null.  It sorts as the column
    does, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 in each group, and ``size``, the group's rows.

    Rows are sorted over all tasks together, so a group that holds a third of them
    is spread over many tasks.  Only each task's counts are then added up.  ``group``
    has no nulls.  The result is stored, and places stay the same when read again.
    """
    sort = [group, *order]
    placed = rows.repartitionByRange(*sort).sortWithinPartitions(*sort) \
        .withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_row", 33).alias("_task")
    counts = placed.groupBy(group, task).agg(F.count(F.lit(1)).alias("_count"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_task", "_first", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"),
                           F.sum("_count").over(Window.partitionBy(group)).alias("size"))
    return placed.withColumn("_task", F.shiftright("_row", 33)).join(starts, [group, "_task"]) \
        .withColumn("place", F.col("_start") + F.col("_row") - F.col("_first")).drop("_task", "_first", "_start", "_row")
