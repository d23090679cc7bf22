"""Mixing the sources of a corpus to target weights.

A mix has a budget of words that the sources share by weight.  No source gives more
than ``MOST_EPOCHS`` times its own words; what it can't use goes to the others.
Within a source, documents line up in random order, and the source is cut exactly
where its budget ends: whole epochs first, then documents from the head of the line,
of which the last may give only its first words.

A document's place in the line comes from a hash, so a repeated run takes the same
words.  Only Spark expressions touch the texts, once.  A source that holds a third of
all documents is cut into ranges of the hash, each summed up by its own task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.ordering import numbered
from adpulse.session import shared_dir
from adpulse.sources.tables import read_table

#: Weights of the sources in order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Words of the mix by words of the corpus.
BUDGET = 1.5
#: How often the mix repeats a document at most.
MOST_EPOCHS = 2
#: Documents of a source that one task lines up, on average.
RANGE_ROWS = 10_000
SEED = 17


def words(text: Column) -> Column:
    """How many words, runs of anything but ASCII white space, a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: float = BUDGET, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Adds ``target`` to ``sources``, which have ``weight`` and ``source_size``.

    Every source gets the same share per unit of weight, or all it can give if that
    is less.  The share rises until no further source reaches its limit; the driver
    sees three sums in each of these rounds.
    """
    limit = F.col("source_size") * float(most_epochs)
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * min(budget, float(most_epochs))
    share, full = 0.0, -1
    while True:
        reached = F.col("weight") * share >= limit
        used, open_weight, count = sources.agg(
            F.sum(F.when(reached, limit)), F.sum(F.when(~reached, F.col("weight"))), F.count_if(reached)).first()
        if count == full or not open_weight:
            return sources.withColumn("target", F.least(F.col("weight") * share, limit) if open_weight else limit)
        share, full = (total - (used or 0.0)) / open_weight, count


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", weights=WEIGHTS,
                budget: float = BUDGET, most_epochs: int = MOST_EPOCHS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``key``, ``size``, ``source_size``, ``target`` and ``taken`` for every row.

    ``size`` is the text's number of words and ``taken`` how many of them the mix takes,
    with repeats: ``taken`` div ``size`` whole copies and the first words of one more.
    The taken words of a source add up to its target, rounded.  Null and empty texts
    have no words.  A null source is one of its own, after all others.  Repeated rows
    count as often as they occur.  Other columns, whatever their names, play no part.
    """
    shared_dir(docs.sparkSession)
    # Sorts as the source does, by code point, and after every name where it is null.
    group = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(">"))
    sized = docs.select(F.col(key).alias("key"), group.alias("group"), words(F.col(text)).alias("size")).checkpoint()
    totals = sized.groupBy("group").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = numbered(totals.withColumn("all", F.lit("all")), "all", ["group"]).select(
        "group", "source_size", F.get(cycle, (F.col("place") % len(weights)).cast("int")).alias("weight")).checkpoint()
    targets = source_targets(ranked, budget, most_epochs)

    # The line is cut into equal ranges of the hash.  Words before a range are summed
    # over ranges, and words before a document within its own range.
    ranges = -(-sized.count() // range_rows)
    place = F.shiftrightunsigned(F.xxhash64("key", F.lit(SEED)), 33)
    line = sized.withColumn("place", place).withColumn("range", F.floor(F.col("place") / 2.0 ** 31 * ranges))
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    heads = line.groupBy("group", "range").agg(F.sum("size").alias("words")).select(
        "group", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("head")).join(targets, "group")
    so_far = Window.partitionBy("group", "range").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = line.withColumn("own_head", F.sum("size").over(so_far) - F.col("size")).join(heads, ["group", "range"])

    due = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(due / F.greatest("source_size", F.lit(1)))).otherwise(0)
    rest = due - epochs * F.col("source_size") - F.col("head") - F.col("own_head")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return before.select(F.col("key").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"))


def copies(mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``copy`` and ``words`` for every copy of a document that the mix takes:
    the number of the copy from 0, and how many words it keeps from the start."""
    last = F.ceil(F.col("taken") / F.col("size")) - 1
    return mix.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        key, "copy", F.least("size", F.col("taken") - F.col("copy") * F.col("size")).alias("words"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))
