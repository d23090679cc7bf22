"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's words are its runs of anything but ASCII white space, with A-Z
lower-cased.  Every run of ``shingle_words`` words (or the whole shorter
sequence) is hashed with XXH64, and a fingerprint bit is set if over half of
the hashes have it.  Fingerprints that differ in at most ``max_bits`` bits are
linked, and linked documents form groups.

To find the links, each 64-bit fingerprint is cut into two 32-bit segments.
Two fingerprints within ``max_bits`` differ in at most ``max_bits // 2`` bits
of one segment, so every fingerprint looks up the small Hamming ball around
each of its segments in a table of all segments, and the complete distance of
each match is checked.  Copies share a fingerprint and are looked up once.

Segment values that very many fingerprints share are not matched pair by pair.
There, fingerprints meet at points of the other segment: the holders of the
value mark every point within one bit, the others look for marked points within
the rest of the allowed distance, and each is linked to one marker only.  That
finds the same groups, with work per fingerprint that has a fixed bound.
"""

from functools import partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.batches import ASCII_LOWER, map_texts
from adpulse.operators.components import connected_components
from adpulse.session import shared_dir
from adpulse.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints with one segment value up to which they are matched in pairs.
PAIRED_BUCKET = 1000

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of one text; 0 if it has no words."""
    words = (text or b"").translate(ASCII_LOWER).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(_hash, shingles), np.dtype("<u8"), count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(count, 8), axis=1, bitorder="little")
    # Sums of up to 255 rows fit in a byte, which numpy adds much faster.
    sums = np.add.reduceat(bits, np.arange(0, count, 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * sums > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``bits`` (long), the fingerprint of every document."""
    return map_texts(docs, key, text, "bits long", lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def _ball(radius: int) -> list[int]:
    """All 32-bit masks with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(32), n)]


def _masks(radius: int):
    return F.array(*[F.lit(m).cast("long") for m in _ball(radius)])


def _segments(prints: DataFrame) -> DataFrame:
    """Two rows per fingerprint: which segment, its value and the other's."""
    low, high = F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("bits", 32)
    return prints.select("bits", F.posexplode(F.array(F.struct(low.alias("value"), high.alias("rest")),
                                                      F.struct(high.alias("value"), low.alias("rest"))))) \
        .select("bits", F.col("pos").alias("segment"), "col.value", "col.rest")


def _paired_links(table: DataFrame, probes: DataFrame, max_bits: int) -> DataFrame:
    found = probes.select(F.col("bits").alias("u"), "segment", "value") \
        .join(table.select(F.col("bits").alias("v"), "segment", "value"), ["segment", "value"])
    distance = F.bit_count(F.col("u").bitwiseXOR(F.col("v")))
    return found.where((F.col("u") < F.col("v")) & (distance <= max_bits)).select("u", "v")


def _met_links(table: DataFrame, probes: DataFrame, max_bits: int) -> DataFrame:
    """Links through shared points, for values that many fingerprints hold."""
    point = F.col("rest").bitwiseXOR(F.col("mask"))
    marks = table.select("bits", "segment", "value", "rest", F.explode(_masks(1)).alias("mask")) \
        .groupBy("segment", "value", point.alias("point")).agg(F.min("bits").alias("v"))
    reach = F.element_at(F.array(*[_masks(max(0, max_bits - 1 - e)) for e in range(max_bits // 2 + 1)]), F.col("off") + 1)
    seekers = probes.select("bits", "segment", "value", "rest", F.explode(reach).alias("mask")) \
        .select(F.col("bits").alias("u"), "segment", "value", point.alias("point"))
    return seekers.join(marks, ["segment", "value", "point"]).where(F.col("u") != F.col("v")) \
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """``(u, v)``: links between the distinct fingerprints ``bits``, enough to
    connect every two that differ in at most ``max_bits`` (1 or more) bits."""
    table = _segments(prints)
    off = F.bit_count("mask").cast("int")
    probes = table.withColumn("mask", F.explode(_masks(max_bits // 2))) \
        .select("bits", "segment", F.col("value").bitwiseXOR(F.col("mask")).alias("value"), "rest", off.alias("off"))
    crowded = table.groupBy("segment", "value").count().where(F.col("count") > paired_bucket) \
        .select("segment", "value").checkpoint()
    if crowded.isEmpty():
        return _paired_links(table, probes, max_bits)
    keys = ["segment", "value"]
    return _paired_links(table.join(crowded, keys, "left_anti"), probes, max_bits) \
        .unionByName(_met_links(table.join(crowded, keys, "left_semi"), probes.join(crowded, keys, "left_semi"), max_bits))


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int, paired_bucket: int) -> DataFrame:
    """``id`` and ``bits`` of every row, the ``group`` of its fingerprint and the group's
    smallest ``id``.  Fingerprints are what is linked, so rows that share a key but not
    their text stay apart."""
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, key, text, shingle_words).withColumnRenamed(key, "id").checkpoint()
    classes = prints.groupBy("bits").agg(F.min("id").alias("first")).checkpoint()
    groups = connected_components(classes.select(F.col("bits").alias("id")), near_links(classes.select("bits"), max_bits, paired_bucket)) \
        .select(F.col("id_value").alias("bits"), F.col("component").alias("group"))
    least = classes.join(groups, "bits").groupBy("group").agg(F.min("first").alias("least"))
    return prints.join(groups.join(least, "group"), "bits")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """``key``, ``bits`` and ``component_id`` (the smallest key of the group)
    for every row of ``docs``.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other.  Repeated rows each return a row, and different texts under one key each
    go to their own group.  A null key never is the smallest of a group that has
    others; a group of null keys only has a null ``component_id``.  An empty table
    gives an empty result.
    """
    return _grouped(docs, key, text, shingle_words, max_bits, paired_bucket).select(
        F.col("id").alias(key), "bits", F.col("least").alias("component_id"))


def keep_first_of_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group.

    The document with the smallest key stays; of repeated rows with that key,
    one.  Rows with a null key can't be told apart and stay.
    """
    rows = _grouped(docs, key, text, shingle_words, max_bits, paired_bucket).where("id is not null").checkpoint()
    gone = rows.where("id != least").select(F.col("id").alias(key))
    repeated = rows.groupBy(F.col("id").alias(key)).count().where("count > 1").select(key).checkpoint()
    if repeated.isEmpty():
        return docs.join(gone, key, "left_anti").select(docs.columns)
    # A repeated key doesn't say which row is meant, so there the fingerprint counts too.
    first = rows.groupBy("group").agg(F.min(F.struct("id", "bits")).alias("first")).select("first.*")
    named = docs.join(repeated, key, "left_semi").select(
        F.struct(*docs.columns).alias("row"), F.col(key).alias("id"), F.col(text).alias("content"),
        F.concat_ws(":", F.col(key).cast("string"), F.sha2(text, 256)).alias("name"))
    prints = fingerprints(named.dropDuplicates(["name"]), "name", "content", shingle_words)
    once = named.join(prints, "name").join(first, ["id", "bits"], "left_semi") \
        .dropDuplicates(["id", "bits"]).select("row.*")
    return docs.join(gone.unionByName(repeated), key, "left_anti").select(docs.columns).unionByName(once)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest ``doc_id`` that can be
    reached over links."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
