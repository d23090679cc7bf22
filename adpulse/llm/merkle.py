"""A manifest of a corpus that proves each document's place in it.

Every document is a leaf, the SHA-256 of its columns.  The leaves of a source, in
order of their keys, form a tree of ``FANOUT`` children per node, and the roots of
all sources form another on top of it.  Who knows only the last root can check any
document with its proof: the hashes beside its way to the root.

The leaves of a source are dealt out in aligned blocks, and each block works out the
tree below its own root.  Blocks then exchange roots as a butterfly does: in each
round, every block swaps the hash it has reached with one block of each sibling
subtree and hashes the parent itself.  All blocks below a node thus do the same work,
but after the last round each holds the upper part of its documents' proofs, and
nothing has to be passed down again.
"""

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.ordering import group_key, numbered
from adpulse.session import shared_dir
from adpulse.sources.tables import read_table

FANOUT = 3
#: Levels of the tree that a block spans: up to 3^8 = 6,561 documents.
BLOCK_LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A level of a proof: the hashes before and after the own one, joined.
PROOF = "array<struct<before:string,after:string>>"


def leaf_hash(values: Iterable[Column]) -> Column:
    """The hash of one row: each value's length in bytes, a colon and the value, or
    a dash for null."""
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
             for text in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the hashes of ``proof``."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """One hash over all hashes of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _block_tree(hashes: list[str], whole: bool, fanout: int, levels: int) -> tuple[str, list[list[str]]]:
    """The root of a block and the hashes of each level below it.  A source that is
    one block ends where one hash is left, any other block spans all its levels."""
    below = []
    while len(hashes) > 1 if whole else len(below) < levels:
        below.append(hashes)
        hashes = [sha256("".join(hashes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(hashes), fanout)]
    return hashes[0], below


def exchange(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """``group``, ``place``, ``root`` and ``path``, the proof from each node to the root
    of its group.  ``nodes`` have ``group``, ``place``, ``size`` and ``hash``.

    There is one round per level of the tallest tree, and each moves at most
    ``fanout`` hashes per node.  Every round is stored, so a lost executor never
    repeats an earlier one.
    """
    state = nodes.select("group", "place", "size", "hash", F.array().cast(PROOF).alias("path")).checkpoint()
    tallest, span = state.agg(F.max("size")).first()[0] or 0, 1
    while span < tallest:
        open_ = state.where(F.col("size") > span)
        subtree = F.floor(F.col("place") / span)
        run = F.floor(subtree / fanout) * fanout
        last = F.floor((F.col("size") - 1) / span)
        # A partner holds the same place in its subtree; the last subtree may be
        # smaller, and its members then answer in turn.
        asked = open_.select("group", "place", "size", subtree.alias("own"),
                             F.explode(F.sequence(run, F.least(run + fanout - 1, last))).alias("sibling"))
        members = F.least(F.lit(span), F.col("size") - F.col("sibling") * span)
        partner = F.col("sibling") * span + F.pmod(F.col("place"), F.lit(span)) % members
        answers = asked.withColumn("partner", partner).join(
            open_.select("group", F.col("place").alias("partner"), "hash"), ["group", "partner"])
        side = lambda which: F.array_join(F.transform(
            F.filter("_all", lambda a: which(a["sibling"], F.col("own"))), lambda a: a["hash"]), "")
        levels = answers.groupBy("group", "place", "own").agg(
            F.sort_array(F.collect_list(F.struct("sibling", "hash"))).alias("_all")).select(
            "group", "place", F.array_join("_all.hash", "").alias("joined"),
            F.struct(side(lambda a, own: a < own).alias("before"), side(lambda a, own: a > own).alias("after")).alias("level"))
        state = state.join(levels, ["group", "place"], "left").select(
            "group", "place", "size", F.when(F.col("level").isNull(), F.col("hash")).otherwise(F.sha2("joined", 256)).alias("hash"),
            F.when(F.col("level").isNull(), F.col("path")).otherwise(F.concat("path", F.array("level"))).alias("path")).checkpoint()
        span *= fanout
    return state.select("group", "place", F.col("hash").alias("root"), "path")


def merkle_manifest(docs: DataFrame, key: str = "doc_id", source: str = "source", fields=FIELDS, carry: dict | None = None,
                    fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``key``, ``leaf``, ``proof``, ``subroot`` and ``root`` for every row of ``docs``.

    ``carry`` maps further column names to expressions over ``docs`` that the result
    shall have; other columns of ``docs``, whatever their names, play no part.  A null
    key comes first in its source, and a null source before all others.  Rows with
    the same key are ordered by their hash.  An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    carry = carry or {}
    leaves = docs.select(group_key(source).alias("group"), F.col(key).alias("key"), leaf_hash(map(F.col, fields)).alias("leaf"),
                         *[value.alias(f"carried_{name}") for name, value in carry.items()])
    # Stored before they are sorted, so that the texts are read once.
    leaves = leaves.checkpoint()
    in_block = fanout ** levels
    placed = numbered(leaves, "group", ["key", "leaf"]).withColumn("block", F.floor(F.col("place") / in_block)).checkpoint()

    def ordered(table: pa.Table) -> tuple[pa.Table, list[list[str]], str]:
        table = table.sort_by("place")
        top, below = _block_tree(table["leaf"].to_pylist(), table["size"][0].as_py() <= in_block, fanout, levels)
        return table, below, top

    def block_root(table: pa.Table) -> pa.Table:
        blocks = -(-table["size"][0].as_py() // in_block)
        return pa.table({"group": table["group"][:1], "place": table["block"][:1], "size": pa.array([blocks]),
                         "hash": [ordered(table)[2]]})

    blocks = placed.select("group", "place", "block", "size", "leaf").groupBy("group", "block") \
        .applyInArrow(block_root, "group string, place bigint, size bigint, hash string")
    tops = exchange(blocks, fanout)
    sources = numbered(tops.where("place = 0").select(F.lit("all").alias("all"), "group", F.col("root").alias("hash")),
                       "all", ["group"]).checkpoint()
    whole = exchange(sources.select(F.col("all").alias("group"), "place", "size", "hash"), fanout).select(
        "place", F.col("root").alias("whole_root"), F.col("path").alias("whole_path"))
    above = tops.join(sources.select("group", F.col("place").alias("rank")), "group").join(
        whole.withColumnRenamed("place", "rank"), "rank").select(
        "group", F.col("place").alias("block"), F.col("root").alias("subroot"), F.col("whole_root").alias("root"),
        F.concat("path", "whole_path").alias("path"))
    names = [f"carried_{name}" for name in carry]
    kinds = {f.name: f.dataType.simpleString() for f in placed.schema}
    schema = ", ".join([f"key {kinds['key']}", "leaf string", f"proof {PROOF}", "subroot string", "root string",
                        *[f"`{name}` {kinds[name]}" for name in names]])

    def proofs(table: pa.Table, upper: pa.Table) -> pa.Table:
        table, below, _ = ordered(table)
        path = upper["path"][0].as_py()
        # The same pieces serve many leaves: one for every node of the block.
        beside = [[{"before": "".join(row[i - i % fanout:i]), "after": "".join(row[i + 1:i - i % fanout + fanout])}
                   for i in range(len(row))] for row in below]
        found = [[row[i // fanout ** height] for height, row in enumerate(beside)] + path for i in range(table.num_rows)]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        repeat = lambda name: pa.array([upper[name][0].as_py()] * table.num_rows, pa.string())
        return pa.Table.from_arrays([table["key"], table["leaf"], pa.array(found, kind), repeat("subroot"), repeat("root"),
                                     *[table[name] for name in names]], ["key", "leaf", "proof", "subroot", "root", *names])

    proven = placed.groupBy("group", "block").cogroup(above.groupBy("group", "block")).applyInArrow(proofs, schema)
    return proven.withColumnsRenamed({"key": key, **{f"carried_{name}": name for name in carry}})


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of all ``documents``, and what their proofs say of a copy in
    which half of the documents have lost their line breaks."""
    docs = read_table(spark, data_dir, "documents")
    changed = leaf_hash([F.replace("text", F.lit("\n"), F.lit("")) if c == "text" else F.col(c) for c in FIELDS])
    manifest = merkle_manifest(docs, carry={"changed": F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, changed)})
    return manifest.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"),
                           fold(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
