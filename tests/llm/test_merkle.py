"""Manifests against a plain recursive tree over small made-up documents."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from adpulse.llm import merkle as M

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _climb(nodes):
    """The root of a list of hashes and the way of each to it: (before, after) per level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            start = i - i % 3
            way.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 3])))
        at = [i // 3 for i in at]
        nodes = [_h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def _expected(rows):
    """{doc_id: (leaf, subroot, root, way)} of the whole table."""
    order = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], _leaf(r))) for s in order}
    climbed = {s: _climb([_leaf(r) for r in trees[s]]) for s in order}
    root, above = _climb([climbed[s][0] for s in order])
    return [(r[0], _leaf(r), climbed[s][0], root, way + above[n])
            for n, s in enumerate(order) for r, way in zip(trees[s], climbed[s][1])]


def _rows(count):
    """Documents of a hot source, small ones, a null source and odd values."""
    sources = ["hot"] * 6 + ["b", "ü", "", None]
    return [(i, sources[i % 10], None if i % 7 == 0 else "en", None if i % 11 == 0 else i,
             None if i % 13 == 0 else f"line {i}\nédition\n" * (i % 4)) for i in range(count)]


@pytest.mark.parametrize("count,levels", [(1, 8), (2, 1), (37, 1), (400, 1), (400, 2), (400, 8)])
def test_manifest_matches_a_plain_tree(spark, count, levels):
    rows = _rows(count)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, [(p.before, p.after) for p in r.proof])
           for r in M.merkle_manifest(docs, levels=levels).collect()}
    assert got == {row[0]: row[1:] for row in _expected(rows)}


def test_null_and_repeated_keys_and_clashing_columns(spark):
    rows = [(None, "s", "en", 1, "a"), (1, "s", "en", 1, "b"), (1, "s", "en", 1, "b"), (1, "s", "en", 1, "c"), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(0) for c in ("leaf", "group", "place", "size", "key", "_row", "hash")})
    got = M.merkle_manifest(docs).collect()
    assert sorted((str(r.doc_id), r.leaf, r.root) for r in got) == sorted((str(k), leaf, root) for k, leaf, _, root, _ in _expected(rows))
    assert M.merkle_manifest(docs.limit(0)).count() == 0


def test_query_finds_the_tampered_documents(spark, scratch):
    rows = _rows(300)
    spark.createDataFrame(rows, SCHEMA).write.parquet(scratch + "/documents.parquet")
    result = M.document_proofs(spark, scratch)
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    got = {r.doc_id: r for r in result.collect()}
    for (doc_id, leaf, subroot, root, way), row in zip(sorted(_expected(rows)), sorted(rows)):
        seen = row[:4] + (row[4].replace("\n", "") if row[4] and zlib.crc32(str(doc_id).encode()) % 2 == 0 else row[4],)
        folded = _leaf(seen)
        for before, after in way:
            folded = _h(before, folded, after)
        r = got[doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, _h(*[part for level in way for part in level]))
        assert (r.folded_root, r.verified) == (folded, seen == row)
