"""Mixes against targets worked out source by source in plain Python."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.llm import mixing as M

SCHEMA = "doc_id bigint, source string, text string"


def _expected_targets(sizes, weights=(5, 2, 1), budget=1.5, epochs=2):
    """{source: target} by sharing the excess again until nobody is above the limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), budget * sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if share * weight[s] >= epochs * sizes[s]}
        if not above:
            return target | {s: share * weight[s] for s in open_}
        for s in above:
            target[s] = epochs * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def _rows():
    """A hot source, small ones, one without words, a null one and odd texts."""
    rows = [(i, ["hot", "hot", "a", "b", "ü", None, "hot", "\U0001f600", "z", "hot"][i % 10], "word " * (i % 37) + "\x0bé x\t") for i in range(600)]
    return rows + [(1000, "empty", ""), (1001, "empty", None), (1002, "empty", " \n"), (1003, "a", "w " * 5000), (1003, "a", "w " * 5000), (None, "b", "x y")]


@pytest.mark.parametrize("range_rows", [7, 100_000])
def test_sources_are_cut_at_their_targets(spark, range_rows):
    rows = _rows()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += size(text)
    want = _expected_targets(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("size", "target", "group", "place", "range", "key")})
    mix = M.mix_sources(docs, range_rows=range_rows).collect()
    assert Counter((r.doc_id, r.size) for r in mix) == Counter((key, size(text)) for key, _, text in rows)
    source_of, taken = {key: source for key, source, _ in rows}, defaultdict(int)
    for r in mix:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[source] and r.target == pytest.approx(want[source])
    assert dict(taken) == {s: round(t) for s, t in want.items()}
    assert sum(taken.values()) == pytest.approx(1.5 * sum(sizes.values()), abs=len(sizes))


def test_reruns_agree_whatever_the_partitions(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    first, second = (Counter(map(tuple, M.mix_sources(d, range_rows=n).collect())) for d, n in ((docs, 50), (docs.repartition(11), 50)))
    assert first == second


def test_copies_hold_the_taken_words(spark):
    mix = spark.createDataFrame([(1, 10, 0), (2, 10, 10), (3, 10, 14), (4, 10, 20), (5, 0, 0)], "doc_id long, size long, taken long")
    got = sorted(map(tuple, M.copies(mix).collect()))
    assert got == [(2, 0, 10), (3, 0, 10), (3, 1, 4), (4, 0, 10), (4, 1, 10)]


def test_empty_tables_and_texts(spark, scratch):
    docs = spark.createDataFrame([(1, "a", None), (2, None, " ")], SCHEMA)
    assert [tuple(r)[1:] for r in M.mix_sources(docs).collect()] == [(0, 0, 0.0, 0)] * 2
    docs.limit(0).write.parquet(scratch + "/documents.parquet")
    empty = M.document_mix(spark, scratch)
    assert empty.count() == 0
    assert dict(empty.dtypes) == {"doc_id": "bigint", "size": "bigint", "source_size": "bigint", "target": "double", "taken": "bigint"}
