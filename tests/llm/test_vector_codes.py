"""Vector codes against plain integer k-means, one part at a time."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import vector_codes as V

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def _plain(rows, parts, entries, rounds):
    """{vec_id: (code, error)} and the codebooks, by comparing every part with every entry."""
    kept = sorted((key, [math.floor(256 * float(np.float32(x))) for x in vector]) for key, vector, _ in rows
                  if vector and all(x is not None and math.isfinite(x) for x in vector))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]
    choose = lambda v, p: min((apart(cut(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        held = defaultdict(list)
        for _, v in kept:
            for p in range(parts):
                held[p, choose(v, p)[1]].append(cut(v, p))
        books = [[[sum(x) // len(x) for x in zip(*held[p, i])] if (p, i) in held else e for i, e in enumerate(books[p])]
                 for p in range(parts)]
    chosen = {key: [choose(v, p) for p in range(parts)] for key, v in kept}
    return {key: ("".join(f"{i:02x}" for _, i in c), sum(d for d, _ in c)) for key, c in chosen.items()}, books


def _rows(count, length, seed=3):
    """Clustered vectors with many equal ones, and some that can't be coded."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(9, length))
    rows = [(i, (centres[i % 9] + (0 if i % 5 == 0 else draw.normal(size=length) * 0.3)).tolist(), None if i % 6 == 0 else i % 4) for i in range(count)]
    bad = [None, [], [None] * length, [math.nan] + [0.0] * (length - 1), [math.inf] + [0.0] * (length - 1), [0.0] * (length - 1) + [None]]
    return [(-1 - i, vector, 1) for i, vector in enumerate(bad)] + rows


@pytest.mark.parametrize("count,length,parts,entries", [(700, 16, 4, 12), (300, 4, 4, 64), (5, 8, 2, 64)])
def test_codes_match_plain_clustering(spark, count, length, parts, entries):
    rows = _rows(count, length)
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("row", "part", "code")}).repartition(3)
    codes, books = V.vector_codes(vectors, parts=parts, entries=entries)
    want, want_books = _plain(rows, parts, entries, V.ROUNDS)
    assert books.tolist() == want_books
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want


def test_query_columns(spark, small_dir, scratch):
    result = V.embedding_codes(spark, small_dir)
    assert result.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want, books = _plain(rows, V.PARTS, V.ENTRIES, V.ROUNDS)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = defaultdict(int)
    for key, _, label in rows:
        by_label[label] += want.get(key, ("", 0))[1]
    label_of = {key: label for key, _, label in rows}
    got = {r.vec_id: tuple(r)[1:] for r in result.collect()}
    assert got == {key: (code, error, by_label[label_of[key]], digest) for key, (code, error) in want.items()}
    spark.createDataFrame([(1, None, 2)], SCHEMA).write.parquet(scratch + "/embeddings.parquet")
    assert V.embedding_codes(spark, scratch).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    steps = np.abs(np.diff(grid[V.hilbert_order(grid)], axis=0)).sum(axis=1)
    # The grid is stretched over the curve's own, so a few steps may be longer.
    assert len(set(map(tuple, grid[V.hilbert_order(grid)]))) == 256 and steps.mean() < 1.5


def test_shortlists_keep_the_nearest_entry():
    draw = np.random.default_rng(1)
    for _ in range(50):
        points, book = draw.integers(-40, 40, (32, 3)), draw.integers(-60, 60, (20, 3))
        listed = V.shortlists(points.min(axis=0)[None], points.max(axis=0)[None], book)[0]
        assert listed[V.nearest(points, book)[0]].all()
