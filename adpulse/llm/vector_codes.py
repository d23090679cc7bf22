"""Short codes for vectors: product quantisation in exact integers.

A vector is cut into ``PARTS`` equal parts.  Each part position has a codebook of
entries, and a vector's code names the nearest entry of each part.  The entries are
moved to the mean of their parts for a few rounds, as in k-means.

Parts of one position that lie next to each other on a Hilbert curve are close in
space.  Each task sorts its parts along that curve and cuts them into flat blocks,
which keep the least and greatest value of every component and the sum of the parts.
In a round, the distances between a block's box and the entries tell which entries can
be nearest to any of its parts.  If only one can, the stored sum settles the block.
Otherwise the few on the list are compared exactly.  All arithmetic is in integers, so
results don't depend on how the vectors are spread over tasks.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import shared_dir
from adpulse.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: A component becomes the integer below ``SCALE`` times its value.
SCALE = 256
#: Scaled components end here, so that distances and sums fit in 64 bits.
MOST = 2 ** 26
#: Parts in a block, and blocks whose boxes are compared with the entries at once.
BLOCK = 32
COMPARED = 512


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer ``points`` (rows) along a Hilbert curve.

    Points are first rounded to a grid over their range.  The curve's address comes
    from each point's coordinates by turning and mirroring the axes bit by bit, as in
    Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = min(points.shape[1], 31)
    bits = min(10, 62 // axes)
    low, high = points.min(axis=0), points.max(axis=0)
    grid = ((points - low) * (2 ** bits - 1) // np.maximum(high - low, 1)).astype(np.int64)[:, :axes].T.copy()
    bit = 1 << (bits - 1)
    while bit > 1:
        for axis in grid:
            swapped = np.where(axis & bit, 0, (grid[0] ^ axis) & (bit - 1))
            grid[0] ^= np.where(axis & bit, bit - 1, swapped)
            axis ^= swapped
        bit >>= 1
    for i in range(1, axes):
        grid[i] ^= grid[i - 1]
    turn = np.zeros_like(grid[0])
    for b in range(1, bits):
        turn ^= np.where(grid[-1] >> b & 1, (1 << b) - 1, 0)
    grid ^= turn
    address = np.zeros_like(turn)
    for b in reversed(range(bits)):
        for axis in grid:
            address = address << 1 | axis >> b & 1
    return np.argsort(address, kind="stable")


def scaled(vectors: np.ndarray) -> np.ndarray:
    """The integers that stand for the components of ``vectors``."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -MOST, MOST).astype(np.int64)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to each part, the first of equals, and its squared
    distance."""
    apart = np.square(parts[:, None] - book).sum(axis=2)
    entry = apart.argmin(axis=1)
    return entry, apart[np.arange(len(parts)), entry]


def shortlists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each box, which entries can be nearest to a part in it: those whose distance
    to the box is no greater than the greatest distance of some entry to its far corner."""
    below, above = low[:, None] - book, book - high[:, None]
    least = np.square(np.maximum(0, np.maximum(below, above))).sum(axis=2)
    most = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=2)
    return least <= most.min(axis=1, keepdims=True)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values.reshape(-1)))


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The blocks of each batch of vectors: all of the first part, then of the next."""
    for number, batch in enumerate(b for b in batches if b.num_rows):
        vectors = scaled(batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, parts, -1))
        starts = np.arange(0, batch.num_rows, BLOCK)
        sizes, width = np.diff(np.append(starts, batch.num_rows)), vectors.shape[2]
        for part in range(parts):
            order = hilbert_order(vectors[:, part])
            ordered = vectors[order, part]
            boxes = [_lists(f.reduceat(ordered, starts, axis=0), np.full(len(starts), width)) for f in (np.minimum, np.maximum, np.add)]
            count = len(starts)
            rows = pa.ListArray.from_arrays(pa.array(np.append(starts, batch.num_rows), pa.int32()), batch["row"].take(pa.array(order)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, number)), pa.array(np.full(count, part, np.int32)), _lists(order, sizes), _lists(ordered, sizes * width),
                 *boxes, rows if part == 0 else pa.nulls(count, rows.type)],
                ["batch", "part", "members", "parts", "low", "high", "total", "rows"])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _gathered(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many parts each entry is nearest to, and their sum by component."""
    parts, entries, width = books.shape
    count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
    for batch in batches:
        part = batch["part"].to_numpy()
        sizes, starts = batch["members"].value_lengths().to_numpy(), batch["members"].offsets.to_numpy()
        starts = starts - starts[0]
        values, low, high, sums = (_matrix(batch[name], width) for name in ("parts", "low", "high", "total"))
        for at in range(0, len(part), COMPARED):
            for p in np.unique(part[at:at + COMPARED]):
                blocks = at + np.flatnonzero(part[at:at + COMPARED] == p)
                listed = shortlists(low[blocks], high[blocks], books[p])
                alone = listed.sum(axis=1) == 1
                # One possible entry: the block's sum settles all its parts.
                single = listed[alone].argmax(axis=1)
                np.add.at(count[p], single, sizes[blocks[alone]])
                np.add.at(total[p], single, sums[blocks[alone]])
                for block, choice in zip(blocks[~alone], listed[~alone]):
                    short, own = np.flatnonzero(choice), values[starts[block]:starts[block + 1]]
                    entry = short[nearest(own, books[p][short])[0]]
                    np.add.at(count[p], entry, 1)
                    np.add.at(total[p], entry, own)
    used = np.argwhere(count > 0).astype(np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(count[count > 0]), _lists(total[count > 0], np.full(len(used), width))],
        ["part", "entry", "count", "total"])


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The code and error of every vector.  The blocks of a batch of vectors follow each
    other in their task, so they are put together as they come."""
    parts, _, width = books.shape

    def finish(blocks: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(blocks).combine_chunks()
        part = table["part"].to_numpy()
        column = lambda name: table[name].chunk(0)
        sizes = column("members").value_lengths().to_numpy()
        starts, members = np.concatenate([[0], np.cumsum(sizes)]), column("members").flatten().to_numpy()
        values, low, high = (_matrix(column(name), width) for name in ("parts", "low", "high"))
        found, error = np.empty((starts[-1] // parts, parts), np.uint8 if books.shape[1] <= 256 else np.uint16), np.zeros(starts[-1] // parts, np.int64)
        for p in range(parts):
            blocks_of = np.flatnonzero(part == p)
            for at in range(0, len(blocks_of), COMPARED):
                chosen = blocks_of[at:at + COMPARED]
                for block, choice in zip(chosen, shortlists(low[chosen], high[chosen], books[p])):
                    rows, short = slice(starts[block], starts[block + 1]), np.flatnonzero(choice)
                    entry, distance = nearest(values[rows], books[p][short])
                    found[members[rows], p] = short[entry]
                    error[members[rows]] += distance
        first = members[:len(found)]
        texts = [row.astype(found.dtype.newbyteorder(">")).tobytes().hex() for row in found[first]]
        return pa.RecordBatch.from_arrays([column("rows").flatten(), pa.array(texts), pa.array(error[first])], ["row", "code", "error"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        number = batch["batch"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(number)) + 1), len(number)]
        for start, end in zip(edges, edges[1:]):
            if waiting and end > start and waiting[-1]["batch"][0].as_py() != number[start]:
                yield finish(waiting)
                waiting = []
            if end > start:
                waiting.append(batch.slice(start, end - start))
    if waiting:
        yield finish(waiting)


def whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has components, all of them finite numbers."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    values = F.col(vector).cast("array<double>")
    return vectors.where(F.coalesce((F.size(values) > 0) & ~F.exists(values, broken), F.lit(False)))


def vector_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
                 entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``label``, ``code`` and ``error`` of every whole vector, and the codebooks
    by part, entry and component.

    Vectors that are null or hold null or non-finite components are left out, and so are
    those with another length than the one with the smallest key, which must be a multiple
    of ``parts``.  The codebooks start as the parts of the vectors with the ``entries``
    smallest keys, or of all if there are fewer.  Of entries at the same distance the first
    counts.  An entry that is nearest to nothing stays as it is.  ``code`` has two hex digits
    per part (four with over 256 entries); ``error`` is the sum of the squared distances.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    kept = whole_vectors(vectors, vector).select(
        F.struct(F.col(key).alias("key"), F.col(label).alias("label")).alias("row"), F.col(vector).cast("array<double>").alias("vector"))
    first = [r.vector for r in kept.orderBy(F.col("row.key").asc_nulls_last(), "vector").limit(entries).collect()]
    row_type = kept.schema["row"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"row {row_type}, code string, error bigint").select(
            F.col("row.key").alias(key), F.col("row.label").alias(label), "code", "error"), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    books = scaled(np.array([v for v in first if len(v) == length]).reshape(-1, parts, length // parts)).transpose(1, 0, 2)

    blocks = kept.where(F.size("vector") == length).mapInArrow(
        lambda batches: _blocks(batches, parts),
        f"batch bigint, part int, members array<bigint>, parts array<bigint>, low array<bigint>, high array<bigint>, "
        f"total array<bigint>, rows array<{row_type}>").checkpoint()
    slim = blocks.drop("batch", "rows")
    for _ in range(rounds):
        gathered = slim.mapInArrow(lambda batches, books=books: _gathered(batches, books),
                                   "part int, entry int, count bigint, total array<bigint>")
        # One row per component of the codebooks, however many vectors there are.
        means = gathered.select("part", "entry", "count", F.posexplode("total").alias("at", "value")) \
            .groupBy("part", "entry", "at").agg(F.sum("count").alias("count"), F.sum("value").alias("value")).collect()
        books = books.copy()
        for r in means:
            books[r.part, r.entry, r["at"]] = r.value // r["count"]
    coded = blocks.mapInArrow(lambda batches, books=books: _coded(batches, books), f"row {row_type}, code string, error bigint")
    return coded.select(F.col("row.key").alias(key), F.col("row.label").alias(label), "code", "error"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes of all ``embeddings`` with their errors, each label's total error and a
    hash of the codebooks."""
    codes, books = vector_codes(read_table(spark, data_dir, "embeddings"))
    codes = codes.checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
