"""Token files: a corpus of token ids in wavelet matrices.

Documents are encoded in ascending key order and packed into shards of about
``shard_tokens`` tokens.  A shard holds one wavelet matrix: a plane of bits for
each bit of the ids, from the highest, where each plane's order puts the zeros
of the plane above first.  Counts of ones every 512 bits make rank queries
quick, and select queries search them.  So one compressed file gives back any token, any document or the whole
shard, and counts or finds a token without unpacking the rest.

A store is a Parquet data set with one row per shard: Spark's writer commits
files whole, whatever the file system, and a task that is lost is run again.
"""

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm.batches import SLICE_ROWS
from adpulse.llm.vocabularies import Remembered, ship, vocabulary_path
from adpulse.session import fresh_dir
from adpulse.sources.tables import read_table

SHARD_TOKENS = 1 << 20
RANK_BITS = 512
PLAIN_WORD = re.compile("([a-zA-Z]+)([.,]?)")


class WaveletMatrix:
    """A sequence of ids below ``2 ** width`` that answers queries in place."""

    def __init__(self, size: int, width: int, planes: bytes, ranks: bytes):
        self.size, self.width = size, width
        self.planes = np.frombuffer(planes, np.uint8).reshape(width, -1)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(width, -1)
        self.zeros = [size - int(r[-1]) for r in self.ranks]

    @classmethod
    def build(cls, ids: np.ndarray, width: int) -> "WaveletMatrix":
        blocks = len(ids) // RANK_BITS + 1
        planes = np.zeros((width, blocks * RANK_BITS // 8), np.uint8)
        kind = np.uint16 if width <= 16 else np.uint32
        rest = ids.astype(kind)
        for level in range(width):
            ones = (rest & kind(1 << (width - 1 - level))) != 0
            packed = np.packbits(ones)
            planes[level, :len(packed)] = packed
            rest = rest.take(np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)]))
        counts = np.bitwise_count(planes).reshape(width, blocks, -1).sum(axis=2, dtype=np.uint32)
        ranks = np.concatenate([np.zeros((width, 1), np.uint32), counts.cumsum(axis=1, dtype=np.uint32)], axis=1)
        return cls(len(ids), width, planes.tobytes(), ranks.astype("<u4").tobytes())

    def _ones(self, level: int, end: int) -> int:
        """Ones of a plane before position ``end``."""
        block, byte = end // RANK_BITS, end // 8
        whole = self.planes[level, block * RANK_BITS // 8:byte]
        part = int(self.planes[level, byte]) >> (8 - end % 8) if end % 8 else 0
        return int(self.ranks[level, block]) + int(np.bitwise_count(whole).sum()) + part.bit_count()

    def _select(self, level: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Where the zeros or ones of a plane with these numbers, ascending from 0, stand.
        Only the blocks that hold them are unpacked."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * RANK_BITS - before
        blocks, nth = np.unique(np.searchsorted(before, numbers, "right") - 1, return_inverse=True)
        places = np.flatnonzero(np.unpackbits(self.planes[level].reshape(-1, RANK_BITS // 8)[blocks]) == bit)
        sizes = before[blocks + 1] - before[blocks]
        found = places[numbers - before[blocks][nth] + (sizes.cumsum() - sizes)[nth]]
        return blocks[found // RANK_BITS] * RANK_BITS + found % RANK_BITS

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level, at // 8]) >> (7 - at % 8) & 1

    def token(self, at: int) -> int:
        """The id at one position."""
        found = 0
        for level in range(self.width):
            bit, ones = self._bit(level, at), self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the last plane's order has the token's places in a range."""
        for level in range(self.width):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (self.width - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs between two positions."""
        start, end = self._range(token, start, self.size if end is None else end)
        return end - start

    def positions(self, token: int) -> np.ndarray:
        """All positions of an id, in ascending order."""
        start, end = self._range(token, 0, self.size)
        at = np.arange(start, end)
        for level in reversed(range(self.width)):
            bit = token >> (self.width - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] * bit)
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, unpacked from the last plane up."""
        kind = np.uint16 if self.width <= 16 else np.uint32
        below = np.zeros(self.size, kind)
        for level in reversed(range(self.width)):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            below[self.zeros[level]:] |= kind(1 << (self.width - 1 - level))
            above = np.empty(self.size, kind)
            above[np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)])] = below
            below = above
        return below


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space.

    No token of such a tokenizer reaches over white space, so texts are cut at
    spaces and newlines, and the library is asked once for each different word.
    Where the tokenizer lower-cases and sets signs apart from letters, words of
    plain letters skip its slow normalisation.
    """

    def __init__(self, content: bytes):
        self.library = Tokenizer.from_str(content.decode())
        self.library.no_truncation()
        self.library.no_padding()
        self.width = max(1, (self.library.get_vocab_size() - 1).bit_length())
        self.words = Remembered(self._encode_word, most=1_600_000)
        normal, pieces = self.library.normalizer, self.library.pre_tokenizer
        self.simple = bool(normal and pieces) and normal.normalize_str(ascii_letters) == ascii_letters.lower() and \
            [p for p, _ in pieces.pre_tokenize_str(f"{ascii_lowercase}.{ascii_lowercase},")] == [ascii_lowercase, ".", ascii_lowercase, ","]

    def _encode_word(self, word: str) -> bytes:
        if self.simple and (plain := PLAIN_WORD.fullmatch(word)):
            letters, sign = plain.groups()
            if sign or not letters.islower():
                return self.words[letters.lower()] + self.words[sign]
            ids = [token.id for token in self.library.model.tokenize(letters)]
        else:
            ids = self.library.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@lru_cache(maxsize=2)
def encoder(content: bytes) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(content)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id",
                      text: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Writes the token ids of every text, each followed by ``end_id``.

    ``vocabulary`` is a ``tokenizers`` file whose tokens never span white
    space.  Null texts count as empty.  Null keys come first, and repeated keys
    lie side by side.  A document is never cut, so a shard exceeds
    ``shard_tokens`` by less than its last document.
    """
    content = ship(docs.sparkSession, vocabulary)
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def shard(number: int, keys: pa.Array, ids: list[np.ndarray], width: int) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(ids), width)
        row = [TaskContext.get().partitionId(), number, keys, np.cumsum([len(i) for i in ids]), matrix.size, width,
               matrix.planes.tobytes(), matrix.ranks.tobytes()]
        row[2] = pa.ListArray.from_arrays([0, len(keys)], keys)
        return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array([v]) for v in row], names=NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, keys, ids, size = 0, [], [], 0
        for batch in batches:
            words, key_type = encoder(content.value), batch.schema.field("key").type
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                for name, value in zip(part.column("key").to_pylist(), part.column("text").to_pylist(), strict=True):
                    keys.append(name)
                    ids.append(np.append(words.encode(value or ""), np.uint32(end_id)))
                    size += len(ids[-1])
                    if size >= shard_tokens:
                        yield shard(number, pa.array(keys, key_type), ids, words.width)
                        number, keys, ids, size = number + 1, [], [], 0
        if keys:
            yield shard(number, pa.array(keys, key_type), ids, words.width)

    source.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, SCHEMA.format(kind)) \
        .write.option("compression", "zstd").parquet(path)


NAMES = ["part", "shard", "keys", "ends", "size", "width", "planes", "ranks"]
SCHEMA = "part long, shard long, keys array<{}>, ends array<long>, size long, width long, planes binary, ranks binary"


def read_documents(spark: SparkSession, path: str, fields: str, of_ids, key: str = "doc_id") -> DataFrame:
    """One row per stored document: its key, ``start`` (ids of all documents
    before it), ``n_tokens``, and ``fields`` from ``of_ids(ids)``, which takes
    the document's ids and returns a tuple."""
    shards = spark.read.parquet(path)
    kind = shards.schema["keys"].dataType.elementType.simpleString()
    schema = f"part long, shard long, key {kind}, start long, n_tokens long, {fields}"
    names = [f.strip().split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {n: batch.column(n)[at].as_py() for n in NAMES if n != "keys"}
                ids = WaveletMatrix(row["size"], row["width"], row["planes"], row["ranks"]).tokens()
                starts = [0, *row["ends"][:-1]]
                found = zip(*(of_ids(ids[a:b]) for a, b in zip(starts, row["ends"])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(starts)), pa.array([row["shard"]] * len(starts)),
                     batch.column("keys")[at].values, pa.array(starts),
                     pa.array([b - a for a, b in zip(starts, row["ends"])]), *map(pa.array, map(list, found))], names=names)

    # Positions in the whole corpus: first over the parts, then within each.
    parts = shards.groupBy("part").agg(F.sum("size").alias("size"))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    offsets = shards.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("shard_start")) \
        .join(parts, "part")
    return shards.mapInArrow(run, schema).join(offsets, ["part", "shard"]).select(
        F.col("key").alias(key), (F.col("part_start") + F.col("shard_start") + F.col("start")).alias("start"),
        *names[4:])


def checksum(ids: np.ndarray) -> tuple[int]:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all ``documents`` to token files in the shared folder, reads them
    back and returns where each document starts, its length and checksum."""
    path = fresh_dir(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary_path("word_bpe_49k.json"), end_id=1)
    return read_documents(spark, path, "ids_crc32 long", checksum)
