"""Benchmark decontamination with an Aho-Corasick automaton.

Words are runs of digits, letters a-z (A-Z lower-cased) and characters beyond
ASCII.  Every run of ``window_words`` consecutive words of a test item is a window,
and so is the whole of a shorter item.  A word inside any place where a window stands
is a hit word, and a document is contaminated if at least ``1 / contaminated_share``
of its words are hits.

Items are cut into pieces of half a window, one after the other, so every window holds
a whole piece, and the pieces are no longer than the items.  One automaton finds them
all while a text is normalised and scanned once.  From each piece the match is followed
in both directions, and it counts if it is as long as a window.  Matches are mapped
back to positions in the original text.
"""

import math
import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.batches import ASCII_LOWER, SLICE_ROWS
from adpulse.session import shared_dir
from adpulse.sources.tables import read_table

WINDOW_WORDS = 13
CONTAMINATED_SHARE = 20
#: Bytes of test items in one automaton, which takes about 20 times as much memory.
PATTERN_BYTES = 16_000_000

_KEPT = {*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
#: Each byte of a text to its normal form; a separator becomes a space.
NORMAL = bytes(b if b in _KEPT else 0x20 for b in ASCII_LOWER)

SPANS = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n in ("first_word", "end_word", "start", "end")]))
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
                      T.StructField("items", T.ArrayType(T.StringType()))])


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


def item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[dict]:
    """The normalised items with their ids, in blocks of bounded size."""
    block, size = {}, 0
    rows = items.select(F.col(item_id).cast("string"), F.col(text).cast("string").cast("binary"))
    for name, content in rows.toLocalIterator():
        own = b" ".join(words_of(content and bytes(content)))
        if own:
            size += 0 if own in block else len(own)
            block.setdefault(own, set()).add(name)
        if size >= block_bytes:
            yield block
            block, size = {}, 0
    yield block


class Scanner:
    """The automaton of one block of items."""

    def __init__(self, items: dict[bytes, set], window_words: int):
        # Each word of the items is written as one character; 0 is for all others.
        self.letters: dict[bytes, str] = {}
        self.items, self.window = [], window_words
        piece, pieces = (window_words + 1) // 2, {}
        for text, names in items.items():
            own = "".join([self.letters.setdefault(w, chr(n + 1 + 0x800 * (n + 1 >= 0xD800))) for w in text.split() for n in [len(self.letters)]])
            size = piece if len(own) >= window_words else len(own)
            for at in range(0, len(own) - size + 1, size):
                pieces.setdefault(own[at:at + size], []).append((len(self.items), at))
            self.items.append((own, names))
        # The automaton looks through the followers of a node one by one.  So that there
        # are few, it reads a word as three digits, each place with digits of its own.
        base = math.ceil(len(self.letters) ** (1 / 3)) + 1
        self.digits = {letter: chr(1 + n % base) + chr(1 + base + n // base % base) + chr(1 + 2 * base + n // base ** 2)
                       for n, letter in enumerate(self.letters.values())} | {"\0": "\0\0\0"}
        self.automaton = ahocorasick.Automaton()
        for letters, places in pieces.items():
            self.automaton.add_word("".join([self.digits[c] for c in letters]), (len(letters), places))
        self.automaton.make_automaton()

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """First and end word of every stretch that an item shares, and the item's ids."""
        text, followed = "".join([self.letters.get(w, "\0") for w in words]), {}
        for at_digit, (size, places) in self.automaton.iter("".join([self.digits[c] for c in text])):
            last = at_digit // 3
            first = last - size + 1
            for item, at in places:
                # The pieces of one long match all lie equally far from their places.
                if followed.get((item, first - at), 0) > first:
                    continue
                own, names = self.items[item]
                start, end = first, last + 1
                while start > 0 and start - first + at > 0 and text[start - 1] == own[start - 1 - first + at]:
                    start -= 1
                while end < len(text) and end - first + at < len(own) and text[end] == own[end - first + at]:
                    end += 1
                followed[item, first - at] = end
                if end - start >= min(self.window, len(own)):
                    yield start, end, names

    def scan(self, text: bytes | None, before: dict | None) -> dict:
        """Hit spans and items of one text, with those that other blocks found."""
        words = words_of(text)
        spans = [(s["first_word"], s["end_word"]) for s in before["spans"]] if before else []
        items = set(before["items"]) if before else set()
        if words and len(self.automaton):
            for start, end, names in self.matches(words):
                spans.append((start, end))
                items |= names
        return {"n_words": len(words), "spans": located(text, joined(spans)) if spans else [],
                "items": sorted(i for i in items if i is not None)}


def joined(spans: list[tuple[int, int]]) -> list[list[int]]:
    """The spans in order, with those that overlap made one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def located(text: bytes, spans: list[list[int]]) -> list[dict]:
    """Word spans with their character positions in the original text."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMAL))]
    chars = lambda size: len(text[:size].decode("utf-8", "replace"))
    return [{"first_word": a, "end_word": b, "start": chars(words[a][0]), "end": chars(words[b - 1][1])} for a, b in spans]


def find_test_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window_words: int = WINDOW_WORDS,
                    pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found``: ``n_words``, ``items``
    (ids of the test items found) and ``spans`` of hit words, each with its word
    range and its character range in the text.

    Items go to the tasks in blocks of at most about ``pattern_bytes``.  If there are
    several, the rows are stored once, and what the other blocks find is brought to the
    last one's pass.  Null texts have no words; an item without an id marks words but
    isn't listed.
    """
    spark = docs.sparkSession
    blocks = item_blocks(items, item_id, item_text, pattern_bytes)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.lit(None).cast(FOUND).alias("found"))
    block, hits = next(blocks), []
    for following in blocks:
        if not hits:
            shared_dir(spark)
            rows = rows.withColumn("number", F.monotonically_increasing_id()).checkpoint()
        texts = rows.select("number", F.struct(F.col("row")[text].alias(text)).alias("row"), "found")
        hits.append(texts.mapInArrow(_scan_with(spark.sparkContext.broadcast(block), text, window_words, hits_only=True),
                                     f"number bigint, found {FOUND.simpleString()}").checkpoint())
        block = following
    if hits:
        together = reduce(DataFrame.unionByName, hits).groupBy("number").agg(F.struct(
            F.lit(0).cast("long").alias("n_words"), F.flatten(F.collect_list("found.spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("found.items"))).alias("items")).alias("found"))
        rows = rows.drop("found").join(together, "number", "left").select("row", "found")
    return rows.mapInArrow(_scan_with(spark.sparkContext.broadcast(block), text, window_words), rows.schema)


def _scan_with(items, text: str, window_words: int, hits_only: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(items.value, window_words)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows, found = part.column("row"), part.schema.field("found").type
                texts = pa.compute.struct_field(rows, text).cast(pa.binary()).to_pylist()
                results = pa.array(list(map(scanner.scan, texts, part.column("found").to_pylist())), found)
                if hits_only:
                    out = pa.RecordBatch.from_arrays([part.column("number"), results], names=["number", "found"])
                    yield out.filter(pa.compute.greater(pa.compute.list_value_length(pa.compute.struct_field(results, "spans")), 0))
                else:
                    yield pa.RecordBatch.from_arrays([rows, results], names=["row", "found"])
    return run


def with_verdict(found: DataFrame, contaminated_share: int = CONTAMINATED_SHARE) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated`` to what ``find_test_items`` returns."""
    hits = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.withColumn("n_hit", hits) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * contaminated_share >= F.col("found.n_words")))


def keep_clean_texts(docs: DataFrame, items: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns."""
    return with_verdict(find_test_items(docs, items, text, **settings)).where("not contaminated").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of the ``documents`` comes from ``benchmark`` items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_verdict(find_test_items(docs, read_table(spark, data_dir, "benchmark"))).select(
        "row.doc_id", "found.n_words", "n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), "contaminated", "found.spans")
