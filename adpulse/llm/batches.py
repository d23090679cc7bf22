"""Helpers for operators that work through Arrow batches of documents."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASCII_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
SLICE_ROWS = 512


def map_texts(docs: DataFrame, key: str, text: str, fields: str, rows_of: Callable, raw: bool = True) -> DataFrame:
    """One output row per document: its key, then ``fields`` from ``rows_of``.

    ``rows_of(values)`` takes a list of texts (UTF-8 bytes if ``raw``, else
    str; ``None`` for null) and returns one list per field.  Only the key and
    the text leave the JVM, whatever other columns ``docs`` has, and a task
    holds at most ``SLICE_ROWS`` texts at a time beside the Arrow batch.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"`{key}` {source.schema['key'].dataType.simpleString()}, {fields}"
    names = [f.strip().split()[0].strip("`") for f in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                values = part.column("text")
                columns = rows_of((values.cast(pa.binary()) if raw else values).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, columns)], names=names)

    return source.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, text: str, keep: Callable) -> DataFrame:
    """The documents that ``keep`` accepts, with all their columns.

    ``keep(values)`` takes a list of texts as UTF-8 bytes (``None`` for null)
    and returns one boolean per text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield part.filter(pa.array(keep(part.column(text).cast(pa.binary()).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
