"""WARC derivatives: metadata and plain text of archived web pages.

Every HTTP response record gives two records that refer to it by its record id:
a ``metadata`` record with the title, the links, the language and the response's
own headers, and a ``conversion`` record with the page's plain text.  Both keep
the target address, the date and the payload digest of their source, as its archive
states it.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from html import unescape
from typing import BinaryIO
from urllib.parse import urljoin

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.batches import SLICE_ROWS

RESPONSE = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string"
DERIVED = ("record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, "
           "source_digest string, block_digest string, content_length long, header string, block string")

#: What a page doesn't show.  The head needs no entry: its end tag may be left out,
#: and all else it can hold has no text.
HIDDEN = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript|noframes|title(?!\s*/>))(?=[\s/>]).*?(?:</\1\s*>|\Z)")
BREAK = re.compile(r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|"
                   r"section|table|td|th|tr|ul)\b[^>]*>")
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE = re.compile(r"(?is)<title\b[^>]*>(.*?)</title")
LANGUAGE = re.compile(r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z-]+)")
CHARSET = re.compile(r"(?im)^content-type:[^\r\n]*?charset\s*=\s*[\"']?([\w.:-]+)")
VERSION = re.compile(rb"WARC/1\.[01]")
LINK = re.compile(r"(?i)<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")


def plain_text(html: str) -> str:
    """The visible text of a page, a line for each block that has any."""
    text = unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", html))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def page_fields(url: str | None, headers: str | None, html: str) -> str:
    """The metadata of a page as ``application/warc-fields`` lines."""
    clean = lambda value: " ".join(unescape(value).split())
    title, language = TITLE.search(html), LANGUAGE.search(html)
    fields = [("title", clean(title[1]))] if title else []
    fields += [("language", language[1])] if language else []
    fields += [("http-header", line.strip()) for line in (headers or "").splitlines() if line.strip()]
    for link in dict.fromkeys(clean(a or b or c) for a, b, c in LINK.findall(html)):
        try:
            fields.append(("outlink", urljoin(url or "", link)))
        except ValueError:  # an address that can't be parsed is kept as it is
            fields.append(("outlink", link))
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def derived_record(response: dict, kind: str, content_type: str, block: str) -> tuple:
    """One derived record; its id follows from its source, so a task that runs
    twice makes the same record.  Sources without an id are told apart by address,
    date and digest."""
    content, source = block.encode(), response["payload_digest"] or digest((response["payload"] or "").encode())
    name = response["record_id"] or f"{response['target_uri']} {response['date']} {source}"
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {name}')}>"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", response["record_id"]),
              ("WARC-Target-URI", response["target_uri"]), ("WARC-Date", response["date"]),
              ("WARC-Block-Digest", digest(content)), ("WARC-Source-Payload-Digest", source),
              ("Content-Type", content_type), ("Content-Length", len(content))]
    header = "WARC/1.1\r\n" + "\r\n".join(f"{name}: {' '.join(str(v).split())}" for name, v in fields if v is not None)
    return (record_id, kind, response["record_id"], response["target_uri"], response["date"], content_type, source,
            digest(content), len(content), header, block)


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two derived records for every row of ``responses``, which has the columns
    of ``RESPONSE`` and maybe others.

    A null or empty payload gives an empty text.  Without a ``payload_digest``,
    that of the payload as UTF-8 is taken.  Headers whose value is null
    are left out.  Repeated responses give repeated records.
    """
    names = [f.split()[0] for f in RESPONSE.split(", ")]
    columns = [f.split()[0] for f in DERIVED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                records = []
                for row in batch.slice(at, SLICE_ROWS).to_pylist():
                    html = row["payload"] or ""
                    fields = page_fields(row["target_uri"], row["http_headers"], html)
                    records.append(derived_record(row, "metadata", "application/warc-fields", fields))
                    records.append(derived_record(row, "conversion", "text/plain; charset=UTF-8", plain_text(html)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*records)], names=columns)

    return responses.select(*[F.col(n).cast("string") for n in names]).mapInArrow(run, DERIVED)


def write_warc(records: DataFrame, path: str) -> None:
    """Writes derived records as compressed WARC files."""
    records.select(F.concat_ws("\r\n\r\n", "header", "block")).write.option("lineSep", "\r\n\r\n") \
        .option("compression", "gzip").text(path)


def archive_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an unpacked WARC 1.0 or 1.1 file, by their stated length:
    fields (names in lower case) and block."""
    while line := file.readline():
        if not line.strip():
            continue
        if not VERSION.fullmatch(line.strip()):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields, name = {}, ""
        while (line := file.readline()).strip():
            if line[:1] in b" \t":  # the value goes on
                fields[name] += " " + line.decode("utf-8", "replace").strip()
            else:
                name, _, value = line.decode("utf-8", "replace").partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
        size = int(fields["content-length"])
        block = file.read(size)
        if len(block) < size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def response_fields(fields: dict[str, str], block: bytes) -> tuple:
    """A response record as a row of ``RESPONSE``."""
    head, _, payload = block.partition(b"\r\n\r\n")
    headers = head.decode("utf-8", "replace")
    charset = CHARSET.search(headers)
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a character set that nobody knows
        text = payload.decode("utf-8", "replace")
    return (fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-date"), headers, text,
            fields.get("warc-payload-digest") or digest(payload))


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """The HTTP response records of the WARC files at ``path``, compressed or not,
    as ``RESPONSE`` columns.

    Each file is read as a stream by one task, a record at a time.  Pages are decoded
    by the character set that their headers name, else as UTF-8.  Transfer and content
    codings must have been undone by the crawler.  Anything but whole WARC 1.0 or 1.1
    records raises an error.
    """
    names = [f.split()[0] for f in RESPONSE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column("path").to_pylist()):
            system, place = FileSystem.from_uri(name)
            with system.open_input_stream(place, compression=None) as packed:
                for fields, block in archive_records(gzip.open(packed) if place.endswith(".gz") else io.BufferedReader(packed)):
                    if fields.get("warc-type") == "response":
                        yield pa.RecordBatch.from_arrays([pa.array([v], pa.string()) for v in response_fields(fields, block)], names=names)

    return spark.read.format("binaryFile").load(path).select("path").mapInArrow(run, RESPONSE)
