"""WARC derivatives, read back by content length."""

import glob
import gzip
import io

import pytest
from pyspark.sql import functions as F

from adpulse.llm import warc

PAGE = """<!DOCTYPE html><html lang="fr"><head><title>Caf&eacute; &amp;
 th&eacute;</title><style>p{}</style></head><body><!-- no --><script>var t="</p>";</script>
<p>Un <b>deux</b>&nbsp;trois<br>quatre 3 < 4</p><a href="/x?a=1&amp;b=2">lien</a><a href='http://b.example/'>b</a><script>open"""


def parsed(path):
    """Records of WARC files: header fields and the block."""
    for name in glob.glob(f"{path}/*.gz"):
        rest = gzip.open(name).read()
        while rest:
            head, rest = rest.split(b"\r\n\r\n", 1)
            version, *lines = head.decode().split("\r\n")
            assert version == "WARC/1.1"
            fields = dict(line.split(": ", 1) for line in lines)
            size = int(fields["Content-Length"])
            assert rest[size:size + 4] == b"\r\n\r\n"
            yield fields, rest[:size].decode()
            rest = rest[size + 4:]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [("<urn:a>", "http://a.example/dir/", "2026-01-02T03:04:05Z", "HTTP/1.1 200 OK\r\nServer: x", PAGE, None),
            ("<urn:b>", None, None, None, None, None), ("<urn:c>", "http://[bad", "", "", "<a href='y'>" + "long text " * 20_000, "sha1:OWN"),
            ("<urn:b>", None, None, None, None, None)]
    return spark.createDataFrame(rows, warc.RESPONSE).withColumn("block", F.lit(0))


@pytest.mark.parametrize("page", [
    "<head><title>x</title><body><p>text", "<html><head><meta charset=utf-8><title>x</title><p>text</html>",
    "<title>x</title><p>text", "<head><title>x</title><script>'</head>'</script><style>p{}</style></head><body>text",
    "<head><noframes>old</noframes><link href=a></head><svg><title/></svg><title-bar>text</title-bar>"])
def test_text_after_a_head_with_or_without_end_tag(page):
    assert warc.plain_text(page) == "text"


def test_records_refer_to_their_source(responses, scratch):
    records = warc.build_derivatives(responses)
    rows = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert len(rows) == 6 and records.count() == 8
    text, fields = rows["<urn:a>", "conversion"], rows["<urn:a>", "metadata"].block
    assert text.block == "Un deux trois\nquatre 3 < 4\nlienb"
    assert text.source_digest == warc.digest(PAGE.encode()) and text.target_uri == "http://a.example/dir/"
    assert fields.split("\r\n")[:-1] == ["title: Café & thé", "language: fr", "http-header: HTTP/1.1 200 OK", "http-header: Server: x",
                                         "outlink: http://a.example/x?a=1&b=2", "outlink: http://b.example/"]
    assert rows["<urn:b>", "conversion"].block == "" and rows["<urn:c>", "metadata"].source_digest == "sha1:OWN"
    warc.write_warc(records, f"{scratch}/out")
    read = list(parsed(f"{scratch}/out"))
    assert len(read) == 8
    for head, block in read:
        row = rows[head["WARC-Refers-To"], head["WARC-Type"]]
        assert block == row.block and head["WARC-Block-Digest"] == warc.digest(block.encode()) == row.block_digest
    assert warc.build_derivatives(responses.limit(0)).count() == 0


def record(kind, body, version="1.1", more=""):
    return (f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:1>\r\nWARC-Target-URI: http://a/\r\n{more}"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


def test_responses_are_read_from_archives(spark, scratch):
    page = "<p>Un été</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n<p>Two</p>\r\n\r\n"
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1"
    body = f"{head}\r\n\r\n{page}".encode("latin-1")
    with open(f"{scratch}/a.warc.gz", "wb") as file:
        for part in (record("request", body), record("response", body), record("response", b"", "1.0", "WARC-Payload-Digest: sha1:X\r\n")):
            file.write(gzip.compress(part))
    with open(f"{scratch}/b.warc", "wb") as file:
        file.write(record("response", body))
    full = ("<urn:1>", "http://a/", None, head, page, warc.digest(page.encode("latin-1")))
    assert sorted(tuple(r) for r in warc.read_responses(spark, scratch).collect()) == \
        sorted([full, ("<urn:1>", "http://a/", None, "", "", "sha1:X"), full], key=lambda r: r[3])


@pytest.mark.parametrize("content", [b"<html>", record("response", b"abc")[:-6]])
def test_broken_archives_raise_errors(content):
    with pytest.raises(ValueError):
        list(warc.archive_records(io.BytesIO(content)))


def test_sources_without_an_id_give_different_records(spark):
    rows = [(None, f"http://a/{n}", None, None, "text", None) for n in range(3)]
    records = warc.build_derivatives(spark.createDataFrame(rows, warc.RESPONSE))
    assert records.select("record_id").distinct().count() == 6
