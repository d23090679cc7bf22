"""Decontamination against a plain search for every window."""

import hashlib
import random
import re

import pytest

from adpulse.llm import decontamination as d

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_result(text, items):
    words, hits, found = plain_words(text), set(), set()
    for name, content in items:
        own = plain_words(content)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hits |= set(range(at, at + size))
                    found.add(str(name))
    return (len(words), len(hits), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
            bool(hits) and 20 * len(hits) >= len(words))


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(6)
    some = lambda n: [rnd.choice(["One", "two", "drei", "été", "4", "six", "東京", "x"]) for _ in range(n)]
    items = [(i, " ".join(some(rnd.choice([2, 5, 12, 13, 14, 30])))) for i in range(25)]
    items += [(99, None), (100, ""), (101, items[3][1]), (3, items[4][1]), (None, "six six six")]
    texts = [None, "", "...", items[0][1], items[0][1].upper()]
    for _ in range(60):
        own = some(rnd.randint(0, 80))
        at = rnd.randint(0, len(own))
        texts.append(rnd.choice([" ", ", ", "\n-- "]).join([*own[:at], *(rnd.choice(items)[1] or "").split()[:rnd.randint(1, 40)], *own[at:]]))
    texts += [texts[-1], "filler " * 20_000 + (items[1][1])]
    docs = spark.createDataFrame([(i, t, 1, "y") for i, t in enumerate(texts)], "doc_id long, text string, found int, row string")
    return docs, spark.createDataFrame(items, "item_id int, text string"), texts, items


@pytest.mark.parametrize("pattern_bytes", [10**6, 400])
def test_hits_match_a_plain_search(tables, pattern_bytes):
    docs, bench, texts, items = tables
    named = [(i, t) for i, t in items if i is not None]
    found = d.with_verdict(d.find_test_items(docs, bench, pattern_bytes=pattern_bytes))
    for row in found.collect():
        text = texts[row.row.doc_id]
        if len(text or "") > 10_000:
            assert not row.contaminated or row.n_hit * 20 >= row.found.n_words
            continue
        n_words, n_hit, n_items, digest, bad = plain_result(text, [*named, ("", items[-1][1])])
        assert (row.found.n_words, row.n_hit, row.contaminated) == (n_words, n_hit, bad)
        names = plain_result(text, named)
        assert hashlib.sha256(",".join(row.found.items).encode()).hexdigest() == names[3]
        for span in row.found.spans:
            assert plain_words(text[span.start:span.end]) == plain_words(text)[span.first_word:span.end_word]
    clean = d.keep_clean_texts(docs, bench, pattern_bytes=pattern_bytes)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r.row.doc_id for r in found.where("not contaminated").collect())


def test_empty_tables(tables):
    docs, bench, texts, _ = tables
    assert d.keep_clean_texts(docs.limit(0), bench).count() == 0
    assert d.keep_clean_texts(docs, bench.limit(0)).count() == len(texts)


def test_long_matches_and_common_pieces():
    """A made-up item that repeats itself, inside a text that repeats it more often."""
    item = b"a b c d e f g " * 40
    scanner = d.Scanner({b" ".join(item.split()): {"1"}, b"x y": {"2"}, b"a b c d e f g q r s t u v w": {"3"}}, 13)
    found = scanner.scan(b"z " + item * 3 + b"x. Y", None)
    assert found["items"] == ["1", "2"] and sum(s["end_word"] - s["first_word"] for s in found["spans"]) == 842


def test_query_columns(spark, tables, scratch):
    docs, bench, texts, items = tables
    docs.where("length(text) < 10000 or text is null").write.parquet(scratch + "/documents.parquet")
    bench.where("item_id is not null").write.parquet(scratch + "/benchmark.parquet")
    named = [(i, t) for i, t in items if i is not None]
    for r in d.document_contamination(spark, scratch).collect():
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == plain_result(texts[r.doc_id], named)
