"""The queries over whole table folders, against plain versions of what they return.

The tables are made up for the test: copies, near copies, quoted test items, notices,
personal data, and rows with nulls, no text, no words or very much text.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from adpulse.llm import bpe, decontamination, language, licences, pii, quality, simhash, token_files, urls
from adpulse.llm.vocabularies import vocabulary_path

WORDS = {"en": "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were when".split(),
         "fr": "le la les des une dans est pour qui que sur pas avec plus par sont mais comme tout nous vous leur cette bien sans même où été".split()}
ODD = [None, "", " \t\n", "½ ² ①", "one", "A b", "\x00\x1f", "a\x1cb c", "Ünï cödé ÀB", "東京 は 夜", "x" * 5000,
       "CC BY 4.0, General   Public-License; all rights RESERVED cc-by", "cc\nby cc by all rights",
       "mail A.b@c-d.example.org. a@b@c.de x@y 1.2.3.4.5 300.1.1.1 10.0.0.1, +49 (30) 123-4567 4111 1111 1111 1111 41111111111111112222",
       "# one * two\nsame line here\nsame line here\n\n \n same line here", "word " * 30_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def items():
    rnd = random.Random(1)
    return [("q2", " ".join(rnd.choices(WORDS["en"], k=30))), ("q10", "Short test item, here!"), ("q1", None), ("q3", "?!"),
            ("é", " ".join(rnd.choices(WORDS["fr"], k=13)))]


@pytest.fixture(scope="module")
def docs(items):
    rnd, rows = random.Random(2), list(ODD)
    for i in range(120):
        words = rnd.choices(WORDS["en" if i % 3 else "fr"], k=rnd.randint(40, 200))
        if i % 10 == 0:
            words[20:20] = items[(0, 1, 4)[i // 10 % 3]][1].upper().split()
        rows.append(" ".join(words))
        if i % 12 == 0:
            rows += [rows[-1], rows[-1] + " end"]
    return {i * 7 - 20: text for i, text in enumerate(rows)}


@pytest.fixture(scope="module")
def folder(spark, scratch_root, docs, items):
    path = f"{scratch_root}/queries"
    letters = lambda t: None if t is None or len(t) < 100 else "fr" if re.search(r"\b(les|des|une|dans)\b", t) else "en"
    rows = [(i, t, letters(t), "web", None if t is None else len(t)) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "http://A.Example.net/en/9"), (2, None), (3, "x"), (4, "https://b.example.com/de/1?x"), (5, "http://10.0.0.1/fr/")]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in docs], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def found(table):
    rows = table.collect()
    by_id = {r[0]: r for r in rows}
    assert len(by_id) == len(rows)
    return by_id


def test_near_duplicates(spark, folder, docs):
    prints = {}
    for i, text in docs.items():
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in docs}
    for _ in docs:  # the smallest id spreads along the links
        spread = {i: min(group[j] for j in docs if (prints[i] ^ prints[j]).bit_count() <= 3) for i in docs}
        if spread == group:
            break
        group = spread
    got = found(simhash.document_near_duplicates(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in docs}


def test_languages(spark, folder, docs):
    got = found(language.document_languages(spark, folder))
    assert set(got) == set(docs)
    right = []
    for i, text in docs.items():
        assert got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= got[i].score <= 1
        if text is None or not any(c.isalpha() for c in text):
            assert got[i].lang_pred == "und"
        elif len(text.split()) > 30 and "word" not in text:
            assert got[i].lang_pred in WORDS
            right.append(got[i].lang_pred == ("fr" if re.search(r"\b(les|des|une|dans)\b", text) else "en"))
    assert sum(right) > 0.95 * len(right)


def test_token_ids(spark, folder, docs):
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    got = found(bpe.document_token_ids(spark, folder))
    for i, text in docs.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tuple(got[i])[:4] == (i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                     sha(library.decode(ids, skip_special_tokens=False)))


def test_contamination(spark, folder, docs, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    windows = {name: {tuple(w[at:at + 13]) for at in range(max(1, len(w) - 12))} for name, t in items if (w := split(t))}
    got = found(decontamination.document_contamination(spark, folder))
    for i, text in docs.items():
        words, hit, names = split(text), set(), set()
        for name, known in windows.items():
            for size in {len(w) for w in known}:
                for at in range(len(words) - size + 1):
                    if tuple(words[at:at + size]) in known:
                        hit.update(range(at, at + size))
                        names.add(name)
        assert got[i][:6] == (i, len(words), len(hit), len(names), sha(",".join(sorted(names))), bool(hit) and 20 * len(hit) >= len(words))
    assert sum(r.contaminated for r in got.values()) > 5


def test_personal_data(spark, folder, docs):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if at % 2 == 0 else sum(divmod(2 * d, 10)) for at, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    got = found(pii.document_personal_data(spark, folder))
    for i, text in docs.items():
        spans = [(kind, m.start(), m.end()) for kind, p in patterns.items() for m in re.finditer(p, text or "") if valid(kind, m[0])]
        counts = Counter(kind for kind, *_ in spans)
        assert got[i][:5] == (i, *(counts[kind] for kind in patterns)), text
        base = ["{}:{}:{}".format(*span) for span in spans]
        assert got[i].base_sha256 == sha(",".join(base))
        assert set(base) <= set(got[i].spans.split(",")), text


def test_licences(spark, folder, docs):
    labels = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    got = found(licences.document_licences(spark, folder))
    for i, text in docs.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in labels.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts, base = [at for at, _ in places], sorted({label for _, label in places})
        assert got[i][:6] == (i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(base)), text
        assert set(base) <= set(got[i].labels.split(",")) and 0 <= got[i].score <= 1


def test_stored_tokens(spark, folder, docs):
    library, start = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json")), 0
    got = found(token_files.document_token_files(spark, folder))
    for i in sorted(docs):
        ids = [*library.encode(docs[i] or "", add_special_tokens=False).ids, 1]
        assert tuple(got[i])[:4] == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_page_verdicts(spark, folder):
    got = found(urls.page_verdicts(spark, folder))
    assert [got[i][1:5] for i in range(1, 6)] == [
        ("a.example.net", "/en/9", "example.net/en/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b.example.com", "/de/1", "example.com/de/", "block"), ("10.0.0.1", "/fr/", None, "allow")]


def test_quality(spark, folder, docs):
    got = found(quality.document_quality(spark, folder))
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[at:at + 5]) for at in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert got[i][:7] == (i, len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                              len(lines) - len(set(lines)), len(repeated), failed), text
        assert not (failed and got[i].kept)
