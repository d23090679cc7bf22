"""Personal data against Python's own regular expressions.  All addresses,
numbers and names are made up for the test."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from adpulse.llm import pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                yield f"{kind}:{m.start()}:{m.end()}"


def made_texts():
    rnd = random.Random(11)
    parts = ["a.b@c.de", "x_@y-z.org.uk", "_d@e.f", "@", ".", "-", " ", "  ", "1.2.3.4", "300.1.2.3", ".5.6.7.8", "001.02.3.255", "4111 1111 1111 1111",
             "4111111111111111", "5500-0000-0000-0004", "12", "7", "+1 (523) 555-1055", "+49 30 1234567", "+1", "(", "😀", "é", "\n", "tel"]
    texts = [None, "", "Call me: 555 123 4567 now", "order 555 123 4567", "write to jane [at] example [dot] org"]
    texts += ["".join(rnd.choices(parts, k=rnd.randint(1, 14))) for _ in range(1500)]
    return [*texts, "a" * 60_000, "a.b" * 30_000 + "@c" + ".d" * 30_000, "1 " * 50_000, "me@x.org, " * 2_000, texts[-1]]


@pytest.fixture(scope="module")
def found(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "b", 0) for i, t in enumerate(texts)], "doc_id long, text string, base string, spans int").repartition(8)
    return texts, docs, pii.train_span_model(docs)


def test_base_spans_match(found, tmp_path, spark):
    texts, docs, _ = found
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(pii.document_personal_data(spark, str(tmp_path)).collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        spans = list(plain_spans(text or ""))
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text[:300]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]
        assert set(spans) <= set(row.spans.split(","))
    assert rows[4].spans == "email:9:36"


def test_masked_texts_have_none_left(found):
    texts, docs, model = found
    masked = pii.mask_personal_data(docs, model)
    assert masked.columns == docs.columns
    rows = {r.doc_id: r.text for r in masked.collect()}
    assert rows[0] is None and rows[1] == ""
    assert rows[len(texts) - 2] == "[EMAIL], " * 2_000
    for i, text in enumerate(texts):
        if text and not list(plain_spans(text)) and i > 4:
            assert rows[i] == text or "[" in rows[i]
    assert pii.mask_personal_data(docs.limit(0), pii.train_span_model(docs.limit(0))).count() == 0


def test_unreliable_labelers_count_less():
    rnd = random.Random(0)
    votes = {}
    for _ in range(5000):  # made-up votes: two good labelers, one that guesses, one silent
        truth = rnd.choice([-1, 1])
        vote = lambda right: truth if rnd.random() < right else -truth
        key = (vote(0.9), vote(0.9), vote(0.5), 0)
        votes[key] = votes.get(key, 0) + 1
    tables, chance = pii.estimate_reliability(votes)
    assert tables[0][1][1] > 0.8 > 0.6 > tables[2][1][1] > 0.4
    weights, bias = pii.train_classifier(votes, chance)
    assert weights[1] - weights[0] > 3 * abs(weights[5] - weights[4])


def test_time_grows_with_the_matches_of_a_text(spark, found):
    """Made-up server logs: twice the addresses may not take four times as long."""
    model, seconds = found[2], {}
    for count in (100_000, 200_000):
        log = "".join(f"10.{i % 250}.{i % 99}.7 (030) 555 0{i % 900 + 100}\n" if i % 4 == 0 else f"10.{i % 250}.{i % 99}.7 GET\n" for i in range(count))
        docs = spark.createDataFrame([(1, log)], "doc_id long, text string")
        start = time.monotonic()
        spans = pii.find_personal_data(docs, model).select(F.size("base"), F.element_at("base", -1)["start"]).first()
        masked = pii.mask_personal_data(docs, model).first().text
        seconds[count] = time.monotonic() - start
        assert tuple(spans) == (count, log.rindex("10."))
        assert masked.count("[IP]") == count and masked.endswith("[IP] GET\n") and "10." not in masked
    assert seconds[200_000] < 3 * seconds[100_000] + 2


def test_proposed_spans_keep_clear_of_certain_ones(spark):
    rnd = random.Random(5)
    kind = "array<struct<start:int,end:int>>"
    rows = []
    for _ in range(300):
        spans = lambda: [(s, s + rnd.randint(1, 6)) for s in (rnd.randint(0, 60) for _ in range(rnd.randint(0, 8)))]
        rows.append((spans(), spans()))
    got = spark.createDataFrame(rows, f"loose {kind}, base {kind}").select("loose", "base", pii._apart(F.col("loose"), F.col("base")).alias("free"))
    for r in got.collect():
        free = [tuple(s) for s in r.loose if not any(b.start < s.end and s.start < b.end for b in r.base)]
        assert sorted(tuple(s) for s in r.free) == sorted(free)
