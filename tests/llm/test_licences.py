"""Licence phrases against a plain search, and notices in made-up files."""

import random
import re

import pytest

from adpulse.llm import licences

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted((i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            ",".join(sorted({label for _, label in places})))


NOTICES = {
    "/* Licensed under the Apache License, Version 2.0 (the \"License\") */": "apache-2.0",
    "Released under the MIT License.": "mit", "LICENSED UNDER CC-BY-NC 4.0!": "cc-by,cc-by-nc",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "The license of MIT was released; the apache licensed it under version 2.": "",
    "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "gpl,lgpl",
    "under the terms of the GNU Affero General Public License as published by the Free Software Foundation": "agpl,gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc,cc-by-sa",
    "CC0 1.0 Universal": "cc0", "CC0 1.0 Universal (Public Domain)": "cc0", "# SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0", "SPDX-License-Identifier: ISC\nSPDX-License-Identifier: MIT": "isc,mit",
    "SPDX-License-Identifier: LicenseRef-Own": "spdx",
    "an mit license from a person": "", "license": "", "All rights\n reserved": "reserved",
}


@pytest.fixture(scope="module")
def found(spark):
    rnd = random.Random(7)
    parts = ["CC", "by", "general", "public", "License", "all", "rights", "reserved", "é", "K", "x1", "İ", "東京"]
    texts = [None, "", " . ", "cc by cc by", "cc by general public license all rights reserved", *NOTICES]
    texts += [rnd.choice([" ", "-", ", "]).join(rnd.choices(parts, k=rnd.randint(1, 60))) for _ in range(300)]
    texts += ["und so weiter " * 15_000 + "Released under the MIT License. " + "cc by " * 900, texts[-1]]
    docs = spark.createDataFrame([(i, t, "z", 0) for i, t in enumerate(texts)], "doc_id long, text string, words string, n_base int")
    return texts, docs, sorted(licences.find_licences(docs, licences.word_weights(docs)).collect())


def test_phrases_match_a_plain_search(found):
    texts, _, rows = found
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        assert tuple(row[1:6]) == plain(text), text and text[:200]
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""} and 0 <= row.score <= 1


def test_notices(found):
    texts, _, rows = found
    labels = {texts[r.doc_id]: r.labels for r in rows}
    assert {notice: labels[notice] for notice in NOTICES} == NOTICES
    assert rows[-2].labels == "cc-by,mit"


def test_a_text_keeps_all_its_notices(spark):
    # Third-party notices made up for the test: every known wording, then all of
    # them in prose that uses their words too.
    every = " ".join(f"{wording}. Part {i}:" for i, (_, _, wording) in enumerate(licences.NOTICES))
    prose = " ".join(sorted({word for _, _, wording in licences.NOTICES for word in wording.split()}))
    mit = next(wording for _, phrase, wording in licences.NOTICES if phrase == "permission is hereby granted")
    texts = [every, f"{prose}. {every} {prose}", f"{mit}. Licensed under the Apache License, Version 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(licences.find_licences(docs, licences.word_weights(docs)).collect())
    known = {label for label, _, _ in licences.NOTICES}
    assert [known - set(r.labels.split(",")) for r in rows[:2]] == [set(), set()]
    assert rows[2].labels == "apache-2.0,mit"


def test_empty_table(found):
    _, docs, _ = found
    assert licences.find_licences(docs.limit(0), licences.word_weights(docs.limit(0))).count() == 0


def test_rare_words_elsewhere_hide_no_notice(spark):
    # Made-up prose with every indexed word but those of one short notice in order.
    noise = " ".join(sorted({word for _, _, wording in licences.NOTICES for word in wording.split()}))
    docs = spark.createDataFrame([(i, f"{noise} {noise}. {text} {noise}") for i, text in enumerate(NOTICES)], "doc_id long, text string")
    got = {r.doc_id: set(r.labels.split(",")) for r in licences.find_licences(docs, licences.word_weights(docs)).collect()}
    assert all(set(filter(None, labels.split(","))) <= got[i] for i, labels in enumerate(NOTICES.values()))


def test_query_columns(spark, found, scratch):
    texts, docs, _ = found
    docs.write.parquet(scratch + "/documents.parquet")
    rows = sorted(licences.document_licences(spark, scratch).collect())
    assert rows[0].asDict().keys() == {"doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"}
    assert [tuple(r[1:6]) for r in rows] == [plain(text) for text in texts]
