"""Licence notices, found with a positional index of rare words.

The index holds the words of known notices with their positions.  For each notice, a
text's rarest words among those of the notice are looked up, by document frequency in
the corpus.  Every place where such a word stands tells where the notice would begin.
Where at least two words agree on a beginning, the notice's key phrase stands exactly
where it should, and enough of its other words do too, the notice is there.

The words of the key phrase are always looked up, and they agree wherever the phrase
stands.  So no notice is missed, however many rare words a text has, and each notice
has its own choice of words, so a text may hold any number of them.

A few phrases count wherever their words stand together.
"""

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.expressions import once
from adpulse.sources.tables import read_table

#: Anything but digits, letters a-z and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Well-known notices: label, mandatory key phrase and wording.
NOTICES = (
    ("agpl", "affero general public license", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("apache-2.0", "apache license", "licensed under the apache license version 2 0"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification "
     "are permitted provided that the following conditions are met"),
    ("cc", "creative commons attribution", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "attribution sharealike", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-sa", "attribution share alike", "licensed under the creative commons attribution share alike license"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc0", "cc0 1 0", "cc0 1 0 universal public domain dedication"),
    ("cc0", "waived all copyright", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
    ("epl-2.0", "eclipse public license", "made available under the terms of the eclipse public license 2 0"),
    ("gpl", "free software foundation", "under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-3.0", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    ("isc", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy "
     "of this software and associated documentation files"),
    ("mpl-2.0", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("spdx", "spdx license identifier", "spdx license identifier"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
)
#: Identifiers that name a licence after the words of the tag, with their labels; of two
#: that fit, the longer one comes first.
SPDX_IDENTIFIERS = {
    "agpl": "agpl", "apache 2 0": "apache-2.0", "bsd": "bsd", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by": "cc-by", "cc0 1 0": "cc0",
    "epl 2 0": "epl-2.0", "gpl 3 0": "gpl-3.0", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl 2 0": "mpl-2.0", "unlicense": "unlicense",
}
#: Rarest words of a text that are looked up for each notice, beside its key phrase.
RARE_WORDS = 8
#: Words that make a notice certain (or all of a shorter one), and the share of
#: that number that must agree.
CERTAIN_WORDS = 6
AGREEING_SHARE = 0.6


def words_of(text: Column) -> Column:
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _literal(words) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _index_words() -> list[str]:
    """The words of all notices, each once."""
    return sorted({word for _, _, wording in NOTICES for word in wording.split()})


def word_weights(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """The inverse document frequency of every indexed word over all of ``docs``."""
    present = docs.select(F.explode(F.concat(F.array(F.lit("")), F.array_intersect(words_of(F.col(text)), _literal(_index_words())))).alias("word"))
    counts = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in _index_words()}


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _with_phrases(docs: DataFrame) -> DataFrame:
    """Adds the places of ``PHRASES`` in ``line``, the words joined by spaces."""
    pattern = f"(?<= )(?:{'|'.join(PHRASES)})(?= )"
    some = F.lit(False)
    for phrase in PHRASES:
        some = some | F.col("line").contains(f" {phrase} ")
    found = docs.withColumn("gaps", F.when(some, F.split("line", pattern))) \
        .withColumn("found", F.when(some, F.regexp_extract_all("line", F.lit(pattern), F.lit(0))))
    last_words = _spaces(F.element_at("found", -1)) + 1
    return found.withColumn("n_base", F.coalesce(F.array_size("found"), F.lit(0)).cast("long")) \
        .withColumn("first_word", (_spaces(F.element_at("gaps", 1)) - 1).cast("long")) \
        .withColumn("last_word", (F.col("n_words") - _spaces(F.element_at("gaps", -1)) + 1 - last_words).cast("long")) \
        .withColumn("base", F.array(*[F.when(F.array_contains("found", p), F.lit(label)) for p, label in PHRASES.items()]))


def _index() -> Column:
    """The notices: label, words in order, key phrase, and where that begins."""
    entries = []
    for label, phrase, wording in NOTICES:
        key_at = f" {wording} ".split(f" {phrase} ")[0].count(" ")
        entries.append(F.struct(F.lit(label).alias("label"), _literal(wording.split()).alias("wording"), _literal(phrase.split()).alias("key"),
                                F.lit(key_at).alias("key_at"), F.lit(min(CERTAIN_WORDS, len(set(wording.split())))).alias("certain")))
    return F.array(*entries)


def _beginnings(notice: Column) -> Column:
    """Where the notice may begin: places that the postings of two looked-up words share.

    ``rare`` are the text's indexed words, rarest first, and ``places`` is where they stand.
    """
    looked_up = F.array_union(notice["key"], F.slice(F.array_intersect("rare", notice["wording"]), 1, RARE_WORDS))
    postings = once(looked_up, lambda words: F.flatten(F.transform(
        F.filter("places", lambda place: F.array_contains(words, place["word"])),
        lambda place: F.filter(F.transform(notice["wording"], lambda word, at: F.when(word == place["word"], place["at"] - at)),
                               lambda start: start.isNotNull()))))
    return once(F.array_sort(postings), lambda starts: F.array_distinct(
        F.filter(starts, lambda start, i: start == F.get(starts, i + 1))))


def _found(notice: Column) -> Column:
    """Label and score of each verified copy of the notice.  The score is how many of its
    different words stand in their places, as a share of ``CERTAIN_WORDS``."""
    verified = F.filter(_beginnings(notice), lambda start: (start + notice["key_at"] >= 0) & (
        F.slice("words", F.greatest(start + notice["key_at"] + 1, F.lit(1)), F.size(notice["key"])) == notice["key"]))
    agreeing = lambda start: F.size(F.array_distinct(F.filter(notice["wording"], lambda word, i: F.get("words", start + i) == word)))
    identifier = lambda start: F.coalesce(*[
        F.when(F.slice("words", start + 4, len(name.split())) == _literal(name.split()), F.lit(label)) for name, label in SPDX_IDENTIFIERS.items()],
        F.lit("spdx"))
    return F.transform(verified, lambda start: F.struct(
        F.when(notice["label"] == "spdx", identifier(start)).otherwise(notice["label"]).alias("label"),
        F.least(F.lit(1.0), agreeing(start) / notice["certain"]).alias("score")))


def _with_notices(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Adds ``notices``: label and score of each notice found in ``words``."""
    # The literal is in order of rarity, and so is its intersection with a text.
    ranked = _literal(sorted(_index_words(), key=lambda w: (-weights[w], w)))
    possible = F.filter(_index(), lambda notice: F.size(F.array_except(notice["key"], "rare")) == 0)
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda place: F.array_contains("rare", place["word"]))
    found = F.filter(F.flatten(F.transform("possible", _found)), lambda n: n["score"] >= AGREEING_SHARE)
    return docs.withColumn("rare", F.array_intersect(ranked, F.col("words"))).withColumn("possible", possible) \
        .withColumn("places", F.when(F.size("possible") > 0, places)).withColumn("notices", F.when(F.size("possible") > 0, found))


def find_licences(docs: DataFrame, weights: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    ``first_word`` and ``last_word`` are the smallest and largest beginning of
    a phrase, in words from 0, and null without any.  ``score`` tells how
    well the best notice agrees, from 0 to 1.  Null texts count as empty.
    """
    rows = docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words")) \
        .withColumn("n_words", F.size("words").cast("long")) \
        .withColumn("line", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    found = _with_notices(_with_phrases(rows), weights)
    notices = F.coalesce("notices", F.array().cast("array<struct<label:string,score:double>>"))
    text_of = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(labels))), ",")
    return found.select(F.col("key").alias(key), "n_words", "n_base", "first_word", "last_word", text_of(F.col("base")).alias("base_labels"),
                        text_of(F.concat("base", F.transform(notices, lambda n: n["label"]))).alias("labels"),
                        F.coalesce(F.array_max(F.transform(notices, lambda n: n["score"])), F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in all ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    return find_licences(docs, word_weights(docs))
