"""Personal data, found by weak supervision.

Four kinds have strict patterns, and what fits them is always reported.  Looser
patterns propose further spans.  Several labelers vote on every span: its format,
a gazetteer of dialling codes and domain endings, and the words around it.  No
labeler is always right, so expectation-maximisation estimates from all votes
how reliable each is.  The resulting labels train a logistic classifier, which also
sees how a span is written and what stands beside it, and decides on the proposed
spans.

Only Spark expressions touch the texts, in time that grows with the number of matches
but for a logarithm.  What the driver sees are the counts of combinations of votes and
traits, whose number is fixed.
"""

import math
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.expressions import once
from adpulse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_MAIL = "A-Za-z0-9._%+-"
#: Strict patterns.  Look-behinds and possessive repeats only save the search
#: from trying again inside a run that has failed; ``\\G`` is the last match's end.
STRICT = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Characters without which a text can't have the kind.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: Patterns that only propose spans.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]{2,63}+)+",
    "phone": r"(?<![0-9A-Za-z+.-])(?<!\+[0-9]{1,3}[ -])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ -])[0-9]{3,4}[ -][0-9]{3,5}(?![0-9A-Za-z-])",
}
CONTEXT_CHARS = 40
#: Characters of a piece that masking looks up places in.
PIECE_CHARS = 1000
SUPPORTING = r"(?i)\b(?:tel|telephone|phone|call|fax|mobile|cell|e-?mail|mail|contact|reach|write to|text me|visa|mastercard|card|ip|address|telefon|tel[eé]fono|t[eé]l[eé]phone|anruf|llame|appelez)\b"
OPPOSING = r"(?i)\b(?:isbn|issn|order|invoice|version|page|pages|part|serial|model|item|sku|chapter|total|price|article)\b"
#: Units that follow quantities, not numbers of persons.
UNITS = r"(?i)^\s?(?:%|€|\$|£|usd|eur|kg|km|cm|mm|mb|gb|pages|items|units|euros?|dollars?)"
#: Country calling codes: 1 and 7, the two-digit ones, and the three-digit ones by their
#: first two digits.
DIALLING_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|(?:2[1-69]|3[578]|42|50|59|6[7-9]|8[058]|9[679])[0-9])"
#: Endings of domains: the first generic ones, or any country's two letters.
DOMAIN_ENDING = r"(?i)(?<![a-z0-9-])(?:com|org|net|edu|gov|mil|int|info|biz|name|pro|[a-z]{2})$"
LABELERS = ("format", "gazetteer", "before", "after")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":  # the Luhn checksum
        doubled = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))
        return F.aggregate(F.transform(F.split(F.reverse(digits), ""), doubled), F.lit(0), lambda a, b: a + b) % 10 == 0
    return F.lit(True)


SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"


def _running(values: Column, combine: Callable, offset: int = 1) -> Column:
    """Each element combined with all before it (after it, if ``offset`` is -1).

    A value reaches twice as far in each step, so the work grows with the number of
    elements times its logarithm.  A fold that adds to a list copies the list for
    every element.
    """
    steps = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int") - 1)),
                        lambda power: F.call_function("shiftleft", F.lit(1), power))
    return F.aggregate(steps, values, lambda now, step: F.transform(
        now, lambda own, at: F.coalesce(combine(own, F.get(now, at - step * offset)), own)))


def _spans(text: Column, kind: str, pattern: str, needed: str | None = None) -> Column:
    """All matches with their character range and the text around them."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if needed:
        values = F.when(text.contains(needed), values)

    def located(found):
        lengths = F.transform(found["values"], lambda value, at: F.length(value) + F.length(F.get(found["gaps"], at)))
        return once(_running(lengths, lambda a, b: a + b), lambda ends: F.transform(found["values"], lambda value, at: F.struct(
            F.lit(kind).alias("kind"), (F.get(ends, at) - F.length(value)).alias("start"), F.get(ends, at).alias("end"), value.alias("value"),
            F.right(F.get(found["gaps"], at), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get(found["gaps"], at + 1), F.lit(CONTEXT_CHARS)).alias("after"))))

    none = F.array().cast(SPAN)
    return once(values, lambda v: F.when(F.size(v) > 0, once(
        F.struct(v.alias("values"), F.split(text, pattern, -1).alias("gaps")), located)).otherwise(none))


def _apart(proposed: Column, base: Column) -> Column:
    """The ``proposed`` spans that touch none of ``base``, found by ordering both
    together: the farthest end of base spans before, and the nearest start after."""
    entry = lambda span, strict: F.struct(span["start"].alias("start"), F.lit(strict).alias("strict"), span["end"].alias("end"), span.alias("span"))
    mixed = F.array_sort(F.concat(F.transform(proposed, lambda s: entry(s, False)), F.transform(base, lambda s: entry(s, True))))

    def free(all_):
        ends = _running(F.transform(all_, lambda e: F.when(e["strict"], e["end"]).otherwise(-1)), F.greatest)
        starts = _running(F.transform(all_, lambda e: F.when(e["strict"], e["start"]).otherwise(2 ** 31 - 1)), F.least, -1)
        return once(F.struct(ends.alias("ends"), starts.alias("starts")), lambda near: F.transform(F.filter(
            all_, lambda e, at: ~e["strict"] & (F.get(near["ends"], at) <= e["start"]) & (F.get(near["starts"], at) >= e["end"])),
            lambda e: e["span"]))

    return F.when((F.size(proposed) == 0) | (F.size(base) == 0), proposed).otherwise(once(mixed, free))


def _with_spans(docs: DataFrame, text: str) -> DataFrame:
    """Adds ``base``, the spans of strict patterns, and ``proposed``, those of
    loose patterns that don't touch any of them."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    strict = F.concat(*[_checked(_spans(content, k, p, NEEDED.get(k)), k) for k, p in STRICT.items()])
    loose = F.concat(*[_spans(content, k, p) for k, p in LOOSE.items()])
    return docs.withColumn("base", strict).withColumn("loose", loose) \
        .withColumn("proposed", _apart(F.col("loose"), F.col("base"))).drop("loose")


def _checked(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def _votes(span: Column) -> Column:
    """A vote of each labeler: 1 for personal data, -1 against, 0 for neither."""
    digits, mail = F.regexp_replace(span["value"], "[^0-9]", ""), span["kind"] == "email"
    number = span["kind"].isin("phone", "card")
    known = (mail & span["value"].rlike(DOMAIN_ENDING)) | ((span["kind"] == "phone") & span["value"].rlike(DIALLING_CODE))
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    return F.array(
        vote(F.when(mail, F.length(span["value"]) <= 80).otherwise(F.length(digits).between(9, 19)), number & (F.length(digits) < 9)),
        vote(known, number & digits.rlike(r"^(\d)\1*$|^1?234567")),
        vote(span["before"].rlike(SUPPORTING), span["before"].rlike(OPPOSING)),
        vote(F.lit(False), number & span["after"].rlike(UNITS)))


def _traits(span: Column) -> Column:
    """What else the classifier sees of a span, as zeros and ones: its kind, how its
    digits are written, and what stands right beside it."""
    value, before, after = span["value"], span["before"], span["after"]
    traits = [span["kind"] == "phone", F.length(F.regexp_replace(value, "[^0-9]", "")) >= 10, value.rlike("^[(+]"),
              value.rlike("[0-9] [0-9]"), before.rlike(r"[:=]\s*$"), before.rlike(r"(?:^|\n)\s*$"), before.rlike(r"[0-9]\S*\s*$"),
              after.rlike(r"^\s*(?:$|[\n.,;)])")]
    return F.array(*[t.cast("int") for t in traits])


class SpanModel(NamedTuple):
    """What was learned: the reliability of each labeler, as its chances to
    vote -1, 0 and 1 on other data and on personal data, and the classifier, with
    two weights for each labeler and one for each trait."""

    reliability: list[dict[int, tuple[float, float]]]
    weights: list[float]
    bias: float


def estimate_reliability(votes: dict[tuple, int], rounds: int = 40) -> tuple[list[dict[int, tuple[float, float]]], dict[tuple, float]]:
    """Expectation-maximisation over counted vote combinations: the labelers'
    chances of each vote by class, and each combination's chance to be personal."""
    chance = {v: 1 / (1 + math.exp(-1.5 * sum(v))) for v in votes}
    tables: list[dict[int, tuple[float, float]]] = []
    for _ in range(rounds):
        total = [1 + sum(n * (1 - chance[v]) for v, n in votes.items()), 1 + sum(n * chance[v] for v, n in votes.items())]
        tables = []
        for j in range(len(LABELERS)):
            # One made-up vote of each sort keeps chances off zero and one, and
            # leans to labelers that are right more often than not.
            table = {}
            for x in (-1, 0, 1):
                share = [(0.2 + 0.1 * (x == y) + sum(n * (chance[v] if y == 1 else 1 - chance[v]) for v, n in votes.items() if v[j] == x)) / total[y > 0]
                         for y in (-1, 1)]
                table[x] = (share[0], share[1])
            tables.append(table)
        for v in votes:
            odds = math.log(total[1] / total[0]) + sum(math.log(tables[j][x][1] / tables[j][x][0]) for j, x in enumerate(v))
            chance[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return tables, chance


def _features(seen: tuple) -> list[float]:
    votes, traits = seen[:len(LABELERS)], seen[len(LABELERS):]
    return [float(x == side) for x in votes for side in (-1, 1)] + [float(x) for x in traits]


def train_classifier(seen: dict[tuple, int], chance: dict[tuple, float], rounds: int = 400) -> tuple[list[float], float]:
    """A logistic classifier on the estimated labels, by gradient descent.

    ``seen`` counts the combinations of votes and traits; ``chance`` is each vote
    combination's chance to be personal.
    """
    if not seen:
        return [], 0.0
    x = np.array([_features(s) for s in seen])
    label = np.array([chance[s[:len(LABELERS)]] for s in seen])
    share = np.array(list(seen.values())) / sum(seen.values())
    weights, bias = np.zeros(x.shape[1]), 0.0
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-bias - x @ weights)) - label) * share
        weights, bias = weights - (error @ x + 0.001 * weights), bias - error.sum()
    return weights.tolist(), float(bias)


def train_span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Learns from the votes on every span in ``docs``."""
    spans = _with_spans(docs.select(text), text).select(F.explode(F.concat("base", "proposed")).alias("span"))
    counted = spans.groupBy(F.concat(_votes(F.col("span")), _traits(F.col("span"))).alias("seen")).count().collect()
    seen = {tuple(r["seen"]): r["count"] for r in counted}
    votes: Counter = Counter()
    for combination, n in seen.items():
        votes[combination[:len(LABELERS)]] += n
    reliability, chance = estimate_reliability(votes)
    return SpanModel(reliability, *train_classifier(seen, chance))


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``added``: the spans of strict patterns, and
    the proposed ones that the classifier takes for personal data.

    Spans have ``kind``, ``start`` and ``end`` in characters, ``value``, and the
    text ``before`` and ``after``.  Null and empty texts have none.
    """
    def score(votes, traits):
        total = F.lit(model.bias)
        for j in range(len(LABELERS)):
            total += F.when(votes[j] == -1, model.weights[2 * j]).when(votes[j] == 1, model.weights[2 * j + 1]).otherwise(0.0)
        for j, weight in enumerate(model.weights[2 * len(LABELERS):]):
            total += traits[j] * weight
        return total

    def personal(span):
        seen = F.struct(_votes(span).alias("votes"), _traits(span).alias("traits"))
        return once(seen, lambda s: score(s["votes"], s["traits"])) > 0 if model.weights else F.lit(False)

    return _with_spans(docs, text).withColumn("added", F.filter("proposed", personal)).drop("proposed")


def mask_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as
    ``[EMAIL]``.  Of spans that overlap, the first names the kind."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("content"))
    found = find_personal_data(row, model, "content").withColumn(
        "spans", F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"], s["end"], s["kind"]))))
    # Looking for a place in a long text starts at its beginning, so texts are cut into
    # pieces of equal length, and a range only touches its own.
    pieces = F.regexp_extract_all("content", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))

    def between(pieces, start, end):
        first = F.floor(start / PIECE_CHARS).cast("int")
        own = F.slice(pieces, first + 1, F.greatest(F.ceil(end / PIECE_CHARS).cast("int") - first, F.lit(0)))
        return F.substring(F.array_join(own, ""), start - first * PIECE_CHARS + 1, F.greatest(end - start, F.lit(0)))

    def replaced(now):
        label = lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        # Where the text not yet covered by earlier spans begins.
        reached = lambda at: F.when(at == 0, 0).otherwise(F.get(now["ends"], at - 1))
        parts = F.transform(now["spans"], lambda s, at: F.when(s["start"] < reached(at), "").otherwise(
            F.concat(between(now["pieces"], reached(at), s["start"]), label(s))))
        return F.concat(F.array_join(parts, ""), between(now["pieces"], F.element_at(now["ends"], -1), F.length("content")))

    ends = _running(F.transform("spans", lambda s: s["end"]), F.greatest)
    masked = once(F.struct(F.col("spans"), ends.alias("ends"), pieces.alias("pieces")), replaced)
    content = F.when(F.size("spans") > 0, masked).otherwise(F.col("content"))
    return found.select(*[content.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in all ``documents``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_span_model(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    ordered = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(ordered(F.col("base")), 256).alias("base_sha256"),
                        ordered(F.concat("base", "added")).alias("spans"))
