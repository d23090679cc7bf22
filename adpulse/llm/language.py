"""Language identification from character n-grams.

Texts are described by TF-IDF weights of their runs of one to three characters,
hashed into a fixed number of slots.  A sparse multinomial logistic regression
is trained on them with the follow-the-regularised-leader method and elastic-net
penalties, then a temperature is fitted so that scores match the share of right
answers.  Document frequencies come from all labelled texts; the classifier is
fitted on a bounded sample of each language.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.batches import map_texts
from adpulse.sources.tables import read_table

SLOT_BITS = 17
#: Labelled texts of one language that the classifier is fitted on, about.
SAMPLE_TEXTS = 1500
UNKNOWN = "und"
#: Letters, and a few numbers such as ½ that ``isalpha`` tells from them.
WRITTEN = re.compile(r"[^\W\d_]")
MIXERS = tuple(map(np.uint32, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)))


def ngram_slots(text: str) -> np.ndarray:
    """The slots of all runs of one to three characters, repeats included."""
    chars = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    found, mixed = [], np.zeros(len(chars), np.uint32)
    for size, mixer in enumerate(MIXERS):
        if len(chars) > size:
            mixed = (mixed[:len(chars) - size] + chars[size:]) * mixer
            found.append((mixed ^ mixed >> np.uint32(15)) * MIXERS[0] >> np.uint32(32 - SLOT_BITS))
    return np.concatenate(found) if found else chars


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in WRITTEN.finditer(text))


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # by slot and language, times the slot's IDF
    bias: np.ndarray
    temperature: float

    def logits(self, text: str) -> np.ndarray:
        # One row of weights per distinct slot, however long the text is.
        counts = np.bincount(ngram_slots(text), minlength=1 << SLOT_BITS)
        slots = np.flatnonzero(counts)
        return counts[slots] @ self.weights[slots] / counts.sum() + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is; ``und`` for texts without letters."""
        if not text or not has_letter(text) or not self.languages:
            return UNKNOWN, 0.0
        shares = softmax(self.logits(text) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts, and of texts that have each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = 0, np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                present = np.zeros(1 << SLOT_BITS, bool)
                present[ngram_slots(text.as_py())] = True
                counts += present
                total += 1
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *slots]), pa.array([total, *counts[slots]])], names=["slot", "n"])

    sums = texts.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((1 << SLOT_BITS) + 1, np.int64)
    counts[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return int(counts[-1]), counts[:-1]


def fit_ftrl(samples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = 3, rate: float = 0.5,
             smoothing: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by FTRL-proximal from (slots, values, class) samples.

    The last row of the state stands for the bias.  ``l1`` keeps weights of
    n-grams that don't tell languages apart at exactly zero.
    """
    pull = np.zeros(((1 << SLOT_BITS) + 1, classes))
    seen = np.zeros_like(pull)

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(n)) / rate + l2))

    for _ in range(passes):
        for slots, values, label in samples:
            z, n = pull[slots], seen[slots]
            w = weights(z, n)
            error = softmax(values @ w)
            error[label] -= 1
            slope = np.outer(values, error)
            grown = n + slope ** 2
            pull[slots] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            seen[slots] = grown
    final = weights(pull, seen)
    return final[:-1], final[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 20, 200), key=loss))


def sample_rows(rows: DataFrame, sizes: dict[str, int], sample_texts: int) -> DataFrame:
    """About ``sample_texts`` of the ``sizes`` rows of each language.  The key is
    hashed with the text, so copies of a text are chosen one by one."""
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_texts / n))]), F.col("lang"))
    return rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(1 << 20)) < share * (1 << 20))


def train_language_model(labelled: DataFrame, text: str = "text", language: str = "lang",
                         sample_texts: int = SAMPLE_TEXTS, key: str = "doc_id") -> LanguageModel:
    """A model of the languages in ``labelled``.  Rows without a language or a
    letter teach nothing; without any others the model answers ``und``.

    About ``sample_texts`` texts of each language, chosen by a hash of key and text,
    fit the classifier; every fifth of them is held back for the temperature.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("lang"), F.col(key).alias("key")) \
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["n"] for r in labelled.where(F.col(language).isNotNull())
             .groupBy(F.col(language).cast("string").alias("lang")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << SLOT_BITS, 1), np.float32), np.zeros(1), 1.0)
    languages = sorted(sizes)
    total, counts = document_frequencies(rows.select("text"))
    idf = np.log((1 + total) / (1 + counts)) + 1
    samples, scale = [], 10.0
    for row in sample_rows(rows, sizes, sample_texts).toLocalIterator():
        slots, times = np.unique(ngram_slots(row["text"]), return_counts=True)
        values = times / times.sum() * idf[slots] * scale
        samples.append((np.append(slots, 1 << SLOT_BITS).astype(np.int32), np.append(values, 1.0).astype(np.float32),
                        languages.index(row["lang"])))
    np.random.default_rng(0).shuffle(samples)
    held, used = samples[::5], [s for i, s in enumerate(samples) if i % 5]
    weights, bias = fit_ftrl(used or held, len(languages))
    logits = np.array([values[:-1] @ weights[slots[:-1]] + bias for slots, values, _ in held])
    temperature = fit_temperature(logits, np.array([label for _, _, label in held]))
    return LanguageModel(languages, (weights * idf[:, None] * scale).astype(np.float32), bias, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` for every row, from its text alone."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts):
        found = [shipped.value.predict(t) for t in texts]
        return [language for language, _ in found], [score for _, score in found]

    return map_texts(docs, key, text, "lang_pred string, score double", run, raw=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all ``documents``.

    A quarter of them, by a checksum of ``doc_id``, is ``held_out``: the model
    learns nothing from it.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
