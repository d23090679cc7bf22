"""Quality rules: repetition and how well a public vocabulary fits the text.

A text in the language that a tokenizer was made for takes few tokens.  Encoded
keys, broken text and foreign scripts fall apart into short tokens or single
bytes, and boilerplate uses few different ones.  Per text, a public vocabulary
measures

- fertility: characters of the words per token,
- the share of tokens that are single bytes, since no piece fits, and
- the entropy of the tokens, in bits per token.

Each script has bands for these measures.  Texts outside them are rejected,
and so are very short texts and those that repeat themselves.

Text that was decoded wrongly ends up as accented Latin letters, as rare
characters or as unlikely rows of letters, which all take more tokens than words
do.  Of some alphabets the vocabulary knows hardly more than single letters:
Greek, Hebrew, Arabic and Georgian.  There, words can't be told from random
letters of the same alphabet.
"""

from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from adpulse.llm.batches import filter_texts, map_texts
from adpulse.llm.vocabularies import Remembered, ship, vocabulary_path
from adpulse.sources.tables import read_table

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
LATER_BYTES = bytes(range(0x80, 0xC0))
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20


class Band(NamedTuple):
    """What a kept text measures at least or at most.

    Short texts can't use many tokens, so the least entropy is given for
    texts of 100 tokens and rises by ``entropy_step`` with each doubling, up
    to texts of 1,000 tokens.  Shorter texts pass.  ``most_byte_entropy`` is for
    the single bytes alone, where they are over half of the tokens.
    """

    least_fertility: float
    most_fertility: float
    most_byte_share: float
    least_entropy: float
    entropy_step: float
    most_byte_entropy: float = np.inf


#: Bands by script, set from program translations into 40 languages.  They leave
#: room for languages whose special letters the vocabulary lacks.  No piece fits
#: the scripts under ``other``, so their characters fall apart into up to four
#: bytes.  One script has few different ones, and random characters have many.
BANDS = {
    "latin": Band(1.25, 8.0, 0.10, 5.2, 0.3),
    "cyrillic": Band(1.12, 8.0, 0.35, 4.4, 0.3),
    "greek": Band(0.70, 4.0, 0.35, 4.0, 0.1),
    "armenian": Band(0.70, 4.0, 0.40, 4.0, 0.1),
    "hebrew": Band(0.70, 4.0, 0.35, 3.5, 0.2),
    "arabic": Band(0.62, 4.0, 0.35, 3.6, 0.2),
    "devanagari": Band(0.65, 4.0, 0.35, 4.0, 0.1),
    "bengali": Band(0.52, 4.0, 0.58, 4.0, 0.1),
    "thai": Band(0.82, 4.0, 0.25, 4.4, 0.1),
    "georgian": Band(0.75, 4.0, 0.30, 3.8, 0.1),
    "hangul": Band(0.50, 4.0, 0.50, 4.5, 0.3),
    "cjk": Band(0.60, 4.0, 0.50, 4.4, 0.4),
    "other": Band(0.24, 4.0, 1.0, 3.0, 0.0, 4.7),
}
#: Where the characters of a script begin; each range ends where the next begins.
RANGES = (
    (0x0, "latin"), (0x250, "other"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"),
    (0x600, "arabic"), (0x700, "other"), (0x750, "arabic"), (0x780, "other"), (0x8A0, "arabic"), (0x900, "devanagari"),
    (0x980, "bengali"), (0xA00, "other"), (0xE00, "thai"), (0xE80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x2E80, "cjk"), (0x3130, "hangul"),
    (0x3190, "cjk"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "cjk"), (0xFB00, "other"),
    (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other"), (0xFE70, "arabic"), (0xFF00, "cjk"), (0xFFF0, "other"),
    (0x20000, "cjk"), (0x32000, "other"),
)
RANGE_STARTS = np.array([start for start, _ in RANGES], "<u4")
SCRIPTS = sorted({script for _, script in RANGES})
RANGE_SCRIPTS = np.array([SCRIPTS.index(script) for _, script in RANGES])


class Measures(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


class Fit(NamedTuple):
    fertility: float
    byte_share: float
    entropy: float
    n_tokens: int
    byte_entropy: float  # 0 unless most tokens are single bytes

    def within(self, band: Band) -> bool:
        least = band.least_entropy + band.entropy_step * np.log2(min(self.n_tokens, 1000) / 100)
        return (band.least_fertility <= self.fertility <= band.most_fertility
                and self.byte_share <= band.most_byte_share and (self.n_tokens < 100 or self.entropy >= least)
                and self.byte_entropy <= band.most_byte_entropy)


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of words that the text has twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for at, found in enumerate(windows):
        if counts[found] > 1:
            covered += at + window - max(at, end)
            end = at + window
    return covered


def measure(text: bytes, words: list[bytes]) -> Measures:
    """The measures that need no vocabulary; ``words`` are those of ``text``."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return Measures(len(words), len(text.translate(None, WHITE + LATER_BYTES)), len(text) - len(text.translate(None, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated_words(words))


def entropy(counts: np.ndarray) -> float:
    """In bits, of tokens that occur ``counts`` times."""
    share = counts[counts > 0] / counts.sum()
    return float(-(share * np.log2(share)).sum())


class Vocabulary:
    """A SentencePiece vocabulary with byte fallback."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
        self.words = Remembered(lambda word: np.array(model.encode(word.decode()), "<u4").tobytes())

    def fit(self, words: list[bytes], word_chars: int) -> Fit:
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4")
        counts = np.bincount(ids)
        byte_share = float(self.is_byte[ids].mean())
        byte_entropy = entropy(counts[self.is_byte[:len(counts)]]) if byte_share > 0.5 else 0.0
        return Fit(word_chars / len(ids), byte_share, entropy(counts), len(ids), byte_entropy)


@lru_cache(maxsize=2)
def loaded(content: bytes) -> Vocabulary:
    """One vocabulary per worker process."""
    return Vocabulary(content)


def script_of(text: bytes) -> str:
    """``latin`` if at least half of the text's bytes are ASCII, otherwise the
    script that most of the other characters belong to."""
    beyond = text.translate(None, bytes(range(0x80)))
    if 2 * len(beyond) <= len(text):
        return "latin"
    chars = np.frombuffer(beyond.decode().encode("utf-32-le"), "<u4")
    return SCRIPTS[np.bincount(RANGE_SCRIPTS[np.searchsorted(RANGE_STARTS, chars, "right") - 1]).argmax()]


def judge(text: bytes | None, vocabulary: Vocabulary, bands: dict[str, Band]) -> tuple[Measures, Fit | None, bool]:
    """The measures of a text and whether it is kept.  A text that fails on
    length or repetition isn't held against the vocabulary."""
    text = text or b""
    words = text.split()
    found = measure(text, words)
    if found.failed:
        return found, None, False
    fit = vocabulary.fit(words, found.word_chars)
    return found, fit, fit.within(bands[script_of(text)])


def text_quality(docs: DataFrame, vocabulary: str, bands: dict[str, Band] = BANDS,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measures and the verdict ``kept`` for every row of ``docs``.

    ``vocabulary`` is the path of a SentencePiece model with byte fallback.
    Null, empty and blank texts have no words and are rejected.
    """
    content = ship(docs.sparkSession, vocabulary)

    def run(texts):
        judged = [judge(t, loaded(content.value), bands) for t in texts]
        measures = [list(column) for column in zip(*(m for m, _, _ in judged))] or [[]] * 5
        fits = [[fit and fit[i] for _, fit, _ in judged] for i in range(3)]
        return [*measures, [m.failed for m, _, _ in judged], [kept for _, _, kept in judged], *fits]

    return map_texts(docs, key, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, base_failed boolean, kept boolean, "
                     "chars_per_token double, byte_share double, token_entropy double", run)


def keep_good_texts(docs: DataFrame, vocabulary: str, bands: dict[str, Band] = BANDS, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all columns."""
    content = ship(docs.sparkSession, vocabulary)
    return filter_texts(docs, text, lambda texts: [judge(t, loaded(content.value), bands)[2] for t in texts])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of all ``documents``."""
    return text_quality(read_table(spark, data_dir, "documents"), vocabulary_path("piece_bpe_32k.model"))
