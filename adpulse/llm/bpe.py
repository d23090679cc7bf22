"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton reads tokens.  The state it is in after a token says which tokens
may come next in a correct tokenization, so a text's encoding is the one path
whose arc labels spell it.  The merges build the automaton one after another.
At first any byte may follow any byte.  The gadget of merge (a, b) then

- takes arc b from the state after a, since that pair now always merges, and
- adds arc ab wherever there is an arc a, leading to a state with the arcs that
  the state after b has at that moment.

An arc taken away is thus missing from all states copied later from the one after
a, and for all labels made later from b.  Lined up well, these states are
neighbours, and so are these labels: a gadget takes one rectangle out of the table
of all arcs.  The table is compiled on the driver and holds, for each state, where
its gaps start and end.  A vocabulary of 50,000 tokens has billions of arcs and
needs under a million gaps.

Words are encoded by following arcs, longest label first, and backing out of
dead ends.  No position is tried twice, as one path at most leads to it.
Decoding emits the labels of the arcs.
"""

import hashlib
import json
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from adpulse.llm.batches import map_texts
from adpulse.llm.vocabularies import Remembered, vocabulary_path
from adpulse.sources.tables import read_table

#: The public pre-split of byte-level BPE: contractions, then letters, numbers
#: or other signs with a space before them, then white space.
PRE_SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space next to white space or the end.  Elsewhere a text can be cut
#: before each space and on both sides of each newline without changing pieces.
LOOSE_SPACE = regex.compile(r"[ \n](?:\s|\Z)|\s\n")


def byte_signs() -> dict[str, int]:
    """The printable sign that vocabulary files write for each byte: itself if
    it is printable in Latin-1, else the next one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def may_meet(a: int, b: int, merges: dict[tuple[int, int], int], made: dict[int, tuple[int, int, int]]) -> bool:
    """Whether ``b`` can follow ``a`` after the ``merges`` so far (pair to step).

    ``made`` has the step and the two parts of each merged token.  The later of
    the two tokens is taken apart until a pair turns up that merged earlier.
    """
    before = len(merges) + len(made) + 1
    while merges.get((a, b), before) >= before:
        made_a, made_b = made.get(a, (0,)), made.get(b, (0,))
        if made_a[0] == made_b[0] == 0:
            return True
        before = max(made_a[0], made_b[0])
        if made_a[0] >= made_b[0]:
            a = made_a[2]
        if made_b[0] >= made_a[0]:
            b = made_b[1]
        if made_b[0] > made_a[0]:  # of equal pairs that overlap, the left one merges
            before += 1
    return False


def line_up(tokens: Iterable[int], made: dict[int, tuple[int, int, int]], part: int) -> tuple[dict[int, int], Callable]:
    """Places for all tokens, so that each is followed by those made from it as
    their first (``part`` 1) or second part (2), and theirs, the latest first.

    Also returns a function of a token and a step: the start and end of the block
    that the token forms with those made from it after that step.
    """
    heirs: dict[int, list[int]] = {}
    for token, origin in made.items():
        heirs.setdefault(origin[part], []).append(token)
    places, ends, waiting = {}, {}, [t for t in tokens if t not in made]
    while waiting:
        token = waiting.pop()
        if token in places:  # its heirs have their places now
            ends[token] = len(places)
        else:
            places[token] = len(places)
            waiting += [token, *heirs.get(token, [])]

    def block(token: int, step: int) -> tuple[int, int]:
        later = heirs.get(token, [])
        oldest = bisect_right(later, step, key=lambda t: made[t][0])
        return places[token], ends[later[oldest]] if oldest < len(later) else places[token] + 1

    return places, block


def joined_gaps(gaps: np.ndarray, width: int) -> np.ndarray:
    """Where gaps start and end in turn, in a table with rows of ``width`` places.

    ``gaps`` has a rectangle per row: first and last state, first and last label,
    ends exclusive.  Overlapping gaps of a state become one.
    """
    first, last, start, end = gaps.T
    size = last - first
    state = np.repeat(first - size.cumsum() + size, size) + np.arange(size.sum())
    start, end = state * width + np.repeat(start, size), state * width + np.repeat(end, size)
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    apart = start[1:] > end[:-1]
    return np.column_stack([start[np.append(True, apart)], end[np.append(apart, True)]]).ravel() if len(start) else start


class TokenAutomaton:
    """The automaton of one vocabulary, from its ``tokenizers`` JSON file."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        signs = byte_signs()
        vocab = file["model"]["vocab"]
        self.labels = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in file["added_tokens"])]))
        for token, i in vocab.items():
            self.labels[i] = bytes(signs[c] for c in token)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        for token, i in self.special.items():
            self.labels[i] = token.encode()
        self.tokens = {self.labels[i]: i for i in vocab.values() if len(self.labels[i]) == 1}
        merges, made = {}, {}
        for step, (a, b) in enumerate(file["model"]["merges"], 1):
            pair, both = (vocab[a], vocab[b]), vocab[a + b]
            if all(self.labels[t] in self.tokens for t in pair) and may_meet(*pair, merges, made):
                merges[pair], made[both] = step, (step, *pair)
                self.tokens[self.labels[both]] = both
        self._compile(merges, made)
        #: Lengths of the longer labels by their first three bytes, longest first.
        self.lengths: dict[bytes, tuple[int, ...]] = {}
        for size in sorted({len(label) for label in self.tokens if len(label) > 2}):
            for start in {label[:3] for label in self.tokens if len(label) == size}:
                self.lengths[start] = (size, *self.lengths.get(start, (2, 1)))
        self.words = Remembered(self._encode_word)

    def _compile(self, merges: dict[tuple[int, int], int], made: dict[int, tuple[int, int, int]]) -> None:
        """Builds the table of arcs from the gadgets of all merges."""
        states, copied = line_up(self.tokens.values(), made, 2)
        self.places, derived = line_up(self.tokens.values(), made, 1)
        width = len(states) + 1
        # A merge of equal tokens also bars its own result after the first of them.
        gaps = [(*copied(a, step), *derived(b, step - 1)) for (a, b), step in merges.items()]
        cuts = joined_gaps(np.array(gaps, np.int64).reshape(-1, 4), width)
        bounds = np.searchsorted(cuts, np.arange(width) * width).tolist()
        self.cuts = array("q", cuts.tobytes())
        #: Each state's row in the table and its part of ``cuts``.  Any token may come first.
        self.states = {-1: (0, 0, 0)} | {t: (at * width, bounds[at], bounds[at + 1]) for t, at in states.items()}

    def follows(self, a: int, b: int) -> bool:
        """Whether the state after ``a`` has arc ``b``: no gap is open there."""
        row, low, high = self.states[a]
        return bisect_right(self.cuts, row + self.places[b], low, high) % 2 == 0

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens of one pre-split piece."""
        size, at, ids, starts, dead = len(piece), 0, [-1], [], set()
        tokens, lengths = self.tokens, self.lengths
        while at < size:
            for length in lengths.get(piece[at:at + 3], (2, 1)):
                end = at + length
                token = tokens.get(piece[at:end])
                if token is not None and end <= size and end not in dead and self.follows(ids[-1], token):
                    ids.append(token)
                    starts.append(at)
                    at = end
                    break
            else:
                dead.add(at)
                ids.pop()
                at = starts.pop()
        return ids[1:]

    def _encode_word(self, word: str) -> bytes:
        pieces = PRE_SPLIT.findall(word)
        if len(pieces) > 1:
            return b"".join(map(self.words.__getitem__, pieces))
        return np.array(self.encode_piece(word.encode()), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.special):
            split = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            return b"".join(np.array([self.special[s]], "<u4").tobytes() if s in self.special else self._encode_plain(s)
                            for s in split)
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if "\0" in text or LOOSE_SPACE.search(text):
            words = PRE_SPLIT.findall(text)
        else:
            words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text that the arcs of ``ids`` spell."""
        return b"".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def ship_automaton(spark: SparkSession, vocabulary: str) -> Broadcast:
    """The compiled automaton of a vocabulary file (some 20 MB), for use in tasks.
    Each worker process keeps one, with the words it has met."""
    with open(vocabulary, "rb") as file:
        return spark.sparkContext.broadcast(TokenAutomaton(file.read()))


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (binary: little-endian unsigned 32-bit token ids) and
    ``decoded`` (the text that these ids give back) of every row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers``
    library.  A null text counts as empty and gives no ids.
    """
    automaton = ship_automaton(docs.sparkSession, vocabulary)

    def run(texts):
        tokens = automaton.value
        ids = [tokens.encode(t or "") for t in texts]
        return ids, [tokens.decode(i) for i in ids]

    return map_texts(docs, key, text, "ids binary, decoded string", run, raw=False)


def document_token_ids(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encodes and decodes all ``documents``: ``doc_id``, ``n_tokens`` and the
    SHA-256 digests of the ids and of the decoded text."""
    return token_digests(read_table(spark, data_dir, "documents"), vocabulary or vocabulary_path("byte_bpe_50k.json"))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    automaton = ship_automaton(docs.sparkSession, vocabulary)
    digest = lambda value: hashlib.sha256(value).hexdigest()

    def run(texts):
        tokens = automaton.value
        ids = [tokens.encode(t or "") for t in texts]
        return ([len(i) // 4 for i in ids], [digest(i) for i in ids], [digest(tokens.decode(i).encode()) for i in ids])

    return map_texts(docs, "doc_id", "text", "n_tokens long, ids_sha256 string, decoded_sha256 string", run, raw=False)
