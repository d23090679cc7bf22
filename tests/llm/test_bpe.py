"""BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import json
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from adpulse.llm import bpe
from adpulse.llm.vocabularies import vocabulary_path

PARTS = ["aaaa", "ab", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "é", "東京", "😀", "1", "23", "'s", "'",
         "don't", "the", "ing", "=", "-----", "<|endoftext|>", "\0", "A", "́", "²", "​", "ation", "ss"]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def test_random_texts_encode_as_in_the_library(path, library):
    automaton, rnd = bpe.TokenAutomaton(Path(path).read_bytes()), random.Random(3)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 14))) for _ in range(5000)]
    texts += ["".join(rnd.choices("aeshtinor ", k=rnd.randint(1, 40))) for _ in range(5000)]
    texts += ["x" * 30_000, "ab" * 10_000]
    for text in texts:
        ids = np.frombuffer(automaton.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert automaton.decode(automaton.encode(text)) == text


def test_a_small_vocabulary_with_overlapping_merges():
    # Made up for the test: merge order decides between pairs that overlap.
    file = b'''{"added_tokens": [], "model": {"vocab": {"a": 0, "b": 1, "aa": 2, "ab": 3, "aab": 4, "aaaa": 5},
               "merges": [["a", "a"], ["a", "b"], ["aa", "b"], ["aa", "aa"]]}}'''
    automaton = bpe.TokenAutomaton(file)
    assert automaton.encode_piece(b"aaaaaaab") == [5, 2, 3]
    assert automaton.encode_piece(b"aaab") == [2, 3]
    assert automaton.encode_piece(b"aab") == [4]


def test_documents(spark, path, library):
    texts = [None, "", "Plain text, twice.", "Plain text, twice.", "long " * 30_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    for row, text in zip(sorted(bpe.encode_documents(docs, path).collect()), texts, strict=True):
        assert row.decoded == (text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
    digests = sorted(bpe.token_digests(docs, path).collect())
    assert digests[0].n_tokens == 0 and digests[0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert digests[2].decoded_sha256 == hashlib.sha256(b"Plain text, twice.").hexdigest()
    assert bpe.token_digests(docs.limit(0), path).count() == 0


def test_compiled_arcs_are_those_of_the_merges():
    # Made up for the test: random merges over three letters, so that many pairs overlap.
    for seed in range(40):
        rnd = random.Random(seed)
        names, merges = ["a", "b", "c"], []
        while len(merges) < 25:
            pair = rnd.choices(names, k=2)
            if "".join(pair) not in names:
                merges.append(pair)
                names.append("".join(pair))
        vocab = {name: i for i, name in enumerate(names)}
        automaton = bpe.TokenAutomaton(json.dumps({"added_tokens": [], "model": {"vocab": vocab, "merges": merges}}).encode())
        library = Tokenizer(BPE(vocab, [tuple(m) for m in merges]))
        for a, b in product(automaton.tokens.values(), repeat=2):
            assert automaton.follows(a, b) == (library.encode(names[a] + names[b]).ids == [a, b])
        for _ in range(50):
            text = "".join(rnd.choices("abc", k=rnd.randint(1, 40)))
            assert automaton.encode_piece(text.encode()) == library.encode(text).ids
