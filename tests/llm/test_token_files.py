"""Token files against the ``tokenizers`` library and plain lists."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from adpulse.llm import token_files as t
from adpulse.llm.vocabularies import vocabulary_path


@pytest.mark.parametrize("width,size", [(3, 0), (3, 1), (5, 512), (16, 3000), (17, 5000)])
def test_matrix_answers_like_a_list(width, size):
    rnd = random.Random(size)
    ids = [min(rnd.randrange(2 ** width), rnd.randrange(2 ** width)) for _ in range(size)]
    matrix = t.WaveletMatrix.build(np.array(ids, np.uint32), width)
    assert matrix.tokens().tolist() == ids
    for at in rnd.sample(range(size), min(size, 200)):
        start = rnd.randint(0, at)
        assert matrix.token(at) == ids[at]
        assert matrix.count(ids[at], start, at) == ids[start:at].count(ids[at])
        assert matrix.positions(ids[at]).tolist() == [i for i, x in enumerate(ids) if x == ids[at]]
    assert matrix.count(2 ** width - 1) == len(matrix.positions(2 ** width - 1)) == ids.count(2 ** width - 1)


def test_documents_come_back_in_order(spark, scratch):
    path, rnd = vocabulary_path("word_bpe_49k.json"), random.Random(8)
    parts = ["Hello,", " ", "\n", "  ", "\t", "\x1c", "\xa0", "É", "é", "東京", "ΣΑΣ", "x1 23", "<|endoftext|>", "don't", "'s", "İ"]
    texts = [None, "", "same text", "same text", "long words " * 15_000]
    texts += ["".join(rnd.choices(parts, k=rnd.randint(0, 25))) for _ in range(500)]
    keys = rnd.sample(range(-500, 5000), len(texts))
    docs = spark.createDataFrame([(k, x, 5) for k, x in zip(keys, texts)], "doc_id long, text string, start int").repartition(5)
    t.write_token_files(docs, f"{scratch}/tokens", path, 1, shard_tokens=700)
    got = t.read_documents(spark, f"{scratch}/tokens", "ids_crc32 long", t.checksum).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    assert len(got) == len(texts)
    for row, (key, text) in zip(got, sorted(zip(keys, texts)), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids)), text
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_null_keys_and_empty_table(spark, scratch):
    docs = spark.createDataFrame([(None, "a"), (2, "b"), (2, None), (None, "c")], "doc_id long, text string")
    path = vocabulary_path("word_bpe_49k.json")
    for number, table in enumerate((docs, docs.limit(0))):
        t.write_token_files(table, f"{scratch}/{number}", path, 1)
        assert t.read_documents(spark, f"{scratch}/{number}", "crc long", t.checksum).count() == table.count()
