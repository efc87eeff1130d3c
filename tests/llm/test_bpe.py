"""The encoder must give the ids and texts of the tokenizers library on the same vocabulary."""
import os
import random
import tracemalloc

import pytest
from tokenizers import Tokenizer

from trafficlens.llm import bpe as module
from trafficlens.llm.bpe import WordBpe, encode_documents, token_digests

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts for the test, with odd characters on purpose.
ODD = ["", " ", "It's 2024, we'll see!!", "ÉCOLE école İstanbul ΟΔΟΣ ΣΣ", "a\x1cb\x1f c d\xa0e",
       "<|endoftext|> x<|startoftext|>Y", "日本語 テスト 🎉🎉 é̂", "\x00\x01 ﻿​", "x" * 5000, "don'T 'S ''s"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def bpe():
    with open(PATH, encoding="utf-8") as file:
        return WordBpe(file.read())


def test_same_ids_and_text_as_the_library(library, bpe):
    draw = random.Random(5)
    letters = "aabcdeeeghilmnoorsttuv  '’.,-ÄéñßΣσ7\t\n½"
    texts = ODD + ["".join(draw.choices(letters, k=draw.randrange(80))) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text) == ids, repr(text)
        assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False), repr(text)


def test_odd_rows(spark, library):
    rows = [(1, text, "x") for text in ODD] + [(None, None, "x"), (2, "b a", None), (2, "b a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encode_documents(docs).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    assert sorted(map(repr, ((r.doc_id, r.ids) for r in found))) == sorted(map(repr, want))
    assert all(r.decoded == library.decode(r.ids, skip_special_tokens=False) for r in found)


def test_empty_table(spark):
    assert token_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_memory_stays_bounded_over_long_texts_without_spaces(bpe, monkeypatch):
    monkeypatch.setattr(module, "CACHE_BYTES", 1 << 20)
    draw = random.Random(7)
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0]
    for length in (20, 60, 3000):
        for _ in range(60_000 // length):
            bpe.encode("".join(chr(draw.randrange(0x4E00, 0x9FFF)) for _ in range(length)))
    after = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert after - before < 3 << 20
