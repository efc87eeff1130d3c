"""The network against one-word-at-a-time arithmetic, its counts against plain counting, and what it learns."""
import math
import random
import zlib
from collections import Counter

import numpy as np

from trafficlens.llm import language_model as lm

SCHEMA = "doc_id long, text string, score string"


def some_weights(seed=1):
    shares = np.random.default_rng(seed).random(lm.CLASSES * lm.MEMBERS)
    return lm.train(np.random.default_rng(seed).integers(0, 200, 20_000), shares / shares.sum())


def test_probabilities_of_all_outputs_sum_to_one():
    outputs = np.arange(lm.CLASSES * lm.MEMBERS)
    state = np.random.default_rng(3).normal(0, 0.5, (1, lm.HIDDEN)).astype(np.float32)
    found = lm.log_probabilities(some_weights(), np.repeat(state, len(outputs), axis=0), outputs)
    assert abs(np.exp(found).sum() - 1) < 1e-3


def test_documents_score_as_word_by_word():
    w, draw = some_weights(), np.random.default_rng(4)
    documents = [draw.integers(0, 4096, n) for n in (1, 300, 2, 2, 77)]
    for document, found in zip(documents, lm.document_scores(w, documents)):
        h, last, total = np.zeros((1, lm.HIDDEN), np.float32), lm.END, 0.0
        for token in document:
            h = lm.step(w, w["input"][[last]], h)[0]
            total += float(lm.log_probabilities(w, h, np.array([token]))[0])
            last = token
        assert math.isclose(found, total / math.log(10), rel_tol=1e-4)


def test_counts_base_scores_and_order_of_words(spark, monkeypatch):
    """Made-up texts that repeat a fixed order of words: the model must beat the words' shares."""
    monkeypatch.setattr(lm, "COUNTED", 15)  # so that some words take the joined path
    draw = random.Random(5)
    cycle = [f"w{i}" for i in range(12)]
    docs = [(i, " ".join((cycle * 9)[(s := draw.randrange(12)):s + draw.randint(20, 80)] + [f"Rare{i % 40}"]), "x")
            for i in range(600)]
    docs += [(None, "w1 W2", "x"), (700, None, "x"), (701, "", "x"), (702, "never seen", "x"), (5, docs[5][1], "x"),
             (703, "w3 w4 " * 5000, "x")]
    found = lm.score_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(found) == len(docs)

    words = lambda text: [t.decode() for t in (text or "").encode().lower().split()] + ["<end>"]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(t for i, text, _ in docs if not out(i) for t in words(text))
    total = sum(counts.values())
    expected = Counter((i, out(i), len(words(text)), sum(counts[t] > 0 for t in words(text)), total, round(sum(
        math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in words(text)), 3)) for i, text, _ in docs)
    assert expected == Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3))
                               for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id < 600]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in found)


def test_all_training_documents_are_learned_from(spark, monkeypatch):
    """Made-up texts in a fixed order of words, most of which lie beyond what the first network reads."""
    monkeypatch.setattr(lm, "FIRST_WORDS", 500)
    cycle = [f"w{i}" for i in range(12)]
    docs = [(i, " ".join((cycle * 60)[i % 12:i % 12 + 600]), "x") for i in range(600)]
    found = lm.score_documents(spark.createDataFrame(docs, SCHEMA).coalesce(2)).where("held_out").collect()
    assert sum(r.score for r in found) > 0.5 * sum(r.base_score for r in found)


def test_empty_table(spark):
    assert lm.score_documents(spark.createDataFrame([], SCHEMA)).collect() == []
