"""Toxicity of documents by multiple-instance learning over their sentences.

Labels exist for whole documents only. A sentence's score is a logistic function of its words, and
a document's score is the noisy-or of its sentences: the chance that at least one is toxic. The
model is fitted to document labels through that combination, so it learns which sentences make a
document toxic, and it can then point at them.

Fitting reads a bounded sample of labelled documents (``max_labelled``); scoring reads every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from math import exp, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.shared import text_bytes
from trafficlens.sources.store import materialize
from trafficlens.sources.tables import read_table

THRESHOLD = 0.3

# Lower-cases A-Z, ends a sentence at . ! ? and line breaks, and makes other ASCII signs spaces.
# Every byte stays one byte, so positions in the result are positions in the text.
WORDS = bytes(10 if b in b".!?\n\r" else b + 32 if 65 <= b <= 90 else
              b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class Model(NamedTuple):
    """Bias of every sentence, and weights of words and of word beginnings (marked with ``*``)."""

    bias: float
    weights: dict[bytes, float]


def features(word: bytes) -> tuple[bytes, ...]:
    """The word and its beginnings of 4 to 7 bytes, which stand for inflected and compound forms."""
    return word, *[word[:k] + b"*" for k in range(4, min(8, len(word)))]


def telling(texts: list[bytes], toxic: np.ndarray, significance: float = 4.0) -> dict[bytes, float]:
    """Features that occur in toxic documents more, or less, than chance explains, with their log odds."""
    seen, bad = Counter(), Counter()
    known_features = lru_cache(maxsize=1 << 17)(features)
    for text, y in zip(texts, toxic):
        found = set().union(*map(known_features, set(text.translate(WORDS).split())))
        seen.update(found)
        if y:
            bad.update(found)
    share = toxic.mean()
    names = [f for f, n in seen.items() if n >= 4]
    n, k = np.array([[seen[f], bad[f]] for f in names], np.float64).reshape(-1, 2).T
    odds = np.log((k + 3 * share) / (n - k + 3 * (1 - share))) - np.log(share / (1 - share))
    strong = np.abs(k - n * share) > significance * np.sqrt(n * share * (1 - share))
    return {f: o for f, o, s in zip(names, odds, strong) if s}


def fit(texts: list[bytes], toxic: list[int], steps: int = 150, rate: float = 0.1, penalty: float = 0.3) -> Model:
    """Fit feature weights to document labels through the noisy-or of the sentences.

    With z the sentence scores, a document is clean with probability exp(-S), S = sum log(1 + e^z).
    Only telling features take part; their weights start at their log odds and follow the likelihood's
    gradient by Adam steps under an L2 ``penalty``. Without documents of both classes no feature
    weighs anything, and every text with words scores near 0, or near 1 if all labels are toxic.
    """
    y = np.asarray(toxic, np.float64)
    if not 0 < y.sum() < len(y):
        return Model(5.0 if y.any() else -20.0, {})
    start = telling(texts, y)
    index = {f: i for i, f in enumerate(start)}
    known_features = lru_cache(maxsize=1 << 17)(features)
    feature, sentence, document = [], [], []
    for d, text in enumerate(texts):
        for words in text.translate(WORDS).split(b"\n"):
            if found := set(words.split()):
                known = [index[f] for w in found for f in known_features(w) if f in index]
                feature += known
                sentence += [len(document)] * len(known)
                document.append(d)
    feature, sentence, document = (np.asarray(x, np.int64) for x in (feature, sentence, document))
    theta = np.array([*start.values(), -6.0])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[feature], len(document))
        clean = np.clip(np.bincount(document, np.logaddexp(0, z), len(y)), 1e-9, 500)
        slope = np.where(y > 0, -1 / np.expm1(clean), 1.0)[document] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, slope[sentence], len(index)) + penalty * theta[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 0.1)
    return Model(float(theta[-1]), dict(zip(index, theta.tolist())))


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, toxic = [], []
    for rows in batches:
        texts += text_bytes(rows.column(0))
        toxic += rows.column(1).to_pylist()
    model = fit(texts, toxic)
    yield pa.RecordBatch.from_pydict({"bias": [model.bias], "words": [list(model.weights)],
                                      "weights": [list(model.weights.values())]})


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from; a row without an id counts as not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000) -> Model:
    """Fit the model to at most ``max_labelled`` labelled documents, drawn by a hash of their ids.

    A document labelled more than once is toxic if any label says so; null labels are ignored.
    One task fits the model, so its input is what ``max_labelled`` bounds.
    """
    drawn = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(materialize(drawn, "labels")), "doc_id")
    row = (sample.select("text", "toxic").repartition(1)
           .mapInArrow(_fit_batches, "bias double, words array<binary>, weights array<double>").head())
    if row is None:
        return fit([], [])
    return Model(row.bias, dict(zip(map(bytes, row.words), row.weights)))


def sentence_scores(text: bytes, weight: Callable[[bytes], float], bias: float) -> Iterator[tuple[int, int, float]]:
    """Start, end and score of every sentence that has words; positions count bytes."""
    start = 0
    for sentence in text.translate(WORDS).split(b"\n"):
        if words := set(sentence.split()):
            yield start, start + len(sentence), 1 / (1 + exp(min(700.0, -bias - sum(map(weight, words)))))
        start += len(sentence) + 1


def word_weights(model: Model) -> Callable[[bytes], float]:
    """A word's weight with those of its beginnings, remembered for frequent words."""
    weights = model.weights
    return lru_cache(maxsize=1 << 18)(lambda word: sum([weights[f] for f in features(word) if f in weights]))


def noisy_or(scores: list[float]) -> float:
    """The chance that at least one sentence is toxic; 0 without sentences."""
    return 1 - prod([1 - p for p in scores])


def _score_batches(batches: Iterator[pa.RecordBatch], model: Model, threshold: float) -> Iterator[pa.RecordBatch]:
    weight = word_weights(model)
    for rows in batches:
        scores, offending = [], []
        for text in text_bytes(rows.column(1)):
            found = list(sentence_scores(text, weight, model.bias))
            scores.append(noisy_or([p for _, _, p in found]))
            offending.append([text[a:b].decode().strip() for a, b, p in found if p >= threshold])
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores, pa.float64()),
                                          pa.array(offending, pa.list_(pa.string()))],
                                         names=["doc_id", "score", "offending"])


def score_documents(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the ``offending`` sentences, for every row of ``docs``.

    Null, empty and wordless texts score 0. Repeated rows and null ids come back as they are; an
    empty table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_score_batches, model=model, threshold=threshold),
        f"doc_id {kind}, score double, offending array<string>")


def _clean_batches(batches: Iterator[pa.RecordBatch], model: Model, threshold: float,
                   text: int) -> Iterator[pa.RecordBatch]:
    weight = word_weights(model)
    for rows in batches:
        yield rows.filter(pa.array([noisy_or([p for *_, p in sentence_scores(t, weight, model.bias)]) < threshold
                                    for t in text_bytes(rows.column(text))], pa.bool_()))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, columns unchanged."""
    return docs.mapInArrow(partial(_clean_batches, model=train(docs, labels), threshold=threshold,
                                   text=docs.columns.index("text")), docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with a mark on those whose labels were not learned from."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    scores = score_documents(docs, train(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "offending")
