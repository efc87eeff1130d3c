"""Log-likelihood of whole documents under a gated recurrent language model trained on the corpus.

Words are counted over all training documents. The commonest words fill the output vocabulary in
classes of equal size: the model first predicts a word's class and then the word within it, so no
step scores the whole vocabulary. Any other word is a rare word, spelled out by its share of the
corpus counts, which gives every possible text a probability. The network learns from every training
document once, by truncated backpropagation in numpy: first a single network from a small share of
them (``FIRST_WORDS``), then a copy of it in each partition from the others, and the copies' weights
are averaged after each of a few rounds. Scoring reads whole documents in
windows and carries each document's state from one window to the next.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.shared import text_bytes
from trafficlens.sources.store import materialize
from trafficlens.sources.tables import read_table

CLASSES, MEMBERS, HIDDEN = 64, 64, 16
END, RARE = 0, 1  # outputs that are no words; the commonest words follow
COUNTED = 1 << 16  # words whose counts travel with the scoring tasks; the others are joined
FIRST_WORDS = 1_000_000  # learned by one network before its copies share the rest
ROUNDS = 2
CHUNK = 1 << 20  # outputs held at once while learning
STREAMS, WINDOW = 64, 16
COPY_WORDS = 250_000  # that a copy reads in a round at least, so that it learns enough to be averaged
COPY_STREAMS = 256  # a copy takes larger steps through more text
TOGETHER = 16_384  # states whose outputs are scored at once

Weights = dict[str, np.ndarray]


def held_out(doc_id: Column) -> Column:
    """Documents the model never learns from; rows without an id are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def _count_batches(batches: Iterator[pa.RecordBatch], most: int = 300_000) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    counts: Counter[bytes] = Counter()
    for rows in batches:
        for text in text_bytes(rows.column(0)):
            counts.update(text.lower().split())
            if len(counts) > most:
                yield flush()
                counts.clear()
    yield flush()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + np.float32(0.5)


def step(w: Weights, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the gated unit from input rows ``x``; returns the new state and what led to it."""
    gates = sigmoid(x[:, :2 * HIDDEN] + h @ w["gates"])
    z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(x[:, 2 * HIDDEN:] + (r * h) @ w["new"])
    return new + z * (h - new), z, r, new


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def by_class(target: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each class among the targets."""
    group = target // MEMBERS
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    return ((int(group[part[0]]), part) for part in np.split(order, cuts) if len(part))


def chosen(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The log softmax of each row at its column."""
    top = x.max()
    sums = np.exp(x - top) @ np.ones(x.shape[1], np.float32)
    return x[np.arange(len(x)), column] - top - np.log(np.maximum(sums, np.float32(1e-37)))


def log_probabilities(w: Weights, states: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural log probability of each target after its state."""
    order = np.argsort((target // MEMBERS).astype(np.int16), kind="stable")
    states, (group, member) = states[order], np.divmod(target[order], MEMBERS)
    found = chosen(states @ w["class"] + w["class_bias"], group)
    for c, (a, b) in enumerate(pairwise(np.searchsorted(group, np.arange(CLASSES + 1)))):
        if a < b:
            found[a:b] += chosen(states[a:b] @ w["member"][c] + w["member_bias"][c], member[a:b])
    out = np.empty_like(found)
    out[order] = found
    return out


def untrained(shares: np.ndarray, seed: int = 0) -> Weights:
    """Small random weights; the biases start at the corpus ``shares`` of all outputs."""
    draw = np.random.default_rng(seed)
    shares = shares.reshape(CLASSES, MEMBERS)
    random = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
    return {"input": random(CLASSES * MEMBERS, 3 * HIDDEN), "gates": random(HIDDEN, 2 * HIDDEN),
            "new": random(HIDDEN, HIDDEN), "class": random(HIDDEN, CLASSES), "member": random(CLASSES, HIDDEN, MEMBERS),
            "class_bias": np.log(shares.sum(axis=1)).astype(np.float32), "member_bias": np.log(shares).astype(np.float32)}


def fit(w: Weights, chunks: Iterable[np.ndarray], most_streams: int = STREAMS, rate: float = 0.01) -> Weights:
    """Go on training the weights, in place, with all outputs of the chunks."""
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    turn = 0
    for tokens in chunks:
        n_streams = max(1, min(most_streams, len(tokens) // (4 * WINDOW)))
        length = -(-len(tokens) // n_streams)
        # The last stream is filled up from the start, so that no output is left out.
        streams = np.resize(tokens, length * n_streams).reshape(n_streams, length).T
        h = np.zeros((n_streams, HIDDEN), np.float32)
        for start in range(0, length - 1, WINDOW):
            turn += 1
            inputs, targets = streams[start:start + WINDOW][:length - 1 - start], streams[start + 1:start + 1 + WINDOW]
            tape, states = [], []
            for token in inputs:
                after, z, r, new = step(w, w["input"][token], h)
                tape.append((token, h, z, r, new))
                states.append(after)
                h = after
            g = {k: np.zeros_like(v) for k, v in w.items()}
            flat, target = np.concatenate(states), targets.ravel()
            slope = np.exp(log_softmax(flat @ w["class"] + w["class_bias"]))
            slope[np.arange(len(target)), target // MEMBERS] -= 1
            g["class"], g["class_bias"] = flat.T @ slope, slope.sum(axis=0)
            pull = slope @ w["class"].T
            for c, at in by_class(target):
                slope = np.exp(log_softmax(flat[at] @ w["member"][c] + w["member_bias"][c]))
                slope[np.arange(len(at)), target[at] % MEMBERS] -= 1
                g["member"][c], g["member_bias"][c] = flat[at].T @ slope, slope.sum(axis=0)
                pull[at] += slope @ w["member"][c].T
            pulls = []
            back = np.zeros_like(h)  # gradients stop at the window's start
            for (token, before, z, r, new), own in zip(reversed(tape), reversed(np.split(pull, len(tape)))):
                back = back + own
                d_new = back * (1 - z) * (1 - new ** 2)
                d_reset = d_new @ w["new"].T
                d_gates = np.concatenate([back * (before - new) * z * (1 - z), d_reset * before * r * (1 - r)], axis=1)
                g["gates"] += before.T @ d_gates
                g["new"] += (r * before).T @ d_new
                pulls.append(np.concatenate([d_gates, d_new], axis=1))
                back = back * z + d_reset * r + d_gates @ w["gates"].T
            read = inputs[::-1].ravel()
            order = np.argsort(read, kind="stable")
            starts = np.flatnonzero(np.diff(read[order], prepend=-1))
            g["input"][read[order][starts]] = np.add.reduceat(np.concatenate(pulls)[order], starts)
            for k in w:
                slope = g[k] / len(target)
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope ** 2 - square[k])
                w[k] -= rate * (mean[k] / (1 - 0.9 ** turn)) / (np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-6)
    return w


def train(tokens: np.ndarray, shares: np.ndarray) -> Weights:
    """Fit a new network to a stream of outputs."""
    return fit(untrained(shares), [tokens])


def _chunks(batches: Iterator[pa.RecordBatch], outputs: dict[bytes, int]) -> Iterator[np.ndarray]:
    """The outputs of all texts, each text closed by an end, in pieces of about ``CHUNK``."""
    waiting, n = [], 0
    for rows in batches:
        for text in text_bytes(rows.column(0)):
            words = text.lower().split()
            waiting.append(np.fromiter(map(outputs.get, words, repeat(RARE)), np.int16, len(words)))
            waiting.append(np.array([END], np.int16))
            n += len(words) + 1
            if n >= CHUNK:
                yield np.concatenate(waiting)
                waiting, n = [], 0
    if waiting:
        yield np.concatenate(waiting)


def _train_batches(batches: Iterator[pa.RecordBatch], outputs: dict[bytes, int], w: Weights,
                   most_streams: int) -> Iterator[pa.RecordBatch]:
    """The weights after learning from a partition's texts, and from how many outputs; nothing without texts."""
    learned = 0

    def counted() -> Iterator[np.ndarray]:
        nonlocal learned
        for tokens in _chunks(batches, outputs):
            learned += len(tokens)
            yield tokens

    w = fit({k: v.copy() for k, v in w.items()}, counted(), most_streams)
    if learned:
        yield pa.RecordBatch.from_pydict({"learned": [learned], "data": [np.concatenate([*map(np.ravel, w.values())]).tobytes()]})


def _mean_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One copy in place of several: their mean, weighted by how much each learned from."""
    learned, total = 0, np.float64(0)
    for rows in batches:
        for n, data in zip(rows.column("learned").to_pylist(), rows.column("data")):
            learned += n
            total = total + n * np.frombuffer(data.as_py(), np.float32).astype(np.float64)
    if learned:
        yield pa.RecordBatch.from_pydict({"learned": [learned], "data": [(total / learned).astype(np.float32).tobytes()]})


def learned_from(texts: DataFrame, outputs: dict[bytes, int], w: Weights, most_streams: int) -> Weights:
    """The mean of the weights after each partition of ``texts`` trained a copy."""
    kind = "learned long, data binary"
    copies = texts.mapInArrow(partial(_train_batches, outputs=outputs, w=w, most_streams=most_streams), kind)
    means = copies.repartition(8).mapInArrow(_mean_batches, kind).toArrow()
    for mean in _mean_batches(means.to_batches()):
        data = np.frombuffer(mean.column("data")[0].as_py(), np.float32)
        parts = np.split(data, np.cumsum([v.size for v in w.values()])[:-1])
        return {k: part.reshape(v.shape) for (k, v), part in zip(w.items(), parts)}
    return w


def document_scores(w: Weights, documents: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each document; all advance together, the longest first in the rows."""
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    lengths = np.array([len(documents[i]) for i in order])
    flat, starts = np.concatenate([documents[i] for i in order]), np.cumsum(lengths) - lengths
    total, h = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32)
    numbers = np.arange(len(order))
    last = np.full(len(order), END)  # a document begins as if after the end of another
    states, targets, owners, waiting = [], [], [], 0
    for t in range(int(lengths[0])):
        n = int(np.searchsorted(-lengths, -t))  # documents longer than t
        h = step(w, w["input"][last[:n]], h[:n])[0]
        last = flat[starts[:n] + t]
        states.append(h)
        targets.append(last)
        owners.append(numbers[:n])
        waiting += n
        if waiting >= TOGETHER or t == lengths[0] - 1:
            scores = log_probabilities(w, np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(owners), scores, len(order))
            states, targets, owners, waiting = [], [], [], 0
    out = np.empty(len(order))
    out[order] = total / np.log(10)
    return out


def _score_batches(batches: Iterator[pa.RecordBatch], w: Weights, ranks: dict[bytes, int], n_outputs: int,
                   logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Scores of the model's outputs, sums of log10(count + 1), and the words whose counts are elsewhere.

    ``ranks`` numbers the words by their counts, the first ``n_outputs`` being outputs of the model;
    ``logs`` has each one's log10(count + 1), and a last 0 for all words without a rank.
    """
    key, unranked = TaskContext.get().partitionId() << 33, len(ranks)
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            rows = whole.slice(at, 4096)
            documents, known, all_logs, rare_logs, others = [], [], [], [], []
            for text in text_bytes(rows.column(1)):
                words = text.lower().split()
                rank = np.fromiter(map(ranks.get, words, repeat(unranked)), np.int64, len(words))
                rare, found = rank >= n_outputs, logs[rank]
                documents.append(np.append(np.where(rare, RARE, rank + 2), END))
                elsewhere = np.flatnonzero(rank == unranked).tolist()
                known.append(len(words) - len(elsewhere))
                all_logs.append(found.sum())
                rare_logs.append(found[rare].sum())
                others.append([words[i].decode() for i in elsewhere])
            yield pa.RecordBatch.from_pydict({
                "key": key + np.arange(rows.num_rows), "doc_id": rows.column(0), "n_tokens": [len(d) for d in documents],
                "known": known, "logs": pa.array(all_logs, pa.float64()), "rare_logs": pa.array(rare_logs, pa.float64()),
                "n_rare": [int((d == RARE).sum()) for d in documents], "model": document_scores(w, documents),
                "others": pa.array(others, pa.list_(pa.string()))})
            key += rows.num_rows


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out, and score every row of ``docs``.

    Returns ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (word shares alone, add-one smoothed) and ``score``, both log10
    probabilities of the text. Null and empty texts are an end alone. Repeated rows and null ids come
    back as they are; an empty table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    learned = docs.where(~held_out(F.col("doc_id"))).select("text")
    counts = materialize(learned.mapInArrow(_count_batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
                         "word-counts")
    ends = learned.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).head()
    tokens = words + ends
    top = [(r.word.encode(), r.n) for r in counts.orderBy(F.desc("n"), "word").limit(COUNTED).collect()]
    outputs = {word: i for i, (word, _) in enumerate(top[:CLASSES * MEMBERS - 2], 2)}
    rare_words = words - sum(n for _, n in top[:len(outputs)])
    rare_total = rare_words + distinct - len(outputs) + 1
    shares = np.ones(CLASSES * MEMBERS)
    shares[:len(outputs) + 2] += [ends, rare_words, *[n for _, n in top[:len(outputs)]]]

    w = untrained(shares / shares.sum())
    spot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    first = min(1.0, FIRST_WORDS / max(1, words))
    w = learned_from(docs.where(~held_out(F.col("doc_id")) & (spot < first)).select("text").repartition(1), outputs, w, STREAMS)
    for i in range(ROUNDS if first < 1 else 0):
        low, high = (first + (1 - first) * k / ROUNDS for k in (i, i + 1))
        part = (spot >= low) & ((spot < high) if i < ROUNDS - 1 else F.lit(True))
        texts = docs.where(~held_out(F.col("doc_id")) & part).select("text").coalesce(max(1, words // (ROUNDS * COPY_WORDS)))
        w = learned_from(texts, outputs, w, COPY_STREAMS)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(docs.select("doc_id", "text").mapInArrow(
        partial(_score_batches, w=w, ranks={word: i for i, (word, _) in enumerate(top)}, n_outputs=len(outputs),
                logs=np.log10([*[n + 1.0 for _, n in top], 1.0])),
        f"key long, doc_id {kind}, n_tokens long, known long, logs double, rare_logs double, n_rare long, model double, "
        "others array<string>"), "scored")
    # No word without a rank is common enough to make this join uneven.
    others = (scored.select("key", F.explode("others").alias("word")).join(counts, "word")
              .groupBy("key").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(others, "key", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + (1 if ends else 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more + float(np.log10(ends + 1)) - F.col("n_tokens") * float(
            np.log10(tokens + distinct + (1 if ends else 0) + 1))).alias("base_score"),
        (F.col("model") + F.col("rare_logs") + more - F.col("n_rare") * float(np.log10(rare_total))).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's score of every document beside that of plain word shares."""
    return score_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
