"""Removing repeated passages: every word covered by a window that also starts earlier.

Repeats are found level by level. Windows can only repeat where shorter runs of words inside them
do, so each level looks for repeated runs, and only the windows that hold one go on to runs of
twice the length, until the full window length is reached or no candidate is left. Below the full
length a window is represented by the smallest hash among the runs inside it. Equal windows choose
the same run, and neighbouring windows mostly share theirs, so few hashes leave a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from trafficlens.llm.shared import broadcast_if_small, text_bytes
from trafficlens.sources.store import materialize
from trafficlens.sources.tables import read_table

WINDOW = 20
START = 10
LAST_ID = (1 << 63) - 1  # stands for a missing id: such rows come after all others

LOWEST = np.int64(-(1 << 63) + 1)  # below every hash, and so that its negative is a number too
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, in order of their starts."""
    if len(hashes) < length:
        return np.empty(0, np.int64)
    have = 1
    while have < length:
        step = min(have, length - have)  # the last step overlaps unless the length is a power of two
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(32))) * MULTIPLIER + hashes[step:]
        have += step
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.maximum((hashes ^ (hashes >> np.uint64(32))).view(np.int64), LOWEST + 1)


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring hashes."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    have = 1
    while have < width:
        step = min(have, width - have)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        have += step
    return hashes


def candidates(hashes: np.ndarray, length: int, window: int, repeated: np.ndarray) -> np.ndarray:
    """Whether each window is still a candidate: the run that stands for it is a repeated one."""
    return np.isin(smallest(runs(hashes, length), window - length + 1), repeated)


def standing(at: np.ndarray, width: int, alive: np.ndarray | None) -> np.ndarray:
    """The runs, each at its place, that stand for some (candidate) window of ``width`` runs."""
    found = smallest(at, width)
    if alive is not None:
        found = np.where(alive, found, LOWEST)
    # A run stands for a window if the largest minimum among the windows around it is its own hash.
    edge = np.full(width - 1, LOWEST)
    return at[-smallest(-np.concatenate([edge, found, edge]), width) == at] if len(found) else found


def _run_batches(batches: Iterator[pa.RecordBatch], length: int, window: int,
                 before: int | None) -> Iterator[pa.RecordBatch]:
    """Hashes of candidate windows with their document, for counting.

    Hashes that repeat within the batch are repeated already: one row goes on to meet the other
    batches (``salt`` 0) and the rest are spread by their salt, so that a passage that very many
    documents share gathers in no task.
    """
    for rows in batches:
        hashes, owners = [], []
        for i, text in enumerate(text_bytes(rows.column(1))):
            hashed = word_hashes(text)
            alive = None if before is None else candidates(
                hashed, before, window, rows.column(2)[i].values.to_numpy())
            values, times = np.unique(standing(runs(hashed, length), window - length + 1, alive), return_counts=True)
            hashes += [values, values[times > 1]]  # twice if it repeats within the document
            owners.append(np.full(len(values) + int((times > 1).sum()), rows.column(0)[i].as_py(), np.int64))
        value, owner = np.concatenate(hashes), np.concatenate(owners)
        if not len(value):
            continue
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        first = np.concatenate([[True], value[1:] != value[:-1]])
        alone = first & np.append(first[1:], True)
        salt = np.where(first, 0, 1 + np.arange(len(value)) % 1_000_000)
        again = np.flatnonzero(first & ~alone)  # the row that goes on is known to be repeated as well
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(value, value[again])), pa.array(np.append(owner, owner[again])),
             pa.array(np.append(salt, 1 + again % 1_000_000), pa.int32())], names=["hash", "doc", "salt"])


def _repeated_runs(texts: DataFrame, length: int, window: int, before: int | None) -> DataFrame:
    """``doc`` and its ``repeated`` hashes at this length, for documents that have any."""
    rows = texts.mapInArrow(partial(_run_batches, length=length, window=window, before=before),
                            "hash long, doc long, salt int")
    times = F.count(F.lit(1)).over(Window.partitionBy("hash", "salt"))
    return (rows.withColumn("times", times).where("salt > 0 OR times > 1")
            .groupBy("doc").agg(F.collect_set("hash").alias("repeated")))


def _window_batches(batches: Iterator[pa.RecordBatch], before: int, window: int) -> Iterator[pa.RecordBatch]:
    """Each candidate window's hash with the smallest document of the batch that has it."""
    for rows in batches:
        hashes, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, text in enumerate(text_bytes(rows.column(1))):
            hashed = word_hashes(text)
            alive = candidates(hashed, before, window, rows.column(2)[i].values.to_numpy())
            hashes.append(np.unique(runs(hashed, window)[alive]))
            owners.append(np.full(len(hashes[-1]), rows.column(0)[i].as_py(), np.int64))
        value, owner = np.concatenate(hashes), np.concatenate(owners)
        order = np.lexsort((owner, value))
        value, owner = value[order], owner[order]
        first = np.append(True, value[1:] != value[:-1])[:len(value)]
        yield pa.RecordBatch.from_arrays([pa.array(value[first]), pa.array(owner[first])], names=["hash", "doc"])


def _kept_words(text: bytes, before: int, window: int, repeated: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    words, hashed = text.split(), word_hashes(text)
    alive = np.flatnonzero(candidates(hashed, before, window, repeated))
    hashes = runs(hashed, window)[alive]
    starts_here = np.zeros(len(hashes), bool)
    starts_here[np.unique(hashes, return_index=True)[1]] = True
    removed = alive[~(starts_here & np.isin(hashes, firsts))]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, removed, 1)
    np.add.at(edges, removed + window, -1)
    covered = np.cumsum(edges)[:-1] > 0
    return [w for w, gone in zip(words, covered.tolist()) if not gone]


def _result_batches(batches: Iterator[pa.RecordBatch], before: int | None = None,
                    window: int = WINDOW) -> Iterator[pa.RecordBatch]:
    """Number of words, digest of the words and, with repeats given, the text that is kept."""
    for rows in batches:
        texts = list(text_bytes(rows.column(1)))
        out = {"doc": rows.column(0), "n_words": pa.array([len(t.split()) for t in texts], pa.int64()),
               "sha256": [hashlib.sha256(b" ".join(t.split())).hexdigest() for t in texts]}
        if before is not None:
            kept = [_kept_words(t, before, window, r.values.to_numpy(), f.values.to_numpy() if f.is_valid else np.empty(0))
                    for t, r, f in zip(texts, rows.column(2), rows.column(3))]
            out |= {"n_kept": pa.array([len(k) for k in kept], pa.int64()),
                    "kept_text": pa.array([b" ".join(k).decode() for k in kept], pa.string())}
        yield pa.RecordBatch.from_pydict(out)


def without_repeats(docs: DataFrame, window: int = WINDOW, start: int = START) -> DataFrame:
    """``doc_id, n_words, n_removed`` and ``kept_sha256``, with ``kept_text`` where words were removed.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a document with
    a smaller id, or before in the same one. All windows are judged on the texts as given. Null texts
    have no words. Rows without an id come after all others, and rows that share an id, or have none,
    do not remove each other's words. An empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), "text")
    texts, before, length = rows, None, start
    while length < window:
        repeated = materialize(_repeated_runs(texts, length, window, before), "repeated")
        few = rows.join(broadcast_if_small(materialize(repeated.select("doc"), "ids"), 2_000_000), "doc", "left_semi")
        texts = materialize(few.join(repeated, "doc").select("doc", "text", "repeated"), "candidates")
        before, length = length, 2 * length
    firsts = (texts.mapInArrow(partial(_window_batches, before=before, window=window), "hash long, doc long")
              .groupBy("hash").agg(F.min("doc").alias("doc"))
              .groupBy("doc").agg(F.collect_list("hash").alias("firsts")))
    changed = (texts.join(firsts, "doc", "left").select("doc", "text", "repeated", "firsts")
               .mapInArrow(partial(_result_batches, before=before, window=window),
                           "doc long, n_words long, sha256 string, n_kept long, kept_text string")
               .where("n_kept < n_words").drop("n_words").dropDuplicates(["doc", "sha256"]))
    return (rows.mapInArrow(_result_batches, "doc long, n_words long, sha256 string")
            .join(changed, ["doc", "sha256"], "left")
            .select(F.when(F.col("doc") != LAST_ID, F.col("doc")).alias("doc_id"), "n_words",
                    F.coalesce(F.col("n_words") - F.col("n_kept"), F.lit(0)).alias("n_removed"),
                    F.coalesce(F.sha2(F.col("kept_text").cast("binary"), 256), "sha256").alias("kept_sha256"),
                    "kept_text"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages of twenty words, and what is kept."""
    found = without_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")
