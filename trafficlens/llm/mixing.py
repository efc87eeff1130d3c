"""Mixing document sources to target weights.

The words of each source form one stream, cut into blocks of fixed length. The mix takes as many
blocks of a source as its target share asks for, spread over output shards by multinomial draws.
The n-th block that a source gives is found through a pseudorandom permutation of its block
numbers, so every shard holds a random sample of each source, no block is taken more often than
another by over one, and nothing is shuffled by hand. Taken block numbers are then joined with the
documents that the blocks cover. Seeds are fixed: the same rows give the same mix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.shared import LOCATOR, file_backed, located, text_bytes
from trafficlens.sources.store import materialize
from trafficlens.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in code point order, repeating
SHARE = 1.5  # words in the mix per word in the documents
CEILING = 2.0  # most times that a source's words are taken
BLOCK_WORDS = 256
SHARD_BLOCKS = 1 << 14
MOST_SHARDS = 10_000
ROWS_PER_BUCKET = 1 << 13
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def targets(sizes: Sequence[float], weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            ceiling: float = CEILING) -> list[float]:
    """Words to take from each source: ``share`` of all, by weight, at most ``ceiling`` times its size.

    What a source cannot give is shared among the others by weight until none is above its ceiling.
    """
    size = np.asarray(sizes, np.float64)
    weight = np.resize(np.asarray(weights, np.float64), len(size))
    target, left = np.zeros(len(size)), share * size.sum()
    free = size > 0
    while free.any():
        wanted = np.where(free, left * weight / weight[free].sum(), 0.0)
        full = free & (wanted > ceiling * size)
        if not full.any():
            return np.where(free, wanted, target).tolist()
        target[full] = ceiling * size[full]
        left -= target[full].sum()
        free &= ~full
    return target.tolist()


def shard_counts(slots: Sequence[int], seed: int = 0) -> Iterator[tuple[int, int, int, int]]:
    """Multinomial draws: (shard, source, first slot, blocks) for every shard and source.

    Draws follow the blocks that the sources still have to give, so they add up to ``slots``.
    """
    left, given = np.asarray(slots, np.int64), np.zeros(len(slots), np.int64)
    total = int(left.sum())
    shards = min(MOST_SHARDS, -(-total // SHARD_BLOCKS))
    draw = np.random.default_rng(seed)
    for shard in range(shards):
        n = total * (shard + 1) // shards - total * shard // shards
        taken = np.minimum(draw.multinomial(n, left / left.sum()), left)
        while short := n - int(taken.sum()):
            rest = left - taken
            taken += np.minimum(draw.multinomial(short, rest / rest.sum()), rest)
        yield from ((shard, s, int(given[s]), int(k)) for s, k in enumerate(taken) if k)
        given, left = given + taken, left - taken


def permute(x: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A keyed pseudorandom permutation of 0..n-1, by a Feistel network with cycle walking."""
    side = np.ceil(np.sqrt(n)).astype(np.int64)
    out, todo = x.copy(), np.arange(len(x))
    while len(todo):
        m, k = side[todo], key[todo].astype(np.uint64)
        left, right = np.divmod(out[todo], m)
        for turn in range(4):
            h = (right.astype(np.uint64) + k * np.uint64(4) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, (left + ((h ^ (h >> np.uint64(32))) >> np.uint64(2)).astype(np.int64)) % m
        out[todo] = left * m + right
        todo = todo[out[todo] >= n[todo]]
    return out


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        size = pa.array([len(text.split()) for text in text_bytes(rows.column(0))], pa.int64())
        yield pa.RecordBatch.from_arrays([*rows.columns[1:], size], names=[*rows.schema.names[1:], "size"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, source``, the row's locator and its number of words as ``size``, stored."""
    rows = located(docs.select("text", "doc_id", "source"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return materialize(rows.mapInArrow(_count_batches, schema + ", size long"), "word-counts")


def mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, ceiling: float = CEILING,
        seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of counted documents: the rows with their source's figures, and the parts taken.

    The parts say, for each document and block, where in the document the block begins
    (``from_word``), how many of its words the block holds (``words``) and how often the mix takes
    it (``times``, 1 or 2). One row per source passes the Spark driver; the documents do not.
    """
    spark = sizes.sparkSession
    totals = sorted(sizes.groupBy("source").agg(F.sum("size").alias("n")).collect(),
                    key=lambda r: (r.source is None, (r.source or "").encode()))
    target = targets([r.n for r in totals], weights, share, ceiling)
    blocks = [-(-r.n // BLOCK_WORDS) for r in totals]
    # As many blocks as hold the target, given that the source's last block is shorter.
    slots = [min(round(t * b / r.n), int(ceiling * b)) if r.n else 0 for t, b, r in zip(target, blocks, totals)]
    sources = spark.createDataFrame(
        [(i, r.source, r.n, t, b) for i, (r, t, b) in enumerate(zip(totals, target, blocks))],
        "s int, name string, source_size long, target double, blocks long")
    rows = sizes.join(F.broadcast(sources), F.col("source").cast("string").eqNullSafe(F.col("name"))).drop("name")

    # Where each document begins in its source's stream: sums within small buckets, then over buckets.
    buckets = max(1, -(-sizes.count() // ROWS_PER_BUCKET))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size"), F.lit(buckets)))
    starts = rows.groupBy("s", "bucket").agg(F.sum("size").alias("words_here")).withColumn(
        "bucket_start", F.sum("words_here").over(Window.partitionBy("s").orderBy("bucket")) - F.col("words_here"))
    within = Window.partitionBy("s", "bucket").orderBy("doc_id", "size", *LOCATOR).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (rows.withColumn("ends", F.sum("size").over(within)).where("size > 0")
              .join(starts, ["s", "bucket"]).withColumn("start", F.expr("bucket_start + ends - size")))
    covered = (placed.select("s", *LOCATOR, "size", "start", F.explode(F.expr(
        f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})")).alias("block"))
        .withColumn("from_word", F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("start")))
        .withColumn("words", F.least("size", (F.col("block") + 1) * BLOCK_WORDS - F.col("start")) - F.col("from_word")))

    @F.pandas_udf("long")
    def block_at(slot: pd.Series, n: pd.Series, source: pd.Series) -> pd.Series:
        slot, n, source = (x.to_numpy(np.int64) for x in (slot, n, source))
        key = (source * 64 + slot // n) * 1_000_003 + seed  # each pass over a source has its own order
        return pd.Series(permute(slot % n, n, key))

    drawn = spark.createDataFrame(list(shard_counts(slots, seed)), "shard int, s int, first long, n long")
    taken = (drawn.repartition("shard").join(F.broadcast(sources.select("s", "blocks")), "s")
             .select("s", "blocks", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"))
             .select("s", block_at("slot", "blocks", "s").alias("block"))
             .groupBy("s", "block").agg(F.count(F.lit(1)).alias("times")))
    return rows.drop("bucket", "blocks"), covered.join(taken, ["s", "block"]).select(
        *LOCATOR, "from_word", "words", "times")


def _part_batches(batches: Iterator[pa.RecordBatch], text: int, length: int | None) -> Iterator[pa.RecordBatch]:
    """Rows of the mix: every stretch of blocks taken together becomes one row with its text."""
    for rows in batches:
        picked, texts = [], []
        for i, (content, parts) in enumerate(zip(text_bytes(rows.column(text)), rows.column(rows.num_columns - 1))):
            parts = sorted((p["from_word"], p["words"], p["times"]) for p in parts.as_py())
            ends, words = None, len(content.split())
            for turn in range(1, max(t for *_, t in parts) + 1):
                stretches: list[list[int]] = []
                for start, n, times in parts:
                    if times >= turn:
                        if stretches and stretches[-1][1] == start:
                            stretches[-1][1] += n
                        else:
                            stretches.append([start, start + n])
                for a, b in stretches:
                    if b - a < words:
                        ends = ends or [m.span() for m in WORD.finditer(content)]
                        texts.append(content[ends[a][0]:ends[b - 1][1]].decode())
                    else:
                        texts.append(content.decode())
                    picked.append(i)
        out = rows.take(pa.array(picked, pa.int64()))
        columns = out.columns[:-1]
        columns[text] = pa.array(texts, rows.schema.field(text).type)
        if length is not None:
            columns[length] = pa.array([len(t) for t in texts], pa.int64()).cast(rows.schema.field(length).type)
        yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(list(rows.schema)[:-1]))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: documents, or the stretches of them, that it takes.

    A stretch taken twice comes twice. ``n_chars``, where there is such a column, follows the text.
    Texts without words are in no block and so in no mix. An empty table gives no rows.
    """
    docs = file_backed(docs)
    _, parts = mix(word_counts(docs), **options)
    by_row = parts.groupBy(*LOCATOR).agg(F.collect_list(F.struct("from_word", "words", "times")).alias("parts"))
    rows = located(docs.select(F.struct("*").alias("doc"))).join(by_row, list(LOCATOR)).select("doc.*", "parts")
    names = docs.columns
    return rows.mapInArrow(partial(_part_batches, text=names.index("text"),
                                   length=names.index("n_chars") if "n_chars" in names else None), docs.schema)


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of every row, repeats counted, beside its source's figures.

    Null texts count as empty and are never taken. Null sources form one source, the last in order.
    Repeated rows are counted and taken each for itself. An empty table gives no rows.
    """
    rows, parts = mix(word_counts(file_backed(docs)), **options)
    taken = parts.groupBy(*LOCATOR).agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return rows.join(taken, list(LOCATOR), "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of every document."""
    mixed = taken_words(read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"]))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
