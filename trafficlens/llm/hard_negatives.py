"""Hard-negative mining: rows of another label that score close to an anchor's positives.

Anchors and candidates meet in tiles of whole-number vectors. A tile's scores are one matrix
product, multiplied recursively with seven half-size products instead of eight (Strassen), all in
64-bit integers, so scores are exact. Each product feeds small sorted heaps: one per anchor for its
best positives, then one per anchor and positive for the best scores inside that positive's window.
Heaps of different tiles merge, so a task holds one pair of tiles and only heaps are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import settings
from trafficlens.sources.store import materialize

ANCHORS, CANDIDATES = 1024, 8192  # rows that meet at once
TILE = 1024  # candidates that are multiplied at once
LEAF = 32  # matrices this narrow are multiplied directly
NONE, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
HEAPS = "anchor long, slot int, vec_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit integers by Strassen's recursion; odd sides are padded with zeros.

    Sums and products wrap around alike, so the result is exact whenever it fits into 64 bits itself.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = (m + 1) // 2, (k + 1) // 2, (n + 1) // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    p6 = product(a21 - a11, b11 + b12)
    p7 = product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Heaps:
    """The ``k`` best (score, id) of each window of each anchor, ties to smaller ids.

    ``low`` and ``high`` have a row per anchor and a column per window, both ends included.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.scores = np.full((*low.shape, k), NONE)
        self.ids = np.full((*low.shape, k), MOST)

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile: one row per anchor, one column per candidate, ids ascending."""
        # Entries that take no part sort last, as scores below every window.
        scores = np.where(allowed, scores, NONE)
        order = np.argsort(~scores, axis=1, kind="stable")  # ~x reverses the order without overflow
        scores, ids = np.take_along_axis(scores, order, axis=1), ids[order]
        first = np.stack([(scores > high[:, None]).sum(axis=1) for high in self.high.T], axis=1)
        place = first[:, :, None] + np.arange(self.k)
        inside = place < scores.shape[1]
        place = np.where(inside, place, 0).reshape(len(scores), -1)
        found = np.take_along_axis(scores, place, axis=1).reshape(inside.shape)
        inside &= (found >= self.low[:, :, None]) & (found > NONE)
        self.merge(np.where(inside, found, NONE),
                   np.where(inside, np.take_along_axis(ids, place, axis=1).reshape(inside.shape), MOST))

    def merge(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores], axis=2), np.concatenate([self.ids, ids], axis=2)
        best = np.lexsort((ids, ~scores), axis=2)[:, :, :self.k]
        self.scores, self.ids = (np.take_along_axis(x, best, axis=2) for x in (scores, ids))

    def rows(self, anchors: np.ndarray) -> pa.RecordBatch:
        anchor, slot, _ = at = np.nonzero(self.scores > NONE)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchors[anchor]), pa.array((slot + 1).astype(np.int32)), pa.array(self.ids[at]), pa.array(self.scores[at])],
            names=["anchor", "slot", "vec_id", "score"])


def _mine(batches: Iterator[pa.RecordBatch], k: int, positives: bool) -> Iterator[pa.RecordBatch]:
    """The heaps of each pair of an anchor tile and a candidate tile."""
    for pairs in batches:
        for i in range(pairs.num_rows):
            anchors, own, low, high, a, rows, labels, ids, c = (
                pairs.column(name)[i].values.to_numpy() for name in
                ("anchors", "anchor_labels", "low", "high", "anchor_vectors", "rows", "labels", "ids", "vectors"))
            a, c = a.reshape(len(anchors), -1), c.reshape(len(rows), -1)
            if float(np.abs(a).max()) * float(np.abs(c).max()) * a.shape[1] >= 2 ** 63:
                raise ValueError("The vectors are too large for scores of 64 bits")
            heaps = Heaps(low.reshape(len(anchors), -1), high.reshape(len(anchors), -1), k)
            for start in range(0, len(rows), TILE):
                part = slice(start, start + TILE)
                allowed = (own[:, None] == labels[part]) == positives
                if positives:
                    allowed &= anchors[:, None] != rows[part]
                if allowed.any():
                    heaps.add(product(a, c[part].T), allowed, ids[part])
            yield heaps.rows(anchors)


def _packed(batches: Iterator[pa.RecordBatch], names: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """One row per batch and vector length, holding the columns in ``names`` as arrays, in order of id."""
    for rows in batches:
        dims = rows.column("dim").to_numpy()
        for dim in np.unique(dims):
            same = rows.filter(pa.array(dims == dim)).sort_by([("vec_id", "ascending"), ("row", "ascending")])
            columns = {"dim": pa.array([dim], pa.int32()), "kinds": pa.array([same.column("label").unique().to_pylist()], pa.list_(pa.int64()))}
            for source, name in names.items():
                flat = same.column(source)
                flat = flat.flatten() if pa.types.is_list(flat.type) else flat
                columns[name] = pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])


def _tiles(rows: DataFrame, size: int, names: dict[str, str]) -> DataFrame:
    """Rows packed into tiles of at most ``size``, most of them of few labels."""
    schema = ", ".join(["dim int", "kinds array<long>", *(f"{name} array<long>" for name in names.values())])
    parts = max(1, -(-rows.count() // size))
    with settings(rows.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(size)}):
        return materialize(rows.repartitionByRange(parts, "dim", "label", "row").mapInArrow(partial(_packed, names=names), schema), "tiles")


def _best(anchors: DataFrame, tiles: DataFrame, places: int, k: int, positives: bool) -> DataFrame:
    """The ``k`` best candidates (``rank`` from 1) in every window of every anchor."""
    own = _tiles(anchors, ANCHORS, {"row": "anchors", "label": "anchor_labels", "low": "low", "high": "high", "vector": "anchor_vectors"})
    # Every candidate tile lies in one place, and the stated anchors, in blocks, go to every place.
    own = own.withColumnRenamed("kinds", "anchor_kinds").withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(places - 1))))
    meet = F.arrays_overlap("anchor_kinds", "kinds") if positives else (
        (F.size("anchor_kinds") > 1) | (F.size("kinds") > 1) | (F.col("anchor_kinds")[0] != F.col("kinds")[0]))
    # Copies for every place are far larger than the stored anchors, by which Spark would choose a broadcast.
    own = own.hint("merge")
    # A pair of tiles is large, so Python gets few of them at a time.
    with settings(tiles.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        heaps = materialize(own.join(tiles, ["dim", "place"]).where(meet).drop("kinds", "anchor_kinds", "dim", "place")
                            .mapInArrow(partial(_mine, k=k, positives=positives), HEAPS), "heaps")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id"))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and a whole-number ``vector``; ``is_anchor`` picks anchors by
    these columns. A score is the inner product with the anchor, ties go to smaller ids. An anchor's
    positives are the best other rows of its label, at most ``positives``. For each of them come the
    best rows of other labels, at most ``negatives``, that score within ``window`` per cent of it.

    Rows with a null in any of the three columns or an empty vector take no part. Vectors only meet
    vectors of the same length. Rows that repeat an id count each on its own. An anchor without
    positives, or a positive without negatives, gives no rows. Other columns are ignored.
    """
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("vector").cast("array<long>").alias("vector"), F.size("vector").alias("dim"), is_anchor.alias("is_anchor"))
    # Numbers given once and stored tell rows apart that repeat an id.
    rows = materialize(named.where("dim > 0 AND vec_id IS NOT NULL AND label IS NOT NULL")
                       .withColumn("row", F.monotonically_increasing_id()), "vectors")
    tiles = _tiles(rows, CANDIDATES, {"row": "rows", "label": "labels", "vec_id": "ids", "vector": "vectors"})
    places = 2 * tiles.count() + 1
    tiles = tiles.withColumn("place", F.pmod(F.xxhash64("dim", F.col("rows")[0]), F.lit(places)).cast("int"))

    anchors = rows.where("is_anchor").withColumn("low", F.array(F.lit(int(NONE) + 1))).withColumn("high", F.array(F.lit(int(MOST))))
    best = materialize(_best(anchors, tiles, places, positives, True).select(
        "anchor", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Whole-number ends of each window: low * score <= 100 * x <= high * score. Unused windows are empty.
    share, rest = (F.expr(f"CAST(positive_score AS DECIMAL(38,0)) * {percent}") for percent in window)
    ends = best.select("anchor", "slot", F.ceil(share / 100).cast("long").alias("l"), F.floor(rest / 100).cast("long").alias("h"))
    ends = ends.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("slot", "l", "h"))).alias("e"))

    def padded(name: str, filler: int) -> Column:
        return F.slice(F.concat(F.col(f"e.{name}"), F.array_repeat(F.lit(filler), positives)), 1, positives)

    anchors = rows.where("is_anchor").join(ends, F.col("row") == F.col("anchor")).select(
        *rows.columns, padded("l", int(MOST)).alias("low"), padded("h", int(NONE)).alias("high"))
    found = _best(anchors, tiles, places, negatives, False).withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score")
    ids = rows.where("is_anchor").select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return found.join(best, ["anchor", "slot"]).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
