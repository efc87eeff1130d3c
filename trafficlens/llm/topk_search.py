"""Exact top-k search by inner product over blocks of vectors, skipping blocks that cannot win.

Candidates lie in blocks of neighbouring ids. Each block keeps its vectors together and, for every
dimension, the smallest and largest value. These bound what any vector of the block can score for
a query, so a query visits blocks from the highest bound down and stops when the bound falls below
its k-th best score. Blocks of candidates meet blocks of queries; each pair is one small matrix
product, and only k rows per query and group of blocks are shuffled to find the overall best.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.sources.store import materialize
from trafficlens.sources.tables import read_table

BLOCK = 256  # vectors per block
GROUP_BLOCKS = 32  # blocks that one task searches together
QUERY_BLOCK = 1024  # queries that search a group together
SCALE = 1024


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component x as floor(scale * x), computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def best_of_group(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query, id, score) of each query among ``vectors``, ties to smaller ids.

    ``ids`` ascend. A query's own id never counts as its result.
    """
    # Doubles add whole numbers exactly up to 2^53, and fast; beyond it Python's integers do.
    exact = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * vectors.shape[1] < 2 ** 53
    kind = np.float64 if exact else object
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = [(np.empty(0, np.int64), np.empty(0, kind)) for _ in queries]
    waiting = np.arange(len(queries))
    for turn in range(len(starts)):
        # Queries whose next block is the same score it in one product.
        block = order[waiting, turn]
        for b in np.unique(block):
            here = waiting[block == b]
            part = slice(starts[b], starts[b] + BLOCK)
            scores = queries[here] @ vectors[part].T
            for q, row in zip(here, scores):
                mine = ids[part] != query_ids[q]
                found, value = np.append(best[q][0], ids[part][mine]), np.append(best[q][1], row[mine])
                if len(found) > k:
                    top = np.lexsort((found, -value))[:k]
                    found, value = found[top], value[top]
                best[q] = found, value
        if turn + 1 < len(starts):
            waiting = np.array([q for q in waiting if len(best[q][0]) < k
                                or bounds[q, order[q, turn + 1]] >= best[q][1].min()], np.int64)
            if not len(waiting):
                break
    return (np.repeat(query_ids, [len(f) for f, _ in best]), np.concatenate([f for f, _ in best]),
            np.concatenate([v for _, v in best]).astype(np.int64))


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _search_groups(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for i in range(rows.num_rows):
            query_ids, queries, ids, vectors = (rows.column(c)[i].values for c in
                                                ("query_ids", "queries", "ids", "vectors"))
            found = best_of_group(_matrix(queries), query_ids.to_numpy(), _matrix(vectors), ids.to_numpy(), k)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found],
                                             names=["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame, size: int, names: tuple[str, str, str]) -> DataFrame:
    """Vectors of neighbouring ids, ``size`` at a time, as one row with their ids and contents.

    Ids are dealt into ranges by a sort over all partitions, and each partition's rows are
    numbered in id order, so no block outgrows ``size``.
    """
    block, ids, contents = names
    spark_id = F.spark_partition_id().alias("p")
    rows = vectors.repartitionByRange(max(1, -(-vectors.count() // (size * 8))), "dim", "vec_id").select("*", spark_id)
    rank = F.row_number().over(Window.partitionBy("p", "dim").orderBy("vec_id"))
    return (rows.withColumn("n", F.floor((rank - 1) / size))
            .groupBy("dim", "p", "n").agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("v"))
            .select("dim", F.struct("p", "n").alias(block), F.col("v.vec_id").alias(ids), F.col("v.vector").alias(contents)))


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows of highest integer inner product for each query.

    ``vectors`` has ``vec_id`` and a whole-number ``vector``. Vectors meet only vectors of the same
    length. A query is no candidate for itself; with fewer than k candidates it gets them all. Rows
    that repeat an id count once. Null ids take no part.
    """
    rows = materialize(vectors.where("vec_id IS NOT NULL").select("vec_id", "vector", F.size("vector").alias("dim"))
                       .dropDuplicates(["vec_id"]), "vectors")
    groups = _blocks(rows, BLOCK * GROUP_BLOCKS, ("group", "ids", "vectors"))
    queries = _blocks(rows.where(is_query), QUERY_BLOCK, ("query_block", "query_ids", "queries"))
    # The stated queries, in blocks, go to every group of candidate blocks, wherever it lies.
    places = 2 * -(-rows.count() // (BLOCK * GROUP_BLOCKS)) + 1
    groups = groups.withColumn("place", F.pmod(F.xxhash64("group"), F.lit(places)))
    queries = queries.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(places - 1)))).withColumn(
        "place", F.col("place").cast("long"))
    # Copies for every place are far larger than the stored queries, by which Spark would choose a broadcast.
    pairs = groups.join(queries.hint("merge"), ["dim", "place"]).select("query_ids", "queries", "ids", "vectors")
    best = pairs.mapInArrow(partial(_search_groups, k=k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    table = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]).where(usable(F.col("embedding")))
    return search(table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")), F.col("vec_id") % 100 == 0)
