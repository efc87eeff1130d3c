"""Global row numbering and deterministic row caps without a single-partition step.

An unpartitioned window or a mid-plan ``limit`` collapses the data into one task. Here the
rows are range-partitioned on the full sort key and sorted inside each range, so a row's place
in its range is known as it is stored, and the ranges' sizes give running offsets (one row per
range). The rows are shuffled once. Identical rows can lie in several ranges, so a row that is
repeated very often never fills one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.operators.repeat import CHUNK_ROWS
from trafficlens.sources.store import materialize


def _asc(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def number_rows(df: DataFrame, order_by: Sequence = (), name: str = "recno", limit: int | None = None,
                partitions: int | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``df`` with ``name`` = 1..n in the order of ``order_by`` then every other column.

    Sorting is ascending with NULLs first; text compares by code point. Rows equal in every
    column take consecutive numbers in any order. With ``limit``, only rows numbered up to
    ``limit`` are returned (a deterministic cap). Identical rows are kept together or parted in
    chunks of ``chunk_rows`` input rows.
    """
    cols = df.columns
    named = [c for c in order_by if isinstance(c, str)]
    keys = [_asc(c) for c in order_by] + [_asc(c) for c in cols if c not in named]
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # The id that Spark gives a row holds its partition above bit 33 and its place in it below.
    chunked = df.withColumn("_chunk", F.floor(F.monotonically_increasing_id() / chunk_rows))
    ranged = materialize(chunked.repartitionByRange(n_parts, *keys, "_chunk").sortWithinPartitions(*keys)
                         .select(*cols, F.monotonically_increasing_id().alias("_id")), "ranged")
    placed = ranged.select(*cols, F.shiftright("_id", 33).alias("_pid"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_at"))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition, so this small window and broadcast are bounded.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + F.col("_at") + 1).cast("bigint").alias(name), *cols)
    return numbered if limit is None else numbered.filter(F.col(name) <= limit)


def cap_rows(df: DataFrame, n: int, partitions: int | None = None) -> DataFrame:
    """A deterministic sub-multiset of ``min(n, rows)`` rows, chosen by a hash of each row.

    The hash order spreads the kept rows over the whole input rather than its first files,
    and recomputing the result from the same input gives the same rows.
    """
    cols = df.columns
    if df.count() <= n:
        return df
    hashed = df.withColumn("_h", F.xxhash64(*cols))
    return number_rows(hashed, ["_h"], name="_rn", limit=n, partitions=partitions).select(*cols)
