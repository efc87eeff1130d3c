"""Exact deduplication of documents by a stream with disk-backed state that never expires.

Texts are equal when they are identical after each run of ASCII white space becomes one space.
The fingerprints of the documents (digest, id, place of the row) flow through a stateful
aggregation whose RocksDB state keeps, for every digest ever seen, the smallest id, the place
where that row's text lies, and how many rows share the digest. Documents that hit a known
digest are then read again and compared byte for byte, so two texts that merely share a digest
are told apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.shared import LOCATOR, WHITE_SPACE, broadcast_if_small, file_backed, located
from trafficlens.session import settings
from trafficlens.sources.store import materialize, work_dir
from trafficlens.sources.tables import read_table

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Each task closes its state when done; an open one holds several MB of local disk however few its rows.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def first_row() -> Column:
    """The row of a group that stays: smallest id, null ids last, then the first place in the files."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *LOCATOR)).alias("first")


def is_first() -> Column:
    return F.struct(*LOCATOR).eqNullSafe(F.struct(*[f"first.{c}" for c in LOCATOR])).alias("kept")


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def keep_state(spark: SparkSession, prints: str, folder: str, batch_bytes: int = 4 << 30) -> DataFrame:
    """Run the fingerprints stored at ``prints`` through the keyed state; return one row per digest.

    The state holds the first row in id order (``first``: id and locator, null ids last) and the
    number of rows. Every micro-batch appends the groups it changed. Ids only fall and sizes only
    grow, so the smallest and largest values are the current ones, also after a batch was retried.
    """
    stream = (spark.readStream.schema(spark.read.parquet(prints).schema)
              .option("maxBytesPerTrigger", batch_bytes).parquet(prints))
    groups = stream.groupBy("digest").agg(first_row(), F.count(F.lit(1)).alias("group_size"))
    with settings(spark, ROCKSDB):
        (groups.writeStream.outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", f"{folder}/state")
         .foreachBatch(lambda changed, _: changed.write.mode("append").parquet(f"{folder}/groups"))
         .start().awaitTermination())
    changed = spark.read.parquet(f"{folder}/groups")
    return changed.groupBy("digest").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """One row per input row: ``doc_id, digest, keep_id, group_size, kept`` and its locator.

    Of equal texts the row with the smallest ``doc_id`` is kept; a row without an id is kept only
    when no equal text has one, and of rows repeated with the same id exactly one is kept. Null
    texts count as empty, and empty texts equal each other. An empty table gives no rows. Only
    ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    spark = docs.sparkSession
    rows = located(file_backed(docs).select("doc_id", "text"))
    folder = f"{work_dir(spark)}/trafficlens/dedup-{uuid.uuid4().hex}"
    (rows.select("doc_id", digest(normalised(F.col("text"))).alias("digest"), *LOCATOR)
     .write.parquet(f"{folder}/prints"))
    prints = spark.read.parquet(f"{folder}/prints")
    groups = materialize(keep_state(spark, f"{folder}/prints", folder), "groups")
    result = (prints.join(groups, "digest")
              .select(*prints.columns, F.col("first.doc_id").alias("keep_id"), "group_size", is_first()))

    hits = materialize(prints.join(groups.where("group_size > 1").select("digest"), "digest", "left_semi")
                       .select("digest", *LOCATOR), "hits")
    texts = rows.join(broadcast_if_small(hits), list(LOCATOR)).withColumn("text", normalised(F.col("text")))
    # All texts of a digest are the same bytes exactly when the smallest is the largest. Copies
    # combine before the shuffle, so a digest shared by very many rows gathers nowhere.
    collided = materialize(texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
                           .where("a != b").select("digest"), "collided")
    if collided.isEmpty():
        return result
    return (result.join(collided, "digest", "left_anti")
            .unionByName(_split_by_text(texts.join(collided, "digest", "left_semi"))))


def _split_by_text(texts: DataFrame) -> DataFrame:
    """Groups by the text itself, for digests that different texts share."""
    groups = texts.groupBy("digest", "text").agg(first_row(), F.count(F.lit(1)).alias("group_size"))
    return texts.join(groups, ["digest", "text"]).select(
        "doc_id", "digest", *LOCATOR, F.col("first.doc_id").alias("keep_id"), "group_size", is_first())


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`exact_duplicates` drops, columns unchanged."""
    docs = file_backed(docs)
    rows = located(docs.select(F.struct("*").alias("doc")))
    dropped = materialize(exact_duplicates(docs).where("NOT kept").select(*LOCATOR), "dropped")
    return rows.join(broadcast_if_small(dropped), list(LOCATOR), "left_anti").select("doc.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, dropped ones included."""
    groups = exact_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
