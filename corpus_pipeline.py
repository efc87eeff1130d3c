"""Preparing a training corpus: five stages, each over all that the one before kept.

Toxic documents go, then exact copies, then near copies; the rest is mixed to the target weights of
its sources and encoded to tokens. Every stage's rows are stored in the session's shared folder, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.llm import bpe, exact_dedup, jaccard_join, mixing, toxicity
from trafficlens.sources.store import materialize
from trafficlens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those whose sentences score as toxic; learned from ``labels``."""
    return toxicity.without_toxic(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]))


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near duplicates."""
    return jaccard_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents, and stretches of them, in the proportions that the sources' weights ask for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text of the mix."""
    return bpe.encode_documents(docs).select("doc_id", "ids")


STAGES = [("toxicity", remove_toxic), ("exact dedup", remove_copies), ("near copies", remove_near_copies),
          ("mixing", mix_sources), ("encoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are stored and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
