"""The nightly run: set-up, training and scoring in order, resumable after a stop.

Each stage stores its tables (every table replaced whole) before the next starts, and a
finished stage is recorded in the run's stage log; a restarted run with the same run id
skips recorded stages and reads their tables back. Report rows carry the name of
their run and stage, so a repeated stage replaces its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.plans.score import RESULT_TABLE, run_scoring
from trafficlens.plans.setup import matched_rows, run_setup
from trafficlens.plans.train import run_training
from trafficlens.sources.store import TableStore, folder_key

STAGES = ("setup", "training", "scoring")


def finished_stages(store: TableStore) -> set[str]:
    if not store.exists("_stages"):
        return set()
    return {r["stage"] for r in store.read("_stages").select("stage").distinct().collect()}


def _mark(spark: SparkSession, store: TableStore, stage: str) -> None:
    store.append(spark.createDataFrame([(stage,)], "stage string"), "_stages")


def nightly_run(spark: SparkSession, tables_dir: str, store: TableStore,
                stop_after: str | None = None) -> DataFrame | None:
    """Run the stages not yet finished under ``store``; return the result table.

    ``stop_after`` ends the run after that stage, as an interrupted run would.
    """
    done = finished_stages(store)
    for stage in STAGES:
        if stage not in done:
            if stage == "setup":
                run_setup(spark, tables_dir, store)
            elif stage == "training":
                run_training(spark, matched_rows(store), store, run=folder_key(store.root))
            else:
                run_scoring(spark, matched_rows(store), store.read("nb_model"), store,
                            run=folder_key(store.root))
            _mark(spark, store, stage)
        if stage == stop_after:
            return None
    return store.read(RESULT_TABLE).select("imsi", "prediction", "loglik", "imei", F.col("m2m_or_human"))


def nightly_classification_run(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """One nightly run (a new run id unless given) over the tables in ``tables_dir``."""
    store = TableStore.for_job(spark, f"nightly/{run_id or uuid.uuid4().hex[:12]}")
    return nightly_run(spark, tables_dir, store)
