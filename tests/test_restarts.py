"""Jobs that are stopped, repeated or run day by day leave what one whole run leaves."""
import uuid

from pyspark.sql import functions as F
from trafficlens.plans.nightly import nightly_run
from trafficlens.plans.score import RESULT_TABLE
from trafficlens.sources.store import TableStore, folder_key, work_dir


def test_stopped_nightly_run_resumes_and_reports_once(spark, small_dir):
    store = TableStore.for_job(spark, f"nightly/{uuid.uuid4().hex}")
    assert nightly_run(spark, small_dir, store, stop_after="training") is None
    model = store.path("nb_model")
    result = nightly_run(spark, small_dir, store)
    assert store.path("nb_model") == model and result.count() == spark.table(RESULT_TABLE).count() > 0
    # A stop after the stage's tables but before its mark: the stage runs again.
    unmarked = TableStore(spark, store.root)
    unmarked.replace(spark.createDataFrame([("setup",), ("training",)], "stage string"), "_stages")
    nightly_run(spark, small_dir, unmarked)
    reports = TableStore(spark, f"{work_dir(spark)}/trafficlens").read_partitions("reports")
    runs = reports.where(F.col("run").startswith(folder_key(store.root))).groupBy("run").count()
    assert {r["run"].split("-")[1]: r["count"] for r in runs.collect()} == {"wordclouds": 2, "scoring": 1}
