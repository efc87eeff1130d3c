import tempfile
import uuid

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from trafficlens.sources.store import TableStore, add_report, folder_key, work_dir


def test_replace_is_idempotent_and_append_accumulates(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.range(5).withColumn("k", F.col("id") % 2)
    store.replace(df, "t")
    assert store.replace(df, "t").count() == 5
    store.append(df, "r")
    assert store.append(df, "r").count() == 10


def test_append_and_replace_in_any_order(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace(spark.range(5), "t")
    assert store.append(spark.range(3), "t").count() == 8
    assert store.replace(spark.range(2), "t").count() == 2
    store.replace(spark.range(5), "b", bucket_by="id", buckets=2)
    assert store.append(spark.range(3), "b").count() == store.read_files("b").count() == 8


def test_unfinished_version_is_not_read(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace(spark.range(5), "t")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.root}/t/9")
    assert store.read("t").count() == 5


def test_replaced_partitions_leave_the_others(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "v int, d string")
    read = lambda df: sorted((r.v, r.d) for r in df.collect())
    store.replace_partitions(rows((1, "a"), (2, "b")), "p", "d")
    assert read(store.replace_partitions(rows((3, "a")), "p", "d", ["a"])) == [(2, "b"), (3, "a")]
    assert read(store.replace_partitions(rows(), "p", "d", ["a"])) == [(2, "b")]
    assert read(store.replace_partitions(rows((4, "c")), "p", "d")) == [(4, "c")]
    assert read(store.replace_partitions(rows(), "p", "d")) == []


def test_a_month_of_dates_is_replaced_at_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    days = [f"2026-10-{d:02d}" for d in range(1, 32)]
    rows = lambda v: spark.createDataFrame([(v, d) for d in days], "v int, d string").select("v", F.col("d").cast("date"))
    for v in (1, 2):
        found = store.replace_partitions(rows(v), "m", "d", days)
    assert sorted((r.v, str(r.d)) for r in found.collect()) == [(2, d) for d in days]


def test_published_table_has_the_newest_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for n in (5, 2):
        store.replace(spark.range(n), "published_rows")
        store.publish("published_rows")
        assert spark.table("published_rows").count() == n


def test_repeated_stage_reports_once(spark):
    run = uuid.uuid4().hex
    row = spark.createDataFrame([("{}",)], "json string")
    for stage in ("one", "one", "two"):
        reports = add_report(row, stage, run)
    assert reports.where(F.col("run").startswith(run)).count() == 2


def test_work_folder_stays_the_same(spark):
    assert work_dir(spark) == work_dir(spark)
    assert folder_key("s3a://bucket/tables/") == folder_key("s3a://bucket/tables")


def test_bucketed_table_declares_its_layout(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.createDataFrame([(str(i % 7), i) for i in range(100)], "imsi string, v int")
    out = store.replace(df, "b", bucket_by="imsi", buckets=4)
    assert out.count() == 100
    plan = out.groupBy("imsi").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan or "hashpartitioning(imsi" not in plan


def test_buckets_are_written_without_sorting_the_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    df = spark.createDataFrame([(str(-i % 7), i) for i in range(100)], "imsi string, v int").coalesce(1)
    store.replace(df, "b", bucket_by="imsi", buckets=1, dealt=True)
    assert [r.v for r in store.read_files("b").collect()] == list(range(100))


def test_partitions_are_written_with_their_files_open_together(spark, monkeypatch):
    """Otherwise Spark sorts the rows by partition before it writes them."""
    files, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args: (
        files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))), write(*args)))
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for _ in range(2):
        assert store.replace_partitions(spark.range(20).selectExpr("id % 3 AS day", "id"), "days", "day", [0, 1, 2]).count() == 20
    assert len(files) == 2 and min(files) >= 3
