"""Storing job outputs as Parquet tables under one shared folder.

Every replace writes a new version folder, and a table is its newest finished version: readers see
the old or the new rows, never half of them, and a retry after a failure leaves one current copy.
Appended rows join the current version. Older versions stay for readers that still hold them.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import settings

FILLED = "_filled"  # true for rows, null for marks of written partitions

# With so many files open at once, a task writes its few buckets or partitions without sorting its
# rows by them first; sorting wide rows would spill most of them to disk.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``, the same on every call.

    Without the setting, the folder given to ``setCheckpointDir`` is used, and on a local master the
    session's warehouse folder. A cluster needs one of the first two.
    """
    context, configured = spark.sparkContext, spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured and not context.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
    # Spark appends a folder of its own to the one it was given.
    return (configured or os.path.dirname(context.getCheckpointDir())).rstrip("/")


def folder_key(path: str) -> str:
    """A short name for an input folder; remote addresses do not depend on the current folder."""
    whole = path.rstrip("/") if ":" in path else os.path.abspath(path)
    return hashlib.sha1(whole.encode()).hexdigest()[:12]


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _catalog_name(name: str, version: str) -> str:
    return re.sub(r"\W", "_", f"{name}_{version}")


class TableStore:
    """Named Parquet tables under ``root`` with atomic replace, append and replacing of partitions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, tables_dir: str | None = None) -> "TableStore":
        """A store in the session's shared work folder, one per job and, if given, input folder."""
        return cls(spark, "/".join([work_dir(spark), "trafficlens", job, *([folder_key(tables_dir)] if tables_dir else [])]))

    def _found(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(status.getPath().toString() for status in found or [])

    def path(self, name: str) -> str | None:
        """The folder of the table's newest finished version."""
        finished = self._found(f"{name}/*/_SUCCESS")
        return os.path.dirname(finished[-1]) if finished else None

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def _bucketed(self, path: str) -> str | None:
        """The catalog's name for a version with declared buckets, where the session knows it."""
        table = _catalog_name(*path.split("/")[-2:])
        return table if self.spark.catalog.tableExists(table) else None

    # -- writes -----------------------------------------------------------------------
    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None,
                bucket_by: str | None = None, buckets: int | None = None, dealt: bool = False) -> DataFrame:
        """Replace table ``name`` with ``df`` atomically and return the stored rows.

        With ``bucket_by``, rows are hash-distributed into ``buckets`` by the column (as many as
        the session shuffles into, unless given) and the layout is declared in the session
        catalog, without sorting rows inside a bucket; a rebalance hint lets adaptive execution split a bucket that one hot key
        makes too large. Rows that are ``dealt`` come distributed so already and stay where they are.
        """
        version = _new_version()
        path = f"{self.root}/{name}/{version}"
        if bucket_by is not None:
            n = int(buckets or self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = df if dealt else df.hint("rebalance", n, bucket_by)
            with settings(self.spark, OPEN_FILES):
                (rows.write.option("path", path).partitionBy(*partition_by or ())
                 .bucketBy(n, bucket_by).format("parquet").saveAsTable(_catalog_name(name, version)))
        else:
            df.write.partitionBy(*partition_by or ()).parquet(path)
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to the current version of table ``name``, or start the table with them."""
        path = self.path(name)
        if path is None:
            return self.replace(df, name)
        if table := self._bucketed(path):
            df.select(self.spark.table(table).columns).write.insertInto(table)
        else:
            df.write.mode("append").parquet(path)
        return self.read(name)

    def replace_partitions(self, df: DataFrame, name: str, column: str, values: Sequence | None = None) -> DataFrame:
        """Replace the rows of table ``name`` whose ``column`` has one of ``values``; return the table.

        The table is partitioned by ``column``, and Spark's dynamic partition overwrite replaces
        single partitions. Each of ``values`` also gets a row that only marks the partition as
        written, so a value without new rows loses its old ones. Without ``values``, or before the
        first write, the whole table is replaced. Rows of ``df`` have one of ``values``, if given.
        DataFrames that read a replaced partition before no longer can; read the table again.
        """
        path = self.path(name) if values else None
        marks = self.spark.createDataFrame([(str(v),) for v in values] if values else [(None,)], f"`{column}` string")
        marks = marks.select(F.col(column).cast(df.schema[column].dataType))
        rows = df.withColumn(FILLED, F.lit(True)).unionByName(marks, allowMissingColumns=True).write.partitionBy(column)
        with settings(self.spark, OPEN_FILES):
            if path:
                rows.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
            else:
                rows.parquet(f"{self.root}/{name}/{_new_version()}")
        return self.read_partitions(name).select(df.columns)

    def read_partitions(self, name: str) -> DataFrame:
        """The rows of a table written by :meth:`replace_partitions`."""
        return self.read_files(name).where(FILLED).drop(FILLED)

    def publish(self, name: str) -> None:
        """Let other jobs read the table's current version as ``spark.table(name)``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{self.path(name)}`")

    # -- reads ------------------------------------------------------------------------
    def read_files(self, name: str) -> DataFrame:
        """The stored rows read as plain files, without a declared bucket layout.

        Heavy per-key aggregations use this: a bucketed scan reads each bucket in one task,
        so a hot key would load that task with its whole bucket.
        """
        path = self.path(name)
        if path is None:
            raise KeyError(f"table {name!r} has not been stored under {self.root}")
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        table = path and self._bucketed(path)
        return self.spark.table(table) if table else self.read_files(name)


def add_report(rows: DataFrame, stage: str, run: str | None = None) -> DataFrame:
    """Add a job's display rows (``json``) to the one report table of all jobs; return the table.

    Give a ``run`` that can be restarted its name: a repeated stage then replaces its own rows.
    """
    key = f"{run or uuid.uuid4().hex}-{stage}"
    reports = TableStore(rows.sparkSession, f"{work_dir(rows.sparkSession)}/trafficlens")
    return reports.replace_partitions(rows.withColumn("run", F.lit(key)), "reports", "run", [key])


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once to a new folder under the session's checkpoint folder and read it back.

    This cuts the lineage (a lost executor recomputes from the stored files, not from the
    traffic scan) and gives the planner real file sizes for later join choices. Unlike
    ``DataFrame.checkpoint``, the input is computed once.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/trafficlens/stages/{name}-{_new_version()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def table_statistics(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values per column.

    Returns ``(table_name, column_name, rows, nulls, distinct_values)``. Text compares byte
    for byte. Each column is counted by a plan of its own that reads only that column and
    sends each of its values once per task; no row is copied per column.
    """
    def of_column(name: str) -> DataFrame:
        value = F.col(f"`{name}`")
        counts = df.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
        return counts.agg(total(F.col("n")).alias("rows"), total(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                          F.count("value").alias("distinct_values")).select(
            F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), "rows", "nulls", "distinct_values")

    return reduce(DataFrame.unionByName, [of_column(c) for c in df.columns])
