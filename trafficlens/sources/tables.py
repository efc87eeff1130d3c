"""Reading the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from trafficlens.schema import FEED_TABLES


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks when its files split into fewer.

    A large input already splits into many more tasks than there are cores and is left
    alone; a few large unsplittable files (one row group each) would otherwise confine
    every narrow step after the scan to a few tasks. Filters and projections still reach
    the Parquet reader through the repartition.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Iterable[str] | None = None, min_partitions: int | None = None) -> DataFrame:
    """Read table ``name`` stored under ``tables_dir``, whole or projected.

    The projection is applied before any other step, so the Parquet scan reads only
    those columns. With ``min_partitions`` the scan is spread as :func:`spread` does.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    df = df.select(*columns) if columns is not None else df
    return spread(df, min_partitions) if min_partitions else df


def read_feeds(spark: SparkSession, tables_dir: str, columns: Iterable[str] | None = None,
               feeds: dict[str, str] = FEED_TABLES) -> dict[str, DataFrame]:
    """The traffic feeds keyed by network tag ('3G', '4G'), each spread over the cluster's cores."""
    cols = list(columns) if columns is not None else None
    cores = spark.sparkContext.defaultParallelism
    return {tag: read_table(spark, tables_dir, table, cols, min_partitions=cores)
            for tag, table in feeds.items()}


def input_version(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> str:
    """A short name for the files these tables consist of now; added or changed files give another.

    It covers each file's path, size and time of change, not its contents.
    """
    seen = hashlib.sha1()
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        found = []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        seen.update("\n".join([name, *sorted(found)]).encode())
    return seen.hexdigest()[:16]


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` read as a stream of arriving files, oldest file first.

    Each new file under the table's path is a delivery. The path is given as a glob (a
    one-character class around its last letter), which lets a table stored as a single
    Parquet file be streamed as well as a folder of files. The schema is taken from the
    files present now, since a stream cannot infer one as it starts.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
