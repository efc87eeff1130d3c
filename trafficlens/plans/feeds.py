"""Jobs over the raw traffic feeds: projections, validation, deduplication and monitoring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.text import fixed_width, is_present, key_prefix
from trafficlens.operators.ordering import cap_rows
from trafficlens.operators.prepare import (
    first_deliveries,
    invalid_rows,
    keep_nonempty,
    on_date,
    sessions,
    shape_feed,
    valid_rows,
)
from trafficlens.schema import FEATURES, FEED_TABLES, PREFIX_LENGTHS
from trafficlens.sources.store import TableStore, table_statistics
from trafficlens.sources.tables import read_feeds, read_table

FEED_COLUMNS = ("xdr_id", "imsi", "imei", "call_start_ts", "call_start_dt") + FEATURES + ("load_ts",)

# Default day of the daily filter.
DEFAULT_DAY = "2026-10-05"

# Default cap on valid sessions per feed.
DEFAULT_CAP = 10_000_000


def _union(parts):
    return reduce(lambda a, b: a.unionByName(b), parts)


def scan_feed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3G feed projected to the ids and the eight features, values as stored."""
    return read_table(spark, tables_dir, "feed_3g", ("imsi", "imei") + FEATURES)


def filter_valid_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both feeds whose imsi and imei are present and non-empty."""
    feeds = read_feeds(spark, tables_dir, ("xdr_id", "imsi", "imei"))
    return valid_rows(feeds).select("xdr_id", "product", "imsi", "imei")


def invalid_session_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows rejected for a missing or empty id, stored as a quarantine table."""
    feeds = read_feeds(spark, tables_dir, ("xdr_id", "imsi", "imei"))
    store = TableStore.for_job(spark, "quarantine")
    return store.replace(invalid_rows(feeds), "invalid_sessions")


def shape_feed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 4G feed's valid rows as the 14 session columns."""
    return shape_feed(read_table(spark, tables_dir, "feed_4g"), "4G")


def imei_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IMEI prefixes of every 3G row (no id filter)."""
    feed = read_table(spark, tables_dir, "feed_3g", ("xdr_id", "imei"))
    return feed.select("xdr_id", "imei", *[key_prefix("imei", n).alias(f"imei_{n}") for n in PREFIX_LENGTHS])


def fixed_width_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight features of every 3G row as text of at most 20 characters."""
    feed = read_table(spark, tables_dir, "feed_3g", ("xdr_id",) + FEATURES)
    return feed.select("xdr_id", *[fixed_width(c).alias(c) for c in FEATURES])


def union_tagged_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid shaped sessions of both feeds, tagged '3G' and '4G', duplicates kept."""
    return sessions(read_feeds(spark, tables_dir, ("imsi", "imei") + FEATURES))


def filter_call_date(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """3G rows of one call date, judged by call_start_dt only, before any id filter."""
    return on_date(read_table(spark, tables_dir, "feed_3g", FEED_COLUMNS), day)


def cap_feed_rows(spark: SparkSession, tables_dir: str, n: int = DEFAULT_CAP) -> DataFrame:
    """At most ``n`` valid rows per feed, the same rows every time."""
    feeds = read_feeds(spark, tables_dir, ("xdr_id", "imsi", "imei"))
    parts = [cap_rows(keep_nonempty(df, ["imsi", "imei"]), n).withColumn("product", F.lit(tag))
             for tag, df in feeds.items()]
    return _union(parts)


def deduplicated_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery of every record of both feeds, with the network tag."""
    feeds = read_feeds(spark, tables_dir, FEED_COLUMNS)
    parts = [first_deliveries(df).select(F.lit(tag).alias("product"), *FEED_COLUMNS)
             for tag, df in feeds.items()]
    return _union(parts)


def dedup_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and return one row per (product, xdr_id): its earliest delivery."""
    store = TableStore.for_job(spark, "dedup")
    stored = store.replace(deduplicated_feeds(spark, tables_dir), "session_records", partition_by=["product"])
    return stored.select("product", *FEED_COLUMNS)


def late_session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network and call date: late arrivals, the largest delay and repeated records."""
    feeds = read_feeds(spark, tables_dir, ("xdr_id", "call_start_ts", "call_start_dt", "load_ts"))
    parts = []
    for tag, df in feeds.items():
        per_record = df.groupBy("xdr_id").agg(
            F.min_by(F.struct("call_start_ts", "call_start_dt", "load_ts"), "load_ts").alias("f"),
            F.count(F.lit(1)).alias("deliveries"))
        parts.append(per_record.select(
            F.lit(tag).alias("product"), F.col("f.call_start_dt").alias("call_start_dt"),
            ((F.unix_micros(F.col("f.load_ts")) - F.unix_micros(F.col("f.call_start_ts"))) / 1e6).alias("delay"),
            "deliveries"))
    records = _union(parts)
    return records.groupBy("product", "call_start_dt").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("delay") > 3600).alias("late_1h"),
        F.count_if(F.col("delay") > 86400).alias("late_24h"),
        F.max("delay").cast("double").alias("max_delay_s"),
        F.count_if(F.col("deliveries") > 1).alias("repeated"),
    )


def feed_column_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of both feeds, stored."""
    parts = [table_statistics(read_table(spark, tables_dir, table), table)
             for table in FEED_TABLES.values()]
    store = TableStore.for_job(spark, "statistics")
    return store.replace(_union(parts), "feed_statistics")


def feed_id_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network: rows with missing, empty or malformed subscriber and device ids."""
    feeds = read_feeds(spark, tables_dir, ("imsi", "imei"))
    parts = []
    for tag, df in feeds.items():
        imsi, imei = F.col("imsi"), F.col("imei")
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(imsi.isNull()).alias("imsi_null"),
            F.count_if(imsi == "").alias("imsi_empty"),
            F.count_if((imsi != "") & ~imsi.rlike(r"^[0-9]+\z")).alias("imsi_not_digits"),
            F.count_if(imei.isNull()).alias("imei_null"),
            F.count_if(imei == "").alias("imei_empty"),
            F.count_if((imei != "") & ~imei.rlike(r"^[0-9]{15}\z")).alias("imei_not_15"),
            F.count_if(~(is_present("imsi") & is_present("imei"))).alias("invalid"),
        ).select(F.lit(tag).alias("product"), "*"))
    return _union(parts)


def _valid_sessions(spark: SparkSession, tables_dir: str, columns=("imsi", "imei")) -> DataFrame:
    return valid_rows(read_feeds(spark, tables_dir, columns), columns)


def top_subscribers_by_sessions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest subscribers per network, with their share of its valid sessions.

    Counts are combined map-side; the per-network top-k window keeps ``k`` rows per task
    before its shuffle, and the network totals (one row each) join the ``2k`` survivors.
    """
    valid = _valid_sessions(spark, tables_dir)
    per_imsi = valid.groupBy("product", "imsi").agg(F.count(F.lit(1)).alias("sessions"))
    w = Window.partitionBy("product").orderBy(F.col("sessions").desc(), F.col("imsi").asc())
    top = per_imsi.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    totals = valid.groupBy("product").agg(F.count(F.lit(1)).alias("_total"))
    return top.join(totals, "product", "inner").select(
        "product", F.col("rank").cast("bigint"), "imsi", "sessions",
        (F.col("sessions") / F.col("_total")).cast("double").alias("share"))


def approx_daily_subscribers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact sessions and HyperLogLog++ distinct subscribers per network and call date."""
    valid = _valid_sessions(spark, tables_dir, ("imsi", "imei", "call_start_dt"))
    return valid.groupBy("product", "call_start_dt").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("imsi", rsd).cast("bigint").alias("subscribers"))


def approx_sessions_per_subscriber(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per network: subscribers, the busiest subscriber's sessions and approximate quantiles."""
    valid = _valid_sessions(spark, tables_dir)
    per_imsi = valid.groupBy("product", "imsi").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_imsi.groupBy("product").agg(
        F.count(F.lit(1)).alias("subscribers"), F.max("n").alias("max_sessions"), q.alias("_q"),
    ).select("product", "subscribers", "max_sessions",
             F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
             F.col("_q")[2].cast("bigint").alias("p99"))
