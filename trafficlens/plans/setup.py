"""Set-up job: label the catalog, stack both feeds, and match sessions by longest IMEI prefix.

The whole job is one lazy plan: the traffic is scanned once per feed with the id filter
and the column projection pushed into the Parquet reader, the features are cut to fixed
width in the same generated stage, and matching uses broadcast joins against the
(size-checked) labelled catalog. Matched and unmatched sessions leave that one pass
together, as two partitions of one table.

Training, scoring and evaluation read the stored sessions of their input. They run set-up
only where that input, its files compared by size and time of change, has none yet.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.text import is_present
from trafficlens.operators.broadcast import broadcast_if_small, is_small
from trafficlens.operators.matching import longest_prefix_join, match_tiers, prefix_join, prefix_unmatched
from trafficlens.operators.ordering import number_rows
from trafficlens.operators.prepare import labelled_catalog, sessions, union_feeds, with_label, with_prefixes
from trafficlens.schema import (
    FEATURES,
    FEED_TABLES,
    LABEL,
    MATCHED_COLUMNS,
    PREFIX_LENGTHS,
    SESSION_COLUMNS,
    UNMATCHED_TIER,
    tier_tag,
)
from trafficlens.sources.store import TableStore
from trafficlens.sources.tables import input_version, read_feeds, read_table

FEED_READ_COLUMNS = ("imsi", "imei") + FEATURES

INPUTS = ("device_catalog", *FEED_TABLES.values())
SESSIONS = "sessions"


@dataclass
class SetupOutputs:
    catalog_with_label: DataFrame
    matching_catalog: DataFrame
    sessions: DataFrame  # every session once per matching line, or once without any
    matched: DataFrame
    unmatched: DataFrame
    dealt: bool = False  # whether ``sessions`` come distributed by subscriber already

    @classmethod
    def of_sessions(cls, catalog: DataFrame, outcomes: DataFrame) -> SetupOutputs:
        """Outputs for sessions that have been matched to ``catalog`` already."""
        found = F.col("imei_match").isNotNull()
        return cls(with_label(catalog), labelled_catalog(catalog), outcomes, outcomes.where(found),
                   outcomes.where(~found).select(*SESSION_COLUMNS))


def prepare(catalog: DataFrame, feeds: Mapping[str, DataFrame], buckets: int | None = None) -> SetupOutputs:
    """All set-up outputs as lazy DataFrames.

    With ``buckets``, all sessions are distributed by subscriber into that many for storing. Where
    the catalog can be broadcast this comes first, as sessions are narrow until they carry its columns.
    """
    matching = labelled_catalog(catalog)
    s = sessions(feeds)
    dealt = buckets is not None and is_small(matching)
    # The IMEI's prefixes are taken after the shuffle, as the IMEI says it all.
    moved = with_prefixes(s.drop(*[f"imei_{n}" for n in PREFIX_LENGTHS]).hint("rebalance", buckets, "imsi")) if dealt else s
    outcomes = longest_prefix_join(moved, matching, keep_unmatched=True).select(*MATCHED_COLUMNS)
    matched = longest_prefix_join(s, matching).select(*MATCHED_COLUMNS)
    unmatched = prefix_unmatched(s, matching).select(*SESSION_COLUMNS)
    return SetupOutputs(with_label(catalog), matching, outcomes, matched, unmatched, dealt)


def read_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The device catalog and both feeds, projected to what set-up reads."""
    catalog = read_table(spark, tables_dir, "device_catalog")
    feeds = read_feeds(spark, tables_dir, FEED_READ_COLUMNS)
    return catalog, feeds


def prepared(spark: SparkSession, tables_dir: str) -> SetupOutputs:
    catalog, feeds = read_inputs(spark, tables_dir)
    return prepare(catalog, feeds)


def run_setup(spark: SparkSession, tables_dir: str, store: TableStore,
              buckets: int | None = None) -> dict[str, DataFrame]:
    """Store the labelled catalog, the matching catalog, matched and unmatched sessions.

    Each table is replaced whole, so a rerun leaves one copy. Sessions are stored bucketed by
    subscriber for later per-subscriber work, the matched and the unmatched ones apart.
    """
    buckets = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
    # Storing shuffles the sessions anyway, so their scan is not spread by a shuffle of its own.
    feeds = {tag: read_table(spark, tables_dir, table, FEED_READ_COLUMNS) for tag, table in FEED_TABLES.items()}
    return store_setup(prepare(read_table(spark, tables_dir, "device_catalog"), feeds, buckets), store, buckets)


def store_setup(out: SetupOutputs, store: TableStore, buckets: int | None = None) -> dict[str, DataFrame]:
    outcome = F.when(F.col("imei_match").isNull(), "unmatched").otherwise("matched").alias("outcome")
    stored = store.replace(out.sessions.select("*", outcome), SESSIONS, partition_by=["outcome"],
                           bucket_by="imsi", buckets=buckets, dealt=out.dealt)
    return {
        "catalog_with_label": store.replace(out.catalog_with_label, "catalog_with_label"),
        "matching_catalog": store.replace(out.matching_catalog, "matching_catalog",
                                          bucket_by="imeitac", buckets=8),
        "matched": stored.where("outcome = 'matched'").select(*MATCHED_COLUMNS),
        "unmatched": stored.where("outcome = 'unmatched'").select(*SESSION_COLUMNS),
    }


def matched_rows(store: TableStore) -> DataFrame:
    """The matched sessions that set-up stored."""
    return store.read_files(SESSIONS).where("outcome = 'matched'").select(*MATCHED_COLUMNS)


def unmatched_rows(store: TableStore) -> DataFrame:
    """The unmatched sessions that set-up stored."""
    return store.read_files(SESSIONS).where("outcome = 'unmatched'").select(*SESSION_COLUMNS)


def input_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """Where jobs keep what they derive from the catalog and feeds as they are now, for later jobs."""
    return TableStore.for_job(spark, f"inputs/{input_version(spark, tables_dir, INPUTS)}")


def prepared_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """The input's store with its sessions in it; runs set-up if no earlier job has."""
    store = input_store(spark, tables_dir)
    if not store.exists(SESSIONS):
        run_setup(spark, tables_dir, store)
    return store


def matched_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input's matched sessions as stored."""
    return matched_rows(prepared_store(spark, tables_dir))


# -- jobs over a folder of input tables --------------------------------------------------

def prepare_labelled_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run set-up, storing every output, and return the matched sessions as stored."""
    return run_setup(spark, tables_dir, input_store(spark, tables_dir))["matched"]


def prepare_unmatched_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sessions whose IMEI matches no labelled catalog line at 8, 7 or 6 characters."""
    return prepared(spark, tables_dir).unmatched


def stage_labelled_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the catalog with its resolved label and the matching catalog; return the latter."""
    store = TableStore.for_job(spark, "catalog_staging")
    out = prepared(spark, tables_dir)
    store.replace(out.catalog_with_label, "catalog_with_label")
    return store.replace(out.matching_catalog, "matching_catalog", bucket_by="imeitac", buckets=8)


def match_prefix_tier(spark: SparkSession, tables_dir: str, length: int = 8) -> DataFrame:
    """One matching round at one prefix length: every session and labelled line pair."""
    catalog, _ = read_inputs(spark, tables_dir)
    joined = prefix_join(sessions_of(spark, tables_dir), labelled_catalog(catalog), length=length)
    return joined.select("imsi", "imei", "product", "imeitac", LABEL, "imei_match")


def sessions_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid shaped sessions of both feeds."""
    _, feeds = read_inputs(spark, tables_dir)
    return sessions(feeds)


def remove_matched_sessions(spark: SparkSession, tables_dir: str, length: int = 8) -> DataFrame:
    """Sessions left for the next round after removing every IMEI matched at ``length``.

    A session's IMEI is matched at a length exactly when its own prefix is a labelled TAC,
    so the removal is an anti join of each session's prefix to the (size-checked,
    broadcast) distinct TACs, with no shuffle of the traffic.
    """
    catalog, _ = read_inputs(spark, tables_dir)
    keys = broadcast_if_small(labelled_catalog(catalog).select(F.col("imeitac").alias("_tac")).distinct())
    s = sessions_of(spark, tables_dir)
    return s.join(keys, F.col(f"imei_{length}") == F.col("_tac"), "left_anti").select("imsi", "imei", "product")


def match_longest_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions joined to the labelled lines of their longest matching prefix."""
    return prepared(spark, tables_dir).matched.select("imsi", "imei", "product", "imeitac", LABEL, "imei_match")


def match_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched rows per network and tier, unmatched sessions per network; all combinations."""
    out = prepared(spark, tables_dir)
    tier = F.coalesce("imei_match", F.lit(UNMATCHED_TIER)).alias("tier")
    counts = out.sessions.select("product", tier, "imsi", "imei").groupBy("product", "tier").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("imsi", "imei").alias("sessions"))
    tiers = [tier_tag(n) for n in PREFIX_LENGTHS] + [UNMATCHED_TIER]
    grid = spark.createDataFrame([(p, t) for p in ("3G", "4G") for t in tiers], "product string, tier string")
    joined = grid.join(counts, ["product", "tier"], "left")
    return joined.select("product", "tier", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                         F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"))


def matched_device_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched IMEI: its TAC, tier, valid sessions before fan-out and catalog lines."""
    catalog, _ = read_inputs(spark, tables_dir)
    lines = labelled_catalog(catalog).groupBy("imeitac").agg(F.count(F.lit(1)).alias("lines"))
    tagged = match_tiers(sessions_of(spark, tables_dir).select("imei"), labelled_catalog(catalog))
    per_device = (tagged.filter(F.col("imeitac").isNotNull())
                  .groupBy("imei", "imeitac", "imei_match").agg(F.count(F.lit(1)).alias("sessions")))
    return per_device.join(lines, "imeitac", "inner").select(
        "imei", "imeitac", "imei_match", F.col("sessions").cast("bigint"), F.col("lines").cast("bigint"))


def unmatched_tac_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched valid sessions per 8-character IMEI prefix."""
    un = prepared(spark, tables_dir).unmatched
    return un.groupBy("imei_8").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("imsi").alias("subscribers"),
        F.count_distinct("imei").alias("devices"))


def subscriber_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers whose matched rows carry two or more labels."""
    m = prepared(spark, tables_dir).matched
    per = m.groupBy("imsi").agg(
        F.sort_array(F.collect_set(LABEL)).alias("labels"), F.count_distinct("imei").alias("devices"),
        F.count(F.lit(1)).alias("rows"))
    return per.filter(F.size("labels") >= 2).select("imsi", "labels", F.col("devices").cast("bigint"),
                                                    F.col("rows").cast("bigint"))


def replace_matched_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the matched sessions as the table ``matched_sessions``, replacing any earlier copy atomically."""
    store = TableStore.for_job(spark, "matched_table")
    matched = store.replace(prepared(spark, tables_dir).matched, "matched_sessions")
    store.publish("matched_sessions")
    return matched


def bucket_sessions_by_imsi(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Store matched sessions bucketed by subscriber and return the stored table."""
    store = TableStore.for_job(spark, "bucketed_sessions")
    m = prepared(spark, tables_dir).matched.select("imsi", "imei", LABEL, "imei_match", "product")
    return store.replace(m, "sessions_by_imsi", bucket_by="imsi", buckets=buckets)


def number_sessions_by_imsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number matched sessions 1..n in subscriber order; store them bucketed by subscriber."""
    m = prepared(spark, tables_dir).matched
    numbered = number_rows(m, ["imsi", "imei", "product", "imeitac"], name="recno")
    store = TableStore.for_job(spark, "numbered_sessions")
    return store.replace(numbered.select("recno", *MATCHED_COLUMNS), "numbered_sessions", bucket_by="imsi")


def match_rate_by_call_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog coverage per network and call date: valid sessions by winning prefix tier.

    Each valid session (imsi and imei present) counts once, in the tier of its longest
    IMEI prefix found among the labelled catalog's TACs, or as unmatched. ``match_rate`` is
    the matched share. The tiers are found before any fan-out to catalog lines, and the
    counts are one map-side combined aggregation over (product, call_start_dt).
    """
    catalog = read_table(spark, tables_dir, "device_catalog")
    feeds = read_feeds(spark, tables_dir, ("imsi", "imei", "call_start_dt"))
    valid = union_feeds(feeds, shape=False).filter(is_present("imsi") & is_present("imei"))
    tiers = match_tiers(valid.select("product", "call_start_dt", "imei"), labelled_catalog(catalog))
    tier = F.col("imei_match")
    counts = tiers.groupBy("product", "call_start_dt").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(tier == F.lit(tier_tag(n))).alias(f"matched_{n}") for n in PREFIX_LENGTHS],
        F.count_if(tier.isNull()).alias("unmatched"))
    return counts.select(
        "product", "call_start_dt", "sessions", *[f"matched_{n}" for n in PREFIX_LENGTHS], "unmatched",
        ((F.col("sessions") - F.col("unmatched")) / F.col("sessions")).alias("match_rate"))
