"""Misuse of SIM cards: groups of subscribers that share devices, and machine SIMs in phones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators.components import connected_components
from trafficlens.operators.prepare import union_feeds
from trafficlens.plans.feeds import deduplicated_feeds
from trafficlens.plans.setup import matched_sessions
from trafficlens.schema import LABEL
from trafficlens.sources.store import materialize
from trafficlens.sources.tables import read_feeds


def has_real_ids() -> Column:
    """True for rows that name a subscriber and a whole device id; placeholders and cut-off ids do neither."""
    return F.col("imsi").rlike(r"^[0-9]+\z") & F.col("imei").rlike(r"^[0-9]{15,16}\z")


def shared_device_groups(sessions: DataFrame) -> DataFrame:
    """``(imsi, group_id, subscribers, devices)`` for subscribers linked by devices, directly or through others.

    A device is the first 14 digits of its ``imei``; what follows is a check digit or a software
    version. Each of its subscribers is linked to one of them, so a device that very many used gives
    as many links, not all pairs. Subscribers that share no device are left out.
    """
    # The hash before the number spreads the order of nodes, which keeps the number of rounds low.
    user = F.struct(F.xxhash64("imsi").alias("hash"), F.col("imsi"))
    uses = materialize(sessions.where(has_real_ids()).select(F.substring("imei", 1, 14).alias("device"), user.alias("user"))
                       .distinct(), "device_uses")
    devices = materialize(uses.groupBy("device").agg(F.min("user").alias("hub"), F.count("*").alias("users")), "devices")
    links = uses.join(devices.where("users > 1"), "device").select(F.col("user").alias("a"), F.col("hub").alias("b"))
    roots = connected_components(links)
    groups = roots.groupBy("root").agg(F.min("node.imsi").alias("group_id"), F.count("*").alias("subscribers"))
    counts = devices.join(roots, F.col("hub") == F.col("node")).groupBy("root").agg(F.count("*").alias("devices"))
    return roots.join(groups.join(counts, "root"), "root").select("node.imsi", "group_id", "subscribers", "devices")


def machine_sims_in_phones(records: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per series of sessions on personal devices that directly follows a machine session.

    ``records`` has one row per session; ``devices`` has ``(imei, machine)`` for devices known to be
    a machine or personal. Sessions on others are ignored. Of each subscriber's sessions in order of
    time, those between two machine sessions form a series, which the number of machine sessions so
    far identifies.
    """
    at = F.struct("call_start_ts", "product", "xdr_id")
    so_far = Window.partitionBy("imsi").orderBy("call_start_ts", "product", "xdr_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = records.where(has_real_ids()).select("imsi", "imei", "product", "xdr_id", "call_start_ts").join(devices, "imei")
    numbered = known.withColumn("machines", F.count_if("machine").over(so_far)).where("machines > 0")
    personal = ~F.col("machine")
    series = numbered.groupBy("imsi", "machines").agg(
        F.max(F.when(F.col("machine"), F.col("imei"))).alias("from_imei"),
        F.min(F.when(personal, F.struct(at.alias("at"), F.col("imei")))).alias("first"),
        F.max(F.when(personal, F.col("call_start_ts"))).alias("last_at"),
        F.count_if(personal).alias("sessions"))
    return series.where("sessions > 0").select(
        "imsi", "first.at.product", "first.at.xdr_id", "from_imei", F.col("first.imei").alias("to_imei"),
        F.col("first.at.call_start_ts").alias("started_at"), "last_at", "sessions")


# -- jobs over a folder of input tables --------------------------------------------------

def link_shared_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of subscribers linked by shared devices, to uncover SIM boxes and cards passed around."""
    return shared_device_groups(union_feeds(read_feeds(spark, tables_dir, ("imsi", "imei")), shape=False))


def detect_moved_machine_sims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SIM cards that worked in a machine and then turn up in a person's device, with when and for how long.

    The labelled catalog says what a device is; one with labels of both kinds, or without, counts as neither.
    """
    labels = matched_sessions(spark, tables_dir).groupBy("imei").agg(F.min(LABEL).alias("low"), F.max(LABEL).alias("high"))
    devices = labels.where("low = high AND low IN ('M2M', 'Human')").select("imei", (F.col("low") == "M2M").alias("machine"))
    return machine_sims_in_phones(deduplicated_feeds(spark, tables_dir), devices)
