"""Matching traffic again after a catalog delivery, for the devices that the delivery can touch.

A delivery changes the lines of the TACs it names and no others. A device's match can only change
if one of the device's prefixes is such a TAC. All other sessions are taken over as they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.text import key_prefix
from trafficlens.operators.broadcast import broadcast_if_small
from trafficlens.operators.matching import longest_prefix_join, match_tiers
from trafficlens.operators.prepare import labelled_catalog, sessions
from trafficlens.plans.catalog import merge_delivery, parsed_delivery
from trafficlens.plans.setup import SESSIONS, SetupOutputs, prepared_store, read_inputs, store_setup
from trafficlens.schema import LABEL, MATCHED_COLUMNS, PREFIX_LENGTHS
from trafficlens.sources.store import TableStore, materialize


def touched_devices(devices: DataFrame, tacs: DataFrame) -> DataFrame:
    """The distinct ``imei`` of which some prefix is among ``tacs`` (``imeitac``)."""
    prefixes = devices.select("imei").distinct().select(
        "imei", F.explode(F.array_distinct(F.array(*[key_prefix("imei", n) for n in PREFIX_LENGTHS]))).alias("imeitac"))
    return prefixes.join(tacs.select("imeitac").distinct(), "imeitac", "left_semi").select("imei").distinct()


def device_matches(devices: DataFrame, catalog: DataFrame, name: str) -> DataFrame:
    """Each device with the TAC it matches (NULL if none) and that TAC's distinct labels, sorted."""
    lines = labelled_catalog(catalog)
    labels = lines.groupBy("imeitac").agg(F.sort_array(F.collect_set(LABEL)).alias("labels"))
    return match_tiers(devices, lines).join(labels, "imeitac", "left").select(
        "imei", F.col("imeitac").alias(f"{name}_imeitac"),
        F.coalesce("labels", F.array().cast("array<string>")).alias(f"{name}_labels"))


def changed_matches(counted: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Devices (``imei, sessions``) whose TAC or labels differ between two catalogs, with both matches."""
    devices = counted.select("imei")
    joined = counted.join(device_matches(devices, old, "old"), "imei").join(device_matches(devices, new, "new"), "imei")
    same = F.col("old_imeitac").eqNullSafe(F.col("new_imeitac")) & (F.col("old_labels") == F.col("new_labels"))
    return joined.where(~same).select("imei", "old_imeitac", "old_labels", "new_imeitac", "new_labels", "sessions")


def rematch_after_catalog_delivery(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Apply the delivery, replace the catalog and the sessions, and list the devices whose match changed.

    The delivery is the ';'-delimited file at ``path``, or without it the table of delivered lines.
    Lines that do not load are stored apart with their numbers.
    """
    store = TableStore.for_job(spark, "catalog_rematch")
    loaded, rejected = parsed_delivery(spark, tables_dir, path)
    store.replace(rejected, "delivery_rejects")
    old, feeds = read_inputs(spark, tables_dir)
    new = store.replace(merge_delivery(old, loaded), "staged_catalog")

    stored = prepared_store(spark, tables_dir).read_files(SESSIONS)
    devices = materialize(touched_devices(stored, loaded), "touched-devices")
    touched = materialize(sessions(feeds).join(broadcast_if_small(devices), "imei", "left_semi"), "touched-sessions")

    again = longest_prefix_join(touched, labelled_catalog(new), keep_unmatched=True).select(*MATCHED_COLUMNS)
    others = stored.select(*MATCHED_COLUMNS).join(broadcast_if_small(devices), "imei", "left_anti")
    store_setup(SetupOutputs.of_sessions(new, others.select(*MATCHED_COLUMNS).unionByName(again)), store)
    counted = touched.groupBy("imei").agg(F.count("*").alias("sessions"))
    return store.replace(changed_matches(counted, old, new), "changed_matches")
