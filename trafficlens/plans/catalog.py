"""Jobs over the device catalog and catalog deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.labels import resolve_label
from trafficlens.functions.text import is_present
from trafficlens.operators.prepare import labelled_catalog
from trafficlens.schema import CATALOG_COLUMNS, FALLBACK_LABEL, LABEL, PREFERRED_LABEL
from trafficlens.sources.delimited import load_delimited, load_delimited_lines
from trafficlens.sources.store import TableStore
from trafficlens.sources.tables import read_table


def resolve_catalog_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog line's TAC, both raw labels and the resolved label."""
    catalog = read_table(spark, tables_dir, "device_catalog", ("imeitac", PREFERRED_LABEL, FALLBACK_LABEL))
    return catalog.select("imeitac", PREFERRED_LABEL, FALLBACK_LABEL, resolve_label().alias(LABEL))


def filter_labelled_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines whose resolved label is neither NULL nor ''."""
    return labelled_catalog(read_table(spark, tables_dir, "device_catalog")).select("imeitac", LABEL)


def parsed_delivery(spark: SparkSession, tables_dir: str, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejected)`` lines of the delivery file at ``path``, or of the table of delivered lines."""
    return load_delimited(spark, path) if path else load_delimited_lines(read_table(spark, tables_dir, "catalog_file"))


def load_catalog_file(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load the delivery: store its loaded lines and, apart, its rejected lines."""
    loaded, rejected = parsed_delivery(spark, tables_dir, path)
    store = TableStore.for_job(spark, "catalog_delivery")
    store.replace(rejected, "delivery_rejects")
    return store.replace(loaded, "delivery_staged")


def catalog_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery lines that do not load, with their line numbers, stored as a quarantine table."""
    store = TableStore.for_job(spark, "catalog_delivery")
    return store.replace(parsed_delivery(spark, tables_dir)[1], "delivery_rejects")


def merge_delivery(catalog: DataFrame, delivery: DataFrame) -> DataFrame:
    """A delivered TAC replaces all its old lines; other TACs keep theirs.

    The anti join is keyed on the distinct delivered TACs, so applying the same delivery
    again gives the same catalog.
    """
    delivered = delivery.filter(F.col("imeitac").isNotNull()).select(*CATALOG_COLUMNS)
    kept = catalog.join(delivered.select("imeitac").distinct(), "imeitac", "left_anti")
    return kept.select(*CATALOG_COLUMNS).unionByName(delivered)


def upsert_catalog_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivery into the staged catalog and replace it atomically.

    The staged catalog starts as the stored device catalog; rejected delivery lines are
    kept apart with their line numbers.
    """
    store = TableStore.for_job(spark, "catalog_upsert")
    loaded, rejected = parsed_delivery(spark, tables_dir)
    store.replace(rejected, "delivery_rejects")
    current = read_table(spark, tables_dir, "device_catalog")
    return store.replace(merge_delivery(current, loaded), "staged_catalog")


def _label_summary(lines: DataFrame, prefix: str) -> DataFrame:
    label = resolve_label()
    counted = F.when(is_present(label), label)
    return lines.groupBy("imeitac").agg(
        F.count(F.lit(1)).alias(f"{prefix}_lines"),
        F.sort_array(F.collect_set(counted)).alias(f"{prefix}_labels"))


def catalog_delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered TAC: old and new line counts and labels, and the kind of change."""
    loaded, _ = parsed_delivery(spark, tables_dir)
    new = _label_summary(loaded.filter(F.col("imeitac").isNotNull()), "new")
    catalog = read_table(spark, tables_dir, "device_catalog", ("imeitac", PREFERRED_LABEL, FALLBACK_LABEL))
    old_lines = catalog.join(new.select("imeitac"), "imeitac", "left_semi")
    old = _label_summary(old_lines, "old")
    joined = new.join(old, "imeitac", "left")
    old_count = F.coalesce(F.col("old_lines"), F.lit(0)).cast("bigint")
    old_labels = F.coalesce(F.col("old_labels"), F.array().cast("array<string>"))
    change = (F.when(old_count == 0, F.lit("insert"))
              .when(old_labels != F.col("new_labels"), F.lit("label_change"))
              .otherwise(F.lit("update")))
    return joined.select("imeitac", old_count.alias("old_lines"), F.col("new_lines").cast("bigint"),
                         old_labels.alias("old_labels"), "new_labels", change.alias("change"))


def catalog_tac_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TACs with two or more labelled lines and the distinct labels they resolve to."""
    lines = labelled_catalog(read_table(spark, tables_dir, "device_catalog"))
    per_tac = lines.groupBy("imeitac").agg(
        F.count(F.lit(1)).alias("lines"), F.sort_array(F.collect_set(LABEL)).alias("labels"))
    return per_tac.filter(F.col("lines") >= 2).select(
        "imeitac", F.col("lines").cast("bigint"), "labels", (F.size("labels") > 1).alias("conflict"))
