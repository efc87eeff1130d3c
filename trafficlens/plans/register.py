"""The subscriber register: which class every subscriber held, from when to when.

A date's classes come from the catalog where its labels agree, and else from the stored model. They
are kept by date, so a date can be run again at any time, and the register is drawn from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators.bayes import nb_predict
from trafficlens.operators.features import tokenize
from trafficlens.operators.prepare import sessions
from trafficlens.plans.daily import DAY, prepare_days
from trafficlens.plans.setup import FEED_READ_COLUMNS
from trafficlens.plans.train import stored_model
from trafficlens.schema import LABEL
from trafficlens.sources.store import TableStore
from trafficlens.sources.tables import read_feeds


def daily_classes(traffic: DataFrame, matched: DataFrame, model: DataFrame) -> DataFrame:
    """``(call_start_dt, imsi, m2m_or_human, source)`` for every subscriber with a session on a date.

    The class is the one label that the date's matched sessions carry. Where they carry none or
    several, the model predicts it from all of the date's sessions.
    """
    keys = [DAY, "imsi"]
    # Spark sorts rows to find the least text, so it only gets the distinct labels.
    labels = matched.select(*keys, LABEL).distinct().groupBy(*keys).agg(F.min(LABEL).alias(LABEL), F.count("*").alias("labels"))
    known = labels.where("labels = 1").select(*keys, LABEL, F.lit("catalog").alias("source"))
    unclear = traffic.join(known.select(*keys), keys, "left_anti")
    # The empty token is in no vocabulary; it lets subscribers without any token be scored too.
    tokens = tokenize(unclear, keys).unionByName(unclear.select(*keys, F.lit("").alias("token"))).distinct()
    predicted = nb_predict(tokens.select(F.struct(*keys).alias("doc"), "token"), model, doc="doc")
    return known.unionByName(predicted.select(f"doc.{DAY}", "doc.imsi", F.col("prediction").alias(LABEL),
                                              F.lit("model").alias("source")))


def register_of(classes: DataFrame) -> DataFrame:
    """One row per subscriber and longest series of successive active days with the same class and source."""
    days = Window.partitionBy("imsi").orderBy(DAY)
    held = F.struct(LABEL, "source")
    starts = classes.withColumn("_new", (~held.eqNullSafe(F.lag(held).over(days))).cast("int"))
    series = starts.withColumn("_series", F.sum("_new").over(days)).groupBy("imsi", "_series", LABEL, "source").agg(
        F.min(DAY).alias("valid_from"), F.count("*").alias("active_days"))
    following = F.lead("valid_from").over(Window.partitionBy("imsi").orderBy("valid_from"))
    return series.select("imsi", LABEL, "source", "valid_from", F.date_sub(following, 1).alias("valid_to"), "active_days")


def run_register(spark: SparkSession, tables_dir: str, store: TableStore, days: Sequence[str] | None = None) -> DataFrame:
    """Classify the given dates, or all, and write the register anew; earlier runs of these dates are replaced."""
    matched = prepare_days(spark, tables_dir, store, days)
    wanted = F.col(DAY).isNotNull() if days is None else F.col(DAY).isin(*[F.lit(d).cast("date") for d in days])
    feeds = read_feeds(spark, tables_dir, (*FEED_READ_COLUMNS, DAY))
    traffic = sessions({tag: feed.where(wanted) for tag, feed in feeds.items()}, keep=[DAY])
    classes = daily_classes(traffic, matched.where(wanted), stored_model(spark, tables_dir))
    return store.replace(register_of(store.replace_partitions(classes, "classes_by_date", DAY, days)), "subscriber_register")


def maintain_subscriber_register(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Run one call date, or every date in the feeds, and return the whole register."""
    return run_register(spark, tables_dir, TableStore.for_job(spark, "register", tables_dir), [day] if day else None)
