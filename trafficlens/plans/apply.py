"""The trained classifier put to use: unknown devices, label upkeep, explanations, drift.

These jobs load the model that training stored for the input and never train on their own account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.text import key_prefix
from trafficlens.operators.bayes import contributions, nb_predict
from trafficlens.operators.features import tokenize
from trafficlens.plans.daily import DAY, prepare_by_call_date
from trafficlens.plans.score import test_tokens
from trafficlens.plans.setup import matched_rows, matched_sessions, prepared_store, unmatched_rows
from trafficlens.plans.train import stored_model, test_rows
from trafficlens.schema import LABEL

# Two weeks of call dates whose class mix is compared, and the change in a share that counts.
WINDOWS = (("2026-10-01", "2026-10-07"), ("2026-10-08", "2026-10-14"))
CHANGE_PERCENT = 20


def classify_unmatched_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the class of every subscriber seen on a device that the labelled catalog does not know."""
    store = prepared_store(spark, tables_dir)
    rows = unmatched_rows(store)
    predictions = nb_predict(test_tokens(rows), stored_model(spark, tables_dir))
    devices = rows.select("imsi", "imei").distinct()
    return store.replace(devices.join(predictions, "imsi").select("imsi", "imei", "prediction", "loglik"), "unmatched_predictions")


def suggest_tac_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A label for each device model missing from the labelled catalog: what most of its subscribers look like."""
    users = classify_unmatched_subscribers(spark, tables_dir).select(key_prefix("imei", 8).alias("imei_8"), "imsi", "prediction").distinct()
    votes = users.groupBy("imei_8", "prediction").agg(F.count("*").alias("agreeing"))
    best = votes.groupBy("imei_8").agg(F.sum("agreeing").alias("subscribers"), F.min(F.struct(
        (-F.col("agreeing")).alias("order"), F.col("prediction"), F.col("agreeing"))).alias("best"))
    return best.select("imei_8", F.col("best.prediction").alias("suggested_label"), "subscribers", F.col("best.agreeing").alias("agreeing"),
                       (F.col("best.agreeing") / F.col("subscribers")).alias("share"))


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each token of a held-out subscriber speaks for the predicted class over the runner-up."""
    found = contributions(test_tokens(test_rows(matched_sessions(spark, tables_dir))), stored_model(spark, tables_dir))
    order = Window.partitionBy("imsi").orderBy(F.desc("contribution"), "token")
    return found.select("imsi", "prediction", "runner_up", "token", "contribution", F.row_number().over(order).alias("rank"))


def prediction_drift_by_tac(spark: SparkSession, tables_dir: str, windows=WINDOWS, percent: int = CHANGE_PERCENT) -> DataFrame:
    """Per device model, the share of subscribers predicted M2M in two windows of call dates, and whether it changed.

    Both windows are scored with the same model. Shares are compared as fractions of whole numbers.
    """
    window = None
    for i, (first, last) in enumerate(windows, 1):
        inside = F.col(DAY).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        window = F.when(inside, i) if window is None else window.when(inside, i)
    rows = prepare_by_call_date(spark, tables_dir).withColumn("window", window).where("window IS NOT NULL")
    predictions = nb_predict(tokenize(rows, ["window", "imsi"]).distinct().withColumn("doc", F.struct("window", "imsi")),
                             stored_model(spark, tables_dir), doc="doc")
    users = rows.select("window", "imsi", "imeitac").distinct().join(
        predictions.select("doc.window", "doc.imsi", "prediction"), ["window", "imsi"])
    counts = users.groupBy("imeitac").agg(*[column for i in (1, 2) for column in (
        F.count_if(F.col("window") == i).alias(f"subscribers_{i}"),
        F.count_if((F.col("window") == i) & (F.col("prediction") == "M2M")).alias(f"m2m_{i}"))])
    n1, m1, n2, m2 = (F.col(c).cast("decimal(18,0)") for c in ("subscribers_1", "m2m_1", "subscribers_2", "m2m_2"))
    share = {i: F.when(F.col(f"subscribers_{i}") > 0, F.col(f"m2m_{i}") / F.col(f"subscribers_{i}")).alias(f"share_{i}") for i in (1, 2)}
    return counts.select("imeitac", "subscribers_1", "m2m_1", share[1], "subscribers_2", "m2m_2", share[2],
                         ((n1 > 0) & (n2 > 0) & (F.abs(m1 * n2 - m2 * n1) * 100 >= n1 * n2 * percent)).alias("changed"))


def plan_3g_shutdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device model and class: connections, and how many of them use a device never seen on 4G.

    A connection is a subscriber on a device. Its class is each label that the catalog has for the
    device's model, and the prediction for its subscriber where the catalog does not know the model.
    """
    store = prepared_store(spark, tables_dir)
    predicted = classify_unmatched_subscribers(spark, tables_dir).select(
        "imsi", "imei", key_prefix("imei", 8).alias("tac"), F.col("prediction").alias(LABEL), F.lit("model").alias("source"))
    known = matched_rows(store).select("imsi", "imei", F.col("imeitac").alias("tac"), LABEL, F.lit("catalog").alias("source")).distinct()
    devices = known.unionByName(predicted).groupBy("imei", "tac", LABEL, "source").agg(F.count("*").alias("n"))
    # A device counts as seen on 4G whoever used it there.
    networks = matched_rows(store).select("imei", "product").unionByName(unmatched_rows(store).select("imei", "product"))
    seen = networks.groupBy("imei").agg(F.bool_or(F.col("product") == "4G").alias("on_4g"))
    return devices.join(seen, "imei").groupBy("tac", LABEL, "source").agg(
        F.sum("n").alias("connections"), F.sum(F.when(F.col("on_4g"), 0).otherwise(F.col("n"))).alias("only_3g")).select(
        "tac", LABEL, "source", "connections", "only_3g", (F.col("only_3g") / F.col("connections")).alias("share"))
