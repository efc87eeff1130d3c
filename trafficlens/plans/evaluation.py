"""Evaluating the naive Bayes classifier: confusion matrix, class metrics, folds, smoothing, features.

Jobs that compare models train all of them in one plan over the distinct (subscriber, label,
token) rows. A fold's model counts all documents less the fold's own; models that differ in
smoothing or in a feature left out are further sums over the same join. No row is copied per
model, and no Python loop launches one job per model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.text import numeric_remainder
from trafficlens.operators.bayes import (
    Variant,
    counts_without_fold,
    informative_tokens,
    nb_predict,
    nb_train,
    predict_by_size,
    predict_variants,
)
from trafficlens.operators.features import tokenize
from trafficlens.plans.score import score
from trafficlens.plans.setup import matched_sessions, prepared_store
from trafficlens.plans.train import stored_model, test_rows, training_presence
from trafficlens.schema import FEATURES, LABEL
from trafficlens.sources.store import materialize

DEFAULT_ALPHAS = (0.1, 0.5, 1.0, 2.0, 5.0)
MODEL_SIZES = (10, 100, 1_000, 10_000)  # tokens kept in small models


def confusion_matrix(result: DataFrame) -> DataFrame:
    """Result rows and distinct subscribers per (true label, prediction) pair."""
    return result.groupBy(LABEL, "prediction").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("imsi").alias("subscribers"))


def class_metrics(result: DataFrame) -> DataFrame:
    """Per class: support, predicted, hits, precision, recall, F1, and overall accuracy."""
    pairs = result.groupBy(LABEL, "prediction").agg(F.count(F.lit(1)).alias("n"))
    support = pairs.groupBy(F.col(LABEL).alias("class")).agg(F.sum("n").alias("support"))
    predicted = pairs.groupBy(F.col("prediction").alias("class")).agg(F.sum("n").alias("predicted"))
    hits = pairs.filter(F.col(LABEL) == F.col("prediction")).groupBy(F.col(LABEL).alias("class")).agg(
        F.sum("n").alias("hits"))
    accuracy = pairs.select(
        (F.sum(F.when(F.col(LABEL) == F.col("prediction"), F.col("n")).otherwise(0)) / F.sum("n"))).scalar()
    joined = support.join(predicted, "class", "full").join(hits, "class", "left")
    s = F.coalesce(F.col("support"), F.lit(0)).cast("bigint")
    p = F.coalesce(F.col("predicted"), F.lit(0)).cast("bigint")
    h = F.coalesce(F.col("hits"), F.lit(0)).cast("bigint")
    precision = F.when(p > 0, h / p)
    recall = F.when(s > 0, h / s)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    return joined.select("class", s.alias("support"), p.alias("predicted"), h.alias("hits"),
                         precision.cast("double").alias("precision"), recall.cast("double").alias("recall"),
                         f1.cast("double").alias("f1"), accuracy.cast("double").alias("accuracy"))


def _accuracy(result: DataFrame, by: Sequence[str]) -> DataFrame:
    correct = F.count_if(F.col("prediction") == F.col(LABEL))
    return result.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), correct.alias("correct"),
        F.count_distinct("imsi").alias("subscribers"))


def _per_model(result: DataFrame, models: DataFrame, name: str, counts: Sequence[str]) -> DataFrame:
    """Counts and accuracy of each model in ``models``, also of those without a result row."""
    out = models.join(_accuracy(result, [name]), name, "left")
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    return out.select(name, *filled, F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy"))


def out_of_fold_predictions(matched: DataFrame, folds: int = 5, alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """``(rows, predictions)``: matched rows with their subscriber's ``fold``, and a prediction for
    each subscriber by the model that learned from the other folds only."""
    rows = matched.withColumn("fold", numeric_remainder("imsi", folds)).filter(F.col("fold").isNotNull())
    presence = materialize(tokenize(rows, ["imsi", LABEL, "fold"]).distinct(), "presence")
    model = materialize(nb_train(counts_without_fold(presence, "fold", folds), alpha, by=["fold"]), "fold_models")
    return rows, nb_predict(presence.select("fold", "imsi", "token"), model, by=["fold"])


def cross_validation(matched: DataFrame, folds: int = 5, alpha: float = 1.0) -> DataFrame:
    """``(fold, subscribers, rows, correct, accuracy)``: fold f holds out remainder f."""
    rows, predictions = out_of_fold_predictions(matched, folds, alpha)
    result = rows.select("fold", "imsi", "imei", LABEL).distinct().join(predictions, ["fold", "imsi"])
    grid = matched.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    return _per_model(result, grid, "fold", ["subscribers", "rows", "correct"])


def audit_labels(matched: DataFrame, folds: int = 5) -> DataFrame:
    """``(imeitac, m2m_or_human, subscribers, agreeing, suspect)`` for each label of each device model.

    A label is suspect if fewer than half of its subscribers look like it to a model that has not
    seen them.
    """
    rows, predictions = out_of_fold_predictions(matched, folds)
    users = rows.select("imeitac", LABEL, "imsi").distinct().join(predictions.select("imsi", "prediction"), "imsi")
    return users.groupBy("imeitac", LABEL).agg(
        F.count("*").alias("subscribers"), F.count_if(F.col("prediction") == F.col(LABEL)).alias("agreeing")).select(
        "*", (2 * F.col("agreeing") < F.col("subscribers")).alias("suspect"))


def compare_variants(matched: DataFrame, presence: DataFrame, variants: Sequence[Variant], name: str) -> DataFrame:
    """``(<name>, rows, correct, accuracy)`` of the held-out split under each model.

    ``presence`` has the distinct (subscriber, label, token) rows of the training split.
    """
    rows = test_rows(matched)
    predictions = predict_variants(presence, tokenize(rows, ["imsi"]), variants).withColumnRenamed("variant", name)
    result = rows.select("imsi", "imei", LABEL).distinct().join(predictions, "imsi")
    grid = matched.sparkSession.createDataFrame([(v.name,) for v in variants], f"{name} string")
    return _per_model(result, grid, name, ["rows", "correct"])


# -- jobs over a folder of input tables --------------------------------------------------

def _result(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score(matched_sessions(spark, tables_dir), stored_model(spark, tables_dir))[1]


def score_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and subscribers of the scoring result by true and predicted label."""
    return confusion_matrix(_result(spark, tables_dir))


def score_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per class of the scoring result, with accuracy."""
    return class_metrics(_result(spark, tables_dir))


def nb_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold evaluation on the subscriber number modulo 5."""
    return cross_validation(matched_sessions(spark, tables_dir))


def nb_alpha_sweep(spark: SparkSession, tables_dir: str, alphas: Sequence[float] = DEFAULT_ALPHAS) -> DataFrame:
    """Held-out accuracy for several smoothing constants."""
    variants = [Variant(str(a), alpha=float(a)) for a in alphas]
    found = compare_variants(matched_sessions(spark, tables_dir), training_presence(spark, tables_dir), variants, "alpha")
    return found.withColumn("alpha", F.col("alpha").cast("double"))


def nb_feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy with each traffic feature left out in turn, and with none."""
    variants = [Variant("none"), *[Variant(f, left_out=f) for f in FEATURES]]
    return compare_variants(matched_sessions(spark, tables_dir), training_presence(spark, tables_dir), variants, "left_out")


def audit_catalog_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog labels beside what models that never saw the subscribers make of them."""
    return audit_labels(matched_sessions(spark, tables_dir))


def shrink_nb_model(spark: SparkSession, tables_dir: str, sizes: Sequence[int] = MODEL_SIZES) -> DataFrame:
    """Held-out accuracy of the model cut to its most informative tokens, for several sizes.

    Each small model is stored as ``nb_model_top_<size>``, in the form that scoring loads.
    """
    store, matched, model = prepared_store(spark, tables_dir), matched_sessions(spark, tables_dir), stored_model(spark, tables_dir)
    ranks = materialize(informative_tokens(model, max(sizes)), "token_ranks")
    ranked = model.join(F.broadcast(ranks.select("token", "rank")), "token")  # as many rows as the largest size
    for n in sizes:
        store.replace(ranked.where(F.col("rank") <= n).select(model.columns), f"nb_model_top_{n}")
    rows = test_rows(matched)
    result = rows.select("imsi", "imei", LABEL).distinct().join(predict_by_size(tokenize(rows, ["imsi"]), ranked, sizes), "imsi")
    grid = spark.createDataFrame([(n,) for n in sizes], "size long")
    kept = grid.select("size", F.least("size", ranks.select(F.count("*")).scalar()).alias("tokens"))
    return kept.join(_per_model(result, grid, "size", ["rows", "correct"]), "size")
