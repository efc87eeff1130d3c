"""Scoring job: predict each held-out subscriber and list it beside its devices and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.bayes import nb_predict
from trafficlens.operators.features import tokenize
from trafficlens.operators.reports import table_descriptor
from trafficlens.plans.setup import matched_rows, matched_sessions, prepared_store, unmatched_rows
from trafficlens.plans.train import stored_model, test_rows, top_rows, train, training_rows
from trafficlens.schema import LABEL
from trafficlens.sources.store import TableStore, add_report

RESULT_TABLE = "subscriber_predictions"


def test_tokens(rows: DataFrame, kind: str = "clean") -> DataFrame:
    """Distinct (imsi, token) of the test rows: a document is the set of its tokens."""
    return tokenize(rows, ["imsi"], kind=kind).distinct()


def subscriber_devices(rows: DataFrame) -> DataFrame:
    """Distinct (imsi, imei, label) triples of the given rows."""
    return rows.select("imsi", "imei", LABEL).distinct()


def attach_predictions(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rows (sessions or devices) with their subscriber's prediction and score."""
    return rows.join(predictions, "imsi", "inner").select(
        "imsi", "prediction", "loglik", "imei", LABEL)


def score(matched: DataFrame, model: DataFrame, kind: str = "clean") -> tuple[DataFrame, DataFrame]:
    """``(predictions, result)``: one prediction per test subscriber, and the result rows."""
    rows = test_rows(matched)
    predictions = nb_predict(test_tokens(rows, kind), model)
    return predictions, attach_predictions(subscriber_devices(rows), predictions)


def run_scoring(spark: SparkSession, matched: DataFrame, model: DataFrame, store: TableStore,
                result_table: str = RESULT_TABLE, title: str = "Predicted Results",
                run: str | None = None) -> dict[str, DataFrame]:
    """Store test tokens, predictions and the result table, then register the result table."""
    rows = test_rows(matched)
    tokens = store.replace(test_tokens(rows), "test_tokens")
    predictions = store.replace(nb_predict(tokens, model), "nb_predictions")
    result = store.replace(attach_predictions(subscriber_devices(rows), predictions), result_table)
    store.publish(result_table)
    descriptor = table_descriptor(spark, result_table, title)
    add_report(descriptor, "scoring", run)
    return {"tokens": tokens, "predictions": predictions, "result": result, "descriptor": descriptor}


def score_held_out_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score with the input's stored sessions and model, storing every table; the result rows.

    Set-up and training run first where this input has not been through them.
    """
    store = prepared_store(spark, tables_dir)
    return run_scoring(spark, matched_rows(store), stored_model(spark, tables_dir), store)["result"]


# -- jobs over a folder of input tables --------------------------------------------------

def nb_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best class and score per test subscriber; the prediction table is stored."""
    matched = matched_sessions(spark, tables_dir)
    predictions = nb_predict(test_tokens(test_rows(matched)), stored_model(spark, tables_dir))
    return TableStore.for_job(spark, "prediction").replace(predictions, "nb_predictions")


def nb_class_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every class score per test subscriber with its rank."""
    from trafficlens.operators.bayes import nb_class_scores

    matched = matched_sessions(spark, tables_dir)
    scores = nb_class_scores(test_tokens(test_rows(matched)), stored_model(spark, tables_dir))
    return scores.select("imsi", "category", "loglik", F.col("rank").cast("int"))


def session_predictions(matched: DataFrame, model: DataFrame, kind: str = "clean") -> DataFrame:
    """Each test matched row beside its subscriber's prediction and score."""
    rows = test_rows(matched)
    predictions = nb_predict(test_tokens(rows, kind), model)
    return rows.select("imsi", "imei", LABEL).join(predictions, "imsi", "inner").select(
        "imsi", "imei", LABEL, "prediction", "loglik")


def predictions_per_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction beside every test session, repeats and catalog fan-out kept."""
    matched = matched_sessions(spark, tables_dir)
    return session_predictions(matched, stored_model(spark, tables_dir))


def device_mean_loglik(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session-weighted mean score per device, true label and prediction."""
    per_session = predictions_per_session(spark, tables_dir)
    return per_session.groupBy("imei", LABEL, "prediction").agg(F.avg("loglik").alias("loglik"))


def subscriber_tac_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (imsi, imeitac) pairs of the held-out split."""
    return test_rows(matched_sessions(spark, tables_dir)).select("imsi", "imeitac").distinct()


def subscriber_device_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (imsi, imei, label) triples of the held-out split."""
    return subscriber_devices(test_rows(matched_sessions(spark, tables_dir)))


def publish_result_descriptor(spark: SparkSession, tables_dir: str, result_table: str = RESULT_TABLE,
                              title: str = "Predicted Results", where: str = "") -> DataFrame:
    """Store the scoring result under ``result_table`` and append its display descriptor."""
    store = TableStore.for_job(spark, "publish")
    matched = matched_sessions(spark, tables_dir)
    store.replace(score(matched, stored_model(spark, tables_dir))[1], result_table)
    store.publish(result_table)
    descriptor = table_descriptor(spark, result_table, title, where)
    add_report(descriptor, "descriptor")
    return descriptor


def append_report_rows(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Append the word clouds and the result descriptor to a new report table ``runs`` times."""
    import uuid

    from trafficlens.operators.reports import wordcloud_json, wordcloud_rows

    store = TableStore.for_job(spark, "report_rows")
    table = f"reports_{uuid.uuid4().hex[:12]}"
    matched = matched_sessions(spark, tables_dir)
    clouds = wordcloud_json(wordcloud_rows(spark, top_rows(train(training_rows(matched)))))
    descriptor = table_descriptor(spark, RESULT_TABLE)
    report = None
    for _ in range(runs):
        store.append(clouds, table)
        report = store.append(descriptor, table)
    return report


def classify_sessions_raw_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-token variant: store splits, tokens, model and predictions; per-session result."""
    store = TableStore.for_job(spark, "raw_tokens")
    matched = matched_sessions(spark, tables_dir)
    train_rows = store.replace(training_rows(matched), "train_sessions")
    held_out = store.replace(test_rows(matched), "test_sessions")
    store.replace(tokenize(train_rows, ["imsi", "imei", LABEL], kind="raw"), "train_raw_tokens")
    tokens = store.replace(tokenize(held_out, ["imsi"], kind="raw").distinct(), "test_raw_tokens")
    model = store.replace(train(train_rows, kind="raw").model, "nb_model_raw")
    predictions = store.replace(nb_predict(tokens, model), "nb_predictions_raw")
    return held_out.select("imsi", "imei", LABEL).join(predictions, "imsi", "inner").select(
        "imsi", "imei", LABEL, "prediction", "loglik")
