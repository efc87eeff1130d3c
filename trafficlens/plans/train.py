"""Training job: tokens of the training split, TF-IDF weights, the naive Bayes model, reports.

Tokens are counted once per (subscriber, label, token); TF-IDF and naive Bayes both start
from those counts, so the eight-fold token expansion is aggregated map-side right after
the scan and never shuffled row by row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.bayes import nb_train, presence_counts
from trafficlens.operators.features import inverse_document_frequency, term_frequency, tf_idf, token_counts, tokenize
from trafficlens.operators.repeat import repeat_rows
from trafficlens.operators.reports import top_weight_rows, wordcloud_json, wordcloud_rows
from trafficlens.operators.split import split_by_key
from trafficlens.plans.setup import input_store, matched_rows, matched_sessions, prepared_store, run_setup
from trafficlens.schema import LABEL
from trafficlens.sources.store import TableStore, add_report, materialize

DOC_KEYS = ("imsi", LABEL)


@dataclass
class TrainOutputs:
    counts: DataFrame          # (imsi, m2m_or_human, token, count)
    term_frequency: DataFrame  # (imsi, term, count, tf)
    nb_counts: DataFrame       # (token, category, doc_count, class_docs)
    model: DataFrame           # (token, category, doc_count, class_docs, prob, prior, log_absent)
    sessions: DataFrame        # (imsi, imei, m2m_or_human, sessions): training rows per device and label

    @cached_property
    def weights(self) -> DataFrame:
        """``(imsi, term, tf, idf, tf_idf)``; the terms' idf is stored when they are first asked for."""
        return weighted(self.term_frequency.drop("count"))


def weighted(tf: DataFrame) -> DataFrame:
    """TF-IDF rows of a split. Its idf is stored first: Spark then sees how small it is and
    broadcasts it, so the rows stay distributed by subscriber."""
    return tf_idf(tf, idf=materialize(inverse_document_frequency(tf), "idf"))


def training_rows(matched: DataFrame, modulus: int = 5, holdout: int = 0) -> DataFrame:
    return split_by_key(matched, "imsi", modulus, holdout)[0]


def test_rows(matched: DataFrame, modulus: int = 5, holdout: int = 0) -> DataFrame:
    return split_by_key(matched, "imsi", modulus, holdout)[1]


def session_multiplicity(rows: DataFrame) -> DataFrame:
    """Matched rows per (imsi, imei, label): the fan-out a weight-to-session join would make."""
    return rows.groupBy("imsi", "imei", LABEL).agg(F.count(F.lit(1)).alias("sessions"))


def train(train_rows: DataFrame, alpha: float = 1.0, kind: str = "clean",
          counts: DataFrame | None = None) -> TrainOutputs:
    """All training outputs from the training split's matched rows.

    The token counts feed both branches and the model's small scalar subqueries, so they
    are written once to the session's checkpoint folder (which also cuts the lineage back
    to the traffic scan) unless the caller passes stored counts.
    """
    if counts is None:
        counts = materialize(token_counts(tokenize(train_rows, ["imsi", LABEL], kind=kind), DOC_KEYS),
                             "train_token_counts")
    tf = term_frequency(counts, "imsi", "token", counted=True)
    nb = presence_counts(counts.select("imsi", LABEL, "token"), "imsi", "token", LABEL)
    model = nb_train(nb, alpha)
    return TrainOutputs(counts, tf, nb, model, session_multiplicity(train_rows))


def weights_per_session(weights: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each weight row repeated once per training matched row of its subscriber.

    Joins the weights to per-device session counts rather than to the sessions, then
    expands; a subscriber with many sessions is expanded in chunks across tasks.
    """
    return per_session(weights.join(sessions, "imsi", "inner"))


def per_session(counted: DataFrame) -> DataFrame:
    """The stored table of weights with a ``sessions`` count, each row repeated that many times."""
    return repeat_rows(counted, "sessions", ["imsi", "term"]).select("imsi", "term", "tf", "idf", "tf_idf", "imei", LABEL)


def weights_per_device(weights: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each weight row once per distinct (imei, label) of its subscriber's training rows."""
    return weights.join(sessions.drop("sessions"), "imsi", "inner").select(
        "imsi", "term", "tf", "idf", "tf_idf", "imei", LABEL)


def top_rows(out: TrainOutputs, k: int = 20) -> DataFrame:
    """Top ``k`` session-weighted rows per report label, without materialising the fan-out."""
    candidates = out.weights.join(out.sessions, "imsi", "inner")
    return top_weight_rows(candidates, k=k, multiplicity="sessions")


def run_training(spark: SparkSession, matched: DataFrame, store: TableStore, alpha: float = 1.0,
                 weights: bool = True, run: str | None = None) -> dict[str, DataFrame]:
    """Store the token counts and the model; with ``weights``, also the TF-IDF tables and
    the word-cloud report rows.

    The token counts are stored first and every later table reads them back, which cuts
    the lineage to the traffic scan. Weights joined to sessions are stored once per device
    and label with the number of sessions; :func:`per_session` repeats them when they are read.
    """
    rows = training_rows(matched)
    counts = store.replace(token_counts(tokenize(rows, ["imsi", LABEL]), DOC_KEYS), variant("train_token_counts"))
    out = train(rows, alpha, counts=counts)
    stored = {"counts": counts, "model": store.replace(out.model, variant("nb_model", alpha=alpha))}
    if not weights:
        return stored
    stored["weights"] = store.replace(out.weights, "train_tfidf")
    out.weights = stored["weights"]
    stored["weights_sessions"] = store.replace(out.weights.join(out.sessions, "imsi"), "train_tfidf_sessions")
    clouds = wordcloud_rows(spark, top_weight_rows(stored["weights_sessions"], multiplicity="sessions"))
    stored["wordclouds"] = clouds
    add_report(wordcloud_json(clouds), "wordclouds", run)
    return stored


# -- jobs over a folder of input tables --------------------------------------------------

def variant(table: str, kind: str = "clean", alpha: float = 1.0) -> str:
    """The name of a stored training table; other tokens or smoothing than usual are part of it."""
    return table + ("" if kind == "clean" else f"_{kind}") + ("" if alpha == 1.0 else f"_alpha_{alpha:g}")


def _split_tokens(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    from trafficlens.operators.split import split_label

    m = matched_sessions(spark, tables_dir).withColumn("split", split_label("imsi")).filter(F.col("split").isNotNull())
    return tokenize(m, ["imsi", "imei", LABEL, "split"], kind=kind)


def _trained(spark: SparkSession, tables_dir: str, alpha: float = 1.0, kind: str = "clean") -> TrainOutputs:
    """Training outputs over the input's stored sessions and token counts."""
    return train(training_rows(matched_sessions(spark, tables_dir)), alpha, kind, stored_counts(spark, tables_dir, kind))


def stored_counts(spark: SparkSession, tables_dir: str, kind: str = "clean") -> DataFrame:
    """Occurrences per (subscriber, label, token) of the training split, counted once per input."""
    store, name = prepared_store(spark, tables_dir), variant("train_token_counts", kind)
    if store.exists(name):
        return store.read(name)
    return store.replace(token_counts(tokenize(training_rows(matched_rows(store)), ["imsi", LABEL], kind=kind), DOC_KEYS), name)


def training_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct (subscriber, label, token) rows of the training split."""
    return stored_counts(spark, tables_dir).select("imsi", LABEL, "token")


def stored_model(spark: SparkSession, tables_dir: str, alpha: float = 1.0, kind: str = "clean") -> DataFrame:
    """The naive Bayes model that training stored for this input; trained now if none was.

    Models are looked up by the state of the input's files, so one never serves another input.
    """
    store, name = input_store(spark, tables_dir), variant("nb_model", kind, alpha)
    return store.read(name) if store.exists(name) else store.replace(_trained(spark, tables_dir, alpha, kind).model, name)


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matched subscriber with its split; non-numeric subscriber numbers get none."""
    from trafficlens.operators.split import split_label

    m = matched_sessions(spark, tables_dir).select("imsi").distinct()
    return m.select("imsi", split_label("imsi").alias("split")).filter(F.col("split").isNotNull())


def unpivot_session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows as (attribute, value) rows, eight per row, NULL values kept."""
    from trafficlens.operators.features import unpivot_features

    return unpivot_features(training_rows(matched_sessions(spark, tables_dir)), ["imsi", "imei", LABEL])


def raw_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ``attribute-value`` tokens of both splits."""
    return _split_tokens(spark, tables_dir, "raw").select("imsi", "imei", LABEL, "split", "token")


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tokens of both splits: first space made '_', cut to 40 characters."""
    return _split_tokens(spark, tables_dir, "clean").select("imsi", "imei", LABEL, "split", "token")


def term_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequency of each clean token in each training subscriber's document."""
    return _trained(spark, tables_dir).term_frequency


def subscriber_document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of training subscribers with at least one token (the IDF's N)."""
    counts = _trained(spark, tables_dir).counts
    return counts.agg(F.count_distinct("imsi").cast("bigint").alias("documents"))


def tfidf_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight per training subscriber and clean token."""
    return _trained(spark, tables_dir).weights


def _test_tf(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = test_rows(matched_sessions(spark, tables_dir))
    counts = token_counts(tokenize(rows, ["imsi"]), ["imsi"])
    return term_frequency(counts, "imsi", "token", counted=True).drop("count")


def tfidf_test_recomputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of test subscribers with the IDF taken from the test split alone."""
    return weighted(_test_tf(spark, tables_dir))


def tfidf_test_train_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of test subscribers weighted by the training IDF; unseen terms dropped."""
    idf = _trained(spark, tables_dir).weights.select("term", "idf").distinct()
    return tf_idf(_test_tf(spark, tables_dir), idf=idf)


def attach_labels_to_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training weights once per distinct device and label of the subscriber."""
    out = _trained(spark, tables_dir)
    return weights_per_device(out.weights, out.sessions)


def nb_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per class containing each clean training token."""
    return _trained(spark, tables_dir).nb_counts


def nb_model(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """The Bernoulli naive Bayes model over clean tokens."""
    return _trained(spark, tables_dir, alpha).model.select("token", "category", "prob", "prior", "log_absent")


def nb_model_raw_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The naive Bayes model over raw tokens."""
    return _trained(spark, tables_dir, kind="raw").model.select("token", "category", "prob", "prior", "log_absent")


def train_nb_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run set-up and the whole training job, storing its tables; return the model table."""
    store = input_store(spark, tables_dir)
    run_setup(spark, tables_dir, store)
    stored = run_training(spark, matched_rows(store), store)
    return stored["model"].select("token", "category", "doc_count", "class_docs", "prob", "prior")


def train_tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the weights per subscriber, and per device with a session count; one row per training session."""
    out = _trained(spark, tables_dir)
    store = input_store(spark, tables_dir)
    weights = store.replace(out.weights, "train_tfidf")
    return per_session(store.replace(weights.join(out.sessions, "imsi"), "train_tfidf_sessions"))


def train_wordcloud_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two word-cloud rows, each also appended as JSON text to the report table."""
    clouds = wordcloud_rows(spark, top_rows(_trained(spark, tables_dir)))
    add_report(wordcloud_json(clouds), "wordclouds")
    return clouds


def top_label_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` session-weighted training rows per report label, terms may repeat."""
    return top_rows(_trained(spark, tables_dir), k)


def top_label_terms_distinct(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` distinct terms per report label by their largest weight."""
    from trafficlens.operators.reports import top_distinct_terms

    out = _trained(spark, tables_dir)
    return top_distinct_terms(out.weights, out.sessions, k=k)
