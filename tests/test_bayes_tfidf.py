import math
import re

import pytest
from pyspark.sql import functions as F

from trafficlens.operators.bayes import nb_class_scores, nb_counts, nb_predict, nb_train
from trafficlens.operators.features import term_frequency, tf_idf

DOCS = [("d1", "Human", "a"), ("d1", "Human", "a"), ("d1", "Human", "b"),
        ("d2", "Human", "a"), ("d3", "M2M", "b"), ("d3", "M2M", "c")]


def tokens(spark, rows=DOCS):
    return spark.createDataFrame(rows, "imsi string, m2m_or_human string, token string")


def test_tfidf_example(spark):
    tf = term_frequency(tokens(spark), "imsi", "token")
    w = {(r.imsi, r.term): r for r in tf_idf(tf.drop("count")).collect()}
    assert w[("d1", "a")].tf == pytest.approx(2 / 3)
    assert w[("d1", "a")].idf == pytest.approx(math.log(3 / 2))
    assert w[("d3", "c")].tf_idf == pytest.approx(0.5 * math.log(3))
    sums = tf.groupBy("imsi").agg(F.sum("tf").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in sums)


def test_model_example_and_duplicates_change_nothing(spark):
    model = {(r.token, r.category): r for r in nb_train(nb_counts(tokens(spark))).collect()}
    assert model[("a", "Human")].prob == pytest.approx(3 / 4)
    assert model[("b", "Human")].prob == pytest.approx(1 / 2)
    assert model[("c", "Human")].prob == pytest.approx(1 / 4)
    assert model[("a", "M2M")].prob == pytest.approx(1 / 3)
    assert model[("c", "M2M")].prob == pytest.approx(2 / 3)
    assert model[("a", "Human")].prior == pytest.approx(2 / 3)
    assert len(model) == 6
    doubled = nb_train(nb_counts(tokens(spark, DOCS * 3))).collect()
    assert sorted(tuple(r) for r in doubled) == sorted(tuple(r) for r in model.values())


def test_predict_examples_and_unseen_tokens(spark):
    model = nb_train(nb_counts(tokens(spark)))
    test = spark.createDataFrame([("t1", "a"), ("t2", "a"), ("t2", "a"), ("t2", "z"), ("t3", "b"), ("t3", "c"),
                                  ("t4", "z")], "imsi string, token string")
    got = {r.imsi: (r.prediction, r.loglik) for r in nb_predict(test, model).collect()}
    assert got["t1"][0] == "Human" and got["t1"][1] == pytest.approx(-1.673976, abs=1e-6)
    assert got["t2"][0] == "Human" and got["t2"][1] == pytest.approx(-1.673976, abs=1e-6)
    assert got["t3"][0] == "M2M" and got["t3"][1] == pytest.approx(-2.315008, abs=1e-6)
    assert got["t4"][0] == "Human" and got["t4"][1] == pytest.approx(-2.772589, abs=1e-6)


def test_class_scores_rank_without_gaps(spark):
    model = nb_train(nb_counts(tokens(spark)))
    test = spark.createDataFrame([("t1", "a"), ("t3", "b"), ("t3", "c")], "imsi string, token string")
    ranks = {}
    for r in nb_class_scores(test, model).collect():
        ranks.setdefault(r.imsi, []).append(r["rank"])
    assert all(sorted(v) == [1, 2] for v in ranks.values())


def test_dense_formula_agrees(spark):
    model_rows = nb_train(nb_counts(tokens(spark))).collect()
    doc = {"b", "c"}
    for cat in ("Human", "M2M"):
        rows = [r for r in model_rows if r.category == cat]
        dense = math.log(rows[0].prior) + sum(math.log(r.prob) if r.token in doc else math.log(1 - r.prob) for r in rows)
        test = spark.createDataFrame([("t", "b"), ("t", "c")], "imsi string, token string")
        got = [r for r in nb_class_scores(test, nb_train(nb_counts(tokens(spark)))).collect() if r.category == cat]
        assert got[0].loglik == pytest.approx(dense, abs=1e-12)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_class_sums_are_not_shuffled_apart_from_their_tokens(spark):
    model = nb_train(nb_counts(tokens(spark)))
    test = spark.createDataFrame([("9", "unseen"), ("8", "a"), ("8", "a")], "imsi string, token string")
    scores = nb_class_scores(test, model)
    assert not re.search(r"Exchange hashpartitioning\(imsi#\d+, category#", plan_of(scores))
    assert {(r.imsi, r.category) for r in scores.collect()} == {(d, r.category) for d in "89" for r in model.select("category").collect()}
