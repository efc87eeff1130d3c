"""Stored models, models compared in one pass, and explained predictions, on rows made up for the tests."""
import random

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from trafficlens.operators.bayes import (
    Variant,
    contributions,
    counts_without_fold,
    nb_class_scores,
    nb_counts,
    nb_predict,
    nb_train,
    predict_variants,
)
from trafficlens.plans import score, setup, train
from trafficlens.schema import FEED_TABLES


@pytest.fixture(scope="module")
def tokens(spark):
    draw = random.Random(5)
    rows = [(f"s{d}", draw.choice(["Human", "M2M", " M2M"]), f"{draw.choice('fgh')}-{draw.randrange(6)}", d % 3) for d in range(60) for _ in range(5)]
    return spark.createDataFrame(rows, "imsi string, m2m_or_human string, token string, fold int").distinct().cache()


def test_counts_without_a_fold_are_those_of_the_other_folds(spark, tokens):
    found = counts_without_fold(tokens, "fold", 3)
    for fold in range(3):
        want = nb_counts(tokens.where(F.col("fold") != fold))
        assertDataFrameEqual(found.where(F.col("fold") == fold).drop("fold"), want)


def test_variants_agree_with_models_trained_apart(spark, tokens):
    presence = tokens.select("imsi", "m2m_or_human", "token").distinct()
    docs = spark.createDataFrame([("a", "f-1"), ("a", "g-2"), ("b", "h-3"), ("c", "unseen-1"), ("c", "f-5")], "imsi string, token string")
    variants = [Variant("plain"), Variant("smooth", alpha=5.0), Variant("no f", left_out="f"), Variant("no h", left_out="h")]
    found = {(r.variant, r.imsi): (r.prediction, r.loglik) for r in predict_variants(presence, docs, variants).collect()}
    assert len(found) == 12
    for v in variants:
        kept = presence.where(~F.col("token").startswith(f"{v.left_out}-"))
        for r in nb_predict(docs, nb_train(nb_counts(kept), v.alpha)).collect():
            if v.left_out != "f" or r.imsi != "a":
                assert found[v.name, r.imsi] == (r.prediction, pytest.approx(r.loglik, abs=1e-9))


def test_contributions_add_up_to_the_difference_of_scores(spark, tokens):
    model = nb_train(nb_counts(tokens))
    docs = tokens.select("imsi", "token")
    base = {r.category: r.b for r in model.groupBy("category").agg((F.log(F.first("prior")) + F.sum("log_absent")).alias("b")).collect()}
    scores = {(r.imsi, r["rank"]): r.loglik for r in nb_class_scores(docs, model).collect()}
    parts = contributions(docs, model).groupBy("imsi", "prediction", "runner_up").agg(F.sum("contribution").alias("s")).collect()
    assert len(parts) == 60
    for r in parts:
        assert r.s + base[r.prediction] - base[r.runner_up] == pytest.approx(scores[r.imsi, 1] - scores[r.imsi, 2], abs=1e-7)


def test_model_of_one_class_explains_nothing(spark, tokens):
    one = tokens.withColumn("m2m_or_human", F.lit("Human"))
    assert contributions(one.select("imsi", "token"), nb_train(nb_counts(one))).isEmpty()


def test_scoring_loads_the_stored_model_of_its_own_input(spark, small_dir, tmp_path, monkeypatch):
    train.stored_model(spark, small_dir)
    monkeypatch.setattr(train, "nb_train", lambda *_, **__: pytest.fail("trained again"))
    assert score.score_held_out_subscribers(spark, small_dir).count() > 0
    # The same tables with a row less are another input, which has no model yet.
    for name in ("device_catalog", *FEED_TABLES.values()):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.limit(table.count() - 1).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert setup.input_store(spark, str(tmp_path)).root != setup.input_store(spark, small_dir).root
    with pytest.raises(pytest.fail.Exception, match="trained again"):
        train.stored_model(spark, str(tmp_path))


def test_one_pass_over_the_feeds_finds_both_outcomes(spark, small_dir):
    plan = setup.prepared(spark, small_dir).sessions._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "gi_xdr_url_host" in line for line in plan.splitlines()) == len(FEED_TABLES)
