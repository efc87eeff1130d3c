"""Bernoulli naive Bayes over token presence, with Laplace smoothing.

With ``N_c`` documents of class c, ``n(t,c)`` of them containing token t, and the training
vocabulary V::

    p(t,c)      = (n(t,c) + alpha) / (N_c + 2 alpha)        for every t in V, n = 0 included
    prior(c)    = N_c / sum_k N_k
    base(c)     = ln prior(c) + sum_{t in V} ln(1 - p(t,c))
    loglik(d,c) = base(c) + sum_{distinct t in d, t in V} [ln p(t,c) - ln(1 - p(t,c))]

``base(c)`` accounts for every absent token without a documents x vocabulary product, so
scoring costs one join of the documents' distinct tokens to the model. Unseen tokens are
ignored, and a document of only unseen tokens scores ``base(c)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared after rounding to this many places; ties go to the smaller class name.
SCORE_DIGITS = 9


def nb_counts(tokens: DataFrame, doc: str = "imsi", token: str = "token", category: str = "m2m_or_human",
              by: Sequence[str] = ()) -> DataFrame:
    """``(token, category, doc_count, class_docs)``: documents of the class holding the token.

    A document is a distinct ``(doc, category)`` pair, so a subscriber seen with two labels
    is one document per label; a repeated token counts once per document. ``by`` columns
    (such as a fold) train one independent model per value.
    """
    presence = tokens.select(*by, doc, category, token).distinct()
    return presence_counts(presence, doc, token, category, by)


def presence_counts(presence: DataFrame, doc: str = "imsi", token: str = "token",
                    category: str = "m2m_or_human", by: Sequence[str] = ()) -> DataFrame:
    """Counts from distinct ``(by..., doc, category, token)`` presence rows."""
    by = list(by)
    per_token = presence.groupBy(*by, token, category).agg(F.count(F.lit(1)).alias("doc_count"))
    per_class = presence.groupBy(*by, category).agg(F.count_distinct(doc).alias("class_docs"))
    out = per_token.join(per_class, by + [category], "inner")
    return out.select(*by, F.col(token).alias("token"), F.col(category).alias("category"),
                      F.col("doc_count").cast("bigint"), F.col("class_docs").cast("bigint"))


def counts_without_fold(presence: DataFrame, fold: str, folds: int, doc: str = "imsi", token: str = "token",
                        category: str = "m2m_or_human") -> DataFrame:
    """``(fold, token, category, doc_count, class_docs)`` for models that each leave one fold out.

    ``presence`` has distinct ``(doc, category, token)`` rows with the number of their document's
    fold. Every fold's counts are those of all documents less its own, so one pass over the rows
    counts all models and no row is copied.
    """
    def outside(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        counted = rows.groupBy(*keys).agg(F.array(*[F.count_if(F.col(fold) != i) for i in range(folds)]).alias("_n"))
        return counted.select(*keys, F.posexplode("_n").alias(fold, name)).where(F.col(name) > 0)

    per_class = outside(presence.select(fold, doc, category).distinct(), [category], "class_docs")
    return outside(presence, [token, category], "doc_count").join(per_class, [fold, category]).select(
        fold, F.col(token).alias("token"), F.col(category).alias("category"), "doc_count", "class_docs")


@dataclass(frozen=True)
class Variant:
    """A model to compare with others trained on the same tokens."""

    name: str
    alpha: float = 1.0
    left_out: str | None = None  # the feature whose tokens neither train nor score


def predict_variants(presence: DataFrame, doc_tokens: DataFrame, variants: Sequence[Variant], doc: str = "imsi",
                     token: str = "token", category: str = "m2m_or_human") -> DataFrame:
    """``(variant, doc, prediction, loglik)``: each document's best class under each model.

    ``presence`` has the distinct ``(doc, category, token)`` rows to train on. The tokens are counted,
    joined to the documents and shuffled once; every variant is one more sum beside the others.
    """
    feature = F.substring_index(token, "-", 1)

    def uses(v: Variant) -> Column:
        return F.lit(True) if v.left_out is None else feature != v.left_out

    ids = range(len(variants))
    # A document that has tokens of the left-out feature alone does not exist for that variant.
    documents = presence.groupBy(doc, category).agg(*[F.max(uses(v)).alias(f"_d{i}") for i, v in enumerate(variants)])
    classes = documents.groupBy(category).agg(F.array(*[F.count_if(f"_d{i}") for i in ids]).alias("_docs"))
    entries = classes.select(F.collect_list(F.struct(category, "_docs"))).scalar()
    totals = classes.select(F.array(*[F.sum(F.col("_docs")[i]) for i in ids])).scalar()

    seen = presence.groupBy(token, category).agg(F.count("*").alias("_n"))
    grid = seen.select(token).distinct().select(token, F.explode(entries).alias("_c")).select(token, "_c.*")
    grid = grid.join(seen, [token, category], "left")
    n, weights = F.coalesce("_n", F.lit(0)), []
    for i, v in enumerate(variants):
        p = (n + F.lit(v.alpha)) / (F.col("_docs")[i] + F.lit(2 * v.alpha))
        weights += [F.when(uses(v), F.log(p) - F.log1p(-p)).otherwise(0.0).alias(f"_w{i}"),
                    F.when(uses(v), F.log1p(-p)).otherwise(0.0).alias(f"_a{i}")]
    model = grid.select(token, category, "_docs", *weights)

    base = model.groupBy(category).agg(F.array(*[F.log(F.first("_docs")[i]) + F.sum(f"_a{i}") for i in ids]).alias("_base"))
    bases = base.select(F.collect_list(F.struct(category, "_base"))).scalar()
    present = doc_tokens.select(doc, token).distinct()
    sums = present.join(model, token).groupBy(doc, category).agg(F.array(*[F.sum(f"_w{i}") for i in ids]).alias("_sum"))
    scored = present.select(doc).distinct().select(doc, F.explode(bases).alias("_b")).select(doc, "_b.*").join(sums, [doc, category], "left")
    scores = F.array(*[F.struct(F.lit(v.name).alias("variant"), (
        F.col("_base")[i] - F.log(totals[i]) + F.coalesce(F.col("_sum")[i], F.lit(0.0))).alias("loglik")) for i, v in enumerate(variants)])
    best = scored.select(doc, category, F.explode(scores).alias("_s")).select(doc, category, "_s.*").where("loglik IS NOT NULL").groupBy(
        "variant", doc).agg(F.min(F.struct((-F.round("loglik", SCORE_DIGITS)).alias("order"), F.col(category), F.col("loglik"))).alias("_b"))
    return best.select("variant", doc, F.col(f"_b.{category}").alias("prediction"), "_b.loglik")


def _per_group(df: DataFrame, by: list[str], entries: Column, name: str) -> DataFrame:
    """One row per group holding a small array (one entry per class)."""
    return df.groupBy(*by).agg(entries.alias(name))


def nb_train(counts: DataFrame, alpha=1.0, by: Sequence[str] = ()) -> DataFrame:
    """Model table ``(by..., token, category, doc_count, class_docs, prob, prior, log_absent)``.

    One row per vocabulary token and class, including tokens a class never saw. The class
    list (one entry per label) is exploded beside each token: as a scalar subquery when
    there is one model, or joined from a table with one row per group, so no cross join
    is planned. ``alpha`` may be a number or a column (one smoothing constant per group).
    """
    by = list(by)
    classes = counts.select(*by, "category", "class_docs").distinct()
    entries = F.sort_array(F.collect_list(F.struct("category", "class_docs")))
    vocab = counts.select(*by, "token").distinct()
    if by:
        lists = _per_group(classes, by, entries, "_cl").withColumn(
            "_total", F.aggregate("_cl", F.lit(0).cast("bigint"), lambda acc, x: acc + x["class_docs"]))
        grid = vocab.join(lists, by, "inner")
        class_list, total_docs = F.col("_cl"), F.col("_total")
    else:
        grid = vocab
        class_list = classes.select(entries.alias("c")).scalar()
        total_docs = classes.select(F.sum("class_docs")).scalar()
    grid = grid.select(*by, "token", F.explode(class_list).alias("_c"), total_docs.alias("_total")).select(
        *by, "token", F.col("_c.category").alias("category"), F.col("_c.class_docs").alias("class_docs"), "_total")
    seen = counts.select(*by, "token", "category", "doc_count")
    model = grid.join(seen, by + ["token", "category"], "left")
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    n = F.coalesce(F.col("doc_count"), F.lit(0)).cast("bigint")
    prob = (n + a) / (F.col("class_docs") + F.lit(2.0) * a)
    return model.select(
        *by, "token", "category", n.alias("doc_count"), F.col("class_docs").cast("bigint"),
        prob.cast("double").alias("prob"),
        (F.col("class_docs") / F.col("_total")).cast("double").alias("prior"),
        F.log1p(-prob).alias("log_absent"),
    )


def nb_class_scores(doc_tokens: DataFrame, model: DataFrame, doc: str = "imsi", token: str = "token",
                    by: Sequence[str] = ()) -> DataFrame:
    """``(by..., doc, category, loglik, rank)`` for every document and every class of its model.

    ``rank`` is 1 for the best class: highest score rounded to 9 places, then smaller name.
    The distinct tokens are brought together by document once, so that sums, scores and ranks need
    no shuffle of their own. Otherwise every task would send a part of each class's sum for nearly
    every document. A stored model shows Spark its size, and a small one is broadcast to the tokens.
    """
    by = list(by)
    present = doc_tokens.select(*by, doc, F.col(token).alias("token")).distinct().repartition(*by, doc)
    weight = F.struct("category", (F.log("prob") - F.col("log_absent")).alias("_w"))
    weights = model.groupBy(*by, "token").agg(F.collect_list(weight).alias("_weights"))
    base = model.groupBy(*by, "category").agg(
        (F.log(F.first("prior")) + F.sum("log_absent")).alias("base"))
    known = present.join(weights, by + ["token"], "left")
    # An unknown token adds nothing to any class, but keeps a document without known ones.
    entries = F.collect_list(F.struct("category", F.lit(0.0).alias("_w")))
    if by:
        known, nothing = known.join(F.broadcast(_per_group(base, by, entries, "_none")), by), F.col("_none")
    else:
        nothing = base.select(entries).scalar()
    sums = known.select(*by, doc, F.explode(F.coalesce("_weights", nothing)).alias("_c")).groupBy(
        *by, doc, F.col("_c.category").alias("category")).agg(F.sum("_c._w").alias("_s"))
    scored = sums.join(F.broadcast(base), by + ["category"]).select(
        *by, doc, "category", (F.col("base") + F.coalesce(F.col("_s"), F.lit(0.0))).alias("loglik"))
    order = Window.partitionBy(*by, doc).orderBy(F.round("loglik", SCORE_DIGITS).desc(), F.col("category").asc())
    return scored.withColumn("rank", F.row_number().over(order))


def nb_predict(doc_tokens: DataFrame, model: DataFrame, doc: str = "imsi", token: str = "token",
               top_k: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., doc, prediction, loglik)``: the best ``top_k`` classes per document."""
    scores = nb_class_scores(doc_tokens, model, doc, token, by)
    return scores.filter(F.col("rank") <= top_k).select(
        *by, doc, F.col("category").alias("prediction"), "loglik")


def contributions(doc_tokens: DataFrame, model: DataFrame, doc: str = "imsi", token: str = "token") -> DataFrame:
    """``(doc, prediction, runner_up, token, contribution)`` for each known token of each document.

    The contribution is how much the token's presence, instead of its absence, raises the best
    class's score over the second best's. With the base scores of both they add up to the
    difference of their scores. A model of one class gives no rows.
    """
    scores = nb_class_scores(doc_tokens, model, doc, token)
    best = scores.groupBy(doc).agg(F.max(F.when(F.col("rank") == 1, F.col("category"))).alias("prediction"),
                                   F.max(F.when(F.col("rank") == 2, F.col("category"))).alias("runner_up"))
    weight = F.log("prob") - F.col("log_absent")
    weights = model.groupBy("token").agg(F.map_from_entries(F.collect_list(F.struct("category", weight))).alias("_w"))
    present = doc_tokens.select(doc, F.col(token).alias("token")).distinct()
    return present.join(weights, "token").join(best.where("runner_up IS NOT NULL"), doc).select(
        doc, "prediction", "runner_up", "token",
        F.round(F.col("_w")[F.col("prediction")] - F.col("_w")[F.col("runner_up")], SCORE_DIGITS).alias("contribution"))


def informative_tokens(model: DataFrame, n: int) -> DataFrame:
    """``(token, information, rank)``: the ``n`` tokens whose presence says most about the class.

    The information is the mutual information, in nats, of a document's class and the token's
    presence, over the training documents. It is compared after rounding; ties go to the smaller token.
    """
    total = model.select("category", "class_docs").distinct().select(F.sum("class_docs")).scalar()
    counts = model.groupBy("token").agg(F.sum("doc_count").alias("_with"), F.collect_list(F.struct("doc_count", "class_docs")).alias("_c"))
    counts = counts.withColumn("_all", total)

    def term(both: Column, class_docs: Column, token_docs: Column) -> Column:
        return F.when(both > 0, both / F.col("_all") * F.log(both * F.col("_all") / (class_docs * token_docs))).otherwise(0.0)

    information = F.aggregate("_c", F.lit(0.0), lambda acc, c: (
        acc + term(c["doc_count"], c["class_docs"], F.col("_with"))
        + term(c["class_docs"] - c["doc_count"], c["class_docs"], F.col("_all") - F.col("_with"))))
    best = counts.select("token", F.round(information, SCORE_DIGITS).alias("information")).orderBy(F.desc("information"), "token").limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("information"), "token")))


def predict_by_size(doc_tokens: DataFrame, ranked_model: DataFrame, sizes: Sequence[int], doc: str = "imsi") -> DataFrame:
    """``(size, doc, prediction, loglik)``: each document's best class with the first ``size`` tokens as vocabulary.

    ``ranked_model`` has model rows with their token's ``rank``. All sizes are scored in one pass.
    """
    def per_size(value: Column) -> Column:
        return F.array(*[F.sum(F.when(F.col("rank") <= n, value).otherwise(0.0)) for n in sizes])

    base = ranked_model.groupBy("category").agg(F.log(F.first("prior")).alias("_prior"), per_size(F.col("log_absent")).alias("_absent"))
    bases = base.select(F.collect_list(F.struct("category", "_prior", "_absent"))).scalar()
    present = doc_tokens.select(doc, "token").distinct()
    weights = ranked_model.select("token", "category", "rank", (F.log("prob") - F.col("log_absent")).alias("_w"))
    sums = present.join(weights, "token").groupBy(doc, "category").agg(per_size(F.col("_w")).alias("_sum"))
    grid = present.select(doc).distinct().select(doc, F.explode(bases).alias("_b")).select(doc, "_b.*").join(sums, [doc, "category"], "left")
    scores = F.array(*[F.struct(F.lit(n).cast("long").alias("size"), (
        F.col("_prior") + F.col("_absent")[i] + F.coalesce(F.col("_sum")[i], F.lit(0.0))).alias("loglik")) for i, n in enumerate(sizes)])
    best = grid.select(doc, "category", F.explode(scores).alias("_s")).groupBy("_s.size", doc).agg(
        F.min(F.struct((-F.round("_s.loglik", SCORE_DIGITS)).alias("order"), F.col("category"), F.col("_s.loglik").alias("loglik"))).alias("_best"))
    return best.select("size", doc, F.col("_best.category").alias("prediction"), "_best.loglik")
