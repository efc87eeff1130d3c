"""Session features as tokens, and TF-IDF weights per subscriber document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.text import clean_token, raw_token
from trafficlens.schema import FEATURES


def unpivot_features(df: DataFrame, keep: Sequence[str], features: Sequence[str] = FEATURES,
                     attribute: str = "attribute", value: str = "value") -> DataFrame:
    """Eight feature columns to ``(attribute, value)`` rows, one per feature, NULL values kept.

    All features are read as text first, since an unpivot needs one value type.
    """
    cast = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in features])
    return cast.unpivot(list(keep), list(features), attribute, value)


def tokenize(df: DataFrame, keep: Sequence[str], features: Sequence[str] = FEATURES,
             kind: str = "clean", token: str = "token", width: int = 40) -> DataFrame:
    """One row per non-NULL feature value: ``attribute-value`` as a raw or clean token.

    ``clean`` replaces the value's first space with '_' and cuts the token to ``width``
    characters; ``raw`` keeps the value as it is. The unpivot and the token expression run
    in the same generated stage as the scan.
    """
    long = unpivot_features(df, keep, features)
    if kind == "clean":
        expr = clean_token(F.col("attribute"), F.col("value"), width)
    elif kind == "raw":
        expr = raw_token(F.col("attribute"), F.col("value"))
    else:
        raise ValueError(f"unknown token kind {kind!r}")
    return long.select(*keep, expr.alias(token)).filter(F.col(token).isNotNull())


def token_counts(tokens: DataFrame, keys: Sequence[str], token: str = "token") -> DataFrame:
    """Occurrences per key and token. Map-side partial aggregation keeps a hot key cheap."""
    return tokens.groupBy(*keys, token).agg(F.count(F.lit(1)).alias("count"))


def term_frequency(tokens: DataFrame, doc: str = "imsi", term: str = "token",
                   counted: bool = False) -> DataFrame:
    """``(doc, term, count, tf)``: occurrences and their share of the document's tokens.

    Repeated tokens count. With ``counted`` the input already has a ``count`` column per
    (doc, term) or finer key, and those counts are summed. They are distributed by document
    once, which serves the sums, the totals and later joins by document.
    """
    if counted:
        pairs = tokens.repartition(doc).groupBy(doc, term).agg(F.sum("count").cast("bigint").alias("count"))
    else:
        pairs = tokens.groupBy(doc, term).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(doc))
    return pairs.select(F.col(doc), F.col(term).alias("term"), "count",
                        (F.col("count") / total).cast("double").alias("tf"))


def inverse_document_frequency(tf_rows: DataFrame, doc: str = "imsi", term: str = "term") -> DataFrame:
    """``(term, idf)`` with idf = ln(N / df): N documents, df of them containing the term.

    N is a scalar subquery, so no cross join is planned; df comes from a grouped count,
    which combines map-side even for a term present in every document.
    """
    n_docs = tf_rows.select(F.count_distinct(doc)).scalar()
    df_t = tf_rows.groupBy(term).agg(F.count(F.lit(1)).alias("_df"))
    return df_t.select(term, F.log(n_docs / F.col("_df")).alias("idf"))


def tf_idf(tf_rows: DataFrame, doc: str = "imsi", term: str = "term", idf: DataFrame | None = None) -> DataFrame:
    """``(doc, term, tf, idf, tf_idf)`` from term-frequency rows.

    Without ``idf`` the weights are computed from ``tf_rows`` themselves; with it (a
    ``(term, idf)`` table, such as the training IDF) terms without an idf are dropped.
    """
    weights = idf if idf is not None else inverse_document_frequency(tf_rows, doc, term)
    joined = tf_rows.join(weights, term, "inner")
    return joined.select(doc, term, "tf", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf"))
