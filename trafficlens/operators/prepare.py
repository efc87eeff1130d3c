"""Catalog labelling and feed shaping: filters, projections and the tagged union."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.labels import resolve_label
from trafficlens.functions.text import fixed_width, is_present, key_prefix
from trafficlens.schema import CATALOG_COLUMNS, FEATURES, LABEL, PREFIX_LENGTHS, SESSION_COLUMNS


def keep_nonempty(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows whose given columns are all neither NULL nor ''. Pushed down to the scan."""
    cond = reduce(lambda a, b: a & b, [is_present(c) for c in columns])
    return df.filter(cond)


def with_label(catalog: DataFrame, name: str = LABEL) -> DataFrame:
    """All catalog lines with the resolved class label appended."""
    return catalog.select(*CATALOG_COLUMNS, resolve_label().alias(name))


def labelled_catalog(catalog: DataFrame, name: str = LABEL) -> DataFrame:
    """Catalog lines whose resolved label is neither NULL nor '' (the matching catalog)."""
    return keep_nonempty(with_label(catalog, name), [name])


def with_prefixes(df: DataFrame, key: str = "imei", lengths: Sequence[int] = PREFIX_LENGTHS) -> DataFrame:
    """Append ``<key>_<n>``: the first n characters of the key, for each length."""
    return df.select("*", *[key_prefix(key, n).alias(f"{key}_{n}") for n in lengths])


def shape_feed(feed: DataFrame, product: str, features: Sequence[str] = FEATURES,
               width: int = 20, keep: Sequence[str] = ()) -> DataFrame:
    """Valid rows of one feed as the 14 session columns, tagged with the network, and the columns in ``keep``.

    Valid means imsi and imei are both neither NULL nor ''. Features become fixed-width
    text; the IMEI prefixes are derived once here and reused by every matching tier.
    """
    valid = keep_nonempty(feed, ["imsi", "imei"])
    return valid.select(
        "imsi",
        "imei",
        *[key_prefix("imei", n).alias(f"imei_{n}") for n in PREFIX_LENGTHS],
        *[fixed_width(c, width).alias(c) for c in features],
        F.lit(product).alias("product"),
        *keep,
    )


def union_feeds(feeds: Mapping[str, DataFrame], shape=True, keep: Sequence[str] = ()) -> DataFrame:
    """Stack the feeds, keeping duplicates; shaped into session columns unless ``shape`` is False."""
    parts = [shape_feed(df, tag, keep=keep) if shape else df.withColumn("product", F.lit(tag))
             for tag, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def sessions(feeds: Mapping[str, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Valid, shaped sessions of all feeds (the 14 session columns, and those in ``keep``)."""
    return union_feeds(feeds, keep=keep).select(*SESSION_COLUMNS, *keep)


def on_date(df: DataFrame, day, column: str = "call_start_dt") -> DataFrame:
    """Rows of one call date; a partition filter when the table is stored by date."""
    return df.filter(F.col(column) == F.lit(day).cast("date"))


def invalid_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Feed rows set-up rejects, with the reason: 'imsi' when it is missing, else 'imei'."""
    parts = []
    for tag, df in feeds.items():
        bad = df.filter(~(is_present("imsi") & is_present("imei")))
        parts.append(bad.select(
            F.col("xdr_id"), F.lit(tag).alias("product"), "imsi", "imei",
            F.when(~is_present("imsi"), F.lit("imsi")).otherwise(F.lit("imei")).alias("reason"),
        ))
    return reduce(lambda a, b: a.unionByName(b), parts)


def valid_rows(feeds: Mapping[str, DataFrame], columns: Sequence[str] = ("xdr_id", "imsi", "imei")) -> DataFrame:
    """Valid rows of all feeds, projected, with the network tag."""
    parts = [keep_nonempty(df, ["imsi", "imei"]).select(*columns, F.lit(tag).alias("product"))
             for tag, df in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def first_deliveries(feed: DataFrame, key: str = "xdr_id", arrival: str = "load_ts") -> DataFrame:
    """One row per record id: its first delivery (smallest arrival time).

    ``min_by`` over a struct is decomposable, so Spark combines map-side and a record
    delivered many times never gathers its copies in one place.
    """
    others = [c for c in feed.columns if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(arrival)).alias("_first")
    return feed.groupBy(key).agg(best).select(key, *[F.col(f"_first.{c}").alias(c) for c in others])
