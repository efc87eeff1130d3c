"""Matching sessions to catalog lines on IMEI prefixes.

The tier of a session depends only on its IMEI, and the catalog is small next to the
traffic, so longest-prefix matching is one pass over the sessions: a left join of each
prefix to the *distinct* labelled TACs, a coalesce from the longest prefix to the
shortest, and one inner join of the winning TAC to the full labelled catalog, which keeps
the fan-out over repeated catalog lines. With the catalog side broadcast the traffic is
never shuffled. A catalog too large for that is matched to the distinct IMEIs, which are few next
to the sessions, and the sessions are shuffled once, to join what their IMEI matched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.text import key_prefix
from trafficlens.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small, is_small
from trafficlens.schema import PREFIX_LENGTHS, tier_tag


def _prefix(df: DataFrame, key: str, n: int):
    name = f"{key}_{n}"
    return F.col(name) if name in df.columns else key_prefix(key, n)


def prefix_join(facts: DataFrame, catalog: DataFrame, key: str = "imei", catalog_key: str = "imeitac",
                length: int = 8, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """One matching round: every (fact, catalog line) pair whose ``length``-prefix equals the TAC.

    Adds ``imei_match`` = '<length>C_MATCH'. Repeated facts and repeated lines multiply.
    """
    side = broadcast_if_small(catalog, max_broadcast_rows)
    joined = facts.join(side, _prefix(facts, key, length) == F.col(catalog_key), "inner")
    return joined.withColumn("imei_match", F.lit(tier_tag(length)))


def remove_matched(facts: DataFrame, matched: DataFrame, key: str = "imei") -> DataFrame:
    """Facts whose key does not occur among the matched rows (a left anti join)."""
    return facts.join(matched.select(key).distinct(), key, "left_anti")


def _tagged(facts: DataFrame, keys: DataFrame, key: str, lengths: Sequence[int]) -> DataFrame:
    """Facts with ``_tac`` (the longest prefix among the distinct TACs ``keys``) and ``_tier`` appended."""
    out = facts
    hits = []
    for n in lengths:
        hit = f"_hit{n}"
        side = keys.select(F.col(keys.columns[0]).alias(hit))
        out = out.join(side, _prefix(facts, key, n) == side[hit], "left")
        hits.append((n, hit))
    tac = F.coalesce(*[F.col(h) for _, h in hits])
    tier = None
    for n, h in hits:
        tier = (F.when(F.col(h).isNotNull(), F.lit(tier_tag(n))) if tier is None
                else tier.when(F.col(h).isNotNull(), F.lit(tier_tag(n))))
    return out.select(*facts.columns, tac.alias("_tac"), tier.alias("_tier"))


def _matched_keys(facts: DataFrame, keys: DataFrame, key: str, lengths: Sequence[int]) -> DataFrame:
    """``_key, _tac, _tier`` of each distinct key of the facts that matches a TAC."""
    distinct = facts.select(F.col(key).alias("_key")).distinct()
    return _tagged(distinct, keys, "_key", lengths).where(F.col("_tac").isNotNull())


def _winning_tac(facts: DataFrame, catalog: DataFrame, key: str, catalog_key: str,
                 lengths: Sequence[int], max_broadcast_rows: int) -> DataFrame:
    """Facts with ``_tac`` (the longest matching labelled TAC) and ``_tier`` appended."""
    keys = catalog.select(catalog_key).distinct()
    if is_small(keys, max_broadcast_rows):
        return _tagged(facts, F.broadcast(keys), key, lengths)
    found = _matched_keys(facts, keys, key, lengths)
    return facts.join(found, F.col(key) == F.col("_key"), "left").select(*facts.columns, "_tac", "_tier")


def longest_prefix_join(facts: DataFrame, catalog: DataFrame, key: str = "imei",
                        catalog_key: str = "imeitac", lengths: Sequence[int] = PREFIX_LENGTHS,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                        keep_unmatched: bool = False) -> DataFrame:
    """Join each fact to the catalog lines of its longest matching prefix.

    For a fact, the first length in ``lengths`` whose prefix equals some TAC wins; the
    fact then pairs with every line of that TAC and gets ``imei_match`` = '<n>C_MATCH'.
    Facts with no match yield nothing, or with ``keep_unmatched`` one row whose catalog
    columns and ``imei_match`` are NULL, so one pass gives both outcomes. An unlabelled longer TAC never blocks a shorter
    labelled one, because only the given (labelled) catalog is consulted.
    """
    # One size check covers both sides: there are never more distinct TACs than lines.
    small = is_small(catalog, max_broadcast_rows)
    keys = catalog.select(catalog_key).distinct()
    # Fresh aliases keep the catalog's columns distinct from the keys derived from it.
    lines = catalog.select(*[F.col(c).alias(c) for c in catalog.columns])
    how = "left" if keep_unmatched else "inner"
    if small:
        tagged = _tagged(facts, F.broadcast(keys), key, lengths)
        found = tagged if keep_unmatched else tagged.filter(F.col("_tac").isNotNull())
        joined = found.join(F.broadcast(lines), F.col("_tac") == F.col(catalog_key), how)
    else:
        found = _matched_keys(facts, keys, key, lengths).join(lines, F.col("_tac") == F.col(catalog_key))
        joined = facts.join(found, F.col(key) == F.col("_key"), how)
    return joined.select(*[facts[c] for c in facts.columns], *[lines[c] for c in catalog.columns], F.col("_tier").alias("imei_match"))


def prefix_unmatched(facts: DataFrame, catalog: DataFrame, key: str = "imei",
                     catalog_key: str = "imeitac", lengths: Sequence[int] = PREFIX_LENGTHS,
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Facts none of whose prefixes equals a catalog TAC, one row per fact."""
    tagged = _winning_tac(facts, catalog, key, catalog_key, lengths, max_broadcast_rows)
    return tagged.filter(F.col("_tac").isNull()).select(*facts.columns)


def match_tiers(facts: DataFrame, catalog: DataFrame, key: str = "imei", catalog_key: str = "imeitac",
                lengths: Sequence[int] = PREFIX_LENGTHS,
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Facts with the winning TAC and tier (NULL when unmatched), before any fan-out."""
    tagged = _winning_tac(facts, catalog, key, catalog_key, lengths, max_broadcast_rows)
    return tagged.withColumnRenamed("_tac", catalog_key).withColumnRenamed("_tier", "imei_match")
