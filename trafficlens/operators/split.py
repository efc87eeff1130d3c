"""Subscriber-level train/test split on the subscriber number modulo a constant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.text import numeric_remainder


def split_label(key: str = "imsi", modulus: int = 5, holdout: int = 0) -> Column:
    """'test' when the key's remainder equals ``holdout``, 'train' for other remainders,
    NULL when the key is not a whole decimal number (it then falls in neither split)."""
    r = numeric_remainder(key, modulus)
    return F.when(r == F.lit(holdout), F.lit("test")).when(r.isNotNull(), F.lit("train"))


def split_by_key(df: DataFrame, key: str = "imsi", modulus: int = 5,
                 holdout: int = 0) -> tuple[DataFrame, DataFrame]:
    """``(train, test)``: no key is in both, and non-numeric keys are in neither."""
    r = numeric_remainder(key, modulus)
    return df.filter(r.isNotNull() & (r != F.lit(holdout))), df.filter(r == F.lit(holdout))
