"""Text expressions: fixed-width features, IMEI prefixes, tokens and numeric ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c) -> Column:
    """True when the value is neither NULL nor the empty string (never NULL itself)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def fixed_width(c, width: int = 20) -> Column:
    """Text of at most ``width`` characters with trailing spaces removed; NULL stays NULL.

    Integers render in plain decimal. Leading and inner spaces are kept, as a fixed-width
    character column behaves when it is read back as text.
    """
    text = _col(c).cast("string")
    return F.rtrim(F.substring(text, 1, width))


def key_prefix(c, length: int) -> Column:
    """The first ``length`` characters (all of the value if shorter)."""
    return F.substring(_col(c), 1, length)


def raw_token(attribute, value) -> Column:
    """``attribute-value`` exactly as given; NULL when the value is NULL."""
    return F.concat(_col(attribute), F.lit("-"), _col(value))


def clean_token(attribute, value, width: int = 40) -> Column:
    """``attribute-value`` with the value's first space made '_', cut to ``width`` characters.

    Only the first space is replaced (an overlay at its position, no regular expression).
    NULL values give NULL, so they yield no token.
    """
    v = _col(value)
    at = F.instr(v, " ")
    first_space = F.when(at > 0, F.overlay(v, F.lit("_"), at, F.lit(1))).otherwise(v)
    return F.substring(F.concat(_col(attribute), F.lit("-"), first_space), 1, width)


def numeric_remainder(c, modulus: int = 5) -> Column:
    """Remainder of a whole decimal number stored as text, or NULL when it is not one.

    Surrounding spaces are allowed; otherwise the text must be ASCII digits only, of any
    length. For moduli that divide 10 only the last digit matters, so no numeric type can
    overflow; other moduli go through a 38-digit decimal.
    """
    text = F.trim(_col(c))
    is_number = text.rlike(r"^[0-9]+\z")
    if 10 % modulus == 0:
        remainder = F.pmod(F.substring(text, -1, 1).try_cast("int"), F.lit(modulus))
    else:
        remainder = F.pmod(text.try_cast("decimal(38,0)"), F.lit(modulus)).cast("int")
    return F.when(is_number, remainder)
