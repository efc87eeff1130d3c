"""Resolution of a catalog line's class label."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.schema import FALLBACK_LABEL, LABEL_MARKERS, PREFERRED_LABEL


def resolve_label(preferred: str = PREFERRED_LABEL, fallback: str = FALLBACK_LABEL,
                  markers=LABEL_MARKERS) -> Column:
    """The preferred label if it contains any marker (case-sensitive), else the fallback.

    The chosen text is copied verbatim, so ' M2M' and 'Human/M2M' stay distinct labels.
    A NULL preferred label contains nothing and falls back.
    """
    pref = F.col(preferred)
    has_marker = reduce(lambda a, b: a | b, [pref.contains(m) for m in markers])
    return F.when(has_marker, pref).otherwise(F.col(fallback))
