"""Column expressions used across the jobs; all run inside Spark's generated code."""

from trafficlens.functions.labels import resolve_label
from trafficlens.functions.text import (
    clean_token,
    fixed_width,
    is_present,
    key_prefix,
    numeric_remainder,
    raw_token,
)

__all__ = [
    "clean_token",
    "fixed_width",
    "is_present",
    "key_prefix",
    "numeric_remainder",
    "raw_token",
    "resolve_label",
]
