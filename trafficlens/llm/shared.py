"""Helpers the text operators share: words, row locators, stored intermediates, checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.sources.store import materialize

# Words are separated by ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Where a row of a file-backed table lies; stable over rereads of the same files.
LOCATOR = ("_file", "_row")


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column, one at a time; null counts as empty.

    ``bytes.split()`` splits on exactly the ASCII white space above, and ``bytes.lower()``
    lower-cases A-Z alone, so both read words as the operators define them.
    """
    for value in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()):
        yield value.as_py() or b""


def file_backed(docs: DataFrame) -> DataFrame:
    """``docs`` if its rows are read from files, else a stored copy, so that rows have a place."""
    try:
        docs.select("_metadata.row_index")
        return docs
    except AnalysisException:
        return materialize(docs, "documents")


def located(rows: DataFrame) -> DataFrame:
    """Rows of a file-backed table with the locator columns."""
    return rows.select("*", F.col("_metadata.file_path").alias(LOCATOR[0]),
                       F.col("_metadata.row_index").alias(LOCATOR[1]))


def broadcast_if_small(df: DataFrame, max_rows: int = 250_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast when a count shows it is small.

    Larger tables are returned as they are and take a shuffled join. The default keeps rows of
    some 150 bytes under 40 MB.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
