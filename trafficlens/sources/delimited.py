"""Parsing a ';'-delimited catalog delivery, a file or a table of (line_no, line) rows.

Spark's own CSV parser reads every line where it is stored. A double quote counts only at the
start of a field; elsewhere it is text.
A line loads when it has exactly the expected number of fields; every other line, blank
ones included, is set aside with its line number. The header line is neither.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.schema import CATALOG_COLUMNS

MOST_FIELDS = 100_000  # a line with more is set aside unread
QUOTED = r'(^|;)"[^"]*+(?:""[^"]*+)*+"(?=;|$)'
REJECTED = "_rejected"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of the text file at ``path``, or of each file in it, numbered from 1.

    A large file is read in blocks by many tasks. Lines are numbered within their block, and each
    block adds the number of lines before it.
    """
    where = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")]
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"), *where, F.monotonically_increasing_id().alias("_at"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("_file", "_block").agg(F.count("*").alias("_n")).select(
        "_file", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_at"))
    return lines.withColumn("_no", number).join(blocks, ["_file", "_block"]).select(
        (F.col("_before") + F.col("_no")).alias("line_no"), "line")


def load_delimited(spark: SparkSession, path: str, columns: Sequence[str] = CATALOG_COLUMNS,
                   header_lines: int = 1) -> tuple[DataFrame, DataFrame]:
    """Load the ';'-delimited file at ``path``; return ``(loaded, rejected)`` as :func:`load_delimited_lines` does."""
    return load_delimited_lines(read_lines(spark, path), columns, header_lines=header_lines)


def load_delimited_lines(lines: DataFrame, columns: Sequence[str] = CATALOG_COLUMNS,
                         line_no: str = "line_no", line: str = "line",
                         header_lines: int = 1) -> tuple[DataFrame, DataFrame]:
    """Parse delivery lines into text columns; return ``(loaded, rejected)``.

    ``loaded`` has one row per line with exactly ``len(columns)`` fields, empty fields
    (quoted or not) as NULL and other text verbatim. ``rejected`` keeps the other lines
    after the header, unchanged, with their line numbers. Which columns a caller reads
    later never changes which lines load, since the field count is part of the plan.
    """
    text = F.regexp_replace(F.col(line), "\r$", "")
    outside = F.regexp_replace(text, QUOTED, "$1")  # separators inside quotes are text
    separators = F.length(outside) - F.length(F.replace(outside, F.lit(";"), F.lit("")))
    schema = ", ".join(f"`{name}` string" for name in (*columns, REJECTED))
    fields = F.from_csv(text, schema, {"sep": ";", "escape": '"', "maxColumns": str(MOST_FIELDS),
                                       "columnNameOfCorruptRecord": REJECTED})
    parsed = lines.filter(F.col(line_no) > F.lit(header_lines)).select(
        F.col(line_no), F.col(line), F.when((text != "") & (separators < MOST_FIELDS), fields).alias("_fields"))
    ok = F.col("_fields").isNotNull() & F.col(f"_fields.{REJECTED}").isNull()
    loaded = parsed.filter(ok).select(*[F.nullif(F.col("_fields")[name], F.lit("")).alias(name) for name in columns])
    rejected = parsed.filter(~ok).select(F.col(line_no).cast("bigint").alias("line_no"), F.col(line).alias("line"))
    return loaded, rejected
