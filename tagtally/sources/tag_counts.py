"""Hashtag-count result files: lines ``TAG<TAB>COUNT[<TAB>...]``.

A count must be a 32-bit signed decimal integer (sign and leading zeros
allowed). A line without one fails the whole query: the files are results of
an earlier run, so a bad line means a broken input, not noise to skip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.text import tab_fields

_INT32 = r"\A[+-]?[0-9]+\z"


def parse_tag_count_lines(lines: DataFrame) -> DataFrame:
    """Turn lines (column ``value``) into ``hashtag`` and ``n``.

    Other columns (``file``, ``line_no``) pass through. The hashtag is the
    first field unchanged, spaces and case kept; fields after the second are
    ignored.
    """
    fields = tab_fields(F.col("value"))
    raw = F.get(fields, 1)
    as_int = F.when(raw.rlike(_INT32), raw.try_cast("int"))
    checked = F.when(
        as_int.isNull(),
        F.raise_error(F.concat(F.lit("malformed hashtag count line: "), F.col("value"))),
    ).otherwise(as_int)
    keep = [c for c in lines.columns if c != "value"]
    # As a filter, the check also runs where no count is read.
    return lines.where(checked.isNotNull()).select(
        *keep,
        F.get(fields, 0).alias("hashtag"),
        checked.cast("bigint").alias("n"),
    )


def read_tag_count_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text count files as ``(file, hashtag, n)``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("value")
    )
    return parse_tag_count_lines(lines)
