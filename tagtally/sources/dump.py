"""Dump lines: the raw ``epoch_ms;tweet_id;text;device`` lines of a tweet dump.

A dump is a bag of lines. Text files are read line by line; a table of lines
(columns ``file``, ``line_no``, ``value`` and optionally ``dump_date``) is
read as it is. Either way every file is one input: an implicit UNION ALL,
with empty and repeated lines kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dump_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text dump files as ``(file, line_no, value)``.

    ``file`` is the path of the source file. Line numbers are not known to a
    split text scan, so ``line_no`` is null.
    """
    lines = spark.read.text(_as_list(paths))
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value"),
    )


def read_dump_table(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one or more Parquet tables of dump lines."""
    return spark.read.parquet(*_as_list(paths))


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
