"""Code and alias lookups: ``KEY,COUNTRY`` lines under a header line.

Parsing is deliberately naive, as the files were written: the first line is
skipped whatever it holds, lines are split on ',' with no quoting, and only
lines with exactly two fields count. Keys and countries lose characters
U+0000..U+0020 at both ends. A key given twice keeps its later line.

Lookups are small reference data (tens to thousands of lines) that every
task needs; the joins broadcast them after checking their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.text import java_trim


def parse_lookup_lines(lines: DataFrame, lookup: str) -> DataFrame:
    """``(line_no, value)`` lines to ``(lookup, line_no, key, country)``."""
    fields = F.split(F.rtrim(F.col("value"), F.lit(",")), ",")
    return (
        lines.where(F.col("line_no") != 1)
        .select("line_no", fields.alias("_f"))
        .where(F.size("_f") == 2)
        .select(
            F.lit(lookup).alias("lookup"),
            "line_no",
            java_trim(F.get("_f", 0)).alias("key"),
            java_trim(F.get("_f", 1)).alias("country"),
        )
    )


def read_lookups(codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Both lookups parsed, tagged ``'code'`` and ``'alias'``."""
    return parse_lookup_lines(codes, "code").unionByName(parse_lookup_lines(aliases, "alias"))


def dedupe_lookups(parsed: DataFrame) -> DataFrame:
    """One row per (lookup, key): the country of the key's last line."""
    return parsed.groupBy("lookup", "key").agg(
        F.max_by("country", "line_no").alias("country")
    )


def lookup_row_count(codes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Data lines of both lookups together, malformed ones included."""
    body = codes.select("line_no").unionByName(aliases.select("line_no"))
    return body.where(F.col("line_no") != 1).agg(F.count(F.lit(1)).alias("n"))


def read_lookup_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup text file as ``(line_no, value)``.

    Line numbers need the file in order, so the file is read whole; lookups
    are small by nature. Lines end at LF, CR or CR LF, and a final line
    terminator does not start an empty line.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(
        F.posexplode(F.split(F.regexp_replace("value", r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n"))
        .alias("_i", "value")
    )
    return lines.select((F.col("_i") + 1).cast("bigint").alias("line_no"), "value")
