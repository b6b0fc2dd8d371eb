"""Text sinks of the jobs, and readers for what they wrote.

Count files are headerless UTF-8 lines ``KEY<TAB>COUNT``, hash-partitioned
into a fixed number of files, each sorted by the UTF-8 bytes of its key.
Labelled files are one file of ``TAG<TAB>[COUNTRY<TAB>COUNT]`` lines in
total key order. Writes replace the output folder (Spark's overwrite mode);
a job refuses an output folder that is, holds or sits inside one of its
inputs, so a rerun can never delete what it reads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.plans.records import hadoop_path, matching


def _qualified(spark: SparkSession, path: str) -> list[str]:
    """What ``path`` stands for: patterns expanded, file system and all named."""
    files, hadoop = hadoop_path(spark, path)
    found = [hadoop_path(spark, p)[1] for p in matching(spark, path)]
    return [files.makeQualified(p).toString().rstrip("/") for p in [hadoop, *found]]


def check_output_path(spark: SparkSession, output: str, inputs: Iterable[str]) -> None:
    """Raise if ``output`` equals, contains or lies inside any input path.

    Inputs may be patterns, and paths may leave out the default file system.
    """
    out = _qualified(spark, output)[0]
    for path in inputs:
        for inp in _qualified(spark, path):
            if out == inp or inp.startswith(out + "/") or out.startswith(inp + "/"):
                raise ValueError(f"output path {output!r} overlaps input path {path!r}")


def sort_by_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by ``key`` into ``partitions`` and sort each partition
    by the key's UTF-8 bytes (Spark compares strings byte-wise).

    Each partition becomes one output file, so every file is sorted; use
    ``orderBy`` where a total order across files is needed.
    """
    return df.repartition(partitions, key).sortWithinPartitions(key)


def write_counts(df: DataFrame, path: str, key: str, value: str = "n", files: int = 3) -> None:
    """Write ``key<TAB>value`` lines into ``files`` files sorted by key bytes.

    Keys are hash-partitioned, so each key lands in exactly one file; string
    comparison in Spark is by UTF-8 bytes, which gives the byte order. Spark
    writes no file for a partition without keys; that file is added empty.
    """
    keyed = df.select(F.col(key).cast("string").alias("_k"), F.col(value).cast("string").alias("_v"))
    lines = sort_by_key(keyed, "_k", files).select(F.concat_ws("\t", "_k", "_v").alias("value"))
    lines.write.mode("overwrite").text(path)
    written = {p.rsplit("/part-", 1)[1][:5] for p in matching(df.sparkSession, f"{path}/part-*")}
    for number in {f"{n:05d}" for n in range(files)} - written:
        fs, empty = hadoop_path(df.sparkSession, f"{path}/part-{number}-empty.txt")
        fs.create(empty, False).close()


def write_labelled(df: DataFrame, path: str, key: str = "hashtag") -> None:
    """Write one file of ``hashtag<TAB>[country<TAB>n]`` lines in key order.

    One file has one writer, which also sorts the rows: one per labelled tag.
    """
    lines = (
        df.repartition(1)
        .sortWithinPartitions(key)
        .select(F.format_string("%s\t[%s\t%d]", F.col(key), F.col("country"), F.col("n")).alias("value"))
    )
    lines.write.mode("overwrite").text(path)


def read_counts(spark: SparkSession, path: str, key: str = "key") -> DataFrame:
    """Read ``key<TAB>count`` files back as ``(key, n)``."""
    fields = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        F.get(fields, 0).alias(key), F.get(fields, 1).cast("bigint").alias("n")
    )


def read_labelled(spark: SparkSession, path: str) -> DataFrame:
    """Read ``hashtag<TAB>[country<TAB>n]`` lines back as ``(hashtag, country, n)``."""
    pattern = r"\A([^\t]*)\t\[(.*)\t(-?[0-9]+)\]\z"
    v = F.col("value")
    return spark.read.text(path).select(
        F.regexp_extract(v, pattern, 1).alias("hashtag"),
        F.regexp_extract(v, pattern, 2).alias("country"),
        F.regexp_extract(v, pattern, 3).cast("bigint").alias("n"),
    )
