"""Incremental ingest of dump files as they land in a folder.

Two streaming queries, each with its own checkpoint:

1. dump text files -> parsed tweets with a valid epoch -> a Parquet tweet
   table partitioned by UTC day. The file source remembers which files it
   has read and the file sink commits each batch once, so every dump file
   is ingested exactly once across stops and restarts.
2. the tweet table, read as a stream over its commit log -> per-batch day
   counts in ``batch_id`` partitions (see :mod:`tagtally.streaming.feed`).
   Lines arriving late for an earlier day simply add to that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.time import day_label, epoch_day
from tagtally.operators import tweets as tw
from tagtally.streaming.feed import fold_partials, run_partials, run_stream

DUMP_TABLE_SCHEMA = (
    "file STRING, epoch_ms BIGINT, tweet_id STRING, text STRING, device STRING, day DATE"
)


def read_dump_stream(spark: SparkSession, dump_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Dump text files below ``dump_dir`` (any depth) as a stream of lines."""
    reader = spark.readStream.schema("value STRING").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(dump_dir).select(F.col("_metadata.file_path").alias("file"), "value")


def ingest_dump_files(
    spark: SparkSession,
    dump_dir: str,
    work: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest new dump files into ``work/tweets`` and fold day counts.

    Returns ``(day, day_label, n)`` over everything ingested so far.
    """
    lines = read_dump_stream(spark, dump_dir, max_files_per_trigger)
    valid = tw.valid_epochs(tw.parse_tweets(lines)).withColumn("day", epoch_day("epoch_ms"))
    tweets = valid.select("file", "epoch_ms", "tweet_id", "text", "device", "day")
    run_stream(
        tweets.writeStream.format("parquet")
        .option("path", f"{work}/tweets")
        .partitionBy("day")
        .outputMode("append"),
        f"{work}/tweets-checkpoint",
    )

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("day").agg(F.count(F.lit(1)).alias("n"))

    table = spark.readStream.schema(DUMP_TABLE_SCHEMA).parquet(f"{work}/tweets")
    run_partials(table, f"{work}/daily-partials", f"{work}/daily-checkpoint", per_batch)
    daily = fold_partials(spark, f"{work}/daily-partials", "day DATE, n BIGINT", ["day"], sums=["n"])
    return daily.select("day", day_label("day").alias("day_label"), "n")
