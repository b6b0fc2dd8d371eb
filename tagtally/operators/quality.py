"""Data-quality reports over raw dump lines.

Distinct counts are computed in two aggregation steps (first per
``(key, file)`` or ``(key, tweet_id)``, then per key), each with map-side
partial aggregation, so a key holding a large share of the lines never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.time import day_label


def dropped_line_report(classified: DataFrame) -> DataFrame:
    """Lines and distinct files per reason (``fields``, ``epoch``, ``ok``)."""
    per_file = classified.groupBy("reason", "file").agg(F.count(F.lit(1)).alias("_lines"))
    return per_file.groupBy("reason").agg(
        F.sum("_lines").alias("lines"), F.count("file").alias("files")
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Lines a job would reject, with reason and field count."""
    return classified.where(F.col("reason") != "ok").select(
        "file", "line_no", "value", "reason", F.col("fields").cast("int").alias("fields")
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Values stored in two or more lines: copies, files, first and last dump date.

    Hashes are counted first, so that only lines whose hash occurs twice are
    shuffled with their text. The text then decides.
    """
    key = F.xxhash64("value")
    twice = lines.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    per_file = lines.withColumn("_key", key).join(twice, "_key", "left_semi").groupBy("value", "file").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("dump_date").alias("_first"),
        F.max("dump_date").alias("_last"),
    )
    return (
        per_file.groupBy("value")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("files"),
            F.min("_first").alias("first_dump_date"),
            F.max("_last").alias("last_dump_date"),
        )
        .where(F.col("copies") >= 2)
    )


def deduped_daily_volume(tweets_with_day: DataFrame) -> DataFrame:
    """Per day: distinct tweet ids and lines."""
    per_id = tweets_with_day.groupBy("day", "tweet_id").agg(F.count(F.lit(1)).alias("_lines"))
    counts = per_id.groupBy("day").agg(
        F.count(F.lit(1)).alias("tweets"), F.sum("_lines").alias("lines")
    )
    return counts.select("day", day_label("day").alias("day_label"), "tweets", "lines")


def late_collected_lines(tweets_with_day: DataFrame) -> DataFrame:
    """Tweet lines per (dump_date, day) where the dump day is not the tweet's day."""
    return (
        tweets_with_day.where(F.col("dump_date") != F.col("day"))
        .groupBy("dump_date", "day")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "dump_date",
            "day",
            F.datediff("dump_date", "day").cast("int").alias("lag_days"),
            "n",
        )
    )
