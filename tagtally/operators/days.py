"""Calendar days and hours of tweets, and volumes over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.time import day_label, epoch_day, epoch_hour_start


def tweet_days(tweets: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``day`` (date in ``tz``) and ``day_label`` (``dd/MM/yyyy``)."""
    return tweets.withColumn("day", epoch_day("epoch_ms", tz)).withColumn("day_label", day_label("day"))


def daily_counts(tweets: DataFrame, tz: str = "UTC") -> DataFrame:
    """Tweets per calendar day in ``tz``; days without tweets have no row."""
    counts = tweets.groupBy(epoch_day("epoch_ms", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select("day", day_label("day").alias("day_label"), "n")


def hourly_counts(tweets: DataFrame) -> DataFrame:
    """Tweets per whole UTC hour, ``hour_start`` as a TIMESTAMP instant."""
    return tweets.groupBy(epoch_hour_start("epoch_ms").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n")
    )


def rolling_week(daily: DataFrame, value: str = "n") -> DataFrame:
    """Add the sum and mean of ``value`` over the seven calendar days ending
    on each day; missing days count as zero.

    The frame is a range over the day number, so gaps need no filler rows.
    Days form a small, calendar-bounded table, which the window puts in one
    partition.
    """
    day_no = F.unix_date("day").cast("bigint")
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "*",
        F.sum(value).over(w).alias(f"{value}_7d"),
    ).withColumn(f"avg_7d", F.col(f"{value}_7d") / F.lit(7.0))


def device_share_by_day(tweets_with_day: DataFrame) -> DataFrame:
    """Tweets per (day, device) and each device's share of its day."""
    per = tweets_with_day.groupBy("day", "device").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("day").agg(F.sum("n").alias("_day_n"))
    return per.join(totals, "day").select(
        "day", "device", "n", (F.col("n") / F.col("_day_n")).alias("share")
    )
