"""Hashtag totals over a dump that grows, or is corrected, day by day.

The counts of each dump date are its share. Merging a date replaces its share
and changes the totals by the difference, so that other dates' counts aren't
summed again. New shares and totals are written to folders of their own; a
commit record then makes both current at once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators.hashtags import extract_hashtags
from tagtally.operators.tweets import parse_tweets
from tagtally.plans.records import commit_record, current_record, exists

_SHARE = "hashtag STRING, n BIGINT"
_TOTALS = "hashtag STRING, n BIGINT, dump_days BIGINT, last_dump_date DATE"


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """``(hashtag, n, dump_days, last_dump_date)`` as last committed."""
    folder = current_record(spark, output).get("totals")
    return spark.read.schema(_TOTALS).parquet(f"{output}/{folder}") if folder else spark.createDataFrame([], _TOTALS)


def _share(spark: SparkSession, output: str, folder: str | None) -> DataFrame:
    return spark.read.schema(_SHARE).parquet(f"{output}/{folder}") if folder else spark.createDataFrame([], _SHARE)


def _merge_date(spark: SparkSession, output: str, day: dt.date, folder: str | None) -> None:
    """Make ``folder`` the share of ``day`` and change the totals by the difference."""
    record = current_record(spark, output)
    shares = record.get("shares", {})
    new, none = _share(spark, output, folder), F.lit(None).cast("date")
    parts = [read_totals(spark, output), new.select("hashtag", "n", F.lit(1).alias("dump_days"), F.lit(day).alias("last_dump_date"))]
    replaced = shares.get(day.isoformat())
    if replaced:
        old = _share(spark, output, replaced)
        parts.append(old.select("hashtag", -F.col("n"), F.lit(-1).alias("dump_days"), none.alias("last_dump_date")))
    totals = reduce(DataFrame.union, parts).groupBy("hashtag")
    totals = totals.agg(F.sum("n").alias("n"), F.sum("dump_days").alias("dump_days"), F.max("last_dump_date").alias("last_dump_date")).where("dump_days > 0")
    if replaced:
        # Hashtags that the date has lost may need an earlier last date.
        gone = old.join(new, "hashtag", "left_anti").select("hashtag")
        others = [_share(spark, output, f).select("hashtag", F.lit(dt.date.fromisoformat(d)).alias("other")) for d, f in shares.items() if f and d != day.isoformat()]
        if others and not gone.isEmpty():
            latest = reduce(DataFrame.union, others).join(gone, "hashtag", "left_semi").groupBy("hashtag").agg(F.max("other").alias("other"))
            totals = totals.join(latest, "hashtag", "left").withColumn("last_dump_date", F.coalesce("other", "last_dump_date")).drop("other")
    written = f"totals/{uuid.uuid4().hex}"
    totals.write.parquet(f"{output}/{written}")
    commit_record(spark, output, {**record, "shares": {**shares, day.isoformat(): folder}, "totals": written})


def merge_hashtag_totals(spark: SparkSession, lines: DataFrame, output: str, dump_dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Merge dump dates into the totals table, one at a time; returns the table.

    ``dump_dates`` are the dates to merge, all dates of ``lines`` by default.
    Merging a date again, also after a stop, replaces what it gave before. The
    lines are read once for all dates.
    """
    if dump_dates is None:
        dates = [r[0] for r in lines.select("dump_date").distinct().collect()]
    else:
        dates = list(dump_dates)
        lines = lines.where(F.col("dump_date").isin(dates))
    tags = extract_hashtags(parse_tweets(lines), keep=("dump_date",))
    staged = f"shares/{uuid.uuid4().hex}"
    counts = tags.groupBy("dump_date", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    counts.hint("rebalance", "dump_date").write.partitionBy("dump_date").parquet(f"{output}/{staged}")
    for day in sorted(dates):
        folder = f"{staged}/dump_date={day.isoformat()}"
        _merge_date(spark, output, day, folder if exists(spark, f"{output}/{folder}") else None)
    return read_totals(spark, output)
