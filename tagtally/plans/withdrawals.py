"""Taking deleted tweets out of the stored tables and the published reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import tweets as tw
from tagtally.plans.jobs import read_dump_tables, read_stored_tweets
from tagtally.plans.records import commit_record, current_record
from tagtally.plans.reports import count_keys, read_reports, write_reports
from tagtally.session import ensure_checkpoint_dir


def _withdraw_from_tables(spark: SparkSession, notices: DataFrame, tables: str) -> None:
    """Commit both tables without the lines whose second field is a notice."""
    tweets, quarantine = read_stored_tweets(spark, tables), read_dump_tables(spark, tables)[1]
    rejected = quarantine.withColumn("tweet_id", F.get(F.split("value", ";"), F.lit(1)))
    ids = tweets.select("tweet_id").union(rejected.select("tweet_id"))
    if ids.join(notices, "tweet_id", "left_semi").isEmpty():
        return
    folder = f"withdrawals/{uuid.uuid4().hex}"
    left = tweets.join(notices, "tweet_id", "left_anti")
    left.hint("rebalance", "day").write.partitionBy("day").parquet(f"{tables}/{folder}/tweets")
    rejected.join(notices, "tweet_id", "left_anti").drop("tweet_id").write.parquet(f"{tables}/{folder}/quarantine")
    commit_record(spark, tables, {**current_record(spark, tables), "tweets": [f"{folder}/tweets"], "quarantine": [f"{folder}/quarantine"]})


def withdraw_deleted_tweets(
    spark: SparkSession, notices: DataFrame, tables: str, reports: str, codes: str | DataFrame, aliases: str | DataFrame, min_count: int = 50
) -> DataFrame:
    """Remove the tweets named by ``notices`` from ``tables`` and ``reports``.

    ``notices`` has a string column ``tweet_id``; ids may repeat or be unknown.
    ``tables`` is the output of ``dump_to_tweet_table``, ``reports`` that of
    ``tweet_reports_job``. Re-sent copies and rejected lines of a tweet go too.

    Both tables change in one commit. The reports are then made anew from what
    the tables hold, on every run, so that a rerun after a stop brings them into
    agreement. Repaired lines stay out of the reports, as they were before.
    Withdrawn rows stay in the folders of earlier commits until those are
    deleted. Returns the reports as ``(report, key, country, n, removed)``,
    with what each count has lost.
    """
    ensure_checkpoint_dir(spark)
    before = read_reports(spark, reports).select("report", "key", F.col("n").alias("before")).checkpoint()
    # Read once, so that both tables lose the same tweets.
    _withdraw_from_tables(spark, notices.select("tweet_id").distinct().checkpoint(), tables)
    stored = read_stored_tweets(spark, tables).where("repair is null").select(F.col("epoch_ms").cast("string").alias("epoch_raw"), "text")
    # Rejected lines with a whole tweet but no valid epoch count in all reports but that of days.
    undated = tw.parse_tweets(read_dump_tables(spark, tables)[1].where(F.col("reason") == tw.REASON_EPOCH).select("value"))
    after = write_reports(count_keys(stored.union(undated.select("epoch_raw", "text"))), codes, aliases, reports, min_count)
    return after.join(before, ["report", "key"], "left").select("report", "key", "country", "n", (F.coalesce("before", "n") - F.col("n")).alias("removed"))
