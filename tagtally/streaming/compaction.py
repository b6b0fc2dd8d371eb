"""The feed as one table by day, kept up by folding in ingested batches.

Ingest only appends: each micro-batch leaves its rows, copies included, in a
partition of its own, so that no state grows with the feed. Folding moves
them into days and keeps one row per tweet. It rewrites only days that gain or
lose a tweet, into new folders, and then commits a record of the folders that
count and of the last batch folded. A stop at any moment leaves the record
before or after the fold, never something between.

Below the store's path lie ``batches/batch_id=N``, ``days/fold=ID/day=D``,
``commits`` and ``checkpoint``. A run removes the batch partitions that it
wrote itself once they are folded. Folders of earlier runs that no longer
count stay; :func:`unused_folders` lists them for cleaning up.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.time import epoch_day
from tagtally.plans.records import commit_record, current_record, hadoop_path, matching
from tagtally.streaming.feed import FEED_SCHEMA, arrival_order, read_feed_stream, run_stream

_COLUMNS = ("tweet_id", "epoch_ms", "text", "device", "arrived_at", "day")
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def append_batches(spark: SparkSession, feed_path: str, store: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> list[int]:
    """Append what has arrived in the feed; returns the batches written.

    A batch that a stopped run had begun is written again in its place.
    """
    written = []

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/batches/batch_id={batch_id}")
        written.append(batch_id)

    stream = read_feed_stream(spark, feed_path, max_files_per_trigger, file_glob)
    run_stream(stream.writeStream.foreachBatch(append), f"{store}/checkpoint")
    return written


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per tweet id: the copy that arrived first (ties: smallest
    epoch, text and device, nulls last), with its UTC day."""
    first = rows.groupBy("tweet_id").agg(F.min(arrival_order()).alias("first"))
    return first.select("tweet_id", *(F.col(f"first.{c}").alias(c) for c in _COLUMNS[1:-1])).withColumn("day", epoch_day("epoch_ms"))


def _in_days(days: set[str]):
    named = F.date_format("day", "yyyy-MM-dd").isin(sorted(days - {_NO_DAY}))
    return F.coalesce(named, F.lit(False)) | (F.col("day").isNull() & F.lit(_NO_DAY in days))


def _day_names(days: DataFrame) -> set[str]:
    """Names of day partitions; there are only as many as the calendar has."""
    return {r[0].isoformat() if isinstance(r[0], dt.date) else _NO_DAY for r in days.distinct().collect()}


def read_folded(spark: SparkSession, store: str, record: dict | None = None) -> DataFrame:
    """The table by day as it was last committed."""
    record = current_record(spark, store) if record is None else record
    paths = [f"{store}/days/fold={fold}/day={day}" for day, fold in record.get("days", {}).items()]
    if not paths:
        return spark.createDataFrame([], f"{FEED_SCHEMA}, day DATE")
    schema = f"{FEED_SCHEMA}, fold STRING, day DATE"
    return spark.read.schema(schema).option("basePath", f"{store}/days").parquet(*paths).select(*_COLUMNS)


def fold_batches(spark: SparkSession, store: str) -> DataFrame:
    """Fold all batches that aren't in the table yet; returns the table.

    Without new batches nothing is written.
    """
    record = current_record(spark, store)
    finished = [p.removesuffix("/_SUCCESS") for p in matching(spark, f"{store}/batches/batch_id=*/_SUCCESS")]
    batches = {int(p.rsplit("=", 1)[1]): p for p in finished}
    new = {n: p for n, p in batches.items() if n > record.get("folded", -1)}
    if not new:
        return read_folded(spark, store, record)
    held = read_folded(spark, store, record)
    arrived = first_copies(spark.read.schema(FEED_SCHEMA).parquet(*new.values()))
    # Tweets by the range of their ids: files sorted by id are skipped whole.
    low, high = arrived.agg(F.min("tweet_id"), F.max("tweet_id")).first()
    known = held.where(F.col("tweet_id").between(low, high)).select("tweet_id", arrival_order().alias("held"), F.col("day").alias("held_day"))
    fresh = (
        arrived.join(known, "tweet_id", "left")
        .where(F.col("held").isNull() | (arrival_order() < F.col("held")))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    beaten = fresh.where(F.col("held").isNotNull())
    changed = _day_names(fresh.select("day").union(beaten.select("held_day")))
    days = dict(record.get("days", {}))
    if changed:
        fold = uuid.uuid4().hex
        kept = held.where(_in_days(changed)).join(beaten.select("tweet_id"), "tweet_id", "left_anti")
        rows = kept.select(*_COLUMNS).union(fresh.select(*_COLUMNS))
        # Rebalanced, so that a day with very many tweets has several writers.
        rows.hint("rebalance", "day").sortWithinPartitions("day", "tweet_id").write.partitionBy("day").parquet(f"{store}/days/fold={fold}")
        # A day whose only tweets moved elsewhere has no partition any more.
        left = {p.rsplit("=", 1)[1] for p in matching(spark, f"{store}/days/fold={fold}/day=*")}
        days = {d: f for d, f in days.items() if d not in changed} | dict.fromkeys(sorted(left), fold)
    commit_record(spark, store, {**record, "folded": max(new), "days": days})
    fresh.unpersist()
    return read_folded(spark, store)


def compact_feed(spark: SparkSession, feed_path: str, store: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Ingest what has arrived and fold it in: one row per tweet, by day.

    Can be stopped and started again at any time.
    """
    written = append_batches(spark, feed_path, store, max_files_per_trigger, file_glob)
    table = fold_batches(spark, store)
    for batch_id in written:
        files, folder = hadoop_path(spark, f"{store}/batches/batch_id={batch_id}")
        files.delete(folder, True)
    return table


def unused_folders(spark: SparkSession, store: str) -> list[str]:
    """Batch and day folders that no longer count, left by earlier runs."""
    record = current_record(spark, store)
    batches = [p for p in matching(spark, f"{store}/batches/batch_id=*") if int(p.rsplit("=", 1)[1]) <= record.get("folded", -1)]
    live = {f"fold={fold}/day={day}" for day, fold in record.get("days", {}).items()}
    days = [p for p in matching(spark, f"{store}/days/fold=*/day=*") if "/".join(p.rsplit("/", 2)[1:]) not in live]
    return sorted(batches + days)
