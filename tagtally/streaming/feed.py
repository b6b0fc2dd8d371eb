"""Streaming jobs over the tweet feed.

The feed delivers rows ``(tweet_id, epoch_ms, text, device, arrived_at)`` in
arrival order, as Parquet files dropped into a folder; a tweet may arrive
again later (redelivery) and a row may be written twice.

Two building blocks:

* **First arrivals.** Each tweet id is written once, from its earliest
  arrival (ties: smallest epoch_ms, then text, then device, nulls last).
  A streaming aggregation per tweet id keeps the smallest copy and the
  micro-batches that carried the id; only ids first seen in the current
  batch are appended, each batch into its own partition, so a replay
  rewrites the same partition.

* **Running counts.** The tweets first seen in a micro-batch (from the same
  state) are aggregated, and each batch writes its partial counts into its
  own ``batch_id`` partition with dynamic partition overwrite. A replayed batch replaces its own partition, so a
  restart never double counts, and the running state is the sum of all
  partitions.

Every query runs with ``trigger(availableNow=True)``: it processes what has
arrived, in as many micro-batches as ``max_files_per_trigger`` asks for,
and stops; rerunning it resumes from the checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.functions.time import day_label, epoch_day, epoch_hour_start
from tagtally.operators import countries, hashtags, lengths
from tagtally.plans.records import exists, matching

FEED_SCHEMA = "tweet_id BIGINT, epoch_ms BIGINT, text STRING, device STRING, arrived_at TIMESTAMP"
TWEET_TABLE_SCHEMA = FEED_SCHEMA + ", batch_id BIGINT, day DATE"
ALERT_THRESHOLD = 50
ALERT_SCHEMA = "hashtag STRING, crossed_at TIMESTAMP, n_at_cross BIGINT"


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """The feed folder as a streaming DataFrame; ``file_glob`` picks its files."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def run_stream(writer, checkpoint: str) -> None:
    """Process what has arrived since ``checkpoint``, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- first arrivals


def arrival_order() -> Column:
    """Order of copies of a tweet: earliest arrival, then smallest epoch,
    text and device, nulls last (a null sorts after any value)."""
    return F.struct(
        F.col("arrived_at"),
        F.col("epoch_ms").isNull(),
        F.col("epoch_ms"),
        F.col("text").isNull(),
        F.col("text"),
        F.col("device").isNull(),
        F.col("device"),
    )


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Streaming state per tweet id: its earliest copy so far, and the
    timestamps of the first and the latest micro-batch that carried it.

    Inside a micro-batch ``current_timestamp()`` is that batch's timestamp,
    recorded in the offset log, so a replayed batch sees the same value. A
    tweet id is new in a batch exactly when both timestamps are equal.
    """
    stamped = feed.withColumn("_batch", F.current_timestamp())
    return stamped.groupBy("tweet_id").agg(
        F.min(arrival_order()).alias("_first"),
        F.min("_batch").alias("_first_batch"),
        F.max("_batch").alias("_last_batch"),
        F.max("arrived_at").alias("_latest"),
    )


def new_first_arrivals(state_batch: DataFrame) -> DataFrame:
    """Rows of one micro-batch of :func:`first_arrivals` output for tweet ids
    first seen in that batch, as feed rows from their earliest copy."""
    return state_batch.where(F.col("_first_batch") == F.col("_last_batch")).select(
        "tweet_id",
        F.col("_first.epoch_ms").alias("epoch_ms"),
        F.col("_first.text").alias("text"),
        F.col("_first.device").alias("device"),
        F.col("_first.arrived_at").alias("arrived_at"),
    )


def ingest_feed(
    spark: SparkSession,
    feed_path: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Append each tweet id once, from its first arrival, to a Parquet table.

    The table is partitioned by ingest batch and UTC day; a replayed batch
    overwrites its own partition, so a restart neither loses nor repeats a
    tweet. Returns the table as it stands after the run.
    """
    state = first_arrivals(read_feed_stream(spark, feed_path, max_files_per_trigger, file_glob))

    def append_new(batch: DataFrame, batch_id: int) -> None:
        new = new_first_arrivals(batch)
        (
            new.withColumn("day", epoch_day("epoch_ms"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "day")
            .parquet(table)
        )

    run_stream(state.writeStream.outputMode("update").foreachBatch(append_new), checkpoint)
    return read_tweet_table(spark, table)


def read_tweet_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(TWEET_TABLE_SCHEMA).parquet(table).select(
        "tweet_id", "epoch_ms", "text", "device", "arrived_at", "day"
    )


# ---------------------------------------------------------------- running counts


def run_partials(
    stream: DataFrame,
    partials: str,
    checkpoint: str,
    aggregate: Callable[[DataFrame], DataFrame],
    output_mode: str = "append",
) -> None:
    """Write ``aggregate(batch)`` of every micro-batch into ``partials/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            aggregate(batch)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(partials)
        )

    run_stream(stream.writeStream.outputMode(output_mode).foreachBatch(write), checkpoint)


def fold_partials(
    spark: SparkSession,
    partials: str,
    schema: str,
    keys: list[str],
    sums: list[str] = (),
    maxes: list[str] = (),
    snapshot_every: int = 64,
) -> DataFrame:
    """The running state: partial counts summed (or maxed) over all batches.

    ``schema`` (DDL) gives the result columns, also for a stream that has not
    produced a batch yet. Once ``snapshot_every`` batches have accumulated
    past the latest snapshot, the folded state is written as a new snapshot
    (``partials-snapshots/upto=N/attempt=...``); an attempt that was stopped is
    never read, and later reads combine that snapshot with
    the batches after it only, so reading stays proportional to the state,
    not to the stream's history. Nothing is ever deleted.
    """
    empty = spark.createDataFrame([], schema)
    if not exists(spark, partials):
        return empty
    parts = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(partials)
    snapshots = f"{partials}-snapshots"
    upto, taken = max(_finished_snapshots(spark, snapshots), default=(-1, None))
    base = spark.read.parquet(taken) if taken else None
    recent = parts.where(F.col("batch_id") > upto).drop("batch_id")
    rows = recent if base is None else base.unionByName(recent)
    aggs = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in maxes]
    folded = rows.groupBy(*keys).agg(*aggs).select(*empty.columns)
    newest = parts.agg(F.max("batch_id")).first()[0]
    if newest is not None and newest - upto >= snapshot_every:
        attempt = f"{snapshots}/upto={newest}/attempt={uuid.uuid4().hex}"
        folded.write.parquet(attempt)
        return spark.read.parquet(attempt).select(*empty.columns)
    return folded


def _finished_snapshots(spark: SparkSession, snapshots: str) -> list[tuple[int, str]]:
    """Last batch and folder of each snapshot that was written to its end."""
    folders = [mark.removesuffix("/_SUCCESS") for mark in matching(spark, f"{snapshots}/upto=*/attempt=*/_SUCCESS")]
    return [(int(f.split("/")[-2].removeprefix("upto=")), f) for f in folders]


def _run_on_first_arrivals(
    spark: SparkSession,
    feed_path: str,
    work: str,
    per_batch: Callable[[DataFrame], DataFrame],
    max_files: int | None,
    file_glob: str | None,
) -> None:
    """Run ``per_batch`` over the tweets first seen in each micro-batch."""
    state = first_arrivals(read_feed_stream(spark, feed_path, max_files, file_glob))
    run_partials(
        state,
        f"{work}/partials",
        f"{work}/checkpoint",
        lambda batch: per_batch(new_first_arrivals(batch)),
        output_mode="update",
    )


def stream_daily_volume(spark, feed_path: str, work: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Distinct tweets per UTC day of their epoch, each tweet counted once."""

    def per_batch(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("epoch_ms").isNotNull())
            .groupBy(epoch_day("epoch_ms").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"))
        )

    _run_on_first_arrivals(spark, feed_path, work, per_batch, max_files_per_trigger, file_glob)
    daily = fold_partials(spark, f"{work}/partials", "day DATE, n BIGINT", ["day"], sums=["n"])
    return daily.select("day", day_label("day").alias("day_label"), "n")


def _tag_counts_per_tweet(batch: DataFrame) -> DataFrame:
    """Per (tweet, hashtag): occurrences ``k`` of the tag in the tweet, folded in-row."""
    return hashtags.line_hashtag_counts(batch, keep=("tweet_id",))


def stream_hashtag_counts(spark, feed_path: str, work: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Occurrences and distinct tweets per hashtag, each tweet counted once."""

    def per_batch(batch: DataFrame) -> DataFrame:
        return _tag_counts_per_tweet(batch).groupBy("hashtag").agg(
            F.sum("k").alias("n"), F.count(F.lit(1)).alias("tweets")
        )

    _run_on_first_arrivals(spark, feed_path, work, per_batch, max_files_per_trigger, file_glob)
    return fold_partials(
        spark, f"{work}/partials", "hashtag STRING, n BIGINT, tweets BIGINT", ["hashtag"], sums=["n", "tweets"]
    )


def stream_length_histogram(spark, feed_path: str, work: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Distinct tweets per five-unit UTF-16 length band."""

    def per_batch(batch: DataFrame) -> DataFrame:
        return lengths.length_histogram(batch).select("bucket_hi", "n")

    _run_on_first_arrivals(spark, feed_path, work, per_batch, max_files_per_trigger, file_glob)
    bands = fold_partials(spark, f"{work}/partials", "bucket_hi BIGINT, n BIGINT", ["bucket_hi"], sums=["n"])
    lo = F.col("bucket_hi") - F.lit(4)
    return bands.select(
        F.concat(lo.cast("string"), F.lit(" to "), F.col("bucket_hi").cast("string")).alias("bucket"),
        lo.alias("bucket_lo"),
        "bucket_hi",
        "n",
    )


def stream_device_hourly_volume(spark, feed_path: str, work: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Distinct tweets per (UTC event hour, posting app); a null app is its own group."""

    def per_batch(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("epoch_ms").isNotNull())
            .groupBy(epoch_hour_start("epoch_ms").alias("hour_start"), "device")
            .agg(F.count(F.lit(1)).alias("n"))
        )

    _run_on_first_arrivals(spark, feed_path, work, per_batch, max_files_per_trigger, file_glob)
    return fold_partials(
        spark, f"{work}/partials", "hour_start TIMESTAMP, device STRING, n BIGINT", ["hour_start", "device"], sums=["n"]
    )


def stream_country_support(
    spark, feed_path: str, lookups: DataFrame, work: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Nation-labelled hashtag occurrences and distinct tweets per nation."""

    def per_batch(batch: DataFrame) -> DataFrame:
        per_tweet = _tag_counts_per_tweet(batch)
        labels = countries.label_distinct_tags(per_tweet, lookups)
        labelled = per_tweet.join(labels, "hashtag")
        by_tweet = labelled.groupBy("country", "tweet_id").agg(F.sum("k").alias("_k"))
        return by_tweet.groupBy("country").agg(F.sum("_k").alias("n"), F.count(F.lit(1)).alias("tweets"))

    _run_on_first_arrivals(spark, feed_path, work, per_batch, max_files_per_trigger, file_glob)
    return fold_partials(
        spark, f"{work}/partials", "country STRING, n BIGINT, tweets BIGINT", ["country"], sums=["n", "tweets"]
    )


# ---------------------------------------------------------------- over first arrivals


def stream_late_arrivals(spark, feed_path: str, work: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Per UTC event day: tweets, tweets arriving over an hour late, largest delay."""

    def per_batch(batch: DataFrame) -> DataFrame:
        delay_us = F.unix_micros("arrived_at") - F.col("epoch_ms") * F.lit(1000)
        return (
            batch.where(F.col("epoch_ms").isNotNull())
            .groupBy(epoch_day("epoch_ms").alias("day"))
            .agg(
                F.count(F.lit(1)).alias("tweets"),
                F.count_if(delay_us > F.lit(3_600_000_000)).alias("late"),
                F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_s"),
            )
        )

    _run_on_first_arrivals(spark, feed_path, work, per_batch, max_files_per_trigger, file_glob)
    return fold_partials(
        spark,
        f"{work}/partials",
        "day DATE, tweets BIGINT, late BIGINT, max_delay_s BIGINT",
        ["day"],
        sums=["tweets", "late"],
        maxes=["max_delay_s"],
    )


def stream_popular_hashtag_alerts(
    spark,
    feed_path: str,
    work: str,
    threshold: int = ALERT_THRESHOLD,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """One alert per hashtag at the first arrival instant at which its
    running occurrence count over first arrivals reaches ``threshold``.

    Each micro-batch of newly seen tweets writes its per-tag counts as a
    partial (by batch id) and reads the tags' counts before it as the sum
    of earlier partials, so a replayed batch finds the same alerts. Only
    tags crossing in the batch are examined, and of those only their first
    ``threshold`` arrival instants (a per-tag top-k that Spark limits before
    the shuffle), whatever a tag's share of the feed.

    More tweets of the newest instant can follow in the next batch. Its
    alerts are held open until a later instant arrives, so that where the
    feed is cut into batches changes nothing. Alerts that are final go to
    the batch's own partition, never twice. Those still open are returned
    as they stand.
    """
    state = first_arrivals(read_feed_stream(spark, feed_path, max_files_per_trigger, file_glob))
    partials, alerts, held = f"{work}/partials", f"{work}/alerts", f"{work}/open"
    empty = spark.createDataFrame([], ALERT_SCHEMA)

    def still_open(upto: int) -> DataFrame:
        """Open alerts after the last batch before ``upto``."""
        found = [n for p in matching(spark, f"{held}/batch_id=*/_SUCCESS") if (n := int(p.split("/")[-2].removeprefix("batch_id="))) < upto]
        return spark.read.schema(empty.schema).parquet(f"{held}/batch_id={max(found)}") if found else empty

    def detect(state_batch: DataFrame, batch_id: int) -> None:
        newest = state_batch.agg(F.max(F.unix_micros("_latest"))).first()[0]
        if newest is None:
            return
        tweets = new_first_arrivals(state_batch)
        occ = hashtags.extract_hashtags(tweets, keep=("arrived_at",))
        per_instant = occ.groupBy("hashtag", "arrived_at").agg(F.count(F.lit(1)).alias("c")).cache()
        in_batch = per_instant.groupBy("hashtag").agg(F.sum("c").alias("n"))
        before = spark.createDataFrame([], "hashtag STRING, before BIGINT")
        if exists(spark, partials):
            earlier = spark.read.schema("hashtag STRING, n BIGINT, batch_id BIGINT").parquet(partials).where(F.col("batch_id") < batch_id)
            before = earlier.groupBy("hashtag").agg(F.sum("n").alias("before"))
        crossing = (
            in_batch.join(before, "hashtag", "left")
            .select("hashtag", F.coalesce("before", F.lit(0)).alias("before"), "n")
            .where((F.col("before") < threshold) & (F.col("before") + F.col("n") >= threshold))
        )
        first = Window.partitionBy("hashtag").orderBy("arrived_at")
        earliest = (
            per_instant.join(crossing.select("hashtag", "before"), "hashtag")
            .withColumn("_r", F.row_number().over(first))
            .where(F.col("_r") <= threshold)
        )
        running = earliest.withColumn(
            "running",
            F.col("before") + F.sum("c").over(first.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        crossed = running.where(F.col("running") >= threshold).groupBy("hashtag").agg(
            F.min_by("arrived_at", "_r").alias("crossed_at"), F.min_by("running", "_r").alias("n_at_cross")
        )
        # What the batch adds to the instants of alerts that were still open.
        more = per_instant.withColumnRenamed("arrived_at", "crossed_at")
        grown = still_open(batch_id).join(more, ["hashtag", "crossed_at"], "left")
        grown = grown.select("hashtag", "crossed_at", (F.col("n_at_cross") + F.coalesce("c", F.lit(0))).alias("n_at_cross"))
        found = crossed.select(*empty.columns).union(grown)
        is_open = F.unix_micros("crossed_at") >= newest
        for table, rows in ((partials, in_batch), (alerts, found.where(~is_open))):
            (
                rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(table)
            )
        found.where(is_open).write.mode("overwrite").parquet(f"{held}/batch_id={batch_id}")
        per_instant.unpersist()

    run_stream(state.writeStream.outputMode("update").foreachBatch(detect), f"{work}/checkpoint")
    final = spark.read.schema(f"{ALERT_SCHEMA}, batch_id BIGINT").parquet(alerts).select(*empty.columns) if exists(spark, alerts) else empty
    return final.union(still_open(1 << 62))


# ---------------------------------------------------------------- event-time windows


def _feed_events(spark, feed_path, delay, max_files_per_trigger, file_glob) -> DataFrame:
    feed = read_feed_stream(spark, feed_path, max_files_per_trigger, file_glob)
    events = feed.where(F.col("epoch_ms").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("epoch_ms")
    )
    return events.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["tweet_id"])


def stream_windowed_hashtag_counts(
    spark,
    feed_path: str,
    work: str,
    window: str = "1 hour",
    delay: str = "2 hours",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Hashtag occurrences per event-time window, emitted once the window closes.

    The watermark trails the latest event time by ``delay``; a window is
    written when the watermark passes its end, and rows older than the
    watermark are dropped. Redeliveries within the watermark count once. The
    state holds only open windows and recent tweet ids.
    """
    events = _feed_events(spark, feed_path, delay, max_files_per_trigger, file_glob)
    occ = hashtags.extract_hashtags(events, keep=("event_time",))
    counts = occ.groupBy(F.window("event_time", window).alias("w"), "hashtag").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "n"
    )
    run_stream(
        out.writeStream.format("parquet").option("path", f"{work}/windows").outputMode("append"),
        f"{work}/checkpoint",
    )
    return spark.read.schema(
        "window_start TIMESTAMP, window_end TIMESTAMP, hashtag STRING, n BIGINT"
    ).parquet(f"{work}/windows")


def stream_trending_alerts(
    spark,
    feed_path: str,
    work: str,
    size: str = "10 minutes",
    slide: str = "5 minutes",
    slide_minutes: int = 5,
    baseline_windows: int = 6,
    min_count: int = 20,
    ratio: float = 3.0,
    delay: str = "30 minutes",
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Alert when a hashtag's count in a sliding event-time window is at least
    ``min_count`` and ``ratio`` times its mean over the ``baseline_windows``
    windows before (a window without the tag counts zero).

    Closed windows are appended to a history table by micro-batch; each batch
    compares its newly closed windows with the recent history and writes its
    alerts to its own partition, so a replayed batch rewrites the same rows.
    """
    events = _feed_events(spark, feed_path, delay, max_files_per_trigger, file_glob)
    occ = hashtags.extract_hashtags(events, keep=("event_time",))
    counts = occ.groupBy(F.window("event_time", size, slide).alias("w"), "hashtag").agg(
        F.count(F.lit(1)).alias("n")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "n")
    history, alerts = f"{work}/history", f"{work}/alerts"
    lookback = baseline_windows * slide_minutes

    def detect(batch: DataFrame, batch_id: int) -> None:
        closed = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (
            closed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(history)
        )
        earliest = closed.agg(F.min("window_start")).first()[0]
        if earliest is None:
            return
        past = spark.read.schema(closed.schema).parquet(history).where(
            F.col("window_start") >= F.lit(earliest) - F.expr(f"INTERVAL {lookback} MINUTES")
        )
        prior = (
            closed.alias("c")
            .join(
                past.alias("p"),
                (F.col("c.hashtag") == F.col("p.hashtag"))
                & (F.col("p.window_start") < F.col("c.window_start"))
                & (F.col("p.window_start") >= F.col("c.window_start") - F.expr(f"INTERVAL {lookback} MINUTES")),
                "left",
            )
            .groupBy("c.window_start", "c.window_end", "c.hashtag", "c.n")
            .agg((F.coalesce(F.sum("p.n"), F.lit(0)) / F.lit(float(baseline_windows))).alias("baseline"))
        )
        found = prior.where((F.col("n") >= min_count) & (F.col("n") >= F.lit(ratio) * F.col("baseline")))
        (
            found.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(alerts)
        )

    run_stream(counts.writeStream.outputMode("append").foreachBatch(detect), f"{work}/checkpoint")
    empty = spark.createDataFrame(
        [], "window_start TIMESTAMP, window_end TIMESTAMP, hashtag STRING, n BIGINT, baseline DOUBLE"
    )
    return spark.read.schema(empty.schema).parquet(alerts).select(*empty.columns) if exists(spark, alerts) else empty
