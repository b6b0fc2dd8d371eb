"""The batch jobs: read inputs, compute, write a text result, return what was written.

Each job takes input paths and one output path. Inputs are text dumps by
default, or Parquet tables of lines (``input_format="parquet"``, columns
``file``, ``line_no``, ``value``). Every job returns its result read back
from the files it wrote, so the returned rows are exactly the written rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.time import epoch_day
from tagtally.operators import countries, days, hashtags, lengths
from tagtally.operators.alias_suggestions import suggest_aliases
from tagtally.operators.joins import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS
from tagtally.operators import tweets as tw
from tagtally.plans.records import commit_record, current_record, exists
from tagtally.plans.sinks import (
    check_output_path,
    read_counts,
    read_labelled,
    write_counts,
    write_labelled,
)
from tagtally.session import ensure_checkpoint_dir
from tagtally.sources.dump import read_dump_lines, read_dump_table
from tagtally.sources.lookups import (
    dedupe_lookups,
    lookup_row_count,
    read_lookup_file,
    read_lookups,
)
from tagtally.sources.tag_counts import parse_tag_count_lines, read_tag_count_files

log = logging.getLogger(__name__)

COUNT_FILES = 3


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def load_dump(spark: SparkSession, inputs: str | Sequence[str], input_format: str = "text") -> DataFrame:
    """All dump inputs as one bag of lines."""
    if input_format == "text":
        return read_dump_lines(spark, inputs)
    if input_format == "parquet":
        return read_dump_table(spark, inputs)
    raise ValueError(f"unknown input format {input_format!r}")


def length_band_job(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    input_format: str = "text",
    width: int = 5,
) -> DataFrame:
    """Tweets per length band, written as ``bucket<TAB>n`` in three sorted files."""
    check_output_path(spark, output, _paths(inputs))
    tweets = tw.parse_tweets(load_dump(spark, inputs, input_format))
    write_counts(lengths.length_histogram(tweets, width), output, "bucket", files=COUNT_FILES)
    written = read_counts(spark, output, "bucket")
    bounds = F.split("bucket", " to ")
    return written.select(
        "bucket",
        F.get(bounds, 0).cast("bigint").alias("bucket_lo"),
        F.get(bounds, 1).cast("bigint").alias("bucket_hi"),
        "n",
    )


def daily_volume_job(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    input_format: str = "text",
    tz: str = "UTC",
) -> DataFrame:
    """Tweets with a valid epoch per calendar day, written as ``dd/MM/yyyy<TAB>n``."""
    check_output_path(spark, output, _paths(inputs))
    valid = tw.valid_epochs(tw.parse_tweets(load_dump(spark, inputs, input_format)))
    write_counts(days.daily_counts(valid, tz), output, "day_label", files=COUNT_FILES)
    written = read_counts(spark, output, "day_label")
    day = F.to_date("day_label", "dd/MM/yyyy")
    return written.select(day.alias("day"), "day_label", "n")


def popular_hashtags_job(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    input_format: str = "text",
    min_count: int = 50,
) -> DataFrame:
    """Hashtags used at least ``min_count`` times, written as ``hashtag<TAB>n``."""
    check_output_path(spark, output, _paths(inputs))
    popular = _popular(load_dump(spark, inputs, input_format), min_count)
    write_counts(popular, output, "hashtag", files=COUNT_FILES)
    return read_counts(spark, output, "hashtag")


def _popular(lines: DataFrame, min_count: int) -> DataFrame:
    occ = hashtags.extract_hashtags(tw.parse_tweets(lines), keep=())
    return hashtags.popular_hashtags(hashtags.hashtag_counts(occ), min_count)


@dataclass
class LabelResult:
    """Rows written by a labelling job and the lookup line count it reports."""

    rows: DataFrame
    lookup_lines: int


def lookup_bound(codes: DataFrame, aliases: DataFrame) -> str | bool:
    """Broadcast the lookups when their bytes and lines are few enough.

    Every table made from the lookups (parsed, deduplicated, needles) has at
    most as many rows as these have lines, and no longer values.
    """
    lines = codes.select("value").union(aliases.select("value"))
    n, size = lines.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("value")), F.lit(0))).first()
    return "proven" if n <= BROADCAST_MAX_ROWS and size <= BROADCAST_MAX_BYTES else False


def load_lookups(
    spark: SparkSession, codes: str | DataFrame, aliases: str | DataFrame
) -> tuple[DataFrame, DataFrame]:
    code_lines = read_lookup_file(spark, codes) if isinstance(codes, str) else codes
    alias_lines = read_lookup_file(spark, aliases) if isinstance(aliases, str) else aliases
    return code_lines, alias_lines


def country_label_job(
    spark: SparkSession,
    count_inputs: str | Sequence[str],
    codes: str | DataFrame,
    aliases: str | DataFrame,
    output: str,
    input_format: str = "text",
) -> LabelResult:
    """Label every line of earlier count files; one sorted labelled file.

    Lookups are file paths (read whole, line numbered) or ``(line_no, value)``
    tables. The non-header lookup lines are counted and reported; a missing
    lookup or count input, or a malformed count, fails the job.
    """
    lookup_inputs = [p for p in (codes, aliases) if isinstance(p, str)]
    check_output_path(spark, output, _paths(count_inputs) + lookup_inputs)
    code_lines, alias_lines = load_lookups(spark, codes, aliases)
    n_lookup = lookup_row_count(code_lines, alias_lines).first()["n"]
    log.info("lookup lines: %d", n_lookup)
    if input_format == "text":
        counts = read_tag_count_files(spark, count_inputs)
    else:
        counts = parse_tag_count_lines(read_dump_table(spark, count_inputs))
    lookups = dedupe_lookups(read_lookups(code_lines, alias_lines))
    labelled = countries.label_countries(counts.select("hashtag", "n"), lookups, broadcast=lookup_bound(code_lines, alias_lines))
    write_labelled(labelled, output)
    return LabelResult(read_labelled(spark, output), n_lookup)


def hashtag_country_job(
    spark: SparkSession,
    inputs: str | Sequence[str],
    codes: str | DataFrame,
    aliases: str | DataFrame,
    output: str,
    input_format: str = "text",
    min_count: int = 50,
) -> LabelResult:
    """Count, threshold and label popular hashtags in one plan; one sorted file."""
    lookup_inputs = [p for p in (codes, aliases) if isinstance(p, str)]
    check_output_path(spark, output, _paths(inputs) + lookup_inputs)
    code_lines, alias_lines = load_lookups(spark, codes, aliases)
    n_lookup = lookup_row_count(code_lines, alias_lines).first()["n"]
    lookups = dedupe_lookups(read_lookups(code_lines, alias_lines))
    popular = _popular(load_dump(spark, inputs, input_format), min_count)
    write_labelled(countries.label_countries(popular, lookups, broadcast=lookup_bound(code_lines, alias_lines), distinct=True), output)
    return LabelResult(read_labelled(spark, output), n_lookup)


def extend_alias_lookup(spark: SparkSession, lines: DataFrame, codes: str | DataFrame, aliases: str | DataFrame, output: str) -> DataFrame:
    """Suggest aliases from the tweets in ``lines``, and write a longer alias lookup.

    The folder ``output`` gets one file: all lines of the old lookup in order,
    then ``alias,country`` for each suggestion that would label no other
    nation's hashtags. The labelling jobs read it in place of the old lookup,
    which stays as it is. Returns all suggestions, see
    :func:`tagtally.operators.alias_suggestions.suggest_aliases`.
    """
    check_output_path(spark, output, [p for p in (codes, aliases) if isinstance(p, str)])
    code_lines, alias_lines = load_lookups(spark, codes, aliases)
    ensure_checkpoint_dir(spark)
    suggested = suggest_aliases(tw.parse_tweets(lines), dedupe_lookups(read_lookups(code_lines, alias_lines))).checkpoint()
    added = suggested.where("side_hits = 0").select(F.lit(None).cast("bigint").alias("line_no"), F.concat_ws(",", "alias", "country").alias("value"))
    # A lookup is one file, so it has one writer.
    whole = alias_lines.select("line_no", "value").union(added).repartition(1).sortWithinPartitions(F.col("line_no").asc_nulls_last(), "value")
    whole.select("value").write.mode("overwrite").text(output)
    return suggested


def dump_to_tweet_table(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    input_format: str = "text",
) -> DataFrame:
    """Write valid tweets as a table partitioned by UTC day, and every other
    line to a quarantine table with its reason.

    ``output/tweets`` is written with dynamic partition overwrite, so a rerun
    replaces exactly the day partitions it produces; ``output/quarantine``
    is replaced whole. Each input line lands in exactly one of the two.
    """
    check_output_path(spark, output, _paths(inputs))
    if current_record(spark, output):
        # Repairs of the earlier dump no longer count.
        commit_record(spark, output, {**current_record(spark, output), **_UNREPAIRED})
    lines = load_dump(spark, inputs, input_format)
    good = tw.valid_epochs(tw.parse_tweets(lines))
    tweets = good.select(
        "file", "line_no", "epoch_ms", "tweet_id", "text", "device", epoch_day("epoch_ms").alias("day")
    )
    # Rebalance rather than repartition by day: adaptive execution splits a
    # day that holds a large share of all tweets across several writers.
    (
        tweets.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{output}/tweets")
    )
    classified = tw.classify_lines(lines)
    quarantine = classified.where(F.col("reason") != "ok").select("file", "line_no", "value", "reason")
    quarantine.write.mode("overwrite").parquet(f"{output}/quarantine")
    return read_tweet_table(spark, f"{output}/tweets")


_TWEETS = "file STRING, line_no BIGINT, epoch_ms BIGINT, tweet_id STRING, text STRING, device STRING"
_QUARANTINE = "file STRING, line_no BIGINT, value STRING, reason STRING"
# Folders that hold the two tables until lines are repaired.
_UNREPAIRED = {"tweets": ["tweets"], "quarantine": ["quarantine"]}


def read_tweet_table(spark: SparkSession, path: str) -> DataFrame:
    """The typed tweet table; empty if no line of the dump was valid."""
    return spark.read.schema(f"{_TWEETS}, day DATE").parquet(path)


def read_dump_tables(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """The tweet table and the quarantine table of a dump, repairs included."""
    record = current_record(spark, output) or _UNREPAIRED
    tweets = [read_tweet_table(spark, f"{output}/{folder}") for folder in record["tweets"]]
    rejected = [spark.read.schema(_QUARANTINE).parquet(f"{output}/{folder}").drop("day") for folder in record["quarantine"]]
    empty = spark.createDataFrame([], _QUARANTINE)
    return reduce(DataFrame.unionByName, tweets), reduce(DataFrame.unionByName, rejected, empty)


def read_stored_tweets(spark: SparkSession, output: str) -> DataFrame:
    """The tweet table of a dump with ``repair``, null for lines that needed none."""
    record = current_record(spark, output) or _UNREPAIRED
    schema = f"{_TWEETS}, repair STRING, day DATE"
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(f"{output}/{folder}") for folder in record["tweets"]])


def repair_rejected_tweets(spark: SparkSession, output: str) -> DataFrame:
    """Move lines that can be repaired from quarantine to the tweet table.

    ``output`` is that of :func:`dump_to_tweet_table`. Both outcomes are
    written in one pass to a new folder; then one commit record names the
    folders that make up the two tables, so that after a stop each line is in
    exactly one of them. A rerun finds nothing left to repair. Returns all
    lines repaired so far, with their ``repair``.
    """
    record = current_record(spark, output) or _UNREPAIRED
    _, quarantine = read_dump_tables(spark, output)
    fields = quarantine.where(F.col("reason") == tw.REASON_FIELDS)
    if not tw.repair_lines(fields).where("repair is not null").isEmpty():
        lines = tw.repair_lines(quarantine)
        repaired = (F.col("reason") == tw.REASON_FIELDS) & F.col("repair").isNotNull()
        folder = f"repairs/{uuid.uuid4().hex}"
        lines.withColumn("part", F.when(repaired, "tweets").otherwise("quarantine")).write.partitionBy("part", "day").parquet(f"{output}/{folder}")
        rest = f"{folder}/part=quarantine"
        tables = {"tweets": [*record["tweets"], f"{folder}/part=tweets"], "quarantine": [rest] if exists(spark, f"{output}/{rest}") else []}
        record = {**record, **tables}
        commit_record(spark, output, record)
    schema = f"{_TWEETS}, day DATE, repair STRING"
    # The first table of a dump holds no repaired lines.
    parts = [spark.read.schema(schema).parquet(f"{output}/{folder}").where("repair is not null") for folder in record["tweets"] if folder != "tweets"]
    columns = ["file", "line_no", "epoch_ms", "tweet_id", "text", "device", "day", "repair"]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema)).select(columns)


def unified_tweet_table(spark: SparkSession, lines: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """One row per tweet of a dump and a feed, written by UTC day.

    ``lines`` are dump lines with ``dump_date``, ``file`` and ``line_no``. A
    tweet in the dump is taken whole from its first line there, any other from
    its first arrival in the feed. Dump tweets whose id isn't a 64-bit number
    go to ``output/rejects``. A rerun replaces both tables.
    """
    tweets = tw.parse_tweets(lines.withColumn("line", F.col("value")))
    number = F.when(F.col("tweet_id").rlike(r"\A[0-9]+\z"), F.col("tweet_id").try_cast("bigint"))
    numbered = tweets.withColumns({"number": number, "epoch_ms": tw.epoch_millis("epoch_raw")})
    none = F.lit(None)
    # Rows of both sources in one order: dump lines first, then arrivals. The
    # smallest row of a tweet wins as a whole.
    order = {
        "from_feed": (F.lit(False), F.lit(True)),
        "dump_date": (F.col("dump_date"), none.cast("date")),
        "file": (F.col("file"), none.cast("string")),
        "line_no": (F.col("line_no"), none.cast("bigint")),
        "arrival": (none.cast("timestamp"), F.col("arrived_at")),
        **{f"{way}{c}": ((F.col(c).isNull() if way else F.col(c)),) * 2 for c in ("epoch_ms", "text", "device") for way in ("no_", "")},
    }
    sources = [
        rows.select(F.col(key).alias("tweet_id"), F.struct(*[columns[i].alias(name) for name, columns in order.items()]).alias("row"))
        for i, (rows, key) in enumerate([(numbered.where("number is not null"), "number"), (feed, "tweet_id")])
    ]
    unified = (
        sources[0]
        .union(sources[1])
        .groupBy("tweet_id")
        .agg(F.min("row").alias("row"), F.bool_or(~F.col("row.from_feed")).alias("in_dump"), F.bool_or("row.from_feed").alias("in_feed"))
        .select("tweet_id", "row.epoch_ms", "row.text", "row.device", epoch_day("row.epoch_ms").alias("day"), "in_dump", "in_feed")
    )
    unified.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{output}/tweets")
    rejects = numbered.where("number is null").select("file", "line_no", F.col("line").alias("value"))
    rejects.write.mode("overwrite").parquet(f"{output}/rejects")
    schema = "tweet_id BIGINT, epoch_ms BIGINT, text STRING, device STRING, in_dump BOOLEAN, in_feed BOOLEAN, day DATE"
    return spark.read.schema(schema).parquet(f"{output}/tweets").select("tweet_id", "epoch_ms", "text", "device", "day", "in_dump", "in_feed")
