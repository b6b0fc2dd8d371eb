"""All four reports of a dump from one pass over it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.hashtags import hashtag_from_match, hashtag_matches
from tagtally.functions.text import length_band, utf16_length
from tagtally.functions.time import day_label, epoch_day
from tagtally.operators import countries, hashtags
from tagtally.operators import tweets as tw
from tagtally.plans.jobs import COUNT_FILES, load_dump, load_lookups, lookup_bound
from tagtally.plans.sinks import check_output_path, read_counts, read_labelled, write_counts, write_labelled
from tagtally.sources.lookups import dedupe_lookups, read_lookups

log = logging.getLogger(__name__)


class ReportsFailed(RuntimeError):
    """Some reports couldn't be made; the others were."""


def count_keys(tweets: DataFrame, tz: str = "UTC") -> DataFrame:
    """Counts of all reports together: ``(report, key, n)``.

    Each tweet, with its ``epoch_raw`` and ``text``, names its length band, its day if it has a valid epoch, and
    its hashtags; one aggregation then counts them all. Bands and days are counted as they are, and only
    the counts get labels.
    """
    matches = F.when(F.col("text").contains("#"), hashtag_matches("text")).otherwise(F.array().cast("array<string>"))
    # The first two places stand for the tweet's length and day.
    places = F.posexplode(F.concat(F.array(F.lit(None).cast("string"), F.lit(None).cast("string")), matches)).alias("place", "match")
    named = tweets.select(length_band(utf16_length("text"))[1].alias("hi"), epoch_day(tw.epoch_millis("epoch_raw"), tz).alias("day"), "text")
    place = F.col("place")
    keys = named.select("hi", "day", places).select(
        F.when(place == 0, "length").when(place == 1, "time").otherwise("hashtags").alias("report"),
        F.when(place == 0, F.col("hi")).alias("hi"),
        F.when(place == 1, F.col("day")).alias("day"),
        F.when(place > 1, hashtag_from_match("match")).alias("tag"),
    )
    counts = keys.where("report != 'time' or day is not null").groupBy("report", "hi", "day", "tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("report", F.coalesce("tag", day_label("day"), length_band("hi")[2]).alias("key"), "n")


def tweet_reports_job(
    spark: SparkSession,
    inputs: str | Sequence[str],
    codes: str | DataFrame,
    aliases: str | DataFrame,
    output: str,
    input_format: str = "text",
    min_count: int = 50,
) -> DataFrame:
    """Write the reports ``length``, ``time``, ``hashtags`` and ``join``.

    Each replaces the folder of its name below ``output``, with files as the
    job for that report alone writes them. If a report fails, the others are
    still made, and then :class:`ReportsFailed` is raised. Returns what was
    written as ``(report, key, country, n)``.
    """
    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    check_output_path(spark, output, [*paths, *(p for p in (codes, aliases) if isinstance(p, str))])
    tweets = tw.parse_tweets(load_dump(spark, inputs, input_format).select("value"))
    return write_reports(count_keys(tweets), codes, aliases, output, min_count)


def write_reports(counts: DataFrame, codes: str | DataFrame, aliases: str | DataFrame, output: str, min_count: int = 50) -> DataFrame:
    """Write all reports from their ``(report, key, n)``; returns what was written."""
    spark = counts.sparkSession
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)

    def rows(report: str) -> DataFrame:
        return counts.where(F.col("report") == report).select("key", "n")

    popular = hashtags.popular_hashtags(rows("hashtags"), min_count)

    def labelled() -> None:
        lines = load_lookups(spark, codes, aliases)
        lookups = dedupe_lookups(read_lookups(*lines))
        tags = countries.label_countries(popular, lookups, "key", broadcast=lookup_bound(*lines), distinct=True)
        write_labelled(tags, f"{output}/join", "key")

    makers: dict[str, Callable[[], None]] = {
        "length": lambda: write_counts(rows("length"), f"{output}/length", "key", files=COUNT_FILES),
        "time": lambda: write_counts(rows("time"), f"{output}/time", "key", files=COUNT_FILES),
        "hashtags": lambda: write_counts(popular, f"{output}/hashtags", "key", files=COUNT_FILES),
        "join": labelled,
    }
    failed = {}
    for report, make in makers.items():
        try:
            make()
        except Exception as error:
            log.exception("report %s failed", report)
            failed[report] = error
    counts.unpersist()
    if failed:
        raise ReportsFailed(f"failed reports: {', '.join(failed)}") from next(iter(failed.values()))
    return read_reports(spark, output)


def read_reports(spark: SparkSession, output: str) -> DataFrame:
    """The four reports below ``output`` as ``(report, key, country, n)``."""
    counted = [read_counts(spark, f"{output}/{r}").withColumns({"report": F.lit(r), "country": F.lit(None).cast("string")}) for r in ("length", "time", "hashtags")]
    joined = read_labelled(spark, f"{output}/join").withColumnRenamed("hashtag", "key").withColumn("report", F.lit("join"))
    return reduce(DataFrame.unionByName, [*counted, joined]).select("report", "key", "country", "n")
