"""Matches between two nations, named by hashtags such as ``ALDVBRV``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.operators.countries import CODE_LENGTH
from tagtally.operators.hashtags import hashtag_candidates, hashtags_in_text


def nation_names(lookups: DataFrame) -> DataFrame:
    """``(name, country)`` for every code and every whole alias; codes win."""
    names = lookups.where((F.col("lookup") == "alias") & (F.col("key") != "") | (F.col("lookup") == "code") & (F.length("key") == CODE_LENGTH))
    return names.groupBy(F.col("key").alias("name")).agg(F.min_by("country", F.col("lookup") != "code").alias("country"))


def match_up_tags(tags: DataFrame, lookups: DataFrame) -> DataFrame:
    """``(hashtag, country_a, country_b)`` for distinct tags that name a match.

    Such a tag is one nation's name, 'VS' or 'V', and another nation's name.
    Each 'V' of a tag gives up to two readings, which are looked up by
    equality. The shortest first name counts, then 'VS' before 'V'.
    """
    names = nation_names(lookups)
    inner = F.when(F.length("hashtag") > 2, F.sequence(F.lit(2), F.length("hashtag") - 1))
    vs = tags.select("hashtag", F.explode(F.filter(inner, lambda i: F.substring("hashtag", i, F.lit(1)) == "V")).alias("at"))
    readings = vs.select("*", F.explode(F.array(F.lit(2), F.lit(1))).alias("size")).where("size = 1 or substring(hashtag, at + 1, 1) = 'S'")
    sides = readings.select("hashtag", "at", "size", F.expr("left(hashtag, at - 1)").alias("first"), F.expr("substring(hashtag, at + size)").alias("second"))
    known = sides.join(names.select(F.col("name").alias("first"), F.col("country").alias("one")), "first").join(
        names.select(F.col("name").alias("second"), F.col("country").alias("other")), "second"
    )
    best = known.where("one <> other").groupBy("hashtag").agg(F.min_by(F.struct("one", "other"), F.struct("at", -F.col("size"))).alias("pair"))
    return best.select("hashtag", F.least("pair.one", "pair.other").alias("country_a"), F.greatest("pair.one", "pair.other").alias("country_b"))


def match_ups(tweets: DataFrame, lookups: DataFrame) -> DataFrame:
    """How much each match was tweeted about, and on which day most.

    ``tweets`` have ``text`` and ``day`` (null where unknown). Returns
    ``(country_a, country_b, hashtags, n, tweets, peak_day)``: distinct
    hashtags, their occurrences, tweets with at least one of them, and the
    day with most of these tweets, the earliest if tied.
    """
    # Only tags with a V inside can name a match; few tweets have one.
    tags = F.filter(hashtags_in_text("text"), lambda t: t.rlike("(?s).V."))
    rows = hashtag_candidates(tweets).select(F.monotonically_increasing_id().alias("row"), "day", tags.alias("tags")).where("size(tags) > 0")
    named = match_up_tags(rows.select(F.explode("tags").alias("hashtag")).distinct(), lookups)
    pair = ["country_a", "country_b"]
    per_tweet = rows.select("row", "day", F.explode("tags").alias("hashtag")).join(named, "hashtag").groupBy(*pair, "day", "row").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_tweet.groupBy(*pair, "day").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("tweets"))
    busiest = F.when(F.col("day").isNotNull(), F.struct("tweets", -F.unix_date("day")))
    totals = per_day.groupBy(*pair).agg(F.sum("n").alias("n"), F.sum("tweets").alias("tweets"), F.max_by("day", busiest).alias("peak_day"))
    spellings = named.groupBy(*pair).agg(F.count(F.lit(1)).alias("hashtags"))
    return totals.join(spellings, pair).select(*pair, "hashtags", "n", "tweets", "peak_day")
