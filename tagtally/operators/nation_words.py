"""Words that mark tweets about each nation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.operators.countries import label_distinct_tags
from tagtally.operators.hashtags import hashtags_in_text
from tagtally.session import ensure_checkpoint_dir


def plain_words(text: Column | str) -> Column:
    """Distinct lower-cased runs without ASCII white space or '#'."""
    runs = F.split(F.lower(text), r"\s+")
    return F.filter(F.array_distinct(runs), lambda w: (w != "") & ~w.contains("#"))


def tweets_with_nations(tweets: DataFrame, lookups: DataFrame) -> DataFrame:
    """``words`` of each tweet and ``countries``, the nations its hashtags name.

    Each distinct hashtag is labelled once. A tweet's tags meet again by a
    number that its row has in the scan, so that repeated lines stay apart.
    """
    rows = tweets.select(F.monotonically_increasing_id().alias("row"), F.array_distinct(hashtags_in_text("text")).alias("tags"), plain_words("text").alias("words"))
    labels = label_distinct_tags(tweets.select(F.explode(hashtags_in_text("text")).alias("hashtag")), lookups)
    tagged = rows.select("row", "words", F.explode_outer("tags").alias("hashtag")).join(labels, "hashtag", "left")
    return tagged.groupBy("row").agg(F.first("words").alias("words"), F.collect_set("country").alias("countries"))


def typical_words(tweets: DataFrame, lookups: DataFrame, min_tweets: int = 5, min_lift: int = 2) -> DataFrame:
    """Words used at least ``min_lift`` times as often with a nation as in all tweets.

    Returns ``(country, word, tweets, lift)`` for words in ``min_tweets`` or
    more of the nation's tweets. A word counts once in a tweet. Both limits
    include their value and are decided in whole numbers.
    """
    ensure_checkpoint_dir(tweets.sparkSession)
    # Null stands for any nation and any word, so that one aggregation gives
    # all four counts that a lift needs.
    any_one = F.array(F.lit(None).cast("string"))
    pairs = tweets_with_nations(tweets, lookups).select(F.explode(F.concat(any_one, "countries")).alias("country"), "words")
    counts = pairs.select("country", F.explode(F.concat(any_one, "words")).alias("word")).groupBy("country", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    both = counts.where(F.col("country").isNotNull() & F.col("word").isNotNull() & (F.col("n") >= min_tweets))
    of_country = counts.where("country is not null and word is null").select("country", F.col("n").alias("in_country"))
    of_word = counts.where("country is null and word is not null").select("word", F.col("n").alias("with_word"))
    everything = counts.where("country is null and word is null").select("n").scalar()
    found = both.join(of_country, "country").join(of_word, "word").withColumn("all_tweets", everything)
    # Products of two counts can exceed 64 bits.
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "in_country", "with_word", "all_tweets")}
    often = whole["n"] * whole["all_tweets"] >= min_lift * whole["in_country"] * whole["with_word"]
    lift = (F.col("n") / F.col("in_country")) / (F.col("with_word") / F.col("all_tweets"))
    return found.where(often).select("country", "word", F.col("n").alias("tweets"), lift.alias("lift"))
