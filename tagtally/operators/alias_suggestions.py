"""New aliases for hashtags that no lookup knows, from the nations named beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.text import java_trim
from tagtally.operators.countries import NEEDLE_LENGTH, NO_COUNTRY, label_countries, substrings
from tagtally.operators.hashtags import hashtag_candidates, hashtags_in_text
from tagtally.session import ensure_checkpoint_dir


def nations_beside(tweets: DataFrame, labels: DataFrame) -> DataFrame:
    """``(hashtag, country, tweets)``: tweets in which an unlabelled hashtag stands beside a nation's.

    A null ``country`` stands for any nation. ``labels`` gives every hashtag its
    ``country``. Each line is a tweet of its own, also if it is repeated.
    """
    # Rows are numbered before their hashtags get rows of their own.
    numbered = hashtag_candidates(tweets).select(F.monotonically_increasing_id().alias("row"), F.array_distinct(hashtags_in_text("text")).alias("tags"))
    rows = numbered.select("row", F.explode("tags").alias("hashtag"))
    unknown = F.col("country") == NO_COUNTRY
    # One row per tweet; its hashtags are as few as a tweet can hold.
    sides = rows.join(labels, "hashtag").groupBy("row").agg(F.collect_set(F.when(~unknown, F.col("country"))).alias("countries"), F.collect_list(F.when(unknown, F.col("hashtag"))).alias("tags"))
    named = sides.where("size(countries) > 0").select(F.explode("tags").alias("hashtag"), F.concat(F.array(F.lit(None).cast("string")), "countries").alias("countries"))
    return named.select("hashtag", F.explode("countries").alias("country")).groupBy("hashtag", "country").agg(F.count(F.lit(1)).alias("tweets"))


def suggest_aliases(tweets: DataFrame, lookups: DataFrame, min_tweets: int = 5) -> DataFrame:
    """``(alias, country, tweets, agreeing, side_hits)`` for hashtags that speak for one nation.

    Of the tweets in which such a hashtag stands beside any nation's (at least
    ``min_tweets``), more than half name ``country``, and fewer name any other.
    ``side_hits`` counts the other hashtags that the alias would match as well,
    although they don't belong to that nation.
    """
    ensure_checkpoint_dir(tweets.sparkSession)
    tags = hashtag_candidates(tweets).select(F.explode(hashtags_in_text("text")).alias("hashtag")).distinct()
    labels = label_countries(tags, lookups, distinct=True).select("hashtag", "country").checkpoint()
    counts = nations_beside(tweets, labels)
    # A hashtag has at most one count for each nation of the lookups.
    ranked = counts.groupBy("hashtag").agg(
        F.max(F.when(F.col("country").isNull(), F.col("tweets"))).alias("tweets"),
        F.sort_array(F.collect_list(F.when(F.col("country").isNotNull(), F.struct(F.col("tweets").alias("n"), "country"))), asc=False).alias("nations"),
    )
    best, second = F.get("nations", F.lit(0)), F.get("nations", F.lit(1))
    clear = (F.col("tweets") >= min_tweets) & (2 * best["n"] > F.col("tweets")) & (best["n"] > F.coalesce(second["n"], F.lit(0)))
    found = ranked.where(clear).select(F.col("hashtag").alias("alias"), best["country"].alias("country"), "tweets", best["n"].alias("agreeing"))
    found = found.withColumn("needle", F.substring(java_trim(F.col("alias")), 1, NEEDLE_LENGTH)).checkpoint()
    # Hashtags of each nation that hold a needle, counted before they meet the
    # aliases that share it. An alias holds its own needle and has no nation yet.
    parts = F.explode(F.array_distinct(substrings(java_trim(F.col("hashtag")), NEEDLE_LENGTH)))
    holding = labels.select(F.col("country").alias("label"), parts.alias("needle")).join(found.select("needle").distinct(), "needle", "left_semi")
    hits = found.join(holding.groupBy("needle", "label").agg(F.count(F.lit(1)).alias("n")), "needle")
    other = F.when(F.col("label") != F.col("country"), F.col("n"))
    return hits.groupBy("alias", "country", "tweets", "agreeing").agg((F.sum(other) - 1).alias("side_hits"))
