"""Hashtag occurrences and the counts built on them.

Occurrences come from one regular-expression pass per text that holds a '#'
(texts without one skip the regex). Counting aggregates with map-side partial
aggregation, so a hashtag carried by a large share of all tweets still
reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.hashtags import hashtag_from_match, hashtag_matches, spelling_from_match


def hashtag_candidates(tweets: DataFrame, text_col: str = "text") -> DataFrame:
    """Tweets whose text holds a '#': the only ones that can carry a hashtag.

    A cheap substring test that spares the regular expression on every other
    text; it changes no count.
    """
    return tweets.where(F.col(text_col).contains("#"))


def extract_hashtags(
    tweets: DataFrame,
    keep: Sequence[str] = ("file", "line_no"),
    text_col: str = "text",
    clean: bool = False,
    with_spelling: bool = False,
) -> DataFrame:
    """One row per hashtag occurrence: ``keep`` columns, ``pos``, ``hashtag``.

    ``pos`` is the 1-based order of the occurrence in its text. A tag used
    twice in a text gives two rows. See :mod:`tagtally.functions.hashtags`
    for the grammar and ``clean``.
    """
    keep = list(keep)
    candidates = hashtag_candidates(tweets, text_col)
    exploded = candidates.select(
        *keep, F.posexplode(hashtag_matches(text_col)).alias("_pos", "_match")
    )
    cols = [
        *keep,
        (F.col("_pos") + 1).cast("int").alias("pos"),
        hashtag_from_match("_match", clean=clean).alias("hashtag"),
    ]
    if with_spelling:
        cols.append(spelling_from_match("_match").alias("spelling"))
    return exploded.select(*cols)


def hashtags_in_text(text: Column | str, clean: bool = False) -> Column:
    """The normalised hashtags of a text, in order, repeats included."""
    return F.transform(hashtag_matches(text), lambda m: hashtag_from_match(m, clean=clean))


def line_hashtag_counts(
    tweets: DataFrame, keep: Sequence[str] = ("file", "line_no"), text_col: str = "text"
) -> DataFrame:
    """One row per distinct hashtag of each tweet line: ``keep`` columns,
    ``hashtag`` and ``k``, its occurrences in that line.

    All occurrences of a line come from one row, so the per-line fold is done
    inside the row by array functions, with no shuffle.
    """
    tags = hashtags_in_text(text_col)
    per_tag = F.transform(
        F.array_distinct(tags),
        lambda t: F.struct(t.alias("hashtag"), F.size(F.filter(tags, lambda x: x == t)).cast("bigint").alias("k")),
    )
    exploded = hashtag_candidates(tweets, text_col).select(*keep, F.explode(per_tag).alias("_t"))
    return exploded.select(*keep, F.col("_t.hashtag").alias("hashtag"), F.col("_t.k").alias("k"))


def line_hashtag_sets(tweets: DataFrame, keep: Sequence[str] = (), text_col: str = "text") -> DataFrame:
    """Each tweet line's distinct hashtags as a sorted array ``tags``."""
    tags = F.array_sort(F.array_distinct(hashtags_in_text(text_col)))
    return hashtag_candidates(tweets, text_col).select(*keep, tags.alias("tags"))


def hashtag_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per hashtag, no threshold."""
    return occurrences.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))


def popular_hashtags(counts: DataFrame, min_count: int = 50) -> DataFrame:
    """Hashtags whose total count is at least ``min_count`` (inclusive).

    Apply it to totals only: the filter sits after the final aggregate, never
    on partial counts.
    """
    return counts.where(F.col("n") >= F.lit(min_count))


def hashtags_per_tweet(tweets: DataFrame, text_col: str = "text") -> DataFrame:
    """How many tweets carry exactly k occurrences, for every k that occurs."""
    k = F.size(hashtag_matches(text_col)).cast("bigint")
    per_tweet = F.when(F.col(text_col).contains("#"), k).otherwise(F.lit(0).cast("bigint"))
    return tweets.groupBy(per_tweet.alias("k")).agg(F.count(F.lit(1)).alias("tweets"))


def daily_hashtag_counts(line_counts: DataFrame) -> DataFrame:
    """Per (day, hashtag): occurrences ``n`` and tweet lines ``tweets``.

    ``line_counts`` has one row per (line, hashtag) with its count ``k``
    (see :func:`line_hashtag_counts`), so lines are a plain count.
    """
    return line_counts.groupBy("day", "hashtag").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("tweets")
    )


def top_per_group(counts: DataFrame, group: str, order: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``1 + (number of rows with a strictly larger value)`` within
    each group, keeping ranks up to ``k``; ties share a rank.

    Spark plans the rank filter as a partial group limit before the shuffle,
    so no group ever moves whole.
    """
    w = Window.partitionBy(group).orderBy(F.col(order).desc())
    return counts.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def trending(daily_counts: DataFrame, min_count: int = 50, ratio: float = 3.0, days: int = 7) -> DataFrame:
    """(day, hashtag) rows with ``n >= min_count`` and ``n >= ratio * prev_avg``.

    ``prev_avg`` is the tag's mean count over the ``days`` calendar days
    before, missing days counting zero. The window is per hashtag over its
    days, which a calendar bounds.
    """
    day_no = F.unix_date("day").cast("bigint")
    w = Window.partitionBy("hashtag").orderBy(day_no).rangeBetween(-days, -1)
    prev = F.coalesce(F.sum("n").over(w), F.lit(0)) / F.lit(float(days))
    return (
        daily_counts.select("day", "hashtag", "n", prev.alias("prev_avg"))
        .where((F.col("n") >= min_count) & (F.col("n") >= F.lit(ratio) * F.col("prev_avg")))
    )


def hashtag_reach(line_counts: DataFrame) -> DataFrame:
    """Per hashtag: occurrences, tweet lines, distinct tweet ids, first and last day.

    ``line_counts`` has one row per (line, hashtag) with ``k``, ``tweet_id``
    and ``day`` (null for a line without a valid epoch). Distinct ids are
    exact: rows are folded per (hashtag, tweet_id) first, with map-side
    partial aggregation.
    """
    per_id = line_counts.groupBy("hashtag", "tweet_id").agg(
        F.sum("k").alias("_n"),
        F.count(F.lit(1)).alias("_lines"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
    )
    return per_id.groupBy("hashtag").agg(
        F.sum("_n").alias("n"),
        F.sum("_lines").alias("tweets"),
        F.count(F.lit(1)).alias("ids"),
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"),
    )


def hashtag_spellings(occurrences: DataFrame) -> DataFrame:
    """Occurrences per (hashtag, spelling as written)."""
    return occurrences.groupBy("hashtag", "spelling").agg(F.count(F.lit(1)).alias("n"))


def audit_totals(published: DataFrame, recount: DataFrame, min_count: int = 50) -> DataFrame:
    """Compare published totals ``(hashtag, n)`` with a recount, tag by tag.

    One row for each tag that is published or has a recount of at least
    ``min_count``. ``status`` is ``'missing'`` (not published), ``'surplus'``
    (published below ``min_count``), ``'changed'`` or ``'same'``.
    """
    both = published.select("hashtag", F.col("n").alias("published")).join(
        recount.select("hashtag", F.col("n").alias("recounted")), "hashtag", "full"
    )
    recounted = F.coalesce("recounted", F.lit(0))
    status = (
        F.when(F.col("published").isNull(), "missing")
        .when(recounted < min_count, "surplus")
        .when(recounted == F.col("published"), "same")
        .otherwise("changed")
    )
    kept = both.where(F.col("published").isNotNull() | (recounted >= min_count))
    return kept.select("hashtag", "published", recounted.alias("recount"), status.alias("status"))
