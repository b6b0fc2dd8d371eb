"""Hashtags counted together with their likely misspellings.

A tag is taken for a misspelling of a far more frequent one that is a single
slip away: one character inserted, removed or replaced, or two neighbours
swapped. Both tags are expanded into what such a slip leaves the same, and
these keys are joined by equality, so that no two tags are compared otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.session import ensure_checkpoint_dir

MIN_LENGTH = 6
MIN_RATIO = 100


def _without(tag: Column, i: Column) -> Column:
    """``tag`` without its ``i``-th character."""
    return F.concat(F.substring(tag, F.lit(1), i - 1), F.substring(tag, i + 1, F.length(tag)))


def _swapped(tag: Column, i: Column) -> Column:
    """``tag`` with its ``i``-th character and the next one swapped."""
    return F.concat(F.substring(tag, F.lit(1), i - 1), F.substring(tag, i + 1, F.lit(1)), F.substring(tag, i, F.lit(1)), F.substring(tag, i + 2, F.length(tag)))


def _slip_keys(tag: Column, meant: bool) -> Column:
    """Keys that a misspelt tag shares with the tag that is ``meant``.

    ``=`` marks the misspelt tag itself, which is the meant one with two
    characters swapped or one removed; ``+`` the meant tag, which is the misspelt
    one without an extra character; a number the place of a replaced one.
    """
    places = F.sequence(F.lit(1), F.length(tag))
    replaced = F.transform(places, lambda i: F.concat(i.cast("string"), F.lit(":"), _without(tag, i)))
    removed = F.transform(places, lambda i: F.concat(F.lit("=" if meant else "+"), _without(tag, i)))
    whole = F.array(F.concat(F.lit("+" if meant else "="), tag))
    keys = [whole, removed, replaced]
    if meant:
        keys.append(F.transform(F.sequence(F.lit(1), F.length(tag) - 1), lambda i: F.concat(F.lit("="), _swapped(tag, i))))
    return F.array_distinct(F.concat(*keys))


def meant_tags(counts: DataFrame, min_length: int = MIN_LENGTH, min_ratio: int = MIN_RATIO) -> DataFrame:
    """``(hashtag, meant)`` for each misspelling in ``counts`` of ``(hashtag, n)``.

    Among several tags it could mean, the most frequent one is taken, then the
    smallest by bytes.
    """
    tags = counts.where(F.length("hashtag") >= min_length)
    frequent = tags.where(F.col("n") >= min_ratio)
    # Longer tags than these can't be misspellings, however long they are.
    longest = frequent.agg(F.max(F.length("hashtag"))).scalar()
    rare = tags.where(F.length("hashtag") <= longest + 1).select("hashtag", "n", F.explode(_slip_keys(F.col("hashtag"), meant=False)).alias("key"))
    targets = frequent.select(F.col("hashtag").alias("meant"), F.col("n").alias("meant_n"), F.explode(_slip_keys(F.col("hashtag"), meant=True)).alias("key"))
    found = rare.join(targets, "key").where(F.floor(F.col("meant_n") / min_ratio) >= F.col("n"))
    return found.groupBy("hashtag").agg(F.min_by("meant", F.struct(-F.col("meant_n"), "meant")).alias("meant"))


def merge_misspellings(counts: DataFrame, min_length: int = MIN_LENGTH, min_ratio: int = MIN_RATIO) -> DataFrame:
    """Counts of ``(hashtag, n)`` with misspellings added to what they mean.

    Returns ``(hashtag, own_n, n, misspellings)`` for each tag that is no
    misspelling. A misspelling of a misspelling counts under what the latter
    means. Counts grow with every such step, so that chains are short; each
    pass halves what is left of them.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    meant = meant_tags(counts, min_length, min_ratio).checkpoint()
    while not meant.join(meant.select(F.col("hashtag").alias("meant")), "meant", "left_semi").isEmpty():
        further = meant.select(F.col("hashtag").alias("meant"), F.col("meant").alias("further"))
        meant = meant.join(further, "meant", "left").select("hashtag", F.coalesce("further", "meant").alias("meant")).checkpoint()
    rows = counts.join(meant, "hashtag", "left")
    own = F.col("meant").isNull()
    return (
        rows.groupBy(F.coalesce("meant", "hashtag").alias("root"))
        .agg(F.sum(F.when(own, F.col("n"))).alias("own_n"), F.sum("n").alias("n"), F.array_sort(F.collect_list(F.when(~own, F.col("hashtag")))).alias("misspellings"))
        .withColumnRenamed("root", "hashtag")
    )
