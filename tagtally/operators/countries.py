"""Labelling hashtags with the nation they probably support.

Two lookups drive it. A three-character tag that equals a nation code takes
that code's nation. Otherwise an alias matches when its *needle* (its first
six characters, or all of it if shorter) occurs anywhere in the tag; among
several, the longest needle wins, then the smallest alias by UTF-8 bytes.
False positives are intended: the rule is a cheap heuristic. Matching is
case-sensitive on the tag with U+0000..U+0020 trimmed from both ends; the
returned tag keeps its spaces. Unmatched tags get ``'none'``.

Plan shape: the code join is a broadcast hash join. The alias match has no
equality key, so instead of a nested-loop join each distinct tag is
expanded into its substrings of one to six characters, which are
equi-joined against the broadcast needles; the best needle per tag is one
aggregation over the matches, joined back by tag. Every input row yields
exactly one output row, repeats included, and no pair of (tag, alias) is
ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.text import java_trim
from tagtally.operators.joins import broadcast_if_small

NEEDLE_LENGTH = 6
CODE_LENGTH = 3
NO_COUNTRY = "none"


def code_table(lookups: DataFrame) -> DataFrame:
    """Deduplicated code rows ``(key, country)``."""
    return lookups.where(F.col("lookup") == "code").select("key", "country")


def needle_table(lookups: DataFrame, needle_len: int = NEEDLE_LENGTH) -> DataFrame:
    """Deduplicated alias rows with a non-empty key, with their needles."""
    aliases = lookups.where((F.col("lookup") == "alias") & (F.col("key") != ""))
    needle = F.substring("key", 1, needle_len)
    return aliases.select(
        needle.alias("needle"), F.length(needle).alias("needle_len"), "key", "country"
    )


def ranked_needles(lookups: DataFrame, needle_len: int = NEEDLE_LENGTH) -> DataFrame:
    """Needles with ``prio``: 1 for the best alias (longest needle, then the
    smallest key by bytes), 2 for the next, ...

    A numeric rank lets the per-row choice be a plain ``min``, which Spark
    aggregates in a hash map. The window runs over the lookup alone, which
    is small reference data.
    """
    order = Window.orderBy(F.col("needle_len").desc(), F.col("key"))
    return needle_table(lookups, needle_len).withColumn("prio", F.row_number().over(order))


def _lookup_side(df: DataFrame, broadcast: bool | str | None) -> DataFrame:
    if broadcast == "proven":
        return F.broadcast(df)
    if broadcast is True:
        return broadcast_if_small(df)
    return df


def match_codes(
    df: DataFrame,
    lookups: DataFrame,
    tag_col: str = "hashtag",
    code_len: int = CODE_LENGTH,
    broadcast: bool | str | None = None,
) -> DataFrame:
    """Add ``code_country``: the nation whose code equals the whole trimmed tag.

    ``broadcast=None`` leaves the join strategy to the planner, which
    broadcasts a lookup below ``spark.sql.autoBroadcastJoinThreshold`` by its
    estimated size and re-checks the real size at runtime; ``True`` counts
    the lookup rows first and broadcasts within a fixed bound; ``"proven"``
    broadcasts because the caller has already bounded the lookup's size.
    """
    codes = _lookup_side(
        code_table(lookups).select(
            F.col("key").alias("_code_key"), F.col("country").alias("code_country")
        ),
        broadcast,
    )
    t = java_trim(F.col(tag_col))
    key = F.when(F.length(t) == code_len, t)
    return df.join(codes, key == F.col("_code_key"), "left").drop("_code_key")


def substrings(t: Column, max_len: int) -> Column:
    """All substrings of ``t`` with 1 to ``max_len`` characters, by position."""
    n = F.length(t)

    def of_length(size: Column) -> Column:
        starts = F.when(n >= size, F.sequence(F.lit(1), n - size + F.lit(1))).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(starts, lambda i: F.substring(t, i, size))

    return F.flatten(F.transform(F.sequence(F.lit(1), F.lit(max_len)), of_length))


def match_aliases(
    df: DataFrame,
    lookups: DataFrame,
    tag_col: str = "hashtag",
    needle_len: int = NEEDLE_LENGTH,
    broadcast: bool | str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``alias_country``: the best alias whose needle occurs in the tag.

    Each distinct trimmed tag is expanded once into its substrings, which
    are equi-joined with the needles; the best needle per tag is a numeric
    ``min(prio)`` over the few matching rows. The matched tags are then
    joined back to every input row by the trimmed tag: usually a small
    table that adaptive execution broadcasts, so the input is not shuffled,
    and a shuffled join with skew splitting otherwise.

    Rows known to be ``distinct`` are expanded themselves and folded again,
    so that ``df`` is computed once and nothing is joined back.
    """
    needles = ranked_needles(lookups, needle_len)
    hits_side = _lookup_side(
        needles.select(F.col("needle").alias("_needle"), F.col("prio").alias("_prio")), broadcast
    )
    names = _lookup_side(
        needles.select(F.col("prio").alias("_prio"), F.col("country").alias("alias_country")),
        broadcast,
    )
    cols = df.columns
    if distinct:
        subs = df.select(*cols, F.explode_outer(substrings(java_trim(F.col(tag_col)), needle_len)).alias("_sub"))
        best = subs.join(hits_side, F.col("_sub") == F.col("_needle"), "left").groupBy(*cols).agg(F.min("_prio").alias("_prio"))
        return best.join(names, "_prio", "left").select(*cols, "alias_country")
    rows = df.withColumn("_t", java_trim(F.col(tag_col)))
    tags = rows.select("_t").where(F.col("_t").isNotNull()).distinct()
    subs = tags.select("_t", F.explode(substrings(F.col("_t"), needle_len)).alias("_sub"))
    best = (
        subs.join(hits_side, F.col("_sub") == F.col("_needle"))
        .groupBy("_t")
        .agg(F.min("_prio").alias("_prio"))
        .join(names, "_prio")
        .select("_t", "alias_country")
    )
    return rows.join(best, "_t", "left").select(*cols, "alias_country")


def label_countries(
    df: DataFrame,
    lookups: DataFrame,
    tag_col: str = "hashtag",
    default: str = NO_COUNTRY,
    keep_matches: bool = False,
    broadcast: bool | str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``country``: the code match, else the best alias match, else ``default``.

    A code match wins over any alias, also an alias equal to the tag.
    ``lookups`` are deduplicated lookup rows ``(lookup, key, country)``. Say
    ``distinct`` if no two rows of ``df`` are equal; it is then computed once.
    """
    with_code = match_codes(df, lookups, tag_col, broadcast=broadcast)
    labelled = match_aliases(with_code, lookups, tag_col, broadcast=broadcast, distinct=distinct)
    country = F.coalesce(F.col("code_country"), F.col("alias_country"), F.lit(default))
    out = labelled.withColumn("country", country)
    if not keep_matches:
        out = out.drop("code_country", "alias_country")
    return out


def label_distinct_tags(occurrences: DataFrame, lookups: DataFrame, tag_col: str = "hashtag") -> DataFrame:
    """``(hashtag, country)`` for every distinct tag that gets a nation.

    Tags are labelled once each, not once per occurrence; unlabelled tags are
    left out, so the result is usually small and joins back by broadcast.
    """
    tags = occurrences.select(tag_col).distinct()
    return label_countries(tags, lookups, tag_col, distinct=True).where(F.col("country") != NO_COUNTRY)


def alias_needle_conflicts(lookups: DataFrame, needle_len: int = NEEDLE_LENGTH) -> DataFrame:
    """Needles shared by two or more aliases, with the nation that wins the tie.

    Among equal needles the smallest alias key wins, as in the match.
    """
    needles = needle_table(lookups, needle_len)
    return (
        needles.groupBy("needle")
        .agg(
            F.array_sort(F.collect_list("key")).alias("aliases"),
            F.array_sort(F.collect_set("country")).alias("countries"),
            F.min_by("country", "key").alias("winner"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


def coverage(labelled: DataFrame) -> DataFrame:
    """One row: lines, labelled lines, total and labelled counts, share labelled."""
    is_labelled = F.col("country") != NO_COUNTRY
    return labelled.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_labelled).alias("labelled"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total"),
        F.coalesce(F.sum(F.when(is_labelled, F.col("n"))), F.lit(0)).cast("bigint").alias("n_labelled"),
    ).withColumn("share_labelled", F.try_divide(F.col("labelled"), F.col("lines")))


def support_totals(labelled: DataFrame) -> DataFrame:
    """Per country (``'none'`` included): rows and summed counts."""
    return labelled.groupBy("country").agg(
        F.count(F.lit(1)).alias("tags"), F.sum("n").alias("n")
    )
