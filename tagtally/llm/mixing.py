"""Mixing of sources to target weights by Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranks are summed up in buckets: this many, or more for large sources, for
# each unit of a natural logarithm.
BUCKETS_PER_E = 200


def word_count(text: Column | str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, source: str, size: str, weights: tuple[float, ...], max_copies: int, *also: Column) -> DataFrame:
    """One row per source: its ``source_size``, ``target`` and aggregates ``also``.

    Weights go round over the sources in code-point order, null last. The
    targets share the total size by weight, but none is above ``max_copies``
    times its source's size: sources that reach this limit first are fixed
    at it, and the others share what is left. The windows see one row per
    source, never documents.
    """
    cycle = F.array(*map(F.lit, map(float, weights)))
    by_name = Window.orderBy(F.asc_nulls_last(source))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last(source))
    below = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    return (
        docs.groupBy(source)
        .agg(F.sum(size).alias("source_size"), *also)
        .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(max_copies))
        .withColumn("left", F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(below), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(rest))
        .withColumn("open", F.col("most") > F.col("level") * F.col("weight"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everywhere)["level"])
        .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
        .drop("weight", "most", "left", "level", "open")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    max_copies: int = 3,
    preference_col: str | None = None,
    seed: int = 17,
) -> DataFrame:
    """Decide how often each document is taken, so that sources meet targets.

    Adds ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and
    ``mix_copies`` to the rows of ``docs``. A document expects as many copies
    as its source's target is times the source's size, more or fewer by its
    positive ``preference_col`` if given. The whole part of that is certain.
    The fraction is a chance of one copy more: documents are ranked by random
    odds divided by the odds of their chance, and taken from the lowest rank
    up to the source's target, to the nearest document.

    Random numbers are hashes of id and size, so reruns agree. Null and empty
    texts have no words and take no room; null is a source like any other. A
    source without words has the target 0 and none of its documents is taken.
    An empty table stays empty. Other columns pass through, but those named
    ``mix_...`` may be replaced.
    """
    liking = F.coalesce(F.col(preference_col).cast("double"), F.lit(1.0)) if preference_col else F.lit(1.0)
    rows = docs.withColumns(
        {"mix_size": word_count(F.col(text_col).cast("string")), "mix_source": F.col(source_col), "mix_liking": F.greatest(liking, F.lit(1e-9))}
    )
    mean = F.try_divide(F.sum(F.col("mix_liking") * F.col("mix_size")), F.sum("mix_size")).alias("mix_mean")
    per_e = F.greatest(F.lit(float(BUCKETS_PER_E)), F.sqrt(F.count("*"))).alias("mix_per_e")
    targets = source_targets(rows.select("mix_source", "mix_size", "mix_liking"), "mix_source", "mix_size", weights, max_copies, mean, per_e).select(
        F.col("mix_source").alias("mix_of"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"), "mix_mean", "mix_per_e"
    )
    expected = F.try_divide(F.col("mix_target"), F.col("mix_source_size")) * F.col("mix_liking") / F.col("mix_mean")
    chance = F.col("mix_expected") - F.col("mix_sure")
    random = (F.pmod(F.xxhash64(F.lit(seed), id_col, "mix_size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = (F.col("mix_sure") < max_copies) & (chance > 1e-9)
    ranked = (
        rows.join(targets, F.col("mix_source").eqNullSafe(F.col("mix_of")))
        .withColumn("mix_expected", F.coalesce(F.least(expected, F.lit(float(max_copies))), F.lit(0.0)))
        .withColumn("mix_sure", F.floor(F.col("mix_expected") + 1e-9))
        .withColumn("mix_rank", F.log(random / (1 - random)) - F.when(drawn, F.log(chance / (1 - chance))).otherwise(0.0))
        .withColumn("mix_bucket", F.floor(F.col("mix_rank") * F.col("mix_per_e")))
        .withColumn("mix_extra", F.when(drawn, F.col("mix_size")).otherwise(0))
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("target") - F.sum("sure").over(Window.partitionBy("source")) - F.coalesce(F.sum("extra").over(earlier), F.lit(0))
    buckets = (
        ranked.groupBy(F.col("mix_source").alias("source"), F.col("mix_bucket").alias("bucket"))
        .agg(F.first("mix_target").alias("target"), F.sum(F.col("mix_sure") * F.col("mix_size")).alias("sure"), F.sum("mix_extra").alias("extra"))
        .select(F.col("source").alias("mix_bucket_source"), F.col("bucket").alias("mix_place"), room.alias("mix_room"))
    )
    in_order = Window.partitionBy("mix_source", "mix_bucket").orderBy("mix_rank", id_col)
    before = F.sum("mix_extra").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("mix_extra") / 2
    more = (F.col("mix_extra") > 0) & (F.col("mix_before") <= F.col("mix_room"))
    return (
        ranked.withColumn("mix_before", before)
        .join(buckets, F.col("mix_source").eqNullSafe(F.col("mix_bucket_source")) & (F.col("mix_bucket") == F.col("mix_place")))
        .withColumn("mix_copies", F.col("mix_sure") + more.cast("long"))
        .select(*(ranked[c] for c in docs.columns), "mix_size", "mix_source_size", "mix_target", "mix_copies")
    )
