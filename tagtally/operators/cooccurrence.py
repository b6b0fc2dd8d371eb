"""Hashtag co-occurrence: pairs, connected components, PageRank, label spreading.

Pairs are counted over tweet lines, each distinct tag once per line. The
pairs of one line are generated inside its row by array functions and
counted with map-side partial aggregation; optionally, tags that cannot
reach the support threshold are pruned first (the Apriori rule).

The graph algorithms iterate DataFrame joins until a fixed point. Every few
rounds the working table is checkpointed to the session's checkpoint folder,
so lineage stays short and a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 4


def _pairs_of(tags: Column) -> Column:
    """Pairs (a, b) with a before b of a sorted, distinct array."""
    return F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def pair_counts(
    tags_per_line: DataFrame,
    min_lines: int = 1,
    keep: DataFrame | None = None,
    line_cols: tuple[str, ...] = ("file", "line_no"),
    prune: bool = False,
) -> DataFrame:
    """``(tag_a, tag_b, tweets)`` with ``tag_a < tag_b`` by bytes and at least
    ``min_lines`` lines holding both.

    Each line's distinct tags are gathered once (a per-line group, bounded
    by what one text can hold), its pairs are generated inside the row, and
    the pair counts are partially aggregated before the shuffle. ``keep``,
    a one-column ``hashtag`` table, restricts the tags considered.
    ``prune=True`` also drops tags seen in fewer than ``min_lines`` lines
    before forming pairs: an extra pass over the lines that pays off when
    lines carry many rare tags.
    """
    tags = tags_per_line
    if keep is not None:
        tags = tags.join(keep.select("hashtag"), "hashtag", "left_semi")
    if prune and min_lines > 1:
        frequent = (
            tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("_lines"))
            .where(F.col("_lines") >= min_lines)
            .select("hashtag")
        )
        tags = tags.join(frequent, "hashtag", "left_semi")
    sets = tags.groupBy(*line_cols).agg(F.array_sort(F.collect_set("hashtag")).alias("_tags"))
    pairs = sets.where(F.size("_tags") >= 2).select(F.explode(_pairs_of(F.col("_tags"))).alias("_p"))
    return (
        pairs.groupBy(F.col("_p.tag_a").alias("tag_a"), F.col("_p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("tweets"))
        .where(F.col("tweets") >= min_lines)
    )


def pair_counts_from_sets(sets: DataFrame, min_lines: int = 1, tags_col: str = "tags") -> DataFrame:
    """Pair counts from one row per line holding its sorted distinct tags."""
    pairs = sets.where(F.size(tags_col) >= 2).select(F.explode(_pairs_of(F.col(tags_col))).alias("_p"))
    return (
        pairs.groupBy(F.col("_p.tag_a").alias("tag_a"), F.col("_p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("tweets"))
        .where(F.col("tweets") >= min_lines)
    )


def undirected(edges: DataFrame, src: str = "tag_a", dst: str = "tag_b", weight: str | None = None) -> DataFrame:
    """Both directions of each edge as ``(src, dst[, w])``."""
    extra = [F.col(weight).cast("double").alias("w")] if weight else []
    fwd = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), *extra)
    back = edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"), *extra)
    return fwd.unionByName(back)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: component = smallest node (by bytes) reachable.

    Min-label propagation: each round every node takes the smallest label
    among itself and its neighbours, then that label's own label, so that
    long chains shorten quickly. This ends when no label changes. ``nodes``
    has a column ``node``; ``edges`` has ``src`` and ``dst`` in both directions.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    labels = nodes.select("node", F.col("node").alias("component")).checkpoint()
    adjacency = edges.select("src", "dst").checkpoint()
    for round_no in count(1):
        offered = adjacency.join(labels, adjacency.src == labels.node).select(
            F.col("dst").alias("node"), "component"
        )
        lowest = labels.unionByName(offered).groupBy("node").agg(F.min("component").alias("low"))
        ahead = labels.select(F.col("node").alias("low"), "component")
        updated = _materialise(lowest.join(ahead, "low").select("node", "component"), round_no)
        changed = (
            updated.alias("u")
            .join(labels.alias("l"), "node")
            .where(F.col("u.component") != F.col("l.component"))
        )
        done = changed.limit(1).count() == 0
        labels.unpersist()
        labels = updated
        if done:
            return labels


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-5,
) -> DataFrame:
    """``(node, rank)``: stationary PageRank of a weighted directed graph.

    ``edges`` are ``(src, dst, w)``; a node passes its rank to neighbours in
    proportion to ``w``, and a node without out-edges spreads it evenly over
    all nodes. Teleport is uniform and ranks sum to one.

    Rounds start from ranks proportional to weighted degree (the exact
    answer for an undirected graph without damping). Rounds within a block
    are cached; the block's last round is checkpointed, which cuts lineage
    and fills the caches in one action, and its largest relative change is
    measured. Iteration stops when that change is below ``tol``; the
    remaining error is then at most ``tol * damping / (1 - damping)``
    relative.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    share = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("_out")).alias("_share"))
        .checkpoint()
    )
    degree = out_w.select(F.col("src").alias("node"), "_out")
    start = nodes.select("node").join(degree, "node", "left").select(
        "node",
        F.col("_out").isNotNull().alias("_has_out"),
        (F.coalesce("_out", F.lit(0.0)) + F.lit(1.0)).alias("_seed"),
    )
    ranks = start.select(
        "node", "_has_out", (F.col("_seed") / start.agg(F.sum("_seed")).scalar()).alias("rank")
    ).checkpoint()
    held = [ranks]
    for round_no in count(1):
        current = _pagerank_round(ranks, share, damping, n)
        # Each round reads the previous one twice (join and dangling mass),
        # so lineage is cut at the end of every block to keep plans small.
        if round_no % CHECKPOINT_EVERY == 0:
            current = current.checkpoint()
        else:
            current = current.cache()
        held.append(current)
        ranks = current.drop("_prev")
        if round_no % CHECKPOINT_EVERY:
            continue
        # One action per block: it fills the cached rounds of the block and
        # measures the last round's largest relative change.
        change = current.agg(F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank"))).first()[0]
        for old in held[:-1]:
            old.unpersist()
        held = held[-1:]
        if change is not None and change < tol:
            break
    return ranks.select("node", "rank")


def _pagerank_round(ranks: DataFrame, share: DataFrame, damping: float, n: int) -> DataFrame:
    """One PageRank round over materialised ``ranks``; keeps the old rank as ``_prev``."""
    dangling = ranks.where(~F.col("_has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
    base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dangling
    incoming = (
        share.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
        .groupBy(F.col("dst").alias("node"))
        .agg(F.sum(F.col("rank") * F.col("_share")).alias("_in"))
    )
    return ranks.join(incoming, "node", "left").select(
        "node",
        "_has_out",
        (base + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
        F.col("rank").alias("_prev"),
    )


def _materialise(df: DataFrame, round_no: int) -> DataFrame:
    """Checkpoint every few rounds (cuts lineage); cache in between."""
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint()
    return df.cache()


def propagate_labels(nodes: DataFrame, edges: DataFrame, none: str = "none") -> DataFrame:
    """Spread labels from labelled nodes to unlabelled ones.

    ``nodes`` are ``(node, label)`` with ``none`` for unlabelled nodes;
    ``edges`` are ``(src, dst, w)`` in both directions. Seed labels never
    change. Each round every node still unlabelled takes the label with the
    largest summed edge weight among its labelled neighbours (ties: the
    smallest label by bytes) and keeps it, so that labels spread outwards
    from the seeds and the rounds end when none is added.
    Returns ``(node, label, source, round)`` where ``source`` is 'seed',
    'spread' or 'none' and ``round`` the round that set the final label.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    seeds = nodes.select(
        "node",
        F.col("label"),
        (F.col("label") != F.lit(none)).alias("_seed"),
        F.lit(0).alias("round"),
    ).checkpoint()
    weights = edges.select("src", "dst", "w").checkpoint()
    current = seeds
    held = current
    for round_no in count(1):
        offers = (
            weights.join(current.where(F.col("label") != F.lit(none)).select(F.col("node").alias("src"), "label"), "src")
            .groupBy("dst", "label")
            .agg(F.sum("w").alias("_score"))
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min(F.struct(-F.col("_score"), F.col("label"))).alias("_best"))
        )
        proposed = current.join(offers, "node", "left").select(
            "node",
            F.when(F.col("label") != F.lit(none), F.col("label"))
            .otherwise(F.coalesce(F.col("_best.label"), F.col("label")))
            .alias("label"),
            "_seed",
            F.col("label").alias("_old"),
            "round",
        )
        nxt = _materialise(
            proposed.select(
                "node",
                "label",
                "_seed",
                F.when(F.col("label") != F.col("_old"), F.lit(round_no)).otherwise(F.col("round")).alias("round"),
                (F.col("label") != F.col("_old")).alias("_changed"),
            ),
            round_no,
        )
        changed = nxt.where("_changed").limit(1).count()
        held.unpersist()
        held = nxt
        current = nxt.drop("_changed")
        if changed == 0:
            break
    source = F.when(F.col("_seed"), "seed").when(F.col("label") != F.lit(none), "spread").otherwise("none")
    return current.select("node", "label", source.alias("source"), F.col("round").cast("int").alias("round"))
