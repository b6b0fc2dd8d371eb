"""Graph queries against brute-force computations on the collected small graph."""

import numpy as np

from tagtally import catalog
from tagtally.operators import cooccurrence


def _edges(spark, sf001, min_edge):
    occ = catalog._occurrences(spark, sf001)
    popular = catalog.hashtags.popular_hashtags(catalog.hashtags.hashtag_counts(occ.select("hashtag")))
    nodes = [r.hashtag for r in popular.collect()]
    pairs = cooccurrence.pair_counts(occ.select("file", "line_no", "hashtag"), 1).collect()
    keep = set(nodes)
    edges = [(r.tag_a, r.tag_b, r.tweets) for r in pairs if r.tag_a in keep and r.tag_b in keep and r.tweets >= min_edge]
    return nodes, edges


def test_components_match_union_find(spark, sf001):
    nodes, edges = _edges(spark, sf001, 5)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g, key=str.encode), len(g)) for g in groups.values() for n in g}
    got = {r.hashtag: (r.component, r.size) for r in catalog.hashtag_components(spark, sf001).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf001):
    nodes, edges = _edges(spark, sf001, 1)
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[index[a], index[b]] += c
        w[index[b], index[a]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        spread = np.divide(r, out, out=np.zeros(n), where=out > 0) @ w
        r = 0.15 / n + 0.85 * (spread + dangling / n)
    got = {row.hashtag: row.rank for row in catalog.hashtag_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for name, i in index.items():
        assert abs(got[name] - r[i]) <= 1e-3 * r[i]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_labels_spread_once_and_keep(spark):
    # Two unlabelled neighbours, each with a seed of its own, don't swap labels for ever.
    nodes = spark.createDataFrame([("S", "X"), ("T", "Y"), ("U", "none"), ("V", "none")], "node string, label string")
    links = spark.createDataFrame([("S", "U", 1), ("T", "V", 1), ("U", "V", 10)], "a string, b string, w int")
    got = cooccurrence.propagate_labels(nodes, cooccurrence.undirected(links, "a", "b", "w"))
    assert {r.node: r.label for r in got.collect()} == {"S": "X", "T": "Y", "U": "X", "V": "Y"}


def test_components_of_a_long_chain(spark):
    nodes = spark.range(300).selectExpr("format_string('%03d', id) node")
    links = spark.range(299).selectExpr("format_string('%03d', id) a", "format_string('%03d', id + 1) b")
    got = cooccurrence.connected_components(nodes, cooccurrence.undirected(links, "a", "b"))
    assert {r.component for r in got.collect()} == {"000"}
