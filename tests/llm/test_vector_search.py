"""Top inner products against a search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtally.llm import vector_search
from tagtally.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<double>, class int, score string"


def all_pairs(rows, k):
    held = [(i, v) for i, v in dict((r[0], r[1]) for r in rows).items() if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v in held}
    want = set()
    for q in whole:
        if q % 3 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return want


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 7))
    rows = [(i, (centres[i % 5] + rng.normal(size=7) * 0.3).tolist()) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(40)]  # many copies
    odd = [None, [], [1.0], [float("nan")] * 7, [float("inf")] * 7, [None] * 7, [0.0] * 7, [2.0**30] * 7, [-(2.0**30)] * 7]
    return [(i, v, 1, "x") for i, v in [*rows, *((300 + i, v) for i, v in enumerate(odd)), rows[3]]]


@pytest.mark.parametrize("slice_, block", [(16_384, 4096), (40, 10)])
def test_search_matches_all_pairs(spark, monkeypatch, vectors, slice_, block):
    monkeypatch.setattr(vector_search, "SLICE", slice_)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    df = spark.createDataFrame([*vectors, (None, [9.0] * 7, 1, "x")], SCHEMA)
    got = top_inner_products(df, F.col("vec_id") % 3 == 0, k=4).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == all_pairs(vectors, 4)


def test_few_and_no_candidates(spark, vectors):
    for n in (0, 1, 3):
        df = spark.createDataFrame(vectors[:n], SCHEMA)
        assert {tuple(r) for r in top_inner_products(df, F.col("vec_id") % 3 == 0).collect()} == all_pairs(vectors[:n], 5)


def test_only_candidates_that_can_reach_the_cutoff_are_scored(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=16).tolist(), 1, "x") for i in range(2000)]
    scored = []
    whole = vector_search._scored
    monkeypatch.setattr(vector_search, "_scored", lambda pairs, classes: (scored.append(pairs.count()), whole(pairs, classes))[1])
    top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert scored[0] <= 40 * 12 and scored[1] < 40 * 2000 / 5
