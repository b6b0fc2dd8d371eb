"""Embeddings of unusual length or size against a comparison of all pairs."""

import numpy as np

from tagtally.llm.embedding_duplicates import near_duplicate_vectors


def test_vectors_of_every_length_and_size_are_compared(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=8).tolist() for _ in range(30)]
    vectors += [vectors[0], [x * 1e200 for x in vectors[1]], [x * 1e-200 for x in vectors[1]]]
    vectors += [[1.0, 2.0], [1.0, 2.0, 0.0], [2.0, 4.1], [0.0] * 8, [0.0, float("nan")], [None, 1.0], [], None]
    plain = []
    for v in vectors:
        usable = v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        plain.append(np.pad(np.array(v) / np.abs(v).max(), (0, 8 - len(v))) if usable else np.zeros(8))
    unit = np.array([p / (np.linalg.norm(p) or 1) for p in plain])
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    rows = [(i, v) for i, v in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(links.sum(axis=1).tolist()))
    component = {r.vec_id: r.component_id for r in got}
    assert (component[30], component[31], component[32], component[34], component[35]) == (0, 1, 1, 33, 33)
