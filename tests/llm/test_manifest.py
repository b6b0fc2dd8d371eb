"""Merkle manifests against trees that are hashed level by level."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tagtally.llm import manifest
from tagtally.llm.manifest import merkle_manifest, record_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def siblings(nodes, at):
    out = []
    while len(nodes) > 1:
        start = at - at % 16
        out += nodes[start:at] + nodes[at + 1 : start + 16]
        nodes, at = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return out


def table(spark, sizes):
    rows = [(i * 7 % 10_007, group, f"leaf {group} {i}", None if i % 3 else f"new {i}", "x", 1) for group, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id long, source string, text string, other string, tree string, place int")
    return df.withColumns({"leaf": F.sha2("text", 256), "new": F.when(F.col("other").isNotNull(), F.sha2("other", 256))})


# Sizes at and around full runs, so that last runs of one node occur.
@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1, "": 16, "é": 257, "b": 2}, {"a": 4097, "b": 3}, {f"s{i:02}": 1 for i in range(18)}])
def test_manifest_matches_hashing_by_level(spark, sizes):
    df = table(spark, sizes)
    groups = defaultdict(list)
    for r in df.collect():
        groups[(r.source is not None, (r.source or "").encode())].append((r.id, r.leaf, r.new))
    for rows in groups.values():
        rows.sort()
    tops = {g: root_of([r[1] for r in groups[g]]) for g in sorted(groups)}
    root = root_of(list(tops.values()))
    want = set()
    for g, rows in groups.items():
        leaves = [r[1] for r in rows]
        upper = siblings(list(tops.values()), list(tops).index(g))
        for at, (id_, leaf, new) in enumerate(rows):
            folded = root
            if new and (at < 20 or at > len(rows) - 3):
                changed = {**tops, g: root_of([*leaves[:at], new, *leaves[at + 1 :]])}
                folded = root_of(list(changed.values()))
            elif new:
                folded = None  # Not worked out, to save time.
            want.add((id_, leaf, tops[g], root, digest(*siblings(leaves, at), *upper), folded))
    got = merkle_manifest(df, "id", "source", "leaf", "new").collect()
    left_out = {w[:2] for w in want if w[5] is None}
    assert {(*r[:5], None if r[:2] in left_out else r.folded_root) for r in got} == want
    assert all(r.verified == (r.folded_root == r.root) for r in got) and len(got) == sum(sizes.values())


def test_large_trees_are_built_in_several_tiers(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 16)
    df = table(spark, {"a": 300, "b": 1, "c": 20})
    small = {tuple(r) for r in merkle_manifest(df, "id", "source", "leaf", "new").collect()}
    monkeypatch.undo()
    assert small == {tuple(r) for r in merkle_manifest(df, "id", "source", "leaf", "new").collect()}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, "s", "a"), (1, "s", "a"), (None, "s", "b"), (None, None, "c")]
    df = spark.createDataFrame(rows, "id long, source string, leaf string")
    got = merkle_manifest(df, "id", "source", "leaf").collect()
    assert len(got) == 4 and all(r.verified for r in got) and {r.root for r in got} == {digest("c", digest("b", "a", "a"))}
    assert merkle_manifest(df.where("false"), "id", "source", "leaf").count() == 0


def test_record_digest_tells_null_from_text(spark):
    df = spark.createDataFrame([(12, None, "é-")], "a long, b string, c string")
    assert df.select(record_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == digest("2:12", "-", "3:é-")
