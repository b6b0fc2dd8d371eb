"""Source mixes against targets that are worked out one source at a time."""

from collections import defaultdict

import pytest

from tagtally.llm.mixing import mix_sources


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Target of each source of {name: words}; shares above the limit go round."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        share = sum(w for s, w in weight.items() if s not in fixed)
        over = [s for s in names if s not in fixed and left * weight[s] / share > most * sizes[s]]
        if not over:
            return {s: fixed.get(s, left * weight[s] / share if share else 0) for s in names}
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("words", [{"a": 900, "b": 90, "c": 10, "é": 400, None: 0}, {"a": 0, "b": 50}, {"a": 0}, {}])
def test_targets_match_plain_version(spark, words):
    # Documents of ten words; extra columns have names that the step could use.
    rows = [(i, " ".join("w" * 10), s, 1.5, "x", 1, 2) for s, n in words.items() for i in range(n // 10)]
    rows += [(5000, None, s, 1.5, "x", 1, 2) for s in words] + [(5001, " \n", s, 1.5, "x", 1, 2) for s in words]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, mean double, room string, bucket int, target int")
    out = mix_sources(df)
    assert out.columns[: len(df.columns)] == df.columns
    want, taken = plain_targets(words), defaultdict(int)
    got = out.collect()
    for r in got:
        assert r.mix_target == pytest.approx(want[r.source]) and r.mix_source_size == words[r.source]
        assert 0 <= r.mix_copies <= 3 and (r.mean, r.room, r.bucket, r.target) == (1.5, "x", 1, 2)
        taken[r.source] += r.mix_copies * r.mix_size
    assert len(got) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 10 for s in words)


def test_preferred_documents_are_taken_more_often(spark):
    # Source b gives half of the mix, 6060 of its 12,000 words. Documents that
    # are liked three times as much as others have three times their chance.
    rows = [(i, "one two", "b", 3.0 if i % 2 else 1.0) for i in range(6000)] + [(i, "one two", "a", 1.0) for i in range(6000, 6060)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    mixed = mix_sources(df, weights=(1, 1), preference_col="liked", max_copies=60).where("source = 'b'")
    share = {r.liked: r[1] for r in mixed.groupBy("liked").avg("mix_copies").collect()}
    # The shares of 3000 documents each vary by about 0.008.
    assert share[1.0] == pytest.approx(0.2525, abs=0.03) and share[3.0] == pytest.approx(0.7575, abs=0.03)
    assert sum(share.values()) == pytest.approx(1.01, abs=0.001)
    again = mix_sources(df.repartition(5), weights=(1, 1), preference_col="liked", max_copies=60).where("source = 'b'")
    assert sorted(mixed.collect()) == sorted(again.collect())
