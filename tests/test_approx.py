"""Approximate and sampling queries against exact answers computed by DuckDB."""

import os
from bisect import bisect_left, bisect_right

import duckdb
import pytest

from tagtally import catalog
from tagtally.sql import oracle


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def exact(sql, tables_dir):
    con = duckdb.connect()
    for name in ("tweet_lines", "tweet_stream", "tag_count_lines", "code_lines", "alias_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(tables_dir, name + '.parquet')}'")
    return con.sql(sql).fetchall()


def test_distinct_hashtags_per_day_within_five_percent(spark, sf):
    from tagtally.sql import expand

    want = dict(exact(expand(
        "SELECT v.day, count(DISTINCT o.hashtag) FROM (@OCCURRENCES@) o JOIN (@VALID@) v USING (file, line_no) GROUP BY 1"
    ), sf))
    got = {r.day: r.distinct_est for r in catalog.approx_distinct_hashtags_per_day(spark, sf).collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_distinct_tweets_per_day_within_three_percent(spark, sf):
    want = {r[0]: r[2] for r in exact(oracle("deduped_daily_volume"), sf)}
    got = {r.day: r.tweets_est for r in catalog.approx_distinct_tweets_per_day(spark, sf).collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.03 * n


def test_length_quantiles_rank_error(spark, sf):
    lengths = sorted(r[2] for r in exact(oracle("tweet_length_bands"), sf))
    n = len(lengths)
    rows = catalog.approx_length_quantiles(spark, sf).collect()
    assert [r.q for r in rows] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        at_most = bisect_right(lengths, r.text_len)
        at_least = n - bisect_left(lengths, r.text_len)
        assert at_most >= (r.q - 0.01) * n and at_least >= (1 - r.q - 0.01) * n


def test_heavy_hitters_bounds(spark, sf):
    counts = dict(exact(oracle("hashtag_counts"), sf))
    total = sum(counts.values())
    got = {r.hashtag: r.n_est for r in catalog.approx_hashtag_heavy_hitters(spark, sf).collect()}
    for tag, n in counts.items():
        if n >= 0.011 * total:
            assert tag in got
        if n < 0.009 * total:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= 0.05 * counts[tag]
