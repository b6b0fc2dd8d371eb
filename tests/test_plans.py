"""Plan shapes that keep the queries scalable."""

import pytest

from tagtally import catalog
from tagtally.operators import tweets as tw


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["label_countries", "match_aliases", "hashtag_country_labels", "country_daily_support",
                                  "hashtag_pairs", "country_rivalries"])
def test_no_pair_enumerating_joins(spark, sf001, capsys, name):
    plan = plan_of(getattr(catalog, name)(spark, sf001), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_hashtag_counts_combine_before_the_shuffle(spark, sf001, capsys):
    plan = plan_of(catalog.hashtag_counts(spark, sf001), capsys)
    tree = plan.split("\n\n")[0]
    # Final aggregate, then the exchange, then the map-side partial aggregate.
    assert tree.count("HashAggregate") == 2 and tree.count("Exchange") == 1
    assert "partial_count" in plan


@pytest.mark.parametrize("name", ["top_hashtags_per_day", "stratified_tweet_sample"])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, capsys, name):
    plan = plan_of(getattr(catalog, name)(spark, sf001), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["length_histogram", "hashtag_counts", "daily_counts"])
def test_dump_scan_reads_only_the_line(spark, sf001, capsys, name):
    plan = plan_of(getattr(catalog, name)(spark, sf001), capsys)
    assert "ReadSchema: struct<value:string>" in plan


def test_dump_lines_are_split_once(spark, sf001, capsys):
    # A filter below the split would split each line again for every use of a field.
    plan = plan_of(tw.valid_epochs(catalog.parse_tweets(spark, sf001)), capsys)
    assert plan.split("\n\n", 1)[1].count("split(") == 1
