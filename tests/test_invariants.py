"""Invariants across queries, partitionings and session settings."""

import pytest

from tagtally import catalog
from tests.compare import assert_same_rows, spark_rows


def test_sums_tie_out(spark, sf001):
    tweets = catalog.parse_tweets(spark, sf001).count()
    valid = catalog.valid_epochs(spark, sf001).count()
    occurrences = catalog.extract_hashtags(spark, sf001).count()
    assert sum(r.n for r in catalog.length_histogram(spark, sf001).collect()) == tweets
    assert sum(r.n for r in catalog.daily_counts(spark, sf001).collect()) == valid
    assert sum(r.n for r in catalog.daily_counts_in_zone(spark, sf001).collect()) == valid
    assert sum(r.n for r in catalog.hashtag_counts(spark, sf001).collect()) == occurrences
    per_tweet = catalog.hashtags_per_tweet(spark, sf001).collect()
    assert sum(r.tweets for r in per_tweet) == tweets
    assert sum(r.k * r.tweets for r in per_tweet) == occurrences
    assert sum(r.lines for r in catalog.dropped_line_report(spark, sf001).collect()) == (
        catalog.read_dump_lines(spark, sf001).count()
    )
    assert min(r.n for r in catalog.popular_hashtags(spark, sf001).collect()) >= 50
    counts = catalog.read_tag_counts(spark, sf001).collect()
    labelled = catalog.label_countries(spark, sf001).collect()
    assert sorted((r.hashtag, r.n) for r in labelled) == sorted((r.hashtag, r.n) for r in counts)


@pytest.mark.parametrize("name", ["label_countries", "hashtag_counts", "daily_hashtag_counts", "hashtag_pairs",
                                  "top_hashtags_per_day", "country_daily_support", "hashtag_reach"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    base = spark_rows(getattr(catalog, name)(spark, sf001))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert_same_rows(spark_rows(getattr(catalog, name)(spark, sf001)), base)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", ["daily_counts", "tweet_days", "hourly_volume", "late_collected_lines",
                                  "stream_device_hourly_volume"])
def test_results_do_not_depend_on_session_zone(spark, sf001, name):
    base = spark_rows(getattr(catalog, name)(spark, sf001))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Pacific/Chatham"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same_rows(spark_rows(getattr(catalog, name)(spark, sf001)), base)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
