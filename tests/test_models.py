"""Open-ended queries: brute-force checks where a result is determined,
invariants and held-out accuracy where it is not."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tagtally import catalog
from tagtally.operators import cooccurrence, models
from tests.test_streaming import release, split_feed


def test_label_propagation_matches_brute_force(spark):
    nodes = spark.createDataFrame(
        [("A", "X"), ("B", "none"), ("C", "none"), ("D", "Y"), ("E", "none"), ("F", "none")],
        "node string, label string",
    )
    pairs = spark.createDataFrame(
        [("A", "B", 3), ("B", "C", 1), ("C", "D", 5), ("B", "D", 2), ("E", "F", 1)],
        "tag_a string, tag_b string, tweets bigint",
    )
    got = {r.node: (r.label, r.source, r.round)
           for r in cooccurrence.propagate_labels(nodes, cooccurrence.undirected(pairs, weight="tweets")).collect()}
    # Round 1: B sees X:3, Y:2 -> X; C sees Y:5 -> Y. Round 2: stable.
    assert got == {"A": ("X", "seed", 0), "B": ("X", "spread", 1), "C": ("Y", "spread", 1),
                   "D": ("Y", "seed", 0), "E": ("none", "none", 0), "F": ("none", "none", 0)}


def test_label_propagation_query_keeps_seeds(spark, sf001):
    rows = catalog.country_label_propagation(spark, sf001).collect()
    labelled = {r.hashtag: r.country for r in catalog.hashtag_country_labels(spark, sf001).collect()}
    assert {r.hashtag for r in rows} == set(labelled)
    for r in rows:
        if labelled[r.hashtag] != "none":
            assert (r.country, r.source) == (labelled[r.hashtag], "seed")


def test_forecast_covers_the_next_week(spark, sf001):
    rows = catalog.daily_volume_forecast(spark, sf001).collect()
    last = catalog.daily_counts(spark, sf001).agg(F.max("day")).first()[0]
    assert [r.day for r in rows] == [last + dt.timedelta(days=i) for i in range(1, 8)]
    assert all(r.n_forecast >= 0 and r.n_forecast == r.n_forecast for r in rows)


def test_classifier_splits_and_accuracy(spark, sf001):
    result = catalog.hashtag_country_classifier(spark, sf001)
    rows = result.collect()
    assert {r.split for r in rows} <= {"train", "test", "unlabelled"}
    assert all(r.predicted_country is not None for r in rows) or not any(r.split == "train" for r in rows)
    labelled = [r for r in rows if r.split != "unlabelled"]
    assert all(r.lookup_country is not None for r in labelled)
    # Trained tags are mostly recovered: the model fits its own labels.
    train = [r for r in labelled if r.split == "train"]
    assert sum(r.lookup_country == r.predicted_country for r in train) >= 0.5 * len(train)


def test_classifier_learns_from_the_words_around_a_tag(spark):
    # Made-up tweets: tags of one nation stand beside other words than those of the other.
    nation = {f"T{i}": "Chile" if i % 5 < 3 else "Ghana" for i in range(100)}
    words = {"Chile": ("vamos gol", "gol equipo"), "Ghana": ("match tonight", "great match")}
    rows = [(f"{w} #{tag} {i % 7}",) for i, (tag, c) in enumerate(nation.items()) for w in words[c]]
    vectors = models.tag_context_vectors(spark.createDataFrame(rows, "text string"))
    labels = spark.createDataFrame(list(nation.items()), "hashtag string, country string")
    result, accuracy = models.hashtag_country_model(vectors, labels)
    held_out = [r.lookup_country for r in result.collect() if r.split == "test"]
    assert accuracy > max(map(held_out.count, held_out)) / len(held_out)


def test_own_letters_of_a_tag_are_no_feature(spark):
    # Made-up tweets; the last tag stands alone.
    rows = [("go team #BRA",), ("go team #ENGLAND england",), ("#ALONE",)]
    found = {r.hashtag: r.features for r in models.tag_context_vectors(spark.createDataFrame(rows, "text string")).collect()}
    assert found["BRA"] == found["ENGLAND"]
    assert found["ALONE"].numNonzeros() == 0


def test_topic_clusters_partition_the_tweets(spark, sf001):
    tweets = catalog._tweets(spark, sf001)
    assigned, summary = models.topic_clusters(tweets, k=4)
    rows = summary.collect()
    assert sum(r.size for r in rows) == tweets.count() == assigned.count()
    assert all(1 <= len(r.top_terms) <= 10 for r in rows)


def test_clustering_deals_large_files_into_equal_parts(spark, sf001, monkeypatch):
    tweets = catalog._tweets(spark, sf001).coalesce(1)
    size = tweets.selectExpr("sum(octet_length(text))").first()[0]
    monkeypatch.setattr(models, "PART_BYTES", size // 4)
    assigned, summary = models.topic_clusters(tweets, k=2)
    parts = [r["count"] for r in assigned.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == tweets.count() == sum(r.size for r in summary.collect())
    assert max(parts) < sum(parts) / 3


def test_windowed_counts_match_closed_windows(spark, sf001, tmp_path):
    from tagtally.streaming import feed

    odd = sf001  # the feed whose redelivered copies are identical
    got = feed.stream_windowed_hashtag_counts(
        spark, odd, str(tmp_path / "w"), file_glob="tweet_stream.parquet"
    )
    rows = {(r.window_start, r.hashtag): r.n for r in got.collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(odd, "tweet_stream.parquet")
    max_ms = con.execute(f"select max(epoch_ms) from '{path}'").fetchone()[0]
    watermark_ms = max_ms - 2 * 3_600_000
    assert rows, "no window closed"
    ends = [k[0] for k in rows]
    assert max(ends).timestamp() * 1000 + 3_600_000 <= watermark_ms + 3_600_000
    # Every emitted count equals the count over tweets deduplicated by id.
    want = {}
    from tagtally.sql import HASHTAG_RE

    for start_ms, tag, n in con.execute(f"""
        SELECT (epoch_ms // 3600000) * 3600000 AS s,
               upper(replace(CASE WHEN left(m, 1) = ' ' THEN substr(m, 3) ELSE substr(m, 2) END, 'ß', 'SS')) AS tag,
               count(*)
        FROM (SELECT epoch_ms, unnest(regexp_extract_all(text, '{HASHTAG_RE}')) AS m
              FROM (SELECT DISTINCT ON (tweet_id) * FROM '{path}' WHERE epoch_ms IS NOT NULL ORDER BY tweet_id, arrived_at))
        GROUP BY 1, 2""").fetchall():
        if start_ms + 3_600_000 <= watermark_ms:
            want[(start_ms, tag)] = n
    got_ms = {(int(k[0].replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if k[0].tzinfo is None else int(k[0].timestamp() * 1000), k[1]): v for k, v in rows.items()}
    assert got_ms == want


def test_trending_alerts_follow_the_rule(spark, odd, tmp_path):
    from tagtally.streaming import feed

    alerts = feed.stream_trending_alerts(spark, odd, str(tmp_path / "t"), file_glob="tweet_stream.parquet").collect()
    for a in alerts:
        assert a.n >= 20 and a.n >= 3 * a.baseline
        assert (a.window_end - a.window_start).total_seconds() == 600


def test_held_out_predictions_agree_with_the_lookups(spark, sf001):
    rows = catalog.hashtag_country_confusion(spark, sf001).collect()
    tags = sum(r.tags for r in rows)
    assert tags > 100 and sum(r.predicted for r in rows) == tags
    assert sum(r.agreed for r in rows) >= tags / 2 and all(r.agreed <= min(r.tags, r.predicted) for r in rows)


def test_a_tag_is_predicted_without_its_own_label(spark):
    # Two made-up nations with words of their own. ODD is used like the tags
    # of NORTH but labelled SOUTH, which only its own label could tell.
    tweets = [(f"{'snow ice' if i < 6 else 'sand sun'} #T{i}",) for i in range(12) for _ in range(3)] + [("snow ice #ODD",)] * 3
    labels = [(f"T{i}", "NORTH" if i < 6 else "SOUTH") for i in range(12)] + [("ODD", "SOUTH")]
    vectors = models.tag_context_vectors(spark.createDataFrame(tweets, "text string"))
    predicted = models.held_out_countries(vectors, spark.createDataFrame(labels, "hashtag string, country string"))
    got = {r.country: tuple(r)[1:] for r in models.country_confusion(predicted).collect()}
    assert got == {"NORTH": (6, 7, 6), "SOUTH": (7, 6, 6)}
