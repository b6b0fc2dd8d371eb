"""Streaming jobs: stop and restart from the checkpoint, with late files."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tagtally import catalog
from tagtally.sql import oracle
from tagtally.streaming import feed
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def split_feed(src: str, folder: str, parts: int = 4) -> list[str]:
    """Write the feed as ``parts`` files in arrival order, cut between instants."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, [("arrived_at", "ascending")]))
    times = table.column("arrived_at").to_pylist()
    cuts, size = [0], len(times) // parts
    for k in range(1, parts):
        i = k * size
        while 0 < i < len(times) and times[i] == times[i - 1]:
            i += 1
        cuts.append(i)
    cuts.append(len(times))
    os.makedirs(folder, exist_ok=True)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"feed-{k:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(cuts[k], cuts[k + 1] - cuts[k]), path + ".tmp")
    return paths


def release(paths):
    for p in paths:
        os.rename(p + ".tmp", p)


@pytest.fixture()
def feed_parts(odd, tmp_path):
    folder = str(tmp_path / "feed")
    return folder, split_feed(os.path.join(odd, "tweet_stream.parquet"), folder)


def test_ingest_survives_restart(spark, odd, feed_parts, tmp_path):
    folder, paths = feed_parts
    table, ck = str(tmp_path / "tweets"), str(tmp_path / "ck")
    release(paths[:1])
    feed.ingest_feed(spark, folder, table, ck, max_files_per_trigger=1, file_glob="*.parquet")
    release(paths[1:])
    ingested = feed.ingest_feed(spark, folder, table, ck, max_files_per_trigger=1, file_glob="*.parquet")
    assert_same_rows(spark_rows(ingested), duckdb_rows(oracle("stream_tweet_ingest"), odd))


@pytest.mark.parametrize("name", ["stream_tweet_ingest", "stream_hashtag_counts"])
def test_feed_table_may_be_a_folder_of_files(spark, odd, tmp_path, name):
    release(split_feed(os.path.join(odd, "tweet_stream.parquet"), f"{tmp_path}/tweet_stream.parquet"))
    assert_same_rows(spark_rows(getattr(catalog, name)(spark, str(tmp_path))), duckdb_rows(oracle(name), odd))


@pytest.mark.parametrize("name", ["stream_hashtag_counts", "stream_popular_hashtag_alerts", "stream_trending_alerts"])
def test_a_feed_without_hashtags_has_no_counts_or_alerts(spark, tmp_path, name):
    rows = spark.range(3).selectExpr("id tweet_id", "id * 9000000 epoch_ms", "'no tag' text", "'App' device", "timestamp_millis(id * 9000000) arrived_at")
    rows.write.parquet(f"{tmp_path}/tweet_stream.parquet")
    for _ in range(2):
        assert getattr(feed, name)(spark, f"{tmp_path}/tweet_stream.parquet", f"{tmp_path}/work").collect() == []


@pytest.mark.parametrize("name", ["stream_popular_hashtag_alerts", "stream_late_arrivals"])
def test_alerts_and_delays_survive_restart(spark, odd, feed_parts, tmp_path, name):
    folder, paths = feed_parts
    work = str(tmp_path / "work")
    run = getattr(feed, name)
    release(paths[:2])
    run(spark, folder, work, max_files_per_trigger=1, file_glob="*.parquet")
    release(paths[2:])
    got = run(spark, folder, work, max_files_per_trigger=1, file_glob="*.parquet")
    assert_same_rows(spark_rows(got), duckdb_rows(oracle(name), odd))


def test_snapshots_fold_the_same_state(spark, odd, feed_parts, tmp_path):
    folder, paths = feed_parts
    release(paths)
    work = str(tmp_path / "snap")
    got = feed.stream_hashtag_counts(spark, folder, work, max_files_per_trigger=1, file_glob="*.parquet")
    want = duckdb_rows(oracle("stream_hashtag_counts"), odd)
    assert_same_rows(spark_rows(got), want)
    snapped = feed.fold_partials(
        spark, f"{work}/partials", "hashtag STRING, n BIGINT, tweets BIGINT", ["hashtag"],
        sums=["n", "tweets"], snapshot_every=2,
    )
    assert_same_rows(spark_rows(snapped), want)
    assert os.path.isdir(f"{work}/partials-snapshots")
    # Reads after a snapshot combine it with later batches only.
    again = feed.fold_partials(
        spark, f"{work}/partials", "hashtag STRING, n BIGINT, tweets BIGINT", ["hashtag"],
        sums=["n", "tweets"], snapshot_every=2,
    )
    assert_same_rows(spark_rows(again), want)
