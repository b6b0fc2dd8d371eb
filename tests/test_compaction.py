"""The feed's table by day: stops at every step, late tweets, moved days."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tagtally.sql import expand
from tagtally.streaming import compaction, feed
from tagtally.streaming.compaction import compact_feed, fold_batches, read_folded, unused_folders
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

FOLDED = "SELECT tweet_id, epoch_ms, text, device, arrived_at, day FROM (@FIRST_ARRIVALS@)"


@pytest.fixture()
def parts(odd, tmp_path):
    """The feed as four files, cut anywhere, to be released one by one."""
    table = pq.read_table(os.path.join(odd, "tweet_stream.parquet")).sort_by("arrived_at")
    (tmp_path / "feed").mkdir()
    size = len(table) // 4 + 1

    def release(*numbers):
        for n in numbers:
            pq.write_table(table.slice(n * size, size), tmp_path / "feed" / f"{n}.parquet")

    return str(tmp_path / "feed"), release


def stored_files(store):
    return sorted(os.path.join(d, f) for d, _, files in os.walk(store) for f in files if "checkpoint" not in d)


def test_folding_in_several_runs(spark, odd, parts, tmp_path):
    feed_path, release = parts
    store = str(tmp_path / "store")
    release(0, 1)
    compact_feed(spark, feed_path, store, max_files_per_trigger=1)
    release(3)
    compact_feed(spark, feed_path, store, max_files_per_trigger=1)
    release(2)  # Arrives after later tweets are folded.
    got = compact_feed(spark, feed_path, store, max_files_per_trigger=1)
    assert_same_rows(spark_rows(got), duckdb_rows(expand(FOLDED), odd))
    assert not [p for p in os.listdir(f"{store}/batches") if p.startswith("batch_id")]
    before = stored_files(store)
    again = compact_feed(spark, feed_path, store)
    assert stored_files(store) == before
    assert_same_rows(spark_rows(again), duckdb_rows(expand(FOLDED), odd))


@pytest.mark.parametrize("step", ["commit_record", "_day_names", "hadoop_path"])
def test_a_stop_loses_and_doubles_nothing(spark, odd, parts, tmp_path, monkeypatch, step):
    """The run stops before a fold, before its commit, or before batches go."""
    feed_path, release = parts
    store = str(tmp_path / "store")
    release(0, 1)
    first = spark_rows(compact_feed(spark, feed_path, store))
    release(2, 3)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(compaction, step, stop)
    with pytest.raises(KeyboardInterrupt):
        compact_feed(spark, feed_path, store, max_files_per_trigger=1)
    monkeypatch.undo()
    want = duckdb_rows(expand(FOLDED), odd)
    assert_same_rows(spark_rows(read_folded(spark, store)), want if step == "hadoop_path" else first)
    assert_same_rows(spark_rows(compact_feed(spark, feed_path, store)), want)
    assert_same_rows(spark_rows(fold_batches(spark, store)), want)
    assert unused_folders(spark, store)


def test_a_better_copy_moves_a_tweet_to_its_day(spark, tmp_path):
    def deliver(*rows):
        spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        return {(r.tweet_id, r.text, r.day) for r in compact_feed(spark, str(tmp_path / "feed"), str(tmp_path / "store")).collect()}

    day, noon = 86_400_000, dt.datetime(2030, 8, 1, 12)
    assert deliver((1, 5 * day, "late copy", None, noon), (2, None, "x", "app", noon)) == {(1, "late copy", dt.date(1970, 1, 6)), (2, "x", None)}
    # The same instant was cut: the copy with the smaller epoch counts.
    got = deliver((1, 3 * day, "first copy", None, noon), (2, day, "later", "app", noon + dt.timedelta(hours=1)))
    assert got == {(1, "first copy", dt.date(1970, 1, 4)), (2, "x", None)}
    assert deliver((2, day, "earlier", "app", noon - dt.timedelta(hours=1))) == {(1, "first copy", dt.date(1970, 1, 4)), (2, "earlier", dt.date(1970, 1, 2))}


@pytest.mark.parametrize("cut", [1, 4, 6])
def test_alerts_dont_depend_on_where_the_feed_is_cut(spark, tmp_path, cut):
    start = dt.datetime(2030, 8, 1)
    # Made-up tweets: the third comes within an instant that holds four more.
    minutes = [0, 1, 5, 5, 5, 5, 5, 9]
    rows = [(i, 1, "#up #other" if i % 2 else "#up", None, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    for part in (rows[:cut], rows[cut:]):
        spark.createDataFrame(part, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        got = feed.stream_popular_hashtag_alerts(spark, str(tmp_path / "feed"), str(tmp_path / "work"), threshold=3)
    instant = start + dt.timedelta(minutes=5)
    assert sorted(map(tuple, got.collect())) == [("OTHER", instant, 3), ("UP", instant, 7)]
