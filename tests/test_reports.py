"""Reports, repairs and audits: stops, failures, and limits at their exact value."""

import datetime as dt
import os
import subprocess
import sys

import pytest

from tagtally.operators.hashtags import audit_totals
from tagtally.operators.nation_words import typical_words
from tagtally.plans import jobs
from tagtally.plans.reports import ReportsFailed, tweet_reports_job
from tests.test_jobs import read_part_lines, write_text

# Made-up dump lines, some of them damaged on purpose.
LINES = ["5;7;a; b;c;d", "5;7;a;", "5;7;a", "5;7;;", "x;7;a;b;c", "5;7x;a;", "5;8;#one #one;app", "n/a;9;#one;app", "5;7;a;", ""]
LOOKUPS = {"codes.csv": ["code,country", "ONE,FIRSTLAND"], "aliases.csv": ["alias,country", "TWO,OTHERLAND"]}


@pytest.fixture()
def files(tmp_path):
    write_text(str(tmp_path / "dump" / "a.txt"), LINES)
    for name, lines in LOOKUPS.items():
        write_text(str(tmp_path / name), lines)
    return tmp_path


def outcome(spark, out):
    tweets, quarantine = jobs.read_dump_tables(spark, out)
    return sorted((r.text, r.device) for r in tweets.collect()), sorted(r.value for r in quarantine.collect())


def test_repair_moves_each_line_once(spark, files, monkeypatch):
    out = str(files / "tables")
    jobs.dump_to_tweet_table(spark, str(files / "dump"), out)
    before = outcome(spark, out)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "commit_record", stop)
    with pytest.raises(KeyboardInterrupt):
        jobs.repair_rejected_tweets(spark, out)
    monkeypatch.undo()
    assert outcome(spark, out) == before
    for _ in range(2):
        repaired = jobs.repair_rejected_tweets(spark, out)
        got = sorted((r.text, r.device or "", r.repair, r.epoch_ms, r.day) for r in repaired.collect())
        day = dt.date(1970, 1, 1)
        assert got == [("a", "", "device", 5, day)] * 2 + [("a; b;c", "d", "text", 5, day)]
        tweets, quarantine = jobs.read_dump_tables(spark, out)
        assert sorted(r.text for r in tweets.collect()) == ["#one #one", "a", "a", "a; b;c"]
        assert sorted(r.value for r in quarantine.collect()) == sorted(["5;7;a", "5;7;;", "x;7;a;b;c", "5;7x;a;", "n/a;9;#one;app", ""])
    # The dump read again starts from its own tables.
    jobs.dump_to_tweet_table(spark, str(files / "dump"), out)
    assert outcome(spark, out) == before


def test_all_reports_from_the_command_line(spark, files):
    script = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tweet_jobs.py")
    write_text(str(files / "dump" / "b.txt"), ["5;7;#one;app"] * 50)
    paths = [str(files / p) for p in ("codes.csv", "aliases.csv", "dump", "out")]
    subprocess.run([sys.executable, script, "reports", *paths], check=True, timeout=300)
    alone = {"length": jobs.length_band_job, "time": jobs.daily_volume_job, "hashtags": jobs.popular_hashtags_job}
    for report, job in alone.items():
        job(spark, str(files / "dump"), str(files / "own" / report))
        # A single hashtag or day still makes three files.
        written = read_part_lines(str(files / "out" / report))[1]
        assert len(written) == 3 and written == read_part_lines(str(files / "own" / report))[1]
    assert read_part_lines(str(files / "out" / "join"))[1] == [["ONE\t[FIRSTLAND\t53]"]]
    missing = [str(files / "no.csv"), *paths[1:]]
    assert subprocess.run([sys.executable, script, "reports", *missing], timeout=300, stderr=subprocess.DEVNULL).returncode != 0


def test_other_reports_are_made_when_one_fails(spark, files):
    with pytest.raises(ReportsFailed, match="join"):
        tweet_reports_job(spark, str(files / "dump"), str(files / "no.csv"), str(files / "aliases.csv"), str(files / "out"))
    assert {p.name for p in (files / "out").iterdir()} == {"length", "time", "hashtags"}
    with pytest.raises(ValueError):
        tweet_reports_job(spark, str(files / "dump"), str(files / "codes.csv"), str(files / "aliases.csv"), str(files))


def test_audit_of_a_fresh_result_finds_no_difference(spark, sf001, tmp_path):
    dump = os.path.join(sf001, "tweet_lines.parquet")
    fresh = jobs.popular_hashtags_job(spark, dump, str(tmp_path / "out"), input_format="parquet")
    recount = jobs.popular_hashtags_job(spark, dump, str(tmp_path / "all"), input_format="parquet", min_count=1)
    assert {r.status for r in audit_totals(fresh, recount).collect()} == {"same"}


def test_audit_tells_differences_apart(spark):
    published = spark.createDataFrame([("A", 60), ("B", 70), ("C", 80), ("D", 90)], "hashtag string, n long")
    recount = spark.createDataFrame([("A", 60), ("B", 71), ("C", 49), ("E", 50), ("F", 49)], "hashtag string, n long")
    want = {("A", 60, 60, "same"), ("B", 70, 71, "changed"), ("C", 80, 49, "surplus"), ("D", 90, 0, "surplus"), ("E", None, 50, "missing")}
    assert {tuple(r) for r in audit_totals(published, recount).collect()} == want


def test_limits_of_typical_words_include_their_value(spark):
    # 40 made-up tweets, 10 of them about ONE. 'edge' is in 5 of these and in
    # 10 of all: exactly twice as often. 'under' is in one more elsewhere, and
    # 'rare' is in 4 only.
    about = [f"#one #ONE Edge edge under{' rare' if i < 4 else ''}" if i < 5 else "#one" for i in range(10)]
    others = [("edge under " if i < 5 else "under" if i == 5 else "none") + " #none" for i in range(30)]
    tweets = spark.createDataFrame([(t,) for t in about + others], "text string")
    lookups = spark.createDataFrame([("code", "ONE", "FIRSTLAND")], "lookup string, key string, country string")
    got = typical_words(tweets, lookups).collect()
    assert [(r.country, r.word, r.tweets, r.lift) for r in got] == [("FIRSTLAND", "edge", 5, 2.0)]
