import pytest

from tagtally.plans import jobs, reports, withdrawals

# Made-up dump lines: a re-sent copy, an invalid epoch, and a text with a ';' in it.
LINES = [
    "1911254399913;17;Go #Team;App", "1911254399913;17;Go #Team;App", "1911254399914;18;#Team again;App",
    "never;17;#Team;App", "never;19;#Team;App", "1911254399915;17;one; two #Team;App", "1911254399916;20;one; two #Team;App", ";;", "",
]


@pytest.fixture
def stored(spark, tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "a.txt").write_text("\n".join(LINES) + "\n")
    for name in ("codes", "aliases"):
        (tmp_path / name).write_text("key,country\nTEAM,TEAMLAND\n")
    jobs.dump_to_tweet_table(spark, f"{tmp_path}/dump", f"{tmp_path}/tables")
    lookups = [f"{tmp_path}/codes", f"{tmp_path}/aliases"]
    reports.tweet_reports_job(spark, f"{tmp_path}/dump", *lookups, f"{tmp_path}/reports", min_count=2)
    return tmp_path, lookups


def withdraw(spark, stored, ids):
    folder, lookups = stored
    notices = spark.createDataFrame([(i,) for i in ids], "tweet_id string")
    found = withdrawals.withdraw_deleted_tweets(spark, notices, f"{folder}/tables", f"{folder}/reports", *lookups, min_count=2)
    rows = {(r.report, r.key): (r.n, r.removed) for r in found.collect()}
    tweets, quarantine = jobs.read_dump_tables(spark, f"{folder}/tables")
    return rows, sorted(r.tweet_id for r in tweets.collect()), sorted(r.value for r in quarantine.collect())


def test_withdrawn_tweets_leave_tables_and_reports(spark, stored):
    rows, tweets, quarantine = withdraw(spark, stored, ["17", "17", None, "999"])
    assert tweets == ["18"]
    assert quarantine == sorted(["never;19;#Team;App", "1911254399916;20;one; two #Team;App", ";;", ""])
    assert rows[("hashtags", "TEAM")] == rows[("join", "TEAM")] == (2, 3)
    assert sum(n for (report, _), (n, _) in rows.items() if report == "time") == 1
    assert sum(n for (report, _), (n, _) in rows.items() if report == "length") == 2
    # The same notices again, and unknown ones, change nothing.
    for ids in (["17"], ["999"], []):
        assert withdraw(spark, stored, ids) == ({k: (n, 0) for k, (n, _) in rows.items()}, tweets, quarantine)
    # A hashtag below the limit leaves its reports.
    rows, tweets, _ = withdraw(spark, stored, ["18"])
    assert tweets == [] and {report for report, _ in rows} == {"length"}


def test_a_rerun_after_a_stop_mends_the_reports(spark, stored, monkeypatch):
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(withdrawals, "write_reports", stop)
        with pytest.raises(KeyboardInterrupt):
            withdraw(spark, stored, ["17"])
    rows, tweets, _ = withdraw(spark, stored, ["17"])
    assert tweets == ["18"] and rows[("hashtags", "TEAM")] == (2, 3)


def test_repairs_stay_known_after_a_withdrawal(spark, stored):
    folder, _ = stored
    assert {r.tweet_id for r in jobs.repair_rejected_tweets(spark, f"{folder}/tables").collect()} == {"17", "20"}
    rows, tweets, _ = withdraw(spark, stored, ["17"])
    assert tweets == ["18", "20"] and rows[("hashtags", "TEAM")] == (2, 3)
    assert [r.tweet_id for r in jobs.repair_rejected_tweets(spark, f"{folder}/tables").collect()] == ["20"]


def test_notices_are_read_once(spark, stored):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    folder, lookups = stored
    notices = spark.createDataFrame([("17",), ("20",)], "tweet_id string").mapInArrow(counted, "tweet_id string")
    withdrawals.withdraw_deleted_tweets(spark, notices, f"{folder}/tables", f"{folder}/reports", *lookups, min_count=2)
    assert read.value == 2
