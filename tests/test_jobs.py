"""Jobs: written files, round trips, reruns and refusals."""

import datetime as dt
import glob
import os
import subprocess
import sys

import pytest

from tagtally.plans import jobs
from tagtally.plans.sinks import check_output_path
from tagtally.plans.totals import merge_hashtag_totals

# Made-up dump lines for the tests, including malformed ones.
DUMP_A = [
    "1470439800000;1;#Rio2016 go #rio2016;phone",
    "1470439800000;2;#GoTeamGB win;web",
    "bad line",
    "n/a;3;#Rio2016;web",
    "1470526200000;4;" + "x" * 141 + ";phone",
    "",
]
DUMP_B = ["1470439800000;1;#Rio2016 go #rio2016;phone", "1;5;#USA #AusVBra;web", "1;6;#BRA ;web"]


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


@pytest.fixture()
def dump(tmp_path):
    write_text(str(tmp_path / "dump" / "a.txt"), DUMP_A)
    write_text(str(tmp_path / "dump" / "b.txt"), DUMP_B)
    return [str(tmp_path / "dump" / "a.txt"), str(tmp_path / "dump" / "b.txt")]


def read_part_lines(folder):
    files = sorted(glob.glob(os.path.join(folder, "part-*")))
    return files, [open(f, encoding="utf-8").read().splitlines() for f in files]


def test_length_band_job_round_trip(spark, dump, tmp_path):
    out = str(tmp_path / "out")
    rows = jobs.length_band_job(spark, dump, out).collect()
    assert sum(r.n for r in rows) == 7
    files, contents = read_part_lines(out)
    assert len(files) == 3
    for lines in contents:
        keys = [line.split("\t")[0].encode() for line in lines]
        assert keys == sorted(keys)
    written = {tuple(line.split("\t")) for lines in contents for line in lines}
    assert written == {(r.bucket, str(r.n)) for r in rows}
    # A rerun replaces the folder: same rows, no older files.
    rows2 = jobs.length_band_job(spark, dump, out).collect()
    assert sorted(rows2) == sorted(rows)
    files2, _ = read_part_lines(out)
    assert len(files2) == 3


def test_daily_volume_job(spark, dump, tmp_path):
    rows = {r.day_label: r.n for r in jobs.daily_volume_job(spark, dump, str(tmp_path / "d")).collect()}
    assert rows == {"05/08/2016": 3, "06/08/2016": 1, "01/01/1970": 2}


def test_popular_hashtags_job_threshold(spark, dump, tmp_path):
    rows = jobs.popular_hashtags_job(spark, dump, str(tmp_path / "p"), min_count=2).collect()
    assert sorted((r.hashtag, r.n) for r in rows) == [("RIO2016", 5)]


def test_output_overlapping_input_is_refused(spark, dump, tmp_path):
    with pytest.raises(ValueError):
        jobs.length_band_job(spark, dump, str(tmp_path / "dump"))
    with pytest.raises(ValueError):
        jobs.length_band_job(spark, dump, str(tmp_path))
    with pytest.raises(ValueError):
        check_output_path(spark, dump[0], dump)


def test_output_matching_an_input_pattern_is_refused(spark, tmp_path):
    (tmp_path / "dump1").mkdir()
    with pytest.raises(ValueError):
        check_output_path(spark, str(tmp_path / "dump1"), [str(tmp_path / "dump*")])
    with pytest.raises(ValueError):
        check_output_path(spark, str(tmp_path), [f"file:{tmp_path}/dump1"])
    check_output_path(spark, str(tmp_path / "out"), [str(tmp_path / "dump*")])


def test_merging_a_date_again_drops_hashtags_it_lost(spark, tmp_path):
    day = dt.date(2030, 8, 6)
    schema = "dump_date DATE, file STRING, line_no BIGINT, value STRING"
    before = spark.createDataFrame([(day, "f", 1, "1;2;#gone;app")], schema)
    after = spark.createDataFrame([(day, "f", 1, "1;2;none;app")], schema)
    assert merge_hashtag_totals(spark, before, str(tmp_path / "t")).count() == 1
    assert merge_hashtag_totals(spark, after, str(tmp_path / "t")).count() == 0


def test_dump_without_a_valid_tweet_is_all_quarantine(spark, tmp_path):
    (tmp_path / "in.txt").write_text("no tweet\n")
    assert jobs.dump_to_tweet_table(spark, str(tmp_path / "in.txt"), str(tmp_path / "out")).count() == 0
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 1


def test_command_line_job_writes_the_same_files(spark, dump, tmp_path):
    script = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tweet_jobs.py")
    subprocess.run([sys.executable, script, "lengths", *dump, str(tmp_path / "cli")], check=True, timeout=120)
    jobs.length_band_job(spark, dump, str(tmp_path / "own"))
    read = lambda folder: sorted(r.value for r in spark.read.text(str(tmp_path / folder)).collect())
    assert read("cli") == read("own")


def test_country_label_job_files(spark, tmp_path):
    # Made-up count and lookup files, with malformed lines on purpose.
    counts = str(tmp_path / "counts" / "part-0")
    write_text(counts, ["BRA\t5", "GOTEAMGB\t7\textra", "BRA \t3", "HKG\t057", "BRA\t5"])
    codes = str(tmp_path / "codes.csv")
    aliases = str(tmp_path / "aliases.csv")
    write_text(codes, ["code,country", "BRA,BRAZIL", "HKG ,", "X,Y,Z"])
    write_text(aliases, ["alias,country", "TEAMGB,GREAT BRITAIN", ",NOWHERE"])
    out = str(tmp_path / "labelled")
    result = jobs.country_label_job(spark, [counts], codes, aliases, out)
    rows = sorted((r.hashtag, r.country, r.n) for r in result.rows.collect())
    assert rows == sorted([("BRA", "BRAZIL", 5), ("BRA", "BRAZIL", 5), ("BRA ", "BRAZIL", 3),
                           ("GOTEAMGB", "GREAT BRITAIN", 7), ("HKG", "none", 57)])
    assert result.lookup_lines == 5
    files, contents = read_part_lines(out)
    assert len(files) == 1
    keys = [line.split("\t")[0].encode() for line in contents[0]]
    assert keys == sorted(keys)
    assert "GOTEAMGB\t[GREAT BRITAIN\t7]" in contents[0]
    with pytest.raises(Exception):
        jobs.country_label_job(spark, [counts], str(tmp_path / "missing.csv"), aliases, str(tmp_path / "x"))
    write_text(str(tmp_path / "bad" / "part-0"), ["BRA\tfive"])
    with pytest.raises(Exception):
        jobs.country_label_job(spark, [str(tmp_path / "bad" / "part-0")], codes, aliases, str(tmp_path / "y"))


def test_dump_to_tweet_table_partitions_and_quarantine(spark, dump, tmp_path):
    out = str(tmp_path / "table")
    rows = jobs.dump_to_tweet_table(spark, dump, out).collect()
    quarantine = spark.read.parquet(out + "/quarantine").collect()
    assert len(rows) + len(quarantine) == len(DUMP_A) + len(DUMP_B)
    assert sorted(r.reason for r in quarantine) == ["epoch", "fields", "fields"]
    assert os.path.isdir(os.path.join(out, "tweets", "day=2016-08-05"))
    again = jobs.dump_to_tweet_table(spark, dump, out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_merge_hashtag_totals_is_idempotent(spark, tmp_path):
    import datetime as dt

    rows = [(dt.date(2030, 8, 1), "f1", 1, "1;1;#a #a #b;x"), (dt.date(2030, 8, 2), "f2", 1, "1;2;#a;x"),
            (dt.date(2030, 8, 2), "f2", 2, "bad")]
    lines = spark.createDataFrame(rows, "dump_date date, file string, line_no bigint, value string")
    out = str(tmp_path / "totals")
    merge_hashtag_totals(spark, lines, out, [dt.date(2030, 8, 1)])
    merge_hashtag_totals(spark, lines, out, [dt.date(2030, 8, 2)])
    final = merge_hashtag_totals(spark, lines, out, [dt.date(2030, 8, 1)])
    got = sorted((r.hashtag, r.n, r.dump_days, r.last_dump_date) for r in final.collect())
    assert got == [("A", 3, 2, dt.date(2030, 8, 2)), ("B", 1, 1, dt.date(2030, 8, 1))]


def test_totals_of_an_empty_dump_are_empty(spark, tmp_path):
    lines = spark.createDataFrame([], "dump_date date, file string, line_no bigint, value string")
    assert merge_hashtag_totals(spark, lines, str(tmp_path / "t")).collect() == []


def test_a_corrected_date_changes_totals_by_the_difference(spark, tmp_path):
    def merge(*rows):
        lines = spark.createDataFrame([(dt.date(2030, 8, d), "f", 1, f"1;1;{text};x") for d, text in rows], "dump_date date, file string, line_no bigint, value string")
        got = merge_hashtag_totals(spark, lines, str(tmp_path / "t")).collect()
        return {(r.hashtag, r.n, r.dump_days, r.last_dump_date.day) for r in got}

    assert merge((3, "#a #b"), (1, "#a #a #c")) == {("A", 3, 2, 3), ("B", 1, 1, 3), ("C", 1, 1, 1)}
    # The last date of A loses it; B grows there, and D is new on an older date.
    assert merge((3, "#b #b")) == {("A", 2, 1, 1), ("B", 2, 1, 3), ("C", 1, 1, 1)}
    assert merge((2, "#d #b")) == {("A", 2, 1, 1), ("B", 3, 2, 3), ("C", 1, 1, 1), ("D", 1, 1, 2)}
