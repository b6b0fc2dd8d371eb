"""Every query that has reference SQL returns the same rows as DuckDB."""

import os
import shutil

import pytest

from tagtally import catalog
from tagtally.sql import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

ORACLES = oracle_queries()
FEED_QUERIES = sorted(n for n in ORACLES if n.startswith("stream_") or n == "extract_hashtags_clean")


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, sf001, name):
    got = spark_rows(getattr(catalog, name)(spark, sf001))
    assert_same_rows(got, duckdb_rows(ORACLES[name], sf001))


@pytest.mark.parametrize("name", FEED_QUERIES)
def test_feed_query_matches_sql_on_odd_rows(spark, odd, name):
    got = spark_rows(getattr(catalog, name)(spark, odd))
    assert_same_rows(got, duckdb_rows(ORACLES[name], odd))


@pytest.fixture(scope="module")
def rival_tables(data_root, tmp_path_factory):
    """Tables whose dump is the supporters' one: its tags name many nations,
    and are used often enough to be popular."""
    folder = tmp_path_factory.mktemp("rivals")
    for table, source in {"tweet_lines": "supporter_lines", "code_lines": "code_lines", "alias_lines": "alias_lines"}.items():
        shutil.copy(os.path.join(data_root, "sf0.1", f"{source}.parquet"), folder / f"{table}.parquet")
    return str(folder)
