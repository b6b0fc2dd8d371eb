"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TWEET_LINES = "tweet_lines"
TWEET_STREAM = "tweet_stream"
TAG_COUNT_LINES = "tag_count_lines"
CODE_LINES = "code_lines"
ALIAS_LINES = "alias_lines"
SUPPORTER_LINES = "supporter_lines"


# Column layout of the project's tables. Naming the schema saves the footer
# read that schema inference needs on every scan.
SCHEMAS = {
    TWEET_LINES: "dump_date DATE, file STRING, line_no BIGINT, value STRING",
    SUPPORTER_LINES: "dump_date DATE, file STRING, line_no BIGINT, value STRING",
    TWEET_STREAM: (
        "tweet_id BIGINT, epoch_ms BIGINT, text STRING, device STRING, arrived_at TIMESTAMP"
    ),
    TAG_COUNT_LINES: "file STRING, line_no BIGINT, value STRING",
    CODE_LINES: "line_no BIGINT, value STRING",
    ALIAS_LINES: "line_no BIGINT, value STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet pushes filters and prunes columns at the scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
