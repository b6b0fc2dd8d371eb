"""Commit records: which folders make up a set of stored tables right now.

A job that changes tables in place can be stopped halfway. Jobs here write new
folders instead, and then one small record that names all current folders. The
record is written whole under another name and then renamed, so that readers see
all of a change or nothing of it. One job at a time may write to a store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path itself, for calls to the JVM."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    files, found = hadoop_path(spark, path)
    return files.exists(found)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern; none if its folder doesn't exist."""
    files, found = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in files.globStatus(found) or []]


def current_record(spark: SparkSession, store: str) -> dict:
    """The latest record; empty for a new store."""
    records = sorted(matching(spark, f"{store}/commits/*.json"))
    if not records:
        return {}
    files, latest = hadoop_path(spark, records[-1])
    stream = files.open(latest)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def commit_record(spark: SparkSession, store: str, record: dict) -> None:
    """Make ``record`` the current one. An unfinished attempt is never read."""
    version = record.get("version", 0) + 1
    files, attempt = hadoop_path(spark, f"{store}/commits/{uuid.uuid4().hex}.part")
    stream = files.create(attempt, False)
    stream.write(json.dumps({**record, "version": version}).encode())
    stream.close()
    if not files.rename(attempt, hadoop_path(spark, f"{store}/commits/{version:09d}.json")[1]):
        raise OSError(f"another job has written version {version} of {store}")
