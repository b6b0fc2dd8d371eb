"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("tweet_lines", "tweet_stream", "tag_count_lines", "code_lines", "alias_lines", "supporter_lines")


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    cols = []
    for i, field in enumerate(table.schema):
        col = table.column(i)
        if pa.types.is_timestamp(field.type):
            col = pc.cast(pc.cast(col, pa.timestamp("us", tz="UTC")), pa.int64())
        cols.append(col.to_pylist())
    return [_norm_row(r) for r in zip(*cols)] if cols else []


def spark_rows(df: DataFrame) -> list[tuple]:
    sel = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            sel.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name))
        else:
            sel.append(F.col(f.name))
    return [_norm_row(tuple(r)) for r in df.select(*sel).collect()]


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def _norm_row(r) -> tuple:
    return tuple(_norm(v) for v in r)


def _key(row) -> str:
    return repr(tuple(("f", round(v[1], 6)) if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" else v for v in row))


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality; floats equal within ``rel``."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    exact_got = Counter(_strip_floats(r) for r in got)
    exact_want = Counter(_strip_floats(r) for r in want)
    if exact_got != exact_want:
        missing = list((exact_want - exact_got).elements())[:5]
        extra = list((exact_got - exact_want).elements())[:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
    gs = sorted(got, key=lambda r: repr(_strip_floats(r)))
    ws = sorted(want, key=lambda r: repr(_strip_floats(r)))
    for a, b in zip(gs, ws):
        for x, y in zip(a, b):
            if isinstance(x, tuple) and len(x) == 2 and x[0] == "f":
                yv = y[1] if isinstance(y, tuple) else y
                assert yv is not None and math.isclose(x[1], yv, rel_tol=rel, abs_tol=1e-12), f"{a} vs {b}"


def _strip_floats(r):
    return tuple("<float>" if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" else v for v in r)
