"""Compare a job's rows with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("corpus_rows", "wide_abstracts", "inbox_lines", "predictions", "stopwords")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in records), key=repr)


def assert_matches(df, sql: str, base_dir: str, digits: int = 9):
    got = rows_of(df.collect(), digits)
    want = rows_of(duck(base_dir).execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"first differences: {diff[:3]}"
    return got
