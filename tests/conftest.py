"""Shared fixtures: one local Spark session and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from logtide.session import get_session

TABLES = ["user_log", "order_log", "user_payloads", "country_log", "message_log", "txn_markers", "offset_commits", "checked_user_log", "checked_user_payloads", "external_calls"]


def data_dir(scale: str) -> str:
    """A folder of the test tables, from the TEST_DATA_DIR environment variable."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = get_session(
        master="local[8]",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8", "spark.driver.memory": "8g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_duckdb(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)


def assert_same(df, folder: str, sql: str):
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duckdb(folder, sql)
    assert scols == dcols, (scols, dcols)
    if srows != drows:
        only_s = [r for r in srows if r not in set(drows)][:3]
        only_d = [r for r in drows if r not in set(srows)][:3]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; only spark {only_s}; only duckdb {only_d}")
