"""Stream-time snapshots and purges against a record-by-record model.

The model replays the distinct user records in arrival order, keeps the
running state in dictionaries and fires a timer after the first record and
whenever stream time (the largest timestamp so far) enters a new minute.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from conftest import data_dir
from logtide.plans import tables


def _rows(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(f"""
        SELECT epoch_ms(received_at), key, value IS NULL, value.nationality, epoch_ms("timestamp"), topic, "partition", "offset"
        FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM '{folder}/user_log.parquet')
        ORDER BY received_at, topic, "partition", "offset" """).fetchall()


def _snapshots(rows, reset: bool):
    st = prev_period = None
    counts: dict[str, int] = {}
    out = set()
    for ra, _key, tomb, nat, ts, *_ in rows:
        period = ra // 120_000
        if reset and prev_period is not None and period > prev_period:
            counts = dict.fromkeys(counts, 0)
        prev_period = period
        if not tomb and nat is not None:
            counts[nat] = counts.get(nat, 0) + 1
        before, st = st, ts if st is None else max(st, ts)
        if before is None or st // 60_000 > before // 60_000:
            out |= {(st, n, c) for n, c in counts.items()}
    return out


def _purges(rows):
    st = None
    held: dict[str, tuple] = {}
    out = set()
    for _ra, key, tomb, _nat, ts, topic, part, off in rows:
        if key is not None:
            if tomb:
                held.pop(key, None)
            else:
                held[key] = (topic, part, off)
        before, st = st, ts if st is None else max(st, ts)
        if before is None or st // 60_000 > before // 60_000:
            out |= {(k, st, *p) for k, p in held.items()}
            held = {}
    return out | {(k, None, *p) for k, p in held.items()}


def _ms(t):
    return None if t is None else int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshots_and_purges(spark, scale):
    folder = data_dir(scale)
    rows = _rows(folder)
    for name, reset in [("periodic_snapshot", False), ("nationality_snapshots", True)]:
        got = {(_ms(r[0]), r[1], r[2]) for r in getattr(tables, name)(spark, folder).collect()}
        assert got == _snapshots(rows, reset), name
    got = {(r[0], _ms(r[1]), r[2], r[3], r[4]) for r in tables.purge_latest_users(spark, folder).collect()}
    assert got == _purges(rows)
