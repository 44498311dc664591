"""Running scans, neighbour lookups and stream time against a sorted replay.

The rows are made up for the test: few keys, arrival times that collide
within a millisecond, span block and hour edges, and null values.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from logtide.operators.ordered import Scan, neighbours, running, stream_time

ORDER = ["received_at", "topic", "partition", "offset"]


def _rows(n: int = 3000):
    rnd = random.Random(1)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        ra = base + dt.timedelta(
            milliseconds=rnd.choice([0, 1, 5, 999, 1000, 1001]) + rnd.randint(0, 4) * 3_599_000 + rnd.randint(0, 3) * 100
        )
        ts = ra - dt.timedelta(seconds=rnd.randint(-300, 5000))
        rows.append((rnd.choice(["a", "b", "c"]), ra, rnd.choice(["t1", "t2"]), rnd.randint(0, 2), i, ts, rnd.choice([1, 2, None])))
    return rows


def _struct_key(t):
    return (t[0] is not None, t[0] if t[0] is not None else 0, t[1])


@pytest.mark.parametrize("hot_key_rows", [None, 10**6, 1000])
def test_scans_match_replay(spark, hot_key_rows):
    """Blocks for every key, one window for every key, and a mix of the two."""
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, received_at timestamp, topic string, partition int, offset long, timestamp timestamp, v int")
    out = running(
        df,
        ["k"],
        ORDER,
        [
            Scan("c", "sum", F.when(F.col("v").isNotNull(), 1)),
            Scan("mx", "max", F.col("timestamp"), inclusive=False),
            Scan("mn", "min", F.struct("v", "offset")),
        ],
        block_ms=1000,
        super_ms=3_600_000,
        hot_key_rows=hot_key_rows,
    )
    out = neighbours(out, ["k"], ORDER, F.struct("offset", "v"), block_ms=1000, hot_key_rows=hot_key_rows)
    out = stream_time(out, before="st_prev")
    got = {r["offset"]: r for r in out.collect()}

    srt = sorted(rows, key=lambda r: (r[1], r[2], r[3], r[4]))
    state: dict[str, dict] = {}
    last: dict[str, tuple] = {}
    gmax = None
    for idx, r in enumerate(srt):
        k = r[0]
        s = state.setdefault(k, {"c": 0, "mx": None, "mn": None})
        if r[6] is not None:
            s["c"] += 1
        cand = (r[6], r[4])
        if s["mn"] is None or _struct_key(cand) < _struct_key(s["mn"]):
            s["mn"] = cand
        g = got[r[4]]
        nxt = next((x for x in srt[idx + 1 :] if x[0] == k), None)
        st_prev, gmax = gmax, r[5] if gmax is None or r[5] > gmax else gmax
        assert g["c"] == s["c"]
        assert g["mx"] == s["mx"]
        assert (g["mn"]["v"], g["mn"]["offset"]) == s["mn"]
        assert (g["prev"]["offset"] if g["prev"] else None) == (last[k][4] if k in last else None)
        assert (g["next"]["offset"] if g["next"] else None) == (nxt[4] if nxt else None)
        assert g["stream_time"] == gmax and g["st_prev"] == st_prev
        s["mx"] = r[5] if s["mx"] is None or r[5] > s["mx"] else s["mx"]
        last[k] = r
