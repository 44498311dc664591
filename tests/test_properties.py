"""Property tests: generated logs against sequential models, under several partition counts.

The logs are made up by Hypothesis: few keys, arrival times that collide or
straddle block edges, both sides of a reconciliation, timestamps around
the join bounds.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtide.operators.joins import interval_join, reconcile

BASE = dt.datetime(2026, 3, 2)
MS = st.sampled_from([0, 1, 999, 1000, 1001, 59_999, 60_000, 3_599_999, 3_600_000])

records = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["customer", "order"]), MS, st.integers(0, 3)),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _reconcile_model(rows):
    waiting, paired = {}, set()
    for i, (key, side, *_rest) in sorted(enumerate(rows), key=lambda x: (x[1][2], x[1][3], x[0])):
        w = waiting.setdefault(key, {})
        w[side] = i
        if len(w) == 2:
            paired.add(i)
            w.clear()
    return paired


@SETTINGS
@given(rows=records, parts=st.sampled_from([1, 3, 8]))
def test_reconcile_matches_sequential_model(spark, rows, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        data = [(k, s, BASE + dt.timedelta(milliseconds=ms), tie, i) for i, (k, s, ms, tie) in enumerate(rows)]
        df = spark.createDataFrame(data, "key string, side string, received_at timestamp, tie int, offset long")
        out = reconcile(df, "key", ["received_at", "tie", "offset"], "side", F.col("offset"))
        got = {r["offset"] for r in out.filter("paired").collect()}
        assert got == _reconcile_model(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


pairs_in = st.lists(st.tuples(st.booleans(), st.sampled_from(["x", "y"]), st.integers(-400, 400)), min_size=1, max_size=30)


@SETTINGS
@given(rows=pairs_in, parts=st.sampled_from([1, 4]))
def test_interval_join_matches_all_pairs(spark, rows, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        data = [(i, k, BASE + dt.timedelta(seconds=s)) for i, (_left, k, s) in enumerate(rows)]
        left = spark.createDataFrame([d for d, r in zip(data, rows) if r[0]], "id int, k string, ts timestamp")
        right = spark.createDataFrame([d for d, r in zip(data, rows) if not r[0]], "id int, k string, ts timestamp")
        out = interval_join(left, right, "k", "ts", 300_000, 120_000)
        got = {(r["l_id"], r["r_id"]) for r in out.collect()}
        exp = {
            (a[0], b[0])
            for a, ra in zip(data, rows) if ra[0]
            for b, rb in zip(data, rows) if not rb[0]
            if a[1] == b[1] and -300 <= (b[2] - a[2]).total_seconds() <= 120
        }
        assert got == exp
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
