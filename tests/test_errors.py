"""Skip-or-stop policies: tolerated errors are skipped, others fail with the position."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from logtide.operators.errors import ErrorRule, apply_policy, route

SCHEMA = "topic string, partition int, offset long, born timestamp"


def _rules():
    return [
        ErrorRule("null_value", F.col("born").isNull(), tolerated=False),
        ErrorRule("invalid_argument", F.col("born") < F.lit(dt.datetime(1970, 1, 1)), tolerated=True),
    ]


def test_tolerated_errors_are_skipped(spark):
    rows = [("t", 0, 0, dt.datetime(1969, 12, 31, 23, 59)), ("t", 0, 1, dt.datetime(1970, 1, 1)), ("t", 1, 0, dt.datetime(2001, 5, 6))]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["partition"], r["offset"]) for r in apply_policy(df, _rules()).collect())
    assert got == [(0, 1), (1, 0)]
    routed = {(r["partition"], r["offset"]): (r["status"], r["error_class"]) for r in route(df, _rules()).collect()}
    assert routed[(0, 0)] == ("dead_letter", "invalid_argument") and routed[(0, 1)] == ("passed", None)


def test_untolerated_error_stops_the_run(spark):
    df = spark.createDataFrame([("t", 0, 0, dt.datetime(2000, 1, 1)), ("t", 2, 7, None)], SCHEMA)
    with pytest.raises(Exception, match="untolerated processing error at t-2@7"):
        apply_policy(df, _rules()).select("offset").collect()
