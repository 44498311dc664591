"""Sessions, erasure and regional differences where SQL over the test tables says little."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from logtide.plans import customers
from logtide.sources.logs import ORDER_LOG, SCHEMAS, USER_LOG


def test_erased_logs_hold_no_deleted_user_and_can_be_read_again(spark, tmp_path):
    folder, out = data_dir("odd"), str(tmp_path)
    expected = {tuple(r) for r in customers.erase_deleted_users(spark, folder).collect()}
    customers.write_erased_logs(spark, folder, out)
    for name in ("user_log", "order_log"):
        assert spark.read.parquet(f"{out}/{name}.parquet").columns == SCHEMAS[name].names
    again = {tuple(r) for r in customers.erase_deleted_users(spark, out).collect()}
    assert {r[:5] for r in again} == {r[:5] for r in expected}
    assert any(r[5] for r in expected) and not any(r[5] for r in again)


def test_a_session_goes_on_for_gaps_of_five_minutes_and_ends_after_longer_ones(spark, tmp_path):
    # Made-up activity of one user: gaps of exactly 5 minutes, then of 5 minutes and a millisecond.
    start = dt.datetime(2026, 3, 2, 0, 4, 59)
    times = [start, start + dt.timedelta(minutes=5), start + dt.timedelta(minutes=10, milliseconds=1)]
    user = (7, "Ada", "Vale", "GB", None, None)
    rows = [("users-east", 0, i, "7", user, t, t, None) for i, t in enumerate(times)]
    order = ("orders", 0, 0, "1", (1, ["pen", "pen", "ink"], 2.5, 7), times[2], times[2], None)
    spark.createDataFrame(rows, USER_LOG).write.parquet(f"{tmp_path}/user_log.parquet")
    spark.createDataFrame([order], ORDER_LOG).write.parquet(f"{tmp_path}/order_log.parquet")
    got = customers.user_activity_sessions(spark, str(tmp_path)).orderBy("session_start").collect()
    assert [(r["user_records"], r["orders"], r["revenue"]) for r in got] == [(2, 0, 0.0), (1, 1, 2.5)]
    pair = customers.items_bought_together(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in pair] == [("ink", "pen", 1, 1, 1, 1.0)]
