"""A streamed table of latest values equals the batch table, and its readers see whole versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from logtide.plans import tables
from logtide.sources.logs import USER_LOG
from logtide.streaming.keyed_table import KeyedTable, run_keyed_table


def test_streamed_table_equals_the_batch_table(spark, tmp_path):
    src, table = str(tmp_path / "in"), KeyedTable(spark, str(tmp_path / "table"), buckets=7)
    log = spark.read.parquet(f"{data_dir('sf0.001')}/user_log.parquet")
    late = F.col("offset") % 4 == 0
    for part in (log.filter(~late), log.filter(late)):
        part.coalesce(1).write.mode("append").parquet(src)
        run_keyed_table(spark, src, table, str(tmp_path / "c")).awaitTermination()
    exp = tables.latest_user_by_key(spark, data_dir("sf0.001"))
    got = table.read().select("*", "value.*")
    assert rows_of_spark(got.select(exp.columns)) == rows_of_spark(exp)


@pytest.fixture
def records(spark):
    def make(*rows: tuple[str, int, bool]):
        """Made-up records: key, second of arrival, and whether it has a value."""
        given = spark.createDataFrame(rows, "key string, second long, full boolean")
        at = F.timestamp_seconds("second")
        value = F.when(F.col("full"), F.struct(*(F.lit(None).cast(f.dataType).alias(f.name) for f in USER_LOG["value"].dataType.fields)))
        known = {"topic": F.lit("users-east"), "offset": F.col("second"), "key": F.col("key"), "value": value, "timestamp": at, "received_at": at}
        return given.select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in USER_LOG))

    return make


def test_versions_replace_delete_and_repeat(spark, tmp_path, records):
    table = KeyedTable(spark, str(tmp_path), buckets=3)
    held = lambda: {r["key"]: r["offset"] for r in table.read().collect()}
    table.apply(records(("a", 1, True), ("b", 2, True), ("c", 3, True)), 0)
    change = records(("a", 9, True), ("b", 8, False), ("d", 7, True))
    for _ in range(2):
        table.apply(change, 1)
        assert held() == {"a": 9, "c": 3, "d": 7}
    table.apply(records(("b", 5, True), ("a", 4, False)), 2)
    assert held() == {"a": 9, "c": 3, "d": 7}
    assert [r["offset"] for r in table.lookup("a").collect()] == [9]
    table.apply(records(), 3)
    assert held() == {"a": 9, "c": 3, "d": 7}
    assert table.lookup("b").isEmpty() and table.lookup("never seen").isEmpty()
