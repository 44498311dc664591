"""Published topics, changelogs per record and consumer groups: two rounds of files give what the whole log gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from logtide.plans import aggregates, producers
from logtide.sources.logs import MESSAGE_LOG, USER_LOG
from logtide.streaming import topics

POSITION = ["topic", "partition", "offset"]


def _log(spark, table):
    return spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")


def _in_rounds(first, rest, src, run):
    """Run over the first files, with the others added, and once more without new ones."""
    first.coalesce(2).write.parquet(src)
    run()
    rest.coalesce(2).write.mode("append").parquet(src)
    run()
    run()


def test_ranges_join_up_whatever_order_offsets_come_in(spark, monkeypatch):
    monkeypatch.setattr(topics, "BLOCK", 10)
    rows = lambda *offsets: spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    held = topics.read_up_to(spark.createDataFrame([("t", 0, 13)], "topic string, partition int, position long"))
    assert sorted(r["offset"] for r in topics.unread(rows(3, 12, 13, 13, 25), held).collect()) == [13, 25]
    for batch in (rows(17, 19), rows(16, 13, 25), rows(15, 14, 18)):
        held = topics.add_offsets(held, batch)
    assert sorted((r["first"], r["stop"]) for r in held.collect()) == [(0, 10), (10, 20), (25, 26)]


def test_published_ledger_can_be_read_as_a_log(spark, tmp_path):
    src, out, again = (str(tmp_path / n) for n in ("in", "out", "again"))
    log = _log(spark, "message_log")
    late = F.col("offset") % 3 == 0
    _in_rounds(log.filter(~late), log.filter(late), src, lambda: topics.run_publisher(spark, "publish_ledger_messages", src, out, str(tmp_path / "c")).awaitTermination())
    got = spark.read.parquet(out).drop("batch")
    columns = ["topic", "key", "value", "timestamp", "headers"]
    assert rows_of_spark(got.select(columns)) == rows_of_spark(log.dropDuplicates(POSITION).select(columns))
    spans = got.groupBy("topic", "partition").agg(F.min("offset").alias("a"), F.max("offset").alias("b"), F.count("*").alias("n"), F.countDistinct("offset").alias("d"))
    assert all((r["a"], r["b"] + 1, r["d"]) == (0, r["n"], r["n"]) for r in spans.collect())
    assert got.filter("key is not null").groupBy("topic", "key").agg(F.countDistinct("partition").alias("n")).filter("n > 1").isEmpty()
    topics.run_publisher(spark, "publish_with_headers", out, again, str(tmp_path / "d")).awaitTermination()
    exp = producers.with_message_headers(spark.read.schema(MESSAGE_LOG).parquet(out))
    assert rows_of_spark(spark.read.parquet(again).select(columns)) == rows_of_spark(exp.select(columns))


def test_a_key_keeps_the_order_of_its_records_in_the_merged_topic(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    at = F.timestamp_seconds("id")
    value = F.struct(F.col("id").alias("id"), *(F.lit(None).cast("string").alias(n) for n in ("first_name", "last_name", "nationality")), at.alias("birth_date"), F.lit(None).cast("string").alias("biography"))
    known = {"topic": F.lit("users-east"), "partition": F.lit(1), "offset": F.col("id"), "key": F.lit("a"), "value": value, "timestamp": at, "received_at": at}
    made = spark.range(100).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in USER_LOG])
    _in_rounds(made.filter("offset < 60"), made.filter("offset >= 60"), src, lambda: topics.run_publisher(spark, "merge_user_topics", src, out, str(tmp_path / "c")).awaitTermination())
    got = spark.read.parquet(out).orderBy("offset").select("topic", "offset", "value.id").collect()
    assert [tuple(r) for r in got] == [("users", i, i) for i in range(100)]


@pytest.mark.parametrize("name", list(topics.CHANGELOGS))
def test_stream_gives_the_changelog_of_the_whole_log(spark, tmp_path, name):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    log = _log(spark, "user_log")
    middle = log.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early = F.col("received_at") < middle
    _in_rounds(log.filter(early), log.filter(~early), src, lambda: topics.run_changelog(spark, name, src, out, str(tmp_path / "c")).awaitTermination())
    exp = getattr(aggregates, name)(spark, data_dir("sf0.001"))
    got = spark.read.parquet(out)
    if name == "oldest_user_changelog":
        got = got.select("*", *(F.col(f"o.{c}").alias(f"oldest_{c}") for c in ("topic", "partition", "offset", "id", "birth_date")))
    assert rows_of_spark(got.select(exp.columns)) == rows_of_spark(exp)


def test_consumer_starts_from_committed_positions_and_never_moves_back(spark, tmp_path):
    src, out, commits = (str(tmp_path / n) for n in ("in", "out", "commits"))
    log = _log(spark, "user_log")
    earlier = spark.createDataFrame([("archiver", "users-east", p, 40, None) for p in range(3)], "group_id string, topic string, partition int, committed_offset long, metadata string")
    earlier = earlier.withColumn("commit_time", F.current_timestamp())
    late = F.col("offset").between(50, 60)
    _in_rounds(log.filter(~late), log.filter(late), src, lambda: topics.run_consumer(spark, "archiver", ["users-east"], src, out, commits, str(tmp_path / "c"), commits=earlier).awaitTermination())
    east = log.filter("topic = 'users-east'").select(POSITION).distinct()
    start = F.when(F.col("partition") < 3, 40).otherwise(0)
    assert rows_of_spark(spark.read.parquet(out).select(POSITION)) == rows_of_spark(east.filter(F.col("offset") >= start))
    moved = spark.read.parquet(commits).groupBy("topic", "partition").agg(F.min("committed_offset").alias("a"), F.max("committed_offset").alias("b"))
    assert rows_of_spark(moved) == rows_of_spark(east.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("a"), (F.max("offset") + 1).alias("b")))
