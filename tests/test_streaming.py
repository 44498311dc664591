"""Streaming runs give the batch results and resume from their checkpoints."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from logtide.plans import aggregates, producers, tables, transforms
from logtide.sources.logs import USER_LOG
from logtide.streaming import jobs


def _input(tmp_path):
    folder = tmp_path / "users-in"
    folder.mkdir()
    shutil.copy(f"{data_dir('sf0.001')}/user_log.parquet", folder / "part-0.parquet")
    return str(folder)


def test_record_job_matches_batch_and_resumes(spark, tmp_path):
    src = _input(tmp_path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_record_job(spark, "uppercase_names", src, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    exp = transforms.uppercase_names(spark, data_dir("sf0.001"))
    assert rows_of_spark(got.select(*exp.columns)) == rows_of_spark(exp)
    jobs.run_record_job(spark, "uppercase_names", src, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == exp.count()


def test_count_changelog_ends_at_batch_counts(spark, tmp_path):
    src = _input(tmp_path)
    out = str(tmp_path / "counts")
    jobs.run_nationality_counts(spark, src, out, str(tmp_path / "ckpt")).awaitTermination()
    last = spark.read.parquet(out).groupBy("nationality").agg(F.max("user_count").alias("user_count"))
    exp = aggregates.count_users_by_nationality(spark, data_dir("sf0.001"))
    assert rows_of_spark(last.select(*exp.columns)) == rows_of_spark(exp)


def test_guarded_processor_stream_stops_on_untolerated_error(spark, tmp_path):
    src = _input(tmp_path)
    q = jobs.run_guarded_processor(spark, src, str(tmp_path / "fwd"), str(tmp_path / "metrics"), str(tmp_path / "ckpt"))
    with pytest.raises(Exception, match="untolerated processing error"):
        q.awaitTermination()


def test_tumbling_lists_stream_emits_closed_windows_whole(spark, tmp_path):
    src = _input(tmp_path)
    out = str(tmp_path / "windows")
    jobs.run_window_lists(spark, src, out, str(tmp_path / "ckpt")).awaitTermination()
    got = spark.read.parquet(out)
    # A single batch drops nothing, so each emitted window holds all its records, in arrival order.
    recs = spark.read.parquet(src).dropDuplicates(["topic", "partition", "offset"]).filter("value.last_name IS NOT NULL")
    exp = recs.groupBy(F.window("timestamp", "5 minutes").alias("w"), F.col("value.last_name").alias("last_name")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.struct("received_at", "topic", "partition", "offset").alias("o"), F.col("value.id").alias("id")))),
            lambda x: x["id"],
        ).alias("ids")
    ).select("last_name", F.col("w.start").alias("window_start"), "ids")
    emitted = got.select("last_name", "window_start", F.transform("users", lambda u: u["id"]).alias("ids"))
    assert emitted.count() > 0
    assert emitted.exceptAll(exp).count() == 0


def test_interval_join_stream_matches_pairs_of_one_batch(spark, tmp_path):
    src = _input(tmp_path)
    out = str(tmp_path / "pairs")
    jobs.run_interval_join(spark, src, out, str(tmp_path / "ckpt")).awaitTermination()
    got = spark.read.parquet(out).select("left_partition", "left_offset", "right_partition", "right_offset")
    recs = spark.read.parquet(src).dropDuplicates(["topic", "partition", "offset"]).filter("value.last_name IS NOT NULL")
    l = recs.filter("topic = 'users-east'").alias("l")
    r = recs.filter("topic = 'users-west'").alias("r")
    cond = (F.col("l.value.last_name") == F.col("r.value.last_name")) & (
        F.abs(F.unix_millis("l.timestamp") - F.unix_millis("r.timestamp")) <= 300_000
    )
    exp = l.join(r, cond).select(
        F.col("l.partition").alias("left_partition"), F.col("l.offset").alias("left_offset"),
        F.col("r.partition").alias("right_partition"), F.col("r.offset").alias("right_offset"),
    )
    assert rows_of_spark(got) == rows_of_spark(exp)


def test_record_job_resumes_with_new_files_only(spark, tmp_path):
    src = tmp_path / "users-split"
    src.mkdir()
    full = spark.read.parquet(f"{data_dir('sf0.001')}/user_log.parquet")
    split = full.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    full.filter(F.col("received_at") < split).coalesce(1).write.parquet(str(src / "in"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_record_job(spark, "uppercase_names", str(src / "in"), out, ckpt, max_files=1).awaitTermination()
    first = spark.read.parquet(out).count()
    # Later arrivals land as a second file in the same input folder.
    full.filter(F.col("received_at") >= split).coalesce(1).write.mode("append").parquet(str(src / "in"))
    jobs.run_record_job(spark, "uppercase_names", str(src / "in"), out, ckpt, max_files=1).awaitTermination()
    got = spark.read.parquet(out)
    exp = transforms.uppercase_names(spark, data_dir("sf0.001"))
    assert 0 < first < got.count()
    assert rows_of_spark(got.select(*exp.columns)) == rows_of_spark(exp)


def test_print_stream_writes_one_line_per_east_record(spark, tmp_path):
    src = _input(tmp_path)
    text = str(tmp_path / "lines")
    for q in jobs.run_print_users(spark, src, text, str(tmp_path / "ckpt")):
        q.awaitTermination()
    lines = spark.read.text(text)
    east = transforms.print_users(spark, data_dir("sf0.001")).filter("topic = 'users-east'")
    assert rows_of_spark(lines.withColumnRenamed("value", "line")) == rows_of_spark(east.select("line"))


def test_foreach_stream_runs_the_action_once_per_record(spark, tmp_path):
    src = _input(tmp_path)
    calls = spark.sparkContext.accumulator(0)

    def action(row):
        calls.add(1)

    jobs.run_foreach_users(spark, src, action, str(tmp_path / "ckpt")).awaitTermination()
    assert calls.value == transforms.foreach_users(spark, data_dir("sf0.001")).count()


def test_latest_table_stream_matches_batch_after_two_rounds(spark, tmp_path):
    full = spark.read.parquet(f"{data_dir('sf0.001')}/user_log.parquet")
    split = full.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "changes"), str(tmp_path / "ckpt")
    for cond in (F.col("received_at") < split, F.col("received_at") >= split):
        full.filter(cond).coalesce(1).write.mode("append").parquet(src)
        jobs.run_latest_by_key(spark, src, out, ckpt).awaitTermination()
    table = jobs.read_latest_table(spark, out).select(
        "key", "topic", "partition", "offset", *[F.col(f"value.{f}").alias(f) for f in ("id", "first_name", "last_name", "nationality", "birth_date")]
    )
    exp = tables.latest_user_by_key(spark, data_dir("sf0.001"))
    assert rows_of_spark(table.select(*exp.columns)) == rows_of_spark(exp)


def _late_user(topic, offset, minute, hour=1):
    """A made-up record whose producer and arrival times are the given minute of one day."""
    from datetime import datetime

    at = datetime(2026, 3, 2, hour, minute)
    return (topic, 0, offset, str(offset), (offset, "Ada", "Fox", "FR", None, None), at, at, None)


def _rounds(spark, tmp_path, run, rounds, out):
    """Feed each round's records as a later file and run the job again on the same checkpoint."""
    from logtide.sources.logs import USER_LOG

    src = str(tmp_path / "late-in")
    for rows in rounds:
        spark.createDataFrame(rows, USER_LOG).coalesce(1).write.mode("append").parquet(src)
        run(src, out, str(tmp_path / "late-ckpt")).awaitTermination()
    return spark.read.parquet(out)


def test_record_that_arrives_hours_late_is_written_once(spark, tmp_path):
    early, late = _late_user("users-east", 1, 0, hour=6), _late_user("users-east", 2, 0, hour=11)
    run = lambda *paths: jobs.run_record_job(spark, "uppercase_names", *paths)
    got = _rounds(spark, tmp_path, run, [[late], [early], [late]], str(tmp_path / "out"))
    assert sorted(r["offset"] for r in got.collect()) == [1, 2]


def test_window_takes_late_record_until_grace_ends(spark, tmp_path):
    rounds = [[_late_user("users-east", 1, 0), _late_user("users-east", 2, 4)], [_late_user("users-east", 3, 2)], [_late_user("users-east", 4, 30)], [_late_user("users-east", 5, 31)]]
    run = lambda *paths: jobs.run_window_lists(spark, *paths)
    first = _rounds(spark, tmp_path, run, rounds, str(tmp_path / "out")).orderBy("window_start").first()
    assert sorted(u["id"] for u in first["users"]) == [1, 2, 3]


def test_interval_join_pairs_record_that_arrives_in_a_later_round(spark, tmp_path):
    rounds = [[_late_user("users-east", 1, 4)], [_late_user("users-west", 2, 2)]]
    run = lambda *paths: jobs.run_interval_join(spark, *paths)
    got = _rounds(spark, tmp_path, run, rounds, str(tmp_path / "out"))
    assert [(r["left_offset"], r["right_offset"]) for r in got.collect()] == [(1, 2)]


def _in_two_rounds(spark, tmp_path, table, run):
    """Run a job on the earlier half of a table, then on the same checkpoint once the rest has arrived."""
    full = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
    split = full.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    src = str(tmp_path / "in")
    for cond in (F.col("received_at") >= split, F.col("received_at") < split):
        full.filter(cond).coalesce(1).write.mode("append").parquet(src)
        started = run(src)
        for query in started if isinstance(started, tuple) else (started,):
            query.awaitTermination()


@pytest.mark.parametrize("how,alone", [("left_outer", {(9, None)}), ("full_outer", {(9, None), (None, 3)})])
def test_outer_interval_join_gives_records_without_partner_once_it_can_not_arrive(spark, tmp_path, how, alone):
    """Made-up records: one pair, one record of each side that stays alone, and later ones that move stream time on."""
    rounds = [
        [_late_user("users-east", 1, 4), _late_user("users-west", 2, 6), _late_user("users-east", 9, 30)], [_late_user("users-west", 3, 50)],
        [_late_user("users-west", 4, 0, hour=5)], [_late_user("users-west", 5, 1, hour=5)],
    ]
    run = lambda *paths: jobs.run_interval_join(spark, *paths, how=how)
    got = _rounds(spark, tmp_path, run, rounds, str(tmp_path / "out"))
    assert {(r["left_offset"], r["right_offset"]) for r in got.collect()} == {(1, 2)} | alone


def _halves(spark, tmp_path, table):
    """A log as two files; the one with the later records is read first."""
    src = str(tmp_path / table)
    log = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
    middle = log.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    log.filter(F.col("timestamp") >= middle).coalesce(1).write.parquet(src)
    return src, log.filter(F.col("timestamp") < middle).coalesce(1)


@pytest.mark.parametrize("name", list(jobs.AGGREGATE_JOBS))
def test_aggregate_streams_end_at_the_batch_result(spark, tmp_path, name):
    src, rest = _halves(spark, tmp_path, "user_log")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_aggregate_job(spark, name, src, out, ckpt).awaitTermination()
    rest.write.mode("append").parquet(src)
    jobs.run_aggregate_job(spark, name, src, out, ckpt).awaitTermination()
    exp = getattr(aggregates, name)(spark, data_dir("sf0.001"))
    changes = spark.read.parquet(out)
    last = changes.groupBy(exp.columns[0]).agg(F.max_by(F.struct(*exp.columns[1:]), "batch_id").alias("l"))
    assert rows_of_spark(last.select(exp.columns[0], "l.*")) == rows_of_spark(exp)


@pytest.mark.parametrize("name, table", [("atomic_publish_orders", "order_log")])
def test_published_topics_hold_every_record_once_after_a_restart(spark, tmp_path, name, table):
    src, rest = _halves(spark, tmp_path, table)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_record_job(spark, name, src, out, ckpt).awaitTermination()
    rest.write.mode("append").parquet(src)
    for _ in range(2):
        jobs.run_record_job(spark, name, src, out, ckpt).awaitTermination()
    exp = getattr(producers, name)(spark, data_dir("sf0.001"))
    assert rows_of_spark(spark.read.parquet(out).select(exp.columns)) == rows_of_spark(exp)


def test_overlapping_windows_list_a_record_in_each(spark, tmp_path):
    """Made-up users; the last record only closes the windows of the others."""
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(0, "01:03:00", "Moss"), (1, "01:04:30", "Moss"), (2, "02:00:00", "Reed")]
    made = spark.createDataFrame(rows, "offset long, at string, name string")
    value = F.from_json(F.to_json(F.struct(F.col("offset").alias("id"), F.col("name").alias("last_name"))), USER_LOG["value"].dataType)
    at = F.to_timestamp(F.concat(F.lit("2026-03-02 "), "at"))
    known = {"topic": F.lit("users-east"), "partition": F.lit(0), "offset": F.col("offset"), "value": value, "timestamp": at, "received_at": at}
    made.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in USER_LOG]).write.parquet(src)
    jobs.run_window_lists(spark, src, out, str(tmp_path / "ckpt"), advance="2 minutes").awaitTermination()
    got = spark.read.parquet(out).select(F.date_format("window_start", "HH:mm"), F.transform("users", lambda u: u["id"])).collect()
    assert sorted(map(tuple, got)) == [("01:00", [0, 1]), ("01:02", [0, 1]), ("01:04", [1])]
