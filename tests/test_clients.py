"""Consumer and producer jobs against record-by-record models."""

from __future__ import annotations

import json

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from logtide.plans import consumers, producers


def _last_header(headers, name):
    if headers is None:
        return ""
    found = [h for h in headers if h["key"] == name]
    if not found:
        return ""
    v = found[-1]["value"]
    return None if v is None else bytes(v).decode("utf-8", "replace")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_header_text_matches_model(spark, scale):
    folder = data_dir(scale)
    rows = duckdb.connect().execute(f"""SELECT topic, "partition", "offset", headers
        FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM '{folder}/message_log.parquet')""").fetchall()
    exp = {(t, p, o, _last_header(h, "id"), _last_header(h, "message")) for t, p, o, h in rows}
    got = {(r[0], r[1], r[2], r[5], r[6]) for r in consumers.read_message_headers(spark, folder).collect()}
    assert got == exp


def test_typed_payload_decodes_to_the_user(spark):
    folder = data_dir("odd")
    for r in producers.publish_typed_users(spark, folder).limit(500).collect():
        if r["payload"] is not None:
            obj = json.loads(bytes(r["payload"]).decode("utf-8"))
            assert list(obj) == ["id", "firstName", "lastName", "nationality", "birthDate"]


def test_retry_repeats_a_failed_record_until_it_succeeds():
    tries: dict[int, int] = {}

    def flaky(rec):
        tries[rec["offset"]] = tries.get(rec["offset"], 0) + 1
        if rec["offset"] == 1 and tries[1] < 3:
            raise ConnectionError("made-up outage for the test")
        return str(rec["offset"])

    run = consumers.call_with_retry(flaky, sleep=lambda s: None)
    batch = pd.DataFrame({"topic": ["t"] * 3, "partition": [0] * 3, "offset": [0, 1, 2], "key": ["a", "b", None]})
    out = pd.concat(run(iter([batch])))
    assert out["attempts"].tolist() == [1, 3, 1]
    assert out["response"].tolist() == ["0", "1", "2"]


def test_retrying_call_covers_every_record_once(spark):
    folder = data_dir("sf0.001")
    out = consumers.retrying_external_call(spark, folder)
    n = duckdb.connect().execute(
        f"""SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM '{folder}/user_log.parquet')"""
    ).fetchone()[0]
    assert out.count() == n == out.select("topic", "partition", "offset").distinct().count()


def test_topic_folder_keeps_each_key_in_one_partition(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = str(tmp_path / "ledger-out")
    producers.write_topic_folder(producers.publish_ledger_messages(spark, folder), out, partitions=4)
    back = spark.read.parquet(out)
    assert back.count() == producers.publish_ledger_messages(spark, folder).count()
    per_key = back.filter("key IS NOT NULL").groupBy("topic", "key").agg(F.count_distinct("out_partition").alias("n"))
    assert per_key.filter("n > 1").count() == 0
