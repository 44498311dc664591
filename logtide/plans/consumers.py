"""Consumer-side jobs: resuming from committed positions, reading headers,
read-committed isolation over producer transactions, consumer lag, the
outcome of each transaction, an exactly-once transform and a retrying call
to an external system.

Committed positions and log-end offsets are per topic partition, so their
tables are as small as the partition count; joins against them are left to
adaptive execution, which broadcasts them when their measured size is under
the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.columns import header_text
from logtide.operators.ordered import Scan, running
from logtide.sources.logs import EAST, distinct_records, flat_user, only_topics, read_table, users

# The per-record caller runs in Python workers; shipping this module by value
# spares the workers from having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVER = "user-archiver"
TXN_KEY = ["txn_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition), the latest commit: greatest commit time, then greatest offset.

    A commit that moved the position backwards still counts.
    """
    last = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.struct("committed_offset", "commit_time"), F.struct("commit_time", "committed_offset")).alias("c")
    )
    return last.select("group_id", "topic", "partition", F.col("c.committed_offset").alias("committed_offset"),
                       F.col("c.commit_time").alias("last_commit_time"))


def consume_users_incremental(spark: SparkSession, folder: str, group: str = ARCHIVER, topic: str = EAST) -> DataFrame:
    """Records of ``topic`` from the group's committed position per partition, from offset 0 where none exists."""
    commits = read_table(spark, folder, "offset_commits").filter((F.col("group_id") == group) & (F.col("topic") == topic))
    start = latest_commits(commits).select("topic", "partition", F.col("committed_offset").alias("__start"))
    log = only_topics(read_table(spark, folder, "user_log"), topic).join(F.broadcast(start), ["topic", "partition"], "left")
    df = distinct_records(log.filter(F.col("offset") >= F.coalesce(F.col("__start"), F.lit(0))), "key", "value", "timestamp")
    return df.select("topic", "partition", "offset", "key", *flat_user(), "timestamp")


def _messages(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return distinct_records(read_table(spark, folder, "message_log"), *columns)


def read_message_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger message with the UTF-8 text of its last ``id`` and ``message`` headers."""
    df = _messages(spark, folder, "key", "value", "headers")
    return df.select("topic", "partition", "offset", "key", "value",
                     header_text("headers", "id").alias("header_id"), header_text("headers", "message").alias("header_message"))


def read_committed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger records a read-committed consumer sees.

    Per topic partition the stable point is the first offset of a
    transaction without a marker there; records at or after it are held
    back, and records of aborted transactions are hidden.
    """
    markers = read_table(spark, folder, "txn_markers").select(*TXN_KEY, "outcome")
    in_txn = read_table(spark, folder, "message_log").filter(F.col("txn_id").isNotNull()).select(*TXN_KEY, "offset")
    stable = in_txn.join(markers, TXN_KEY, "left_anti").groupBy("topic", "partition").agg(F.min("offset").alias("__stable"))
    # Records outside a transaction have no marker to meet; a key of their own each keeps them from meeting in one task.
    own = F.coalesce("txn_id", -1 - F.col("offset"))
    df = _messages(spark, folder, "key", "value", "txn_id").withColumn("__txn", own)
    df = df.join(markers.withColumnRenamed("txn_id", "__txn"), ["topic", "partition", "__txn"], "left")
    df = df.join(F.broadcast(stable), ["topic", "partition"], "left")
    visible = (F.col("__stable").isNull() | (F.col("offset") < F.col("__stable"))) & (
        F.col("txn_id").isNull() | (F.col("outcome") == "COMMIT")
    )
    return df.filter(visible).select("topic", "partition", "offset", "key", "value", "txn_id")


LOGS_WITH_OFFSETS = ["user_log", "order_log", "message_log", "txn_markers"]


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and topic partition: latest committed position, log-end offset and lag."""
    ends = None
    for name in LOGS_WITH_OFFSETS:
        part = read_table(spark, folder, name).groupBy("topic", "partition").agg(F.max("offset").alias("m"))
        ends = part if ends is None else ends.unionByName(part)
    ends = ends.groupBy("topic", "partition").agg((F.max("m") + 1).alias("end_offset"))
    last = latest_commits(read_table(spark, folder, "offset_commits"))
    out = last.join(ends, ["topic", "partition"], "left").withColumn("end_offset", F.coalesce("end_offset", F.lit(0).cast("long")))
    return out.select("group_id", "topic", "partition", "committed_offset", "last_commit_time", "end_offset",
                      (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def transaction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction found in the ledger: records, topics, partitions, time span, markers and outcome."""
    msgs = _messages(spark, folder, "txn_id", "timestamp").filter(F.col("txn_id").isNotNull())
    per_tp = msgs.groupBy(*TXN_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    markers = read_table(spark, folder, "txn_markers")
    marked = markers.select(*TXN_KEY, F.lit(True).alias("__marked"))
    per_tp = per_tp.join(marked, TXN_KEY, "left")
    per_txn = per_tp.groupBy("txn_id").agg(
        F.sum("n").cast("long").alias("records"),
        F.array_sort(F.collect_set("topic")).alias("topics"),
        F.count(F.lit(1)).alias("partitions"),
        F.min("t0").alias("first_timestamp"),
        F.max("t1").alias("last_timestamp"),
        F.count(F.when(F.col("__marked").isNull(), 1)).alias("missing_markers"),
    )
    per_marker = markers.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("markers"), F.max((F.col("outcome") == "ABORT").cast("int")).alias("__abort")
    )
    out = per_txn.join(per_marker, "txn_id", "left").withColumn("markers", F.coalesce("markers", F.lit(0).cast("long")))
    outcome = F.when(F.col("markers") == 0, F.lit("OPEN")).when(F.col("__abort") == 1, F.lit("ABORT")).otherwise(F.lit("COMMIT"))
    return out.select("txn_id", "records", "topics", "partitions", "first_timestamp", "last_timestamp", "markers",
                      "missing_markers", outcome.alias("outcome"))


def exactly_once_uppercase(spark: SparkSession, folder: str) -> DataFrame:
    """User records with upper-cased names, each carrying its input position.

    As a stream (:func:`logtide.streaming.jobs.run_record_job`), the file sink
    commits each batch's output together with its input offsets in the
    checkpoint, so a failed batch leaves no output and is replayed whole.
    """
    df = users(spark, folder)
    return df.select("topic", "partition", "offset", "key",
                     F.col("value.id").alias("id"), F.upper("value.first_name").alias("first_name"),
                     F.upper("value.last_name").alias("last_name"), F.col("value.nationality").alias("nationality"),
                     F.col("value.birth_date").alias("birth_date"))


def accept_all(record: dict) -> str:
    """An external call that accepts every record and answers with its position."""
    return f"{record['topic']}-{record['partition']}@{record['offset']}"


def call_with_retry(
    call: Callable[[dict], str], max_backoff_s: float = 30.0, sleep: Callable[[float], None] = time.sleep
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A ``mapInPandas`` function calling ``call`` per record in order, retrying a failed record until it succeeds.

    Backoff doubles from 0.1 s up to ``max_backoff_s``; the next record is
    not called before the current one has succeeded.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            attempts, answers = [], []
            for rec in b.to_dict("records"):
                n, wait = 0, 0.1
                while True:
                    n += 1
                    try:
                        answers.append(call(rec))
                        break
                    except Exception:
                        sleep(wait)
                        wait = min(wait * 2, max_backoff_s)
                attempts.append(n)
            yield b.assign(attempts=attempts, response=answers)

    return run


def retrying_external_call(
    spark: SparkSession, folder: str, call: Callable[[dict], str] = accept_all
) -> DataFrame:
    """Each user record handed to an external system in partition order, retried until accepted.

    All records of a topic partition go to one task, which calls them in the
    order of their offsets, so there are as many calls at a time as topic
    partitions.
    """
    df = users(spark, folder, fields=["id"]).select("topic", "partition", "offset", "key")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(parts, "topic", "partition").sortWithinPartitions("topic", "partition", "offset")
    schema = "topic string, partition int, offset long, key string, attempts int, response string"
    return df.mapInPandas(call_with_retry(call), schema)


_M = 'FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_log)'
CONSUME_USERS_INCREMENTAL_SQL = """
WITH s AS (SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS st FROM offset_commits
           WHERE group_id = 'user-archiver' AND topic = 'users-east' GROUP BY ALL),
u AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log WHERE topic = 'users-east')
SELECT u.topic, u."partition", u."offset", u.key, u.value.id AS id, u.value.first_name AS first_name, u.value.last_name AS last_name,
       u.value.nationality AS nationality, u.value.birth_date AS birth_date, u."timestamp"
FROM u LEFT JOIN s USING ("partition") WHERE u."offset" >= coalesce(s.st, 0)
"""
READ_COMMITTED_MESSAGES_SQL = f"""
WITH m AS (SELECT m.*, k.outcome {_M} m LEFT JOIN txn_markers k USING (txn_id, topic, "partition")),
s AS (SELECT topic, "partition", min("offset") AS st FROM m WHERE txn_id IS NOT NULL AND outcome IS NULL GROUP BY ALL)
SELECT topic, "partition", "offset", key, value, txn_id FROM m LEFT JOIN s USING (topic, "partition")
WHERE (s.st IS NULL OR "offset" < s.st) AND (txn_id IS NULL OR outcome = 'COMMIT')
"""
CONSUMER_LAG_SQL = """
WITH c AS (SELECT group_id, topic, "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
                  max(commit_time) AS last_commit_time FROM offset_commits GROUP BY ALL),
o AS (SELECT topic, "partition", "offset" FROM user_log UNION ALL SELECT topic, "partition", "offset" FROM order_log
      UNION ALL SELECT topic, "partition", "offset" FROM message_log UNION ALL SELECT topic, "partition", "offset" FROM txn_markers),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM o GROUP BY ALL)
SELECT group_id, topic, "partition", committed_offset, last_commit_time, coalesce(end_offset, 0) AS end_offset,
       coalesce(end_offset, 0) - committed_offset AS lag
FROM c LEFT JOIN e USING (topic, "partition")
"""
TRANSACTION_OUTCOMES_SQL = f"""
WITH m AS (SELECT * {_M} WHERE txn_id IS NOT NULL),
k AS (SELECT txn_id, count(*) AS markers, bool_or(outcome = 'ABORT') AS ab FROM txn_markers GROUP BY txn_id),
tp AS (SELECT txn_id, topic, "partition", count(*) AS n, min("timestamp") AS t0, max("timestamp") AS t1,
              EXISTS (SELECT 1 FROM txn_markers x WHERE x.txn_id = m.txn_id AND x.topic = m.topic AND x."partition" = m."partition") AS marked
       FROM m GROUP BY ALL)
SELECT tp.txn_id, sum(n)::BIGINT AS records, list_sort(list_distinct(list(topic))) AS topics, count(*) AS partitions,
       min(t0) AS first_timestamp, max(t1) AS last_timestamp, coalesce(any_value(k.markers), 0) AS markers,
       count(*) FILTER (WHERE NOT marked) AS missing_markers,
       CASE WHEN coalesce(any_value(k.markers), 0) = 0 THEN 'OPEN' WHEN any_value(k.ab) THEN 'ABORT' ELSE 'COMMIT' END AS outcome
FROM tp LEFT JOIN k USING (txn_id) GROUP BY tp.txn_id
"""


LOGS_WITH_ARRIVAL = ["user_log", "order_log"]


def consumer_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Lag at every commit: the log-end offset when the commit was made, minus the committed position.

    For each commit on a topic with broker arrival times, the end offset is
    1 plus the greatest offset of that topic partition received at or
    before the commit time (0 when none).  It is a running maximum per topic
    partition over log positions and commits in time order, with log
    positions first at equal times; positions are pre-aggregated per
    arrival instant before the scan.
    """
    pos = None
    for name in LOGS_WITH_ARRIVAL:
        part = read_table(spark, folder, name).groupBy("topic", "partition", F.col("received_at").alias("t")).agg(
            F.max("offset").alias("m")
        )
        pos = part if pos is None else pos.unionByName(part)
    topics = pos.select("topic").distinct()
    commits = read_table(spark, folder, "offset_commits").join(topics, "topic", "left_semi")
    rows = pos.select("topic", "partition", "t", F.lit(0).alias("side"), "m", *[
        F.lit(None).cast(t).alias(c) for c, t in [("group_id", "string"), ("committed_offset", "bigint")]
    ]).unionByName(commits.select(
        "topic", "partition", F.col("commit_time").alias("t"), F.lit(1).alias("side"),
        F.lit(None).cast("bigint").alias("m"), "group_id", "committed_offset",
    ))
    scanned = running(rows, ["topic", "partition"], ["t", "side"], [Scan("__end", "max", F.col("m"))])
    out = scanned.filter(F.col("side") == 1).withColumn("end_offset", F.coalesce(F.col("__end") + 1, F.lit(0).cast("long")))
    return out.select("group_id", "topic", "partition", F.col("t").alias("commit_time"), "committed_offset", "end_offset",
                      (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


CONSUMER_LAG_HISTORY_SQL = """
WITH p AS (SELECT topic, "partition", received_at, "offset" FROM user_log
           UNION ALL SELECT topic, "partition", received_at, "offset" FROM order_log),
e AS (SELECT c.group_id, c.topic, c."partition", c.commit_time, c.committed_offset,
             coalesce((SELECT max(p."offset") + 1 FROM p WHERE p.topic = c.topic AND p."partition" = c."partition"
                        AND p.received_at <= c.commit_time), 0) AS end_offset
      FROM offset_commits c WHERE c.topic IN (SELECT topic FROM p))
SELECT group_id, topic, "partition", commit_time, committed_offset, end_offset, end_offset - committed_offset AS lag FROM e
"""


def retry_attempts_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, retries and the longest run of retries per topic partition of a retrying consumer.

    A call is a retry when the call before it in its topic partition was for
    the same offset and failed.  Call ids give the order; read as
    milliseconds, they split a partition with very many calls into blocks.
    """
    calls = read_table(spark, folder, "external_calls").select("call_id", "topic", "partition", "offset", "succeeded").distinct()
    calls = calls.withColumn("place", F.timestamp_millis("call_id"))
    keys = ["topic", "partition"]
    calls = running(calls, keys, ["place"], [
        Scan("before", "max", F.struct("place", "offset", "succeeded"), inclusive=False), Scan("number", "sum", F.lit(1)),
    ])
    retry = F.coalesce((F.col("before.offset") == F.col("offset")) & ~F.col("before.succeeded"), F.lit(False))
    calls = calls.select(*keys, "place", "number", retry.alias("retry"))
    calls = running(calls, keys, ["place"], [Scan("run_start", "max", F.when(~F.col("retry"), F.col("number")))])
    return calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("retry").alias("retries"),
        F.max(F.col("number") - F.col("run_start")).alias("longest_retry_run"),
    )


RETRY_ATTEMPTS_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM external_calls),
r AS (SELECT *, coalesce(lag("offset") OVER w = "offset" AND NOT lag(succeeded) OVER w, false) AS retry
      FROM c WINDOW w AS (PARTITION BY topic, "partition" ORDER BY call_id)),
g AS (SELECT *, count(*) FILTER (WHERE NOT retry) OVER (PARTITION BY topic, "partition" ORDER BY call_id) AS run FROM r),
n AS (SELECT topic, "partition", run, count(*) AS calls, count(*) FILTER (WHERE retry) AS retries FROM g GROUP BY ALL)
SELECT topic, "partition", sum(calls)::BIGINT AS calls, sum(retries)::BIGINT AS retries, max(retries) AS longest_retry_run
FROM n GROUP BY ALL
"""
