"""Table jobs: latest values, compaction, retry removal, version and retained
history, and the output of stream-time timers (snapshots and purges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.columns import MINUTE_MS, bucket, millis
from logtide.operators.lineage import materialize
from logtide.operators.ordered import stream_time
from logtide.operators.tables import latest_by_key, purged_at_ticks, snapshot_counts, ticks, version_history
from logtide.sources.logs import ARRIVAL, distinct_records, flat_user, read_table, users

USER_FIELDS = ["id", "first_name", "last_name", "nationality", "birth_date"]


def _keyed_users(spark: SparkSession, folder: str) -> DataFrame:
    return users(spark, folder).filter(F.col("key").isNotNull())


def _latest_users(spark: SparkSession, folder: str, with_ts: bool) -> DataFrame:
    payload = F.struct("value", "topic", "partition", "offset", "timestamp")
    out = latest_by_key(_keyed_users(spark, folder), ["key"], ARRIVAL, payload)
    cols = [
        "key",
        F.col("latest.topic").alias("topic"),
        F.col("latest.partition").alias("partition"),
        F.col("latest.offset").alias("offset"),
        *[F.col(f"latest.value.{f}").alias(f) for f in USER_FIELDS],
    ]
    if with_ts:
        cols.append(F.col("latest.timestamp").alias("value_timestamp"))
    return out.select(*cols)


def latest_user_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The last user value written per key; a tombstone deletes the key."""
    return _latest_users(spark, folder, with_ts=False)


_LATEST = """
WITH u AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log WHERE key IS NOT NULL),
l AS (SELECT key, arg_max({'topic': topic, 'partition': "partition", 'offset': "offset", 'value': value, 'ts': "timestamp"},
                          (received_at, topic, "partition", "offset")) AS r FROM u GROUP BY key)
SELECT key, r.topic AS topic, r.partition AS "partition", r.offset AS "offset", r.value.id AS id,
       r.value.first_name AS first_name, r.value.last_name AS last_name, r.value.nationality AS nationality,
       r.value.birth_date AS birth_date__TS__
FROM l WHERE r.value IS NOT NULL
"""

LATEST_USER_BY_KEY_SQL = _LATEST.replace("__TS__", "")


def latest_user_with_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`latest_user_by_key`, with the deciding record's timestamp."""
    return _latest_users(spark, folder, with_ts=True)


LATEST_USER_WITH_TIMESTAMP_SQL = _LATEST.replace("__TS__", ", r.ts AS value_timestamp")


def compact_user_log(spark: SparkSession, folder: str) -> DataFrame:
    """The user topics compacted: the latest record per key in each partition, tombstoned keys removed."""
    df = _keyed_users(spark, folder)
    out = latest_by_key(df, ["topic", "partition", "key"], ["offset"], F.struct("offset", "value", "timestamp"))
    return out.select(
        "topic",
        "partition",
        F.col("latest.offset").alias("offset"),
        "key",
        *[F.col(f"latest.value.{f}").alias(f) for f in USER_FIELDS],
        F.col("latest.timestamp").alias("timestamp"),
    )


COMPACT_USER_LOG_SQL = """
WITH u AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log WHERE key IS NOT NULL),
l AS (SELECT topic, "partition", key, arg_max({'offset': "offset", 'value': value, 'ts': "timestamp"}, "offset") AS r
      FROM u GROUP BY ALL)
SELECT topic, "partition", r.offset AS "offset", key, r.value.id AS id, r.value.first_name AS first_name,
       r.value.last_name AS last_name, r.value.nationality AS nationality, r.value.birth_date AS birth_date,
       r.ts AS "timestamp"
FROM l WHERE r.value IS NOT NULL
"""


def dedupe_retried_records(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries removed: the lowest offset of each group of equal (key, value, timestamp) records.

    Values compare in every field, biography included.
    """
    df = users(spark, folder, full=True)
    out = df.groupBy("topic", "partition", "key", "timestamp", "value").agg(
        F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies")
    )
    return out.select("topic", "partition", "offset", "key", F.col("value.id").alias("id"), "timestamp", "copies")


DEDUPE_RETRIED_RECORDS_SQL = """
SELECT topic, "partition", min("offset") AS "offset", key, any_value(value.id) AS id, "timestamp", count(*) AS copies
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log)
GROUP BY topic, "partition", key, "timestamp", value
"""


def country_table(spark: SparkSession, folder: str) -> DataFrame:
    """The country changelog as a table: last arrival per key wins, a null value deletes."""
    df = distinct_records(read_table(spark, folder, "country_log"), "key", "value", "timestamp", "received_at")
    out = latest_by_key(df, ["key"], ["received_at", "offset"], F.struct("offset", "value"))
    return out.select(
        "key", F.col("latest.offset").alias("offset"), *[F.col(f"latest.value.{f}").alias(f) for f in ("code", "name", "capital", "official_language")]
    )


COUNTRY_TABLE_SQL = """
WITH c AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM country_log),
l AS (SELECT key, arg_max({'offset': "offset", 'value': value}, (received_at, "offset")) AS r FROM c GROUP BY key)
SELECT key, r.offset AS "offset", r.value.code AS code, r.value.name AS name, r.value.capital AS capital,
       r.value.official_language AS official_language
FROM l WHERE r.value IS NOT NULL
"""


def user_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """User versions per key, each valid from its arrival until the next change or deletion."""
    # A new version is any change of the stored value, biography included.
    keyed = users(spark, folder, full=True).filter(F.col("key").isNotNull())
    out = version_history(keyed, "key", ARRIVAL)
    return out.select("key", "topic", "partition", "offset", "valid_from", "valid_to", *flat_user())


USER_VERSION_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log WHERE key IS NOT NULL),
p AS (SELECT *, lag(value) OVER w AS pv, row_number() OVER w AS rn FROM u
      WINDOW w AS (PARTITION BY key ORDER BY received_at, topic, "partition", "offset")),
e AS (SELECT *, value IS NOT NULL AND (rn = 1 OR pv IS NULL OR pv IS DISTINCT FROM value) AS st FROM p),
f AS (SELECT *, lead(received_at) OVER (PARTITION BY key ORDER BY received_at, topic, "partition", "offset") AS nx
      FROM e WHERE st OR value IS NULL)
SELECT key, topic, "partition", "offset", received_at AS valid_from, nx AS valid_to, value.id AS id,
       value.first_name AS first_name, value.last_name AS last_name, value.nationality AS nationality,
       value.birth_date AS birth_date
FROM f WHERE st
"""

RETENTION_MS = 10 * MINUTE_MS
ENTRY_MS = 5 * MINUTE_MS


def _history(spark: SparkSession, folder: str) -> DataFrame:
    df = _keyed_users(spark, folder)
    # The newest timestamp of the log, records without a key included, as a scalar subquery: no join needed.
    final = read_table(spark, folder, "user_log").agg(F.max("timestamp")).scalar()
    kept = df.filter(millis("timestamp") > millis(final) - F.lit(RETENTION_MS))
    out = latest_by_key(kept, ["key", "timestamp"], ARRIVAL, F.struct("value", "topic", "partition", "offset"))
    return out.select(
        "key",
        F.col("timestamp").alias("window_start"),
        F.timestamp_millis(millis("timestamp") + F.lit(ENTRY_MS)).alias("window_end"),
        F.col("latest.topic").alias("topic"),
        F.col("latest.partition").alias("partition"),
        F.col("latest.offset").alias("offset"),
        *[F.col(f"latest.value.{f}").alias(f) for f in USER_FIELDS],
        F.col("timestamp").alias("value_timestamp"),
    )


def user_history_window(spark: SparkSession, folder: str) -> DataFrame:
    """The retained user history after the whole input: one value per key and timestamp, 10-minute retention."""
    return _history(spark, folder).drop("value_timestamp")


_HISTORY = """
WITH u AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log WHERE key IS NOT NULL),
r AS (SELECT * FROM u WHERE "timestamp" > (SELECT max("timestamp") FROM user_log) - INTERVAL 10 MINUTE),
l AS (SELECT key, "timestamp", arg_max({'topic': topic, 'partition': "partition", 'offset': "offset", 'value': value},
                                       (received_at, topic, "partition", "offset")) AS x FROM r GROUP BY ALL)
SELECT key, "timestamp" AS window_start, "timestamp" + INTERVAL 5 MINUTE AS window_end, __COLS__
FROM l WHERE x.value IS NOT NULL
"""
_POS = 'x.topic AS topic, x.partition AS "partition", x.offset AS "offset"'
_VAL = "x.value.id AS id, x.value.first_name AS first_name, x.value.last_name AS last_name, x.value.nationality AS nationality, x.value.birth_date AS birth_date"

USER_HISTORY_WINDOW_SQL = _HISTORY.replace("__COLS__", f"{_POS}, {_VAL}")


def user_history_window_timestamped(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`user_history_window`, each entry with its value's timestamp."""
    return _history(spark, folder).select(
        "key", "window_start", "window_end", *USER_FIELDS, "value_timestamp", "topic", "partition", "offset"
    )


USER_HISTORY_WINDOW_TIMESTAMPED_SQL = _HISTORY.replace("__COLS__", f'{_VAL}, "timestamp" AS value_timestamp, {_POS}')

TICK_MS = MINUTE_MS
RESET_MS = 2 * MINUTE_MS


def _ticked(spark: SparkSession, folder: str):
    df = materialize(stream_time(users(spark, folder, fields=["nationality"]), before="st_before"))
    return ticks(df, "stream_time", "st_before", TICK_MS)


def periodic_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every nationality's running count after the first record and then once per minute of stream time."""
    recs, table = _ticked(spark, folder)
    recs = recs.withColumn("nationality", F.col("value.nationality"))
    counted = F.col("value").isNotNull() & F.col("nationality").isNotNull()
    snap = snapshot_counts(recs, table, "nationality", counted)
    return snap.select("tick_time", "nationality", F.col("count").alias("user_count"))


def nationality_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`periodic_snapshot`, with every count reset to 0 each 2 minutes of wall-clock time."""
    recs, table = _ticked(spark, folder)
    recs = recs.withColumn("nationality", F.col("value.nationality"))
    counted = F.col("value").isNotNull() & F.col("nationality").isNotNull()
    snap = snapshot_counts(recs, table, "nationality", counted, period=bucket("received_at", RESET_MS))
    return snap.select("tick_time", "nationality", F.col("count").alias("user_count"))


def purge_latest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Keys purged at each minute tick of stream time, and those still held at the end."""
    recs, _ = _ticked(spark, folder)
    recs = recs.filter(F.col("key").isNotNull())
    out = purged_at_ticks(recs, "key", ARRIVAL, F.struct("topic", "partition", "offset"))
    return out.select("key", "purged_at", F.col("last.topic").alias("topic"), F.col("last.partition").alias("partition"), F.col("last.offset").alias("offset"))
