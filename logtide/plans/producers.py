"""Producer-side jobs: typed and run-time-schema JSON payloads, appended
headers, transactional publishing to two topics and plain appends of the
ledger, plus the sink that writes records to a topic folder.

Each job is a narrow projection of the distinct input records; only the
topic-folder sink shuffles, to give every key one output partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.columns import append_headers, json_object, millis
from logtide.sources.logs import distinct_records, read_table, users

TYPED_USER_FIELDS = [
    ("id", "id"),
    ("firstName", "first_name"),
    ("lastName", "last_name"),
    ("nationality", "nationality"),
    ("birthDate", "birth_date"),
]
"""(JSON field, user column) of the published user schema, in order."""

GENERIC_SCHEMA = [("id", "id"), ("firstName", "first_name"), ("lastName", "last_name")]
ORDER_TOPICS = ["orders-accepted", "orders-audit"]


def user_payload(fields: list[tuple[str, str]], value: str = "value") -> Column:
    """UTF-8 compact JSON of the listed user fields; timestamps as epoch milliseconds; null for a tombstone."""
    v = F.col(value)
    cols = [(name, millis(v[src]) if src == "birth_date" else v[src]) for name, src in fields]
    return F.when(v.isNotNull(), json_object(cols).cast("binary"))


def publish_typed_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every user record as a keyed JSON payload under the fixed user schema."""
    df = users(spark, folder)
    return df.select("topic", "partition", "offset", "key", user_payload(TYPED_USER_FIELDS).alias("payload"))


def publish_generic_users(spark: SparkSession, folder: str, schema: list[tuple[str, str]] | None = None) -> DataFrame:
    """User records (tombstones left out) as JSON payloads of a schema given at run time."""
    schema = schema or GENERIC_SCHEMA
    df = users(spark, folder, full="biography" in (source for _, source in schema)).filter(F.col("value").isNotNull())
    return df.select("topic", "partition", "offset", "key", user_payload(schema).alias("payload"))


def _ledger(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return distinct_records(read_table(spark, folder, "message_log"), "key", "value", *columns)


def with_message_headers(records: DataFrame) -> DataFrame:
    """Messages with headers ``id`` (the key) and ``message`` (the text) appended."""
    return records.withColumn("headers", append_headers("headers", [("id", F.col("key")), ("message", F.col("value"))]))


def publish_with_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger messages with their key and text among their headers."""
    return with_message_headers(_ledger(spark, folder, "headers")).select("topic", "partition", "offset", "key", "value", "headers")


def ledger_records(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset", "key", "value", "timestamp")


def publish_ledger_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger record, tombstones included, as appended to the output topic of the same name."""
    return ledger_records(_ledger(spark, folder, "timestamp"))


def committed_orders(records: DataFrame) -> DataFrame:
    """One row per output topic for each order; orders whose id is divisible by 3 abort and have none."""
    df = records.filter(F.col("value").isNotNull() & F.col("value.id").isNotNull())
    committed = df.filter(F.col("value.id") % 3 != 0)
    out = committed.select(F.explode(F.array(*[F.lit(t) for t in ORDER_TOPICS])).alias("out_topic"),
                           F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                           "key", F.col("value.id").alias("order_id"))
    return out


def atomic_publish_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What a read-committed reader sees after each order is published to two topics in one transaction.

    Orders whose id is divisible by 3 abort, so neither of their records is
    visible; the others show one row per output topic.
    """
    return committed_orders(distinct_records(read_table(spark, folder, "order_log", fields=["id"]), "key", "value"))


def key_partition(key: Column, partitions: int, fallback: Column) -> Column:
    """Output partition of a record: a hash of a non-null key, else ``fallback`` (kept within range)."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions))).otherwise(F.pmod(fallback, F.lit(partitions))).cast("int")


def write_topic_folder(df: DataFrame, path: str, partitions: int, mode: str = "append") -> None:
    """Append records to a topic folder: one sub-folder per topic and output partition.

    All records of a non-null key land in one output partition.  Records are
    shuffled by output partition so each task writes few files.
    """
    out = df.withColumn("out_partition", key_partition(F.col("key"), partitions, F.col("partition")))
    out = out.repartition("topic", "out_partition")
    out.write.mode(mode).partitionBy("topic", "out_partition").parquet(path)


_U = 'FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log)'
_L = 'FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM message_log)'
PUBLISH_TYPED_USERS_SQL = f"""
SELECT topic, "partition", "offset", key,
       CASE WHEN value IS NOT NULL THEN encode(to_json({{'id': value.id, 'firstName': value.first_name, 'lastName': value.last_name,
            'nationality': value.nationality, 'birthDate': epoch_ms(value.birth_date)}})::VARCHAR) END AS payload
{_U}
"""
PUBLISH_GENERIC_USERS_SQL = f"""
SELECT topic, "partition", "offset", key,
       encode(to_json({{'id': value.id, 'firstName': value.first_name, 'lastName': value.last_name}})::VARCHAR) AS payload
{_U} WHERE value IS NOT NULL
"""
PUBLISH_LEDGER_MESSAGES_SQL = f'SELECT topic, "partition", "offset", key, value, "timestamp" {_L}'
PUBLISH_WITH_HEADERS_SQL = f"""
SELECT topic, "partition", "offset", key, value,
       list_concat(coalesce(headers, []), [{{'key': 'id', 'value': encode(key)}}, {{'key': 'message', 'value': encode(value)}}]) AS headers
{_L}
"""
ATOMIC_PUBLISH_ORDERS_SQL = """
SELECT t.out_topic, o."partition" AS source_partition, o."offset" AS source_offset, o.key, o.value.id AS order_id
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log) o,
     (VALUES ('orders-accepted'), ('orders-audit')) t(out_topic)
WHERE o.value IS NOT NULL AND o.value.id IS NOT NULL AND o.value.id % 3 <> 0
"""
