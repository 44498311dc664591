"""Topic logs stored as Parquet tables.

Each log table is an export of one or more topics: one row per stored record,
carrying the record's position (topic, partition, offset), key, value,
producer timestamp, optional broker arrival time and headers.  The column
names follow Spark's Kafka source, so a job written against a Parquet log
runs unchanged against ``spark.readStream.format("kafka")`` once the value
has been decoded.

Schemas are declared, never inferred: every reader passes an explicit
``StructType``, which also lets Parquet prune nested value fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HEADER = StructType([StructField("key", StringType()), StructField("value", BinaryType())])
HEADERS = ArrayType(HEADER)

USER = StructType(
    [
        StructField("id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("nationality", StringType()),
        StructField("birth_date", TimestampType()),
        StructField("biography", StringType()),
    ]
)

USER_LEAN = StructType([f for f in USER.fields if f.name != "biography"])
"""The user value without its biography, a free text that may exceed a megabyte."""

ORDER = StructType(
    [
        StructField("id", LongType()),
        StructField("items", ArrayType(StringType())),
        StructField("total_amount", DoubleType()),
        StructField("customer_id", LongType()),
    ]
)

COUNTRY = StructType(
    [
        StructField("code", StringType()),
        StructField("name", StringType()),
        StructField("capital", StringType()),
        StructField("official_language", StringType()),
    ]
)


def envelope(value_type, received_at: bool = True, extra: list[StructField] | None = None) -> StructType:
    """The record envelope around a value of ``value_type``."""
    fields = [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", value_type),
        StructField("timestamp", TimestampType()),
    ]
    if received_at:
        fields.append(StructField("received_at", TimestampType()))
    fields.extend(extra or [])
    fields.append(StructField("headers", HEADERS))
    return StructType(fields)


USER_LOG = envelope(USER)
ORDER_LOG = envelope(ORDER)
USER_PAYLOADS = envelope(BinaryType())
COUNTRY_LOG = envelope(COUNTRY)
MESSAGE_LOG = envelope(StringType(), received_at=False, extra=[StructField("txn_id", LongType())])

TXN_MARKERS = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("outcome", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)

OFFSET_COMMITS = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("metadata", StringType()),
        StructField("commit_time", TimestampType()),
    ]
)

EXTERNAL_CALLS = StructType(
    [
        StructField("call_id", LongType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("called_at", TimestampType()),
        StructField("duration_ms", LongType()),
        StructField("succeeded", BooleanType()),
    ]
)

LEAN_SCHEMAS: dict[str, StructType] = {"user_log": envelope(USER_LEAN), "checked_user_log": envelope(USER_LEAN)}
"""Read schemas that leave out large fields few jobs use.

Position de-duplication keeps whole values, which stops Parquet's nested
column pruning; reading without the field keeps it off the scan.
"""

SCHEMAS: dict[str, StructType] = {
    "user_log": USER_LOG,
    "checked_user_log": USER_LOG,
    "order_log": ORDER_LOG,
    "user_payloads": USER_PAYLOADS,
    "checked_user_payloads": USER_PAYLOADS,
    "country_log": COUNTRY_LOG,
    "message_log": MESSAGE_LOG,
    "txn_markers": TXN_MARKERS,
    "offset_commits": OFFSET_COMMITS,
    "external_calls": EXTERNAL_CALLS,
}

POSITION = ["topic", "partition", "offset"]
"""A record's identity: rows equal in these columns are copies of one record."""

ARRIVAL = ["received_at", "topic", "partition", "offset"]
"""Arrival order of a log with broker time: broker time, then position."""

EAST = "users-east"
WEST = "users-west"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def value_fields_schema(name: str, fields: list[str]) -> StructType:
    """A log's schema with only the named fields of its struct value.

    The position de-duplication carries whole values through its shuffle,
    which stops Parquet's nested pruning; reading only the fields a job uses
    keeps the rest off both the scan and the shuffle.  A tombstone still
    reads as a null value.
    """
    schema = SCHEMAS[name]
    value = StructType([f for f in schema["value"].dataType.fields if f.name in fields])
    return StructType([StructField("value", value) if f.name == "value" else f for f in schema.fields])


def read_table(
    spark: SparkSession, folder: str, name: str, full: bool = False, fields: list[str] | None = None
) -> DataFrame:
    """Read one log table from ``folder`` with its declared schema.

    Unless ``full``, large fields listed in :data:`LEAN_SCHEMAS` are not
    read; ``fields`` keeps only the named fields of the value.
    """
    if fields:
        schema = value_fields_schema(name, fields)
    else:
        schema = SCHEMAS[name] if full else LEAN_SCHEMAS.get(name, SCHEMAS[name])
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a log stored at ``path`` (a file or a folder of Parquet files)."""
    return spark.read.schema(schema).parquet(path)


def read_log_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet log files as a stream, with its declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap: str, topics: list[str], **options: str) -> DataFrame:
    """Subscribe to Kafka topics with Spark's Kafka source, where its connector is installed.

    The result has the same envelope columns as a Parquet log; ``value`` is
    binary and is decoded with :mod:`logtide.sources.payloads`.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().withColumn("key", F.col("key").cast("string"))


def distinct_records(df: DataFrame, *columns: str) -> DataFrame:
    """One row per record position, with only the named ``columns`` beside the position if any are named.

    Rows equal in (topic, partition, offset) are exact copies, so keeping any
    one of them is exact, and so is dropping rows equal in every column.  In
    batch that is a hash aggregate over the projected columns with map-side
    combine: ``dropDuplicates`` on the position alone keeps ``first()`` of the
    other columns, which cannot use the hash aggregate for strings and binary
    and sorts each partition twice.  The shuffle keys include the position,
    so they stay evenly spread whatever the key skew of the records.  Map
    columns cannot be grouped; such a frame keeps the position form.  A
    stream keeps every position seen in its state: forgetting old ones would
    mean dropping records that arrive late.
    """
    if columns:
        df = df.select(*POSITION, *(c for c in columns if c not in POSITION))
    if df.isStreaming:
        return df.dropDuplicates(POSITION)
    if _has_map(df.schema):
        return df.dropDuplicates(POSITION)
    return df.distinct()


def _has_map(dtype: DataType) -> bool:
    """Whether ``dtype`` holds a map anywhere, which rules it out as a grouping key."""
    if isinstance(dtype, MapType):
        return True
    if isinstance(dtype, StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _has_map(dtype.elementType)
    return False


def only_topics(df: DataFrame, *topics: str) -> DataFrame:
    return df.filter(F.col("topic").isin(*topics))


def position_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in POSITION])


def arrival_struct(cols: list[str] | None = None) -> Column:
    """A sortable struct of the arrival order columns."""
    return F.struct(*[F.col(c) for c in (cols or ARRIVAL)])


def users(
    spark: SparkSession, folder: str, *topics: str, full: bool = False, fields: list[str] | None = None, headers: bool = False
) -> DataFrame:
    """Distinct records of the user log, optionally limited to some topics.

    The value holds every field but the biography; ``full`` adds the
    biography, ``fields`` keeps only the named fields.  Few jobs need the
    headers, so they are read only if asked for.
    """
    df = read_table(spark, folder, "user_log", full=full, fields=fields)
    if not headers:
        df = df.drop("headers")
    if topics:
        df = only_topics(df, *topics)
    return distinct_records(df)


def flat_user(prefix_value: str = "value") -> list[Column]:
    """The user value's fields as top-level columns (null for a tombstone)."""
    return [F.col(f"{prefix_value}.{f}").alias(f) for f in ("id", "first_name", "last_name", "nationality", "birth_date")]


def user_struct(prefix_value: str = "value") -> Column:
    """The user struct without biography, as lists and joins carry it."""
    return F.struct(*flat_user(prefix_value))
