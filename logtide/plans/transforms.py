"""Jobs that transform, route and re-key user records one at a time.

Each job reads the user log, keeps one row per record position and applies
narrow transforms, so its only shuffle is the position de-duplication.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logtide.functions.columns import json_object, starts_with
from logtide.operators import transforms as T
from logtide.sources.logs import EAST, WEST, distinct_records, flat_user, only_topics, read_table, user_struct, users

USER_COLS = ["id", "first_name", "last_name", "nationality", "birth_date"]


def _flat(df: DataFrame, *lead: str, tail: list[str] | None = None) -> DataFrame:
    return df.select(*lead, *flat_user(), *(tail or []))


def filter_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose last name starts with S and whose first name starts with H."""
    return filter_users_records(users(spark, folder))


def filter_users_records(records: DataFrame) -> DataFrame:
    """As :func:`filter_users`, on given distinct records, batch or streaming."""
    df = records
    df = T.keep(df, starts_with("value.last_name", "S"))
    df = T.keep(df, starts_with("value.first_name", "H"))
    return _flat(df, "topic", "partition", "offset", "key", tail=["timestamp"])


FILTER_USERS_SQL = """
SELECT topic, "partition", "offset", key, value.id AS id, value.first_name AS first_name,
       value.last_name AS last_name, value.nationality AS nationality, value.birth_date AS birth_date, "timestamp"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log)
WHERE starts_with(value.last_name, 'S') AND starts_with(value.first_name, 'H')
"""


def branch_users(spark: SparkSession, folder: str) -> DataFrame:
    """Route users: A when the last name starts with S (names upper-cased), B for F, else default."""
    return branch_users_records(users(spark, folder))


def branch_users_records(records: DataFrame) -> DataFrame:
    """As :func:`branch_users`, on given distinct records, batch or streaming."""
    df = records
    df = T.branch(df, [("A", starts_with("value.last_name", "S")), ("B", starts_with("value.last_name", "F"))])
    v = F.col("value")
    upper = v.withField("first_name", F.upper(v["first_name"])).withField("last_name", F.upper(v["last_name"]))
    df = df.withColumn("value", F.when((F.col("branch") == "A") & v.isNotNull(), upper).otherwise(v))
    return _flat(df, "branch", "topic", "partition", "offset", "key")


BRANCH_USERS_SQL = """
SELECT CASE WHEN starts_with(value.last_name, 'S') THEN 'A' WHEN starts_with(value.last_name, 'F') THEN 'B'
            ELSE 'default' END AS branch,
       topic, "partition", "offset", key, value.id AS id,
       CASE WHEN starts_with(value.last_name, 'S') THEN upper(value.first_name) ELSE value.first_name END AS first_name,
       CASE WHEN starts_with(value.last_name, 'S') THEN upper(value.last_name) ELSE value.last_name END AS last_name,
       value.nationality AS nationality, value.birth_date AS birth_date
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log)
"""


def _upper_names(df: DataFrame) -> DataFrame:
    return T.map_value_fields(df, {"first_name": F.upper, "last_name": F.upper})


def uppercase_names(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-case first and last names, keeping each record's key; tombstones pass."""
    return uppercase_names_records(users(spark, folder))


def uppercase_names_records(records: DataFrame) -> DataFrame:
    """As :func:`uppercase_names`, on given distinct records, batch or streaming."""
    return _flat(_upper_names(records), "topic", "partition", "offset", "key")


UPPERCASE_NAMES_SQL = """
SELECT topic, "partition", "offset", key, value.id AS id, upper(value.first_name) AS first_name,
       upper(value.last_name) AS last_name, value.nationality AS nationality, value.birth_date AS birth_date
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log)
"""


def uppercase_names_rekeyed(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-case the names and re-key by the upper-cased last name; tombstones left out."""
    return uppercase_names_rekeyed_records(users(spark, folder))


def uppercase_names_rekeyed_records(records: DataFrame) -> DataFrame:
    """As :func:`uppercase_names_rekeyed`, on given distinct records, batch or streaming."""
    df = _upper_names(records.filter(F.col("value").isNotNull()))
    df = T.select_key(df, F.col("value.last_name"))
    return _flat(df, "topic", "partition", "offset", "key")


UPPERCASE_NAMES_REKEYED_SQL = """
SELECT topic, "partition", "offset", upper(value.last_name) AS key, value.id AS id,
       upper(value.first_name) AS first_name, upper(value.last_name) AS last_name,
       value.nationality AS nationality, value.birth_date AS birth_date
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log) WHERE value IS NOT NULL
"""


def rekey_by_last_name(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each record's key with the user's last name; tombstones left out."""
    return rekey_by_last_name_records(users(spark, folder))


def rekey_by_last_name_records(records: DataFrame) -> DataFrame:
    """As :func:`rekey_by_last_name`, on given distinct records, batch or streaming."""
    df = T.select_key(records.filter(F.col("value").isNotNull()), F.col("value.last_name"))
    return _flat(df, "topic", "partition", "offset", "key")


REKEY_BY_LAST_NAME_SQL = """
SELECT topic, "partition", "offset", value.last_name AS key, value.id AS id, value.first_name AS first_name,
       value.last_name AS last_name, value.nationality AS nationality, value.birth_date AS birth_date
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log) WHERE value IS NOT NULL
"""


def split_names(spark: SparkSession, folder: str) -> DataFrame:
    """Two records per user under its own key: the first name, then the last name."""
    return split_names_records(users(spark, folder))


def split_names_records(records: DataFrame) -> DataFrame:
    """As :func:`split_names`, on given distinct records, batch or streaming."""
    df = records.filter(F.col("value").isNotNull())
    k = F.col("key")
    out = T.flat_map(df, [(k, F.col("value.first_name")), (k, F.col("value.last_name"))])
    return out.select("topic", "partition", "offset", F.col("position").cast("int"), "key", "name")


SPLIT_NAMES_SQL = """
WITH u AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", 0 AS position, key, value.first_name AS name FROM u
UNION ALL
SELECT topic, "partition", "offset", 1 AS position, key, value.last_name AS name FROM u
"""


def split_names_rekeyed(spark: SparkSession, folder: str) -> DataFrame:
    """Two records per user: (UPPER(first), first) and (UPPER(last), last)."""
    return split_names_rekeyed_records(users(spark, folder))


def split_names_rekeyed_records(records: DataFrame) -> DataFrame:
    """As :func:`split_names_rekeyed`, on given distinct records, batch or streaming."""
    df = records.filter(F.col("value").isNotNull())
    fn, ln = F.col("value.first_name"), F.col("value.last_name")
    out = T.flat_map(df, [(F.upper(fn), fn), (F.upper(ln), ln)])
    return out.select("topic", "partition", "offset", F.col("position").cast("int"), "key", "name")


SPLIT_NAMES_REKEYED_SQL = """
WITH u AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", 0 AS position, upper(value.first_name) AS key, value.first_name AS name FROM u
UNION ALL
SELECT topic, "partition", "offset", 1 AS position, upper(value.last_name) AS key, value.last_name AS name FROM u
"""


def merge_user_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The users-east and users-west topics merged into one stream, duplicates kept."""
    log = read_table(spark, folder, "user_log")
    return merge_user_topics_records(distinct_records(only_topics(log, EAST), "key", "value", "timestamp"), distinct_records(only_topics(log, WEST), "key", "value", "timestamp"))


def merge_user_topics_records(east: DataFrame, west: DataFrame) -> DataFrame:
    """The two topics' records merged, batch or streaming."""
    merged = T.merge(east, west)
    return merged.select(F.col("topic").alias("source_topic"), "partition", "offset", "key", *flat_user(), "timestamp")


MERGE_USER_TOPICS_SQL = """
SELECT topic AS source_topic, "partition", "offset", key, value.id AS id, value.first_name AS first_name,
       value.last_name AS last_name, value.nationality AS nationality, value.birth_date AS birth_date, "timestamp"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log WHERE topic IN ('users-east', 'users-west'))
"""

OUTPUT_PARTITIONS = 3


def repartition_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with the output partition (of 3) its key is written to."""
    records = distinct_records(read_table(spark, folder, "user_log", fields=["id"]), "key")
    df = T.repartition_by_key(records, OUTPUT_PARTITIONS)
    return df.select("topic", "partition", "offset", "key", "out_partition")


def metadata_records(records: DataFrame, rekey: bool) -> DataFrame:
    """Users wrapped with their position and a constant header, optionally re-keyed by last name."""
    df = records.filter(F.col("value").isNotNull())
    df = T.with_metadata(df, user_struct(), header=("headerKey", "headerValue"))
    if rekey:
        df = T.select_key(df, F.col("value.last_name"))
    return df.select("key", "user", "topic", "partition", "offset", "headers")


def user_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Users wrapped with their position, a headerKey=headerValue header, re-keyed by last name."""
    return metadata_records(users(spark, folder, headers=True), rekey=True)


def user_metadata_values(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`user_metadata`, keeping each record's original key."""
    return metadata_records(users(spark, folder, headers=True), rekey=False)


def user_json(value: str = "value"):
    """Compact JSON of a user value, biography included, birth date as ISO text."""
    v = F.col(value)
    return F.when(
        v.isNotNull(),
        json_object([(f, v[f]) for f in ("id", "first_name", "last_name", "nationality", "birth_date", "biography")]),
    )


def print_users(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled text line per user record."""
    return print_users_records(users(spark, folder, full=True))


def print_users_records(records: DataFrame) -> DataFrame:
    """As :func:`print_users`, on given distinct records, batch or streaming."""
    df = records
    return df.select("topic", "partition", "offset", T.print_line(F.col("topic"), F.col("key"), user_json()).alias("line"))


def foreach_users(spark: SparkSession, folder: str) -> DataFrame:
    """The records a per-record terminal action receives: one row per user record, key and value."""
    return foreach_users_records(users(spark, folder))


def foreach_users_records(records: DataFrame) -> DataFrame:
    """As :func:`foreach_users`, on given distinct records, batch or streaming."""
    return _flat(records, "topic", "partition", "offset", "key")


def run_foreach(df: DataFrame, action: Callable[[Row], None]) -> None:
    """Run ``action`` once per row on the executors; nothing is returned or written."""
    df.foreach(action)
