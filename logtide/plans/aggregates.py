"""Aggregation jobs over the user and order logs: counts, reductions, averages,
lists per key and their changelogs, and log profiling reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.columns import HOUR_MS, MINUTE_MS, completed_years, floor_to, millis, utc_date
from logtide.operators.aggregates import count_by, integer_mean, ordered_list, running_from
from logtide.operators.ordered import Scan
from logtide.sources.logs import ARRIVAL, EAST, WEST, distinct_records, read_table, user_struct, users

AS_OF = date(2026, 3, 4)


def _counted(spark: SparkSession, folder: str, fields: list[str] | None = None) -> DataFrame:
    df = read_table(spark, folder, "user_log", fields=fields)
    df = df.filter(F.col("value").isNotNull() & F.col("value.nationality").isNotNull())
    return distinct_records(df, "received_at", "value")


def nationality_counts(records: DataFrame) -> DataFrame:
    """User records per nationality; tombstones and null nationalities are left out."""
    return count_by(records.select(F.col("value.nationality").alias("nationality")).dropna(), "nationality", "user_count")


def count_users_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Final count table: user records per nationality (tombstones and null nationality left out)."""
    return nationality_counts(_counted(spark, folder, ["nationality"]))


COUNT_USERS_BY_NATIONALITY_SQL = """
SELECT value.nationality AS nationality, count(*) AS user_count
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log)
WHERE value IS NOT NULL AND value.nationality IS NOT NULL
GROUP BY 1
"""


def count_changes(records: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Each counted record with the count of its nationality so far, going on from ``carried`` ones."""
    df = records.select(*ARRIVAL, F.col("value.nationality").alias("nationality")).filter("nationality is not null")
    return running_from(df, "nationality", ARRIVAL, [Scan("user_count", "sum", F.lit(1))], carried)


def nationality_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The running count of the record's nationality after every counted record."""
    out = count_changes(_counted(spark, folder, ["nationality"]))
    return out.select("topic", "partition", "offset", "nationality", "user_count")


NATIONALITY_COUNT_CHANGELOG_SQL = """
SELECT topic, "partition", "offset", value.nationality AS nationality,
       count(*) OVER (PARTITION BY value.nationality ORDER BY received_at, topic, "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS user_count
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log)
WHERE value IS NOT NULL AND value.nationality IS NOT NULL
"""


def _oldest_candidates(records: DataFrame) -> DataFrame:
    df = records.filter(F.col("value.nationality").isNotNull() & F.col("value.birth_date").isNotNull())
    return df.select(
        *ARRIVAL,
        F.col("value.nationality").alias("nationality"),
        F.struct(
            utc_date("value.birth_date").alias("birth_day"),
            *[F.col(c) for c in ARRIVAL],
            F.col("value.id").alias("id"),
            F.col("value.first_name").alias("first_name"),
            F.col("value.last_name").alias("last_name"),
            F.col("value.birth_date").alias("birth_date"),
        ).alias("cand"),
    )


def oldest_users(records: DataFrame) -> DataFrame:
    """Per nationality, the user with the earliest UTC birth date; earlier arrival wins ties."""
    out = _oldest_candidates(records).groupBy("nationality").agg(F.min("cand").alias("o"))
    return out.select(
        "nationality",
        *[F.col(f"o.{c}").alias(c) for c in ("topic", "partition", "offset", "id", "first_name", "last_name", "birth_date")],
    )


def oldest_user_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """The oldest user of each nationality over the whole log."""
    return oldest_users(_counted(spark, folder))


OLDEST_USER_BY_NATIONALITY_SQL = """
SELECT nationality, o.topic AS topic, o."partition" AS "partition", o."offset" AS "offset", o.id AS id,
       o.first_name AS first_name, o.last_name AS last_name, o.birth_date AS birth_date
FROM (
  SELECT value.nationality AS nationality,
         arg_min({'topic': topic, 'partition': "partition", 'offset': "offset", 'id': value.id,
                  'first_name': value.first_name, 'last_name': value.last_name, 'birth_date': value.birth_date},
                 (CAST(timezone('UTC', value.birth_date) AS DATE), received_at, topic, "partition", "offset")) AS o
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log)
  WHERE value IS NOT NULL AND value.nationality IS NOT NULL AND value.birth_date IS NOT NULL
  GROUP BY value.nationality)
"""


def oldest_user_changes(records: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Each considered record with the oldest user so far of its nationality as ``o``, going on from ``carried`` ones."""
    scans = [Scan("o", "min", F.col("cand"))]
    return running_from(_oldest_candidates(records), "nationality", ARRIVAL, scans, carried).drop("cand")


def oldest_user_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """After every considered record, the oldest user so far of its nationality."""
    out = oldest_user_changes(_counted(spark, folder))
    return out.select(
        "topic",
        "partition",
        "offset",
        "nationality",
        F.col("o.topic").alias("oldest_topic"),
        F.col("o.partition").alias("oldest_partition"),
        F.col("o.offset").alias("oldest_offset"),
        F.col("o.id").alias("oldest_id"),
        F.col("o.birth_date").alias("oldest_birth_date"),
    )


def average_ages(records: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Average age in completed years per nationality, as an integer quotient."""
    df = records.select(F.col("value.nationality").alias("nationality"), completed_years("value.birth_date", as_of).alias("age"))
    out = df.dropna().groupBy("nationality").agg(F.count(F.lit(1)).alias("user_count"), F.sum("age").cast("long").alias("age_sum"))
    return out.withColumn("average_age", integer_mean(F.col("age_sum"), F.col("user_count")))


def average_age_by_nationality(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """The average age of each nationality over the whole log."""
    return average_ages(_counted(spark, folder, ["nationality", "birth_date"]), as_of)


AVERAGE_AGE_BY_NATIONALITY_SQL = """
SELECT nationality, count(*) AS user_count, sum(age) AS age_sum, floor(sum(age) / count(*))::BIGINT AS average_age
FROM (
  SELECT value.nationality AS nationality,
         date_sub('year', CAST(timezone('UTC', value.birth_date) AS DATE), DATE '2026-03-04') AS age
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log)
  WHERE value IS NOT NULL AND value.nationality IS NOT NULL AND value.birth_date IS NOT NULL)
GROUP BY nationality
"""


def average_age_changes(records: DataFrame, carried: DataFrame | None = None, as_of: date = AS_OF) -> DataFrame:
    """Each record with a birth date with the average age of its nationality so far, going on from ``carried`` ones."""
    age = completed_years("value.birth_date", as_of).alias("age")
    df = records.select(*ARRIVAL, F.col("value.nationality").alias("nationality"), age).dropna(subset=["nationality", "age"])
    out = running_from(df, "nationality", ARRIVAL, [Scan("user_count", "sum", F.lit(1)), Scan("age_sum", "sum", F.col("age"))], carried)
    return out.withColumn("average_age", integer_mean(F.col("age_sum"), F.col("user_count"))).drop("age")


def average_age_changelog(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """The running average age of the record's nationality after every record with a birth date."""
    out = average_age_changes(_counted(spark, folder, ["nationality", "birth_date"]), as_of=as_of)
    return out.select("topic", "partition", "offset", "nationality", "user_count", "age_sum", "average_age")


AVERAGE_AGE_CHANGELOG_SQL = """
SELECT topic, "partition", "offset", nationality, count(*) OVER w AS user_count, (sum(age) OVER w)::BIGINT AS age_sum,
       floor(sum(age) OVER w / count(*) OVER w)::BIGINT AS average_age
FROM (
  SELECT *, value.nationality AS nationality,
         date_sub('year', CAST(timezone('UTC', value.birth_date) AS DATE), DATE '2026-03-04') AS age
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log)
  WHERE value IS NOT NULL AND value.nationality IS NOT NULL AND value.birth_date IS NOT NULL)
WINDOW w AS (PARTITION BY nationality ORDER BY received_at, topic, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _listed(df: DataFrame, order_cols: list[str]) -> DataFrame:
    return df.filter(F.col("value").isNotNull() & F.col("value.last_name").isNotNull()).select(
        F.col("value.last_name").alias("last_name"),
        "topic",
        user_struct().alias("user"),
        F.struct(*[F.col(c) for c in order_cols]).alias("arrival"),
    )


def east_lists(records: DataFrame) -> DataFrame:
    """Users of users-east in a list per last name, in arrival order."""
    df = _listed(records.filter(F.col("topic") == EAST), ["received_at", "partition", "offset"])
    return df.groupBy("last_name").agg(ordered_list(F.col("user"), F.col("arrival")).alias("users"))


def users_by_last_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every users-east record collected into a list per last name, in arrival order."""
    return east_lists(users(spark, folder, EAST))


USERS_BY_LAST_NAME_SQL = """
SELECT value.last_name AS last_name,
       list({'id': value.id, 'first_name': value.first_name, 'last_name': value.last_name,
             'nationality': value.nationality, 'birth_date': value.birth_date}
            ORDER BY received_at, "partition", "offset") AS users
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log WHERE topic = 'users-east')
WHERE value IS NOT NULL AND value.last_name IS NOT NULL
GROUP BY 1
"""


def cogroup_users_by_last_name(spark: SparkSession, folder: str) -> DataFrame:
    """Both user topics folded into one list per last name, in arrival order across topics."""
    log = read_table(spark, folder, "user_log")
    east = _listed(distinct_records(log.filter(F.col("topic") == EAST), "received_at", "value"), ARRIVAL)
    west = _listed(distinct_records(log.filter(F.col("topic") == WEST), "received_at", "value"), ARRIVAL)
    df = east.unionByName(west)
    return df.groupBy("last_name").agg(
        ordered_list(F.col("user"), F.col("arrival")).alias("users"),
        F.count(F.when(F.col("topic") == EAST, 1)).alias("east_count"),
        F.count(F.when(F.col("topic") == WEST, 1)).alias("west_count"),
    )


COGROUP_USERS_BY_LAST_NAME_SQL = """
SELECT value.last_name AS last_name,
       list({'id': value.id, 'first_name': value.first_name, 'last_name': value.last_name,
             'nationality': value.nationality, 'birth_date': value.birth_date}
            ORDER BY received_at, topic, "partition", "offset") AS users,
       count(*) FILTER (WHERE topic = 'users-east') AS east_count,
       count(*) FILTER (WHERE topic = 'users-west') AS west_count
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log WHERE topic IN ('users-east', 'users-west'))
WHERE value IS NOT NULL AND value.last_name IS NOT NULL
GROUP BY 1
"""


WINDOW_MS = 5 * MINUTE_MS


def order_items_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and orders per item in 5-minute tumbling windows of order time."""
    orders = distinct_records(read_table(spark, folder, "order_log", fields=["items"]), "timestamp", "value").filter(F.col("value").isNotNull())
    items = F.col("value.items")
    per_order = orders.select(
        floor_to("timestamp", WINDOW_MS).alias("window_start"),
        F.explode(
            F.transform(
                F.array_distinct(items),
                lambda i: F.struct(i.alias("item"), F.size(F.filter(items, lambda x: x == i)).alias("n")),
            )
        ).alias("it"),
    )
    out = per_order.groupBy("window_start", F.col("it.item").alias("item")).agg(
        F.sum("it.n").cast("long").alias("quantity"), F.count(F.lit(1)).alias("orders")
    )
    return out.select(
        "window_start",
        F.timestamp_millis(millis("window_start") + F.lit(WINDOW_MS)).alias("window_end"),
        "item",
        "quantity",
        "orders",
    )


ORDER_ITEMS_PER_WINDOW_SQL = """
WITH o AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log WHERE value IS NOT NULL),
e AS (SELECT topic, "partition", "offset", time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start, unnest(value.items) AS item FROM o)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, item, count(*) AS quantity,
       count(DISTINCT (topic, "partition", "offset")) AS orders
FROM e GROUP BY window_start, item
"""


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and hour of arrival, how far producer timestamps trail broker arrival."""
    df = distinct_records(read_table(spark, folder, "user_log"), "received_at", "timestamp")
    df = df.select("topic", floor_to("received_at", HOUR_MS).alias("hour_start"), (millis("received_at") - millis("timestamp")).alias("d"))
    return df.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("d") > 60_000, 1)).alias("late_1m"),
        F.count(F.when(F.col("d") > 360_000, 1)).alias("late_6m"),
        F.count(F.when(F.col("d") < 0, 1)).alias("ahead"),
        F.max("d").alias("max_delay_ms"),
        F.min("d").alias("min_delay_ms"),
    )


ARRIVAL_DELAY_PROFILE_SQL = """
WITH u AS (SELECT topic, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
                  epoch_ms(received_at) - epoch_ms("timestamp") AS d
           FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log))
SELECT topic, hour_start, count(*) AS records, count(*) FILTER (WHERE d > 60000) AS late_1m,
       count(*) FILTER (WHERE d > 360000) AS late_6m, count(*) FILTER (WHERE d < 0) AS ahead,
       max(d) AS max_delay_ms, min(d) AS min_delay_ms
FROM u GROUP BY topic, hour_start
"""


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, tombstones, null keys, distinct keys and the heaviest key."""
    df = read_table(spark, folder, "user_log").withColumn("tombstone", F.col("value").isNull())
    df = distinct_records(df, "key", "tombstone")
    per_key = df.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("tombstone"), 1)).alias("tomb"),
        F.min("offset").alias("lo"),
        F.max("offset").alias("hi"),
    )
    return per_key.groupBy("topic", "partition").agg(
        F.sum("n").cast("long").alias("records"),
        F.sum("tomb").cast("long").alias("tombstones"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key").alias("k")))).alias("top"),
        F.min("lo").alias("min_offset"),
        F.max("hi").alias("max_offset"),
    ).select(
        "topic",
        "partition",
        "records",
        "tombstones",
        "null_keys",
        "distinct_keys",
        F.col("top.k").alias("top_key"),
        (-F.col("top.neg")).cast("long").alias("top_key_records"),
        "min_offset",
        "max_offset",
    )


PARTITION_LOAD_SQL = """
WITH u AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log),
k AS (SELECT topic, "partition", key, count(*) AS n FROM u WHERE key IS NOT NULL GROUP BY ALL),
top AS (SELECT topic, "partition", arg_min(key, (-n, key)) AS top_key, max(n) AS top_key_records FROM k GROUP BY ALL)
SELECT u.topic, u."partition", count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(DISTINCT key) AS distinct_keys,
       any_value(top.top_key) AS top_key, any_value(top.top_key_records) AS top_key_records,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM u LEFT JOIN top ON u.topic = top.topic AND u."partition" = top."partition"
GROUP BY u.topic, u."partition"
"""

TOP_KEYS = 10


def top_keys_by_topic(spark: SparkSession, folder: str, k: int = TOP_KEYS) -> DataFrame:
    """The ``k`` keys with the most records in each user topic (ties: smaller key first)."""
    df = distinct_records(read_table(spark, folder, "user_log").filter(F.col("key").isNotNull()), "key")
    counts = df.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("topic", "rank", "key", "records")


TOP_KEYS_BY_TOPIC_SQL = """
SELECT topic, rank, key, records FROM (
  SELECT topic, key, count(*) AS records,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, key ASC)::INTEGER AS rank
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log) WHERE key IS NOT NULL
  GROUP BY topic, key) WHERE rank <= 10
"""

