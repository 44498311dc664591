"""What customers do across the user and order logs: sessions, baskets, regional differences and erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.columns import floor_to
from logtide.sources.logs import EAST, POSITION, WEST, arrival_struct, distinct_records, read_table, table_path, users

SESSION_GAP_MS = 300_000
COMPARED_FIELDS = ["id", "first_name", "last_name", "nationality", "birth_date", "biography"]


def _orders(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """The last version of each order with its timestamp; versions without an id are orders of their own."""
    log = distinct_records(read_table(spark, folder, "order_log", fields=["id", *fields]), "value", "timestamp", "received_at")
    log = log.filter(F.col("value").isNotNull())
    alone = F.when(F.col("value.id").isNull(), F.struct(*POSITION))
    return log.groupBy(F.col("value.id").alias("order_id"), alone.alias("alone")).agg(
        F.max_by(F.struct("timestamp", "value"), arrival_struct()).alias("o")
    ).select("o.timestamp", "o.value.*")


def user_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's records and orders in sessions that end after 5 minutes without activity.

    Activities in one span of 5 minutes always share a session, so they are
    summed up before the shuffle, and a busy user is sorted by spans instead
    of records.
    """
    seen = users(spark, folder, fields=["id"]).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    seen = seen.select(F.col("key").alias("user_key"), "timestamp", F.lit(0).alias("is_order"), F.lit(None).cast("double").alias("total_amount"))
    bought = _orders(spark, folder, "total_amount", "customer_id").filter(F.col("customer_id").isNotNull())
    bought = bought.select(F.col("customer_id").cast("string").alias("user_key"), "timestamp", F.lit(1).alias("is_order"), "total_amount")
    spans = seen.unionByName(bought).groupBy("user_key", floor_to("timestamp", SESSION_GAP_MS).alias("span")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.sum(1 - F.col("is_order")).alias("user_records"),
        F.sum("is_order").alias("orders"), F.sum("total_amount").alias("revenue"),
    )
    by_time = Window.partitionBy("user_key").orderBy("span")
    gap = F.unix_millis("first") - F.unix_millis(F.lag("last").over(by_time))
    begun = spans.withColumn("begins", F.when(gap <= SESSION_GAP_MS, 0).otherwise(1)).withColumn("session", F.sum("begins").over(by_time))
    return begun.groupBy("user_key", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("user_records").alias("user_records"),
        F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    ).drop("session")


_ORDERS = """
o0 AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log WHERE value IS NOT NULL),
o AS (SELECT * FROM o0 WHERE value.id IS NULL
      UNION ALL SELECT * FROM (SELECT DISTINCT ON (value.id) * FROM o0 WHERE value.id IS NOT NULL
                               ORDER BY value.id, received_at DESC, topic DESC, "partition" DESC, "offset" DESC))"""

USER_ACTIVITY_SESSIONS_SQL = f"""
WITH {_ORDERS},
a AS (SELECT key AS user_key, "timestamp" AS t, 0 AS is_order, NULL AS amount
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log) WHERE key IS NOT NULL AND value IS NOT NULL
      UNION ALL SELECT CAST(value.customer_id AS VARCHAR), "timestamp", 1, value.total_amount FROM o WHERE value.customer_id IS NOT NULL),
b AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_key ORDER BY t) <= INTERVAL 5 MINUTE, false) AS goes_on FROM a),
c AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_key ORDER BY t) AS session FROM b)
SELECT user_key, min(t) AS session_start, max(t) AS session_end, count(*) - sum(is_order) AS user_records, sum(is_order) AS orders,
       coalesce(sum(amount), 0.0) AS revenue
FROM c GROUP BY user_key, session
"""


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of items in the same orders, how many orders hold both and how far that exceeds chance."""
    orders = _orders(spark, folder, "items")
    held = orders.select(F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"))
    counts = held.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    first = held.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = first.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    together = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together"))
    together = together.join(counts.select(F.col("item").alias("item_a"), F.col("n").alias("orders_a")), "item_a")
    together = together.join(counts.select(F.col("item").alias("item_b"), F.col("n").alias("orders_b")), "item_b")
    lift = F.col("orders_together") * F.lit(float(orders.count())) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {_ORDERS},
h AS (SELECT DISTINCT n, item FROM (SELECT row_number() OVER () AS n, unnest(value.items) AS item FROM o) WHERE item IS NOT NULL),
c AS (SELECT item, count(*) AS orders FROM h GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders_together, any_value(ca.orders) AS orders_a, any_value(cb.orders) AS orders_b,
       count(*) * CAST((SELECT count(*) FROM o) AS DOUBLE) / (CAST(any_value(ca.orders) AS DOUBLE) * any_value(cb.orders)) AS lift
FROM h a JOIN h b ON a.n = b.n AND a.item < b.item JOIN c ca ON ca.item = a.item JOIN c cb ON cb.item = b.item
GROUP BY a.item, b.item
"""


def compare_user_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose current user differs between the two regions, or that only one of them has.

    Biographies are compared by their digest, so no long text is shuffled.
    """
    log = read_table(spark, folder, "user_log", full=True).filter(F.col("key").isNotNull())
    value = F.when(F.col("value").isNotNull(), F.col("value").withField("biography", F.sha2("value.biography", 256)))
    log = distinct_records(log.withColumn("value", value), "key", "value", "received_at")

    def current(topic: str) -> Column:
        return F.max_by(F.struct("partition", "offset", "value"), F.when(F.col("topic") == topic, arrival_struct()))

    both = log.groupBy("key").agg(current(EAST).alias("east"), current(WEST).alias("west"))
    east, west = F.col("east.value").isNotNull(), F.col("west.value").isNotNull()
    names = [F.when(~F.col(f"east.value.{f}").eqNullSafe(F.col(f"west.value.{f}")), F.lit(f)) for f in COMPARED_FIELDS]
    differing = F.when(east & west, F.array_compact(F.array(*names))).otherwise(F.array().cast("array<string>"))
    status = F.when(~west, "EAST_ONLY").when(~east, "WEST_ONLY").when(F.size("differing") == 0, "SAME").otherwise("DIFFERENT")
    return both.filter(east | west).withColumn("differing", differing).select(
        "key", status.alias("status"), "differing",
        F.when(east, F.col("east.partition")).alias("east_partition"), F.when(east, F.col("east.offset")).alias("east_offset"),
        F.when(west, F.col("west.partition")).alias("west_partition"), F.when(west, F.col("west.offset")).alias("west_offset"),
    )


_DIFFERING = ", ".join(f"CASE WHEN e.value.{f} IS DISTINCT FROM w.value.{f} THEN '{f}' END" for f in COMPARED_FIELDS)
COMPARE_USER_REGIONS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (topic, key) * FROM user_log WHERE key IS NOT NULL
           ORDER BY topic, key, received_at DESC, "partition" DESC, "offset" DESC),
e AS (SELECT * FROM t WHERE topic = 'users-east' AND value IS NOT NULL), w AS (SELECT * FROM t WHERE topic = 'users-west' AND value IS NOT NULL),
d AS (SELECT coalesce(e.key, w.key) AS key, e.key IS NULL AS no_east, w.key IS NULL AS no_west,
             CASE WHEN e.key IS NULL OR w.key IS NULL THEN [] ELSE list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS differing,
             e."partition" AS east_partition, e."offset" AS east_offset, w."partition" AS west_partition, w."offset" AS west_offset
      FROM e FULL JOIN w ON e.key = w.key)
SELECT key, CASE WHEN no_west THEN 'EAST_ONLY' WHEN no_east THEN 'WEST_ONLY' WHEN len(differing) = 0 THEN 'SAME' ELSE 'DIFFERENT' END AS status,
       differing, east_partition, east_offset, west_partition, west_offset
FROM d
"""


def _erased(user_log: DataFrame, order_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both logs without the data of users whose key was deleted last; orders get a column ``cleared``."""
    last = user_log.filter(F.col("key").isNotNull()).groupBy("key").agg(F.max_by(F.col("value").isNull(), arrival_struct()).alias("deleted"))
    gone = last.filter("deleted").select(F.col("key").alias("gone"))
    kept = user_log.filter(F.col("value").isNull())
    held = user_log.filter(F.col("value").isNotNull()).join(gone, F.col("key") == F.col("gone"), "left_anti")
    held = held.join(gone, F.col("value.id").cast("string") == F.col("gone"), "left_anti")
    orders = order_log.join(gone, F.col("value.customer_id").cast("string") == F.col("gone"), "left")
    orders = orders.withColumn("cleared", F.col("gone").isNotNull()).drop("gone")
    value = F.when(F.col("cleared"), F.col("value").withField("customer_id", F.lit(None).cast("long"))).otherwise(F.col("value"))
    return kept.unionByName(held), orders.withColumn("value", value)


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the user and order logs once deleted users are erased from both."""
    order_log = distinct_records(read_table(spark, folder, "order_log", fields=["customer_id"]), "key", "value")
    left, orders = _erased(users(spark, folder, fields=["id"]), order_log)
    left = left.select(*POSITION, "key", F.col("value.id").alias("user_id"), F.lit(False).alias("cleared"))
    return left.unionByName(orders.select(*POSITION, "key", F.col("value.customer_id").alias("user_id"), "cleared"))


def write_erased_logs(spark: SparkSession, source: str, output: str) -> None:
    """Write the user and order logs of the folder ``source`` without deleted users to ``output``, with all their columns."""
    left, orders = _erased(users(spark, source, full=True, headers=True), distinct_records(read_table(spark, source, "order_log")))
    left.write.parquet(table_path(output, "user_log"))
    orders.drop("cleared").write.parquet(table_path(output, "order_log"))


ERASE_DELETED_USERS_SQL = """
WITH u AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM user_log),
o AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log),
d AS (SELECT key FROM (SELECT DISTINCT ON (key) * FROM u WHERE key IS NOT NULL
                       ORDER BY key, received_at DESC, topic DESC, "partition" DESC, "offset" DESC) WHERE value IS NULL)
SELECT topic, "partition", "offset", key, value.id AS user_id, false AS cleared FROM u
WHERE value IS NULL OR NOT (coalesce(key IN (FROM d), false) OR coalesce(CAST(value.id AS VARCHAR) IN (FROM d), false))
UNION ALL
SELECT topic, "partition", "offset", key, CASE WHEN c THEN NULL ELSE value.customer_id END, c
FROM (SELECT *, coalesce(CAST(value.customer_id AS VARCHAR) IN (FROM d), false) AS c FROM o)
"""
