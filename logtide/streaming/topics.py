"""Streams that hand topics on: published topics, changelogs per record, and consumer groups.

What these jobs know of earlier micro-batches is a few small tables, written
after each batch next to the checkpoint: which offsets were read, as ranges;
the next free offset of each output partition; the totals a changelog goes on
from.  A batch reads the tables its predecessor left and replaces its own
output, so running it again after a crash gives the same rows and the same
offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logtide.operators.ordered import Scan, running
from logtide.plans import aggregates, consumers, producers
from logtide.session import run_folder
from logtide.sources.logs import MESSAGE_LOG, USER_LOG, distinct_records, read_log_stream

#: Offsets whose ranges are kept together.
BLOCK = 1 << 20
RANGES = "topic string, partition int, block long, first long, stop long"
_BLOCK_KEY = ["topic", "partition", "block"]


class BatchTables:
    """Small tables that each batch of a stream leaves to the next one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.folder}/{name}/after={batch_id}"

    def begin(self, name: str, table: DataFrame) -> None:
        """What the first batch starts from; kept as it is when the stream is started again."""
        table.coalesce(1).write.mode("ignore").parquet(self._path(name, -1))

    def before(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self._path(name, batch_id - 1))

    def leave(self, name: str, batch_id: int, table: DataFrame) -> None:
        table.write.mode("overwrite").parquet(self._path(name, batch_id))


def read_up_to(positions: DataFrame) -> DataFrame:
    """Ranges that hold every offset below ``position`` of a ``topic`` and ``partition``."""
    blocks = positions.filter("position > 0").withColumn("block", F.explode(F.expr(f"sequence(0L, (position - 1) div {BLOCK})")))
    return blocks.select(*_BLOCK_KEY, (F.col("block") * BLOCK).alias("first"), F.least("position", (F.col("block") + 1) * BLOCK).alias("stop"))


def unread(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset no range holds, one for each position."""
    held = ranges.groupBy(*_BLOCK_KEY).agg(F.collect_list(F.struct("first", "stop")).alias("held"))
    placed = distinct_records(records).withColumn("block", F.expr(f"offset div {BLOCK}")).join(held, _BLOCK_KEY, "left")
    was_read = F.exists("held", lambda r: (r["first"] <= F.col("offset")) & (F.col("offset") < r["stop"]))
    return placed.filter(~F.coalesce(was_read, F.lit(False))).select(records.columns)


def add_offsets(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """``ranges`` with the offsets of ``records``; ranges that touch become one.

    Offsets without gaps leave one range per block, in whatever order they
    came.  A window never holds more than a block's offsets.
    """
    single = records.select("topic", "partition", F.expr(f"offset div {BLOCK}").alias("block"), F.col("offset").alias("first"), (F.col("offset") + 1).alias("stop"))
    order = Window.partitionBy(*_BLOCK_KEY).orderBy("first", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.unionByName(single).withColumn("starts", F.when(F.col("first") <= reached, 0).otherwise(1))
    joined = marked.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return joined.groupBy(*_BLOCK_KEY, "run").agg(F.min("first").alias("first"), F.max("stop").alias("stop")).drop("run")


def number_records(records: DataFrame, partitions: int, free: DataFrame) -> DataFrame:
    """``records`` with their output ``partition`` and dense offsets in it, from the ``next`` ones in ``free`` on.

    ``source_topic`` names the topic each record was read from; it is dropped.
    All records of a key go to one partition and keep the order of their
    source offsets.  Records are counted per block of source offsets first,
    so a partition may take any share of them.
    """
    placed = records.withColumns({"at": F.timestamp_millis("offset"), "source_partition": F.col("partition")})
    placed = placed.withColumn("partition", producers.key_partition(F.col("key"), partitions, F.col("partition")))
    counted = running(placed, ["topic", "partition"], ["at", "source_topic", "source_partition"], [Scan("place", "sum", F.lit(1))])
    counted = counted.join(free, ["topic", "partition"], "left")
    offset = F.coalesce("next", F.lit(0)) + F.col("place") - 1
    return counted.withColumn("offset", offset.cast("long")).drop("at", "source_topic", "source_partition", "place", "next")


def _typed(records: DataFrame) -> DataFrame:
    return records.withColumn("value", producers.user_payload(producers.TYPED_USER_FIELDS))


PUBLISHERS: dict[str, tuple[StructType, Callable[[DataFrame], DataFrame]]] = {
    "publish_ledger_messages": (MESSAGE_LOG, lambda records: records),
    "publish_with_headers": (MESSAGE_LOG, producers.with_message_headers),
    "publish_typed_users": (USER_LOG, _typed),
    "merge_user_topics": (USER_LOG, lambda records: records.withColumn("topic", F.lit("users"))),
    "repartition_users": (USER_LOG, lambda records: records),
}
"""Jobs that publish a topic, by name: the schema of their input log and what they make of its records."""

CHANGELOGS: dict[str, Callable[[DataFrame, DataFrame | None], DataFrame]] = {
    "nationality_count_changelog": aggregates.count_changes,
    "average_age_changelog": aggregates.average_age_changes,
    "oldest_user_changelog": aggregates.oldest_user_changes,
}
"""Jobs that give a group's result after each of its records, by name."""


def start_unread(
    spark: SparkSession, input_path: str, schema: StructType, checkpoint: str | None, name: str, once: bool, max_files: int | None,
    handle: Callable[[DataFrame, int, BatchTables], None], positions: DataFrame | None = None,
) -> StreamingQuery:
    """Give ``handle`` each batch's records that weren't read before; ``positions`` are where a new stream starts."""
    root = checkpoint or run_folder(spark, name)
    tables = BatchTables(spark, f"{root}/tables")
    tables.begin("read", read_up_to(positions) if positions else spark.createDataFrame([], RANGES))

    def write(batch: DataFrame, batch_id: int) -> None:
        ranges = tables.before("read", batch_id)
        fresh = unread(batch, ranges).persist()
        tables.leave("read", batch_id, add_offsets(ranges, fresh))
        handle(fresh, batch_id, tables)
        fresh.unpersist()

    writer = read_log_stream(spark, input_path, schema, max_files).writeStream.option("checkpointLocation", f"{root}/stream")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(write).start()


def run_publisher(
    spark: SparkSession, name: str, input_path: str, output_path: str, checkpoint: str | None = None, partitions: int = 3, once: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Publish the records of a job from :data:`PUBLISHERS` as logs that other jobs can read.

    Key, headers and timestamp stay as the job leaves them.  Offsets are dense
    in each output partition and go on after a restart without gap or repeat.
    """
    schema, publish = PUBLISHERS[name]

    def handle(fresh: DataFrame, batch_id: int, tables: BatchTables) -> None:
        free = tables.before("free", batch_id)
        out = number_records(publish(fresh.withColumn("source_topic", F.col("topic"))), partitions, free).persist()
        out.write.mode("overwrite").partitionBy("topic").parquet(f"{output_path.rstrip('/')}/batch={batch_id}")
        reached = out.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
        tables.leave("free", batch_id, free.unionByName(reached).groupBy("topic", "partition").agg(F.max("next").alias("next")))
        out.unpersist()

    root = checkpoint or run_folder(spark, name)
    BatchTables(spark, f"{root}/tables").begin("free", spark.createDataFrame([], "topic string, partition int, next long"))
    return start_unread(spark, input_path, schema, root, name, once, max_files, handle)


def run_changelog(
    spark: SparkSession, name: str, input_path: str, output_path: str, checkpoint: str | None = None, once: bool = True, max_files: int | None = None
) -> StreamingQuery:
    """Write a group's new result after every record that changes it, for a job from :data:`CHANGELOGS`.

    A batch is replayed in arrival order and goes on from the results that
    earlier batches reached, so files that come in arrival order give the
    same changelog as the whole log at once.
    """

    def handle(fresh: DataFrame, batch_id: int, tables: BatchTables) -> None:
        carried = tables.before("results", batch_id) if batch_id else None
        changes = CHANGELOGS[name](fresh, carried).persist()
        changes.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch={batch_id}")
        arrival = F.struct("received_at", "topic", "partition", "offset")
        results = changes.groupBy("nationality").agg(F.max_by(F.struct(*changes.columns), arrival).alias("last")).select("last.*")
        if carried:
            results = results.unionByName(carried.join(results, "nationality", "left_anti"))
        tables.leave("results", batch_id, results)
        changes.unpersist()

    return start_unread(spark, input_path, USER_LOG, checkpoint, name, once, max_files, handle)


def run_consumer(
    spark: SparkSession, group: str, topics: list[str], input_path: str, output_path: str, commits_path: str, checkpoint: str | None = None,
    once: bool = True, max_files: int | None = None, commits: DataFrame | None = None,
) -> StreamingQuery:
    """Read user topics as a consumer group: write each micro-batch, then commit the positions it reached.

    A new stream starts from the group's positions in ``commits``, which has
    the columns of the ``offset_commits`` table, and from offset 0 where there
    is none; a restart goes on from its checkpoint.  The same columns are
    written to ``commits_path``.  A record that comes late is read once and
    never moves a position back.
    """

    def handle(fresh: DataFrame, batch_id: int, tables: BatchTables) -> None:
        wanted = fresh.filter(F.col("topic").isin(topics))
        wanted.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch={batch_id}")
        reached = tables.before("read", batch_id + 1).groupBy("topic", "partition").agg(F.max("stop").alias("committed_offset"))
        moved = reached.join(wanted.select("topic", "partition").distinct(), ["topic", "partition"], "left_semi")
        row = [F.lit(group).alias("group_id"), "topic", "partition", "committed_offset", F.lit(None).cast("string").alias("metadata")]
        moved.select(*row, F.current_timestamp().alias("commit_time")).write.mode("overwrite").parquet(f"{commits_path.rstrip('/')}/batch={batch_id}")

    positions = None
    if commits:
        own = consumers.latest_commits(commits.filter(F.col("group_id") == group))
        positions = own.select("topic", "partition", F.col("committed_offset").alias("position"))
    return start_unread(spark, input_path, USER_LOG, checkpoint, group, once, max_files, handle, positions)
