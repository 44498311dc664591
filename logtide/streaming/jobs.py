"""Structured Streaming runners.

Each job takes an input topic-log folder, an output folder and a checkpoint
folder.  It reads the log as a stream with its declared schema, keeps one
row per record position, whenever a copy arrives, applies the same record-level
code as the batch job and writes with a checkpoint, so a stopped job
resumes where it left off.

* Per-record jobs use the file sink, whose commit log records each batch's
  files together with its input offsets: output and input position are
  committed as one, and a failed batch is replayed whole.
* Jobs with several outputs or with aggregate changelogs use
  ``foreachBatch`` and write each batch to a folder named by its batch id
  with overwrite, so a replayed batch replaces its own output.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logtide.operators.errors import ErrorRule, apply_policy, drop_counts, route
from logtide.plans import aggregates, errors, joins, payloads, producers, transforms
from logtide.session import run_folder
from logtide.operators.aggregates import ordered_list
from logtide.sources.logs import (
    ARRIVAL,
    COUNTRY_LOG,
    EAST,
    ORDER_LOG,
    USER_LOG,
    USER_PAYLOADS,
    WEST,
    distinct_records,
    read_log,
    read_log_stream,
    user_struct,
)

RECORD_JOBS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "filter_users": transforms.filter_users_records,
    "branch_users": transforms.branch_users_records,
    "uppercase_names": transforms.uppercase_names_records,
    "uppercase_names_rekeyed": transforms.uppercase_names_rekeyed_records,
    "rekey_by_last_name": transforms.rekey_by_last_name_records,
    "split_names": transforms.split_names_records,
    "split_names_rekeyed": transforms.split_names_rekeyed_records,
    "print_users": transforms.print_users_records,
    "user_metadata": lambda r: transforms.metadata_records(r, rekey=True),
    "user_metadata_values": lambda r: transforms.metadata_records(r, rekey=False),
    "exactly_once_uppercase": lambda r: transforms.uppercase_names_records(r),
    "atomic_publish_orders": producers.committed_orders,
}
"""Per-record jobs that run unchanged on a stream."""

INPUTS = {"atomic_publish_orders": ORDER_LOG}
"""Schemas of the logs that jobs read, where that isn't the user log."""

FOLDERS = {"branch_users": "branch", "atomic_publish_orders": "out_topic"}
"""Columns whose values get an output folder each."""

AGGREGATE_JOBS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "count_users_by_nationality": aggregates.nationality_counts,
    "oldest_user_by_nationality": aggregates.oldest_users,
    "average_age_by_nationality": aggregates.average_ages,
    "users_by_last_name": aggregates.east_lists,
}
"""Jobs that keep one row per group of the user log."""


def record_stream(
    spark: SparkSession, path: str, schema: StructType = USER_LOG, max_files: int | None = None, grace: str | None = None
) -> DataFrame:
    """Distinct records of a log folder, read as a stream.

    Copies are dropped before any watermark is set, so a record is never lost
    for arriving late, in whatever order files come.  ``grace`` then sets the
    event-time watermark on ``timestamp`` for the operators that follow.
    """
    records = distinct_records(read_log_stream(spark, path, schema, max_files_per_trigger=max_files))
    return records.withWatermark("timestamp", grace) if grace else records


def _start(out: DataFrame, checkpoint: str | None, once: bool, name: str):
    """A stream writer checkpointing to ``checkpoint``, or to a new folder under ``spark.checkpoint.dir``."""
    where = checkpoint or run_folder(out.sparkSession, name)
    w = out.writeStream.option("checkpointLocation", where)
    return w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")


def run_record_job(
    spark: SparkSession,
    name: str,
    input_path: str,
    output_path: str,
    checkpoint: str | None = None,
    once: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Run a per-record job from :data:`RECORD_JOBS` into a Parquet topic folder.

    ``max_files`` caps the input files per micro-batch; a rerun on the same
    checkpoint picks up only files that arrived since.  The jobs in
    :data:`FOLDERS` write several topics or branches, a folder each.  The sink
    commits all files of a micro-batch at once, so whoever reads
    ``output_path`` with Spark sees a record in all of its topics or in none.
    """
    recs = record_stream(spark, input_path, INPUTS.get(name, USER_LOG), max_files=max_files)
    out = RECORD_JOBS[name](recs).drop("received_at")
    writer = _start(out, checkpoint, once, name).format("parquet").option("path", output_path).outputMode("append")
    return (writer.partitionBy(FOLDERS[name]) if name in FOLDERS else writer).start()


def run_aggregate_job(
    spark: SparkSession, name: str, input_path: str, output_path: str, checkpoint: str | None = None, once: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep an aggregate from :data:`AGGREGATE_JOBS` up to date; each micro-batch writes the groups it changed.

    The last row of a group, by ``batch_id``, holds its current result.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_folder(output_path, batch_id))

    found = AGGREGATE_JOBS[name](record_stream(spark, input_path, max_files=max_files))
    return _start(found, checkpoint, once, name).outputMode("update").foreachBatch(write).start()


def run_country_enrichment(
    spark: SparkSession, users_path: str, countries_path: str, output_path: str, checkpoint: str | None = None, once: bool = True,
    as_of_arrival: bool = True, keep_misses: bool = False,
) -> StreamingQuery:
    """Join each user record to its nationality's country and write it to a topic folder.

    Every micro-batch reads the country log afresh, so countries that change
    while the job runs are seen.  With ``as_of_arrival`` a record gets the
    country as the table stood when the record arrived, so the result does
    not depend on how the input is cut into batches; without, it gets the
    fully loaded table of the moment and keeps its own key.  A batch that is
    run again replaces its own folder.
    """
    enrich = joins.enrich_as_of_arrival if as_of_arrival else joins.enrich_from_loaded_table

    def write(batch: DataFrame, batch_id: int) -> None:
        countries = distinct_records(read_log(batch.sparkSession, countries_path, COUNTRY_LOG))
        enrich(batch, countries, keep_misses).write.mode("overwrite").parquet(_batch_folder(output_path, batch_id))

    return _start(record_stream(spark, users_path), checkpoint, once, "country-enrichment").foreachBatch(write).start()


def run_skip_corrupt(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, checkpoint: str | None = None, once: bool = True
) -> StreamingQuery:
    """Decode raw user payloads; records that can't be decoded go unchanged to the quarantine folder, the rest is passed on."""

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        payloads.passed_payloads(kept).write.mode("overwrite").parquet(_batch_folder(output_path, batch_id))
        payloads.quarantined_payloads(kept).filter("reason = 'corrupt'").write.mode("overwrite").parquet(
            _batch_folder(quarantine_path, batch_id))
        kept.unpersist()

    return _start(record_stream(spark, input_path, USER_PAYLOADS), checkpoint, once, "skip-corrupt").foreachBatch(write).start()


def run_user_loading(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, checkpoint: str | None = None, once: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Load raw user payloads into a table of current users; records that can't be loaded go to the quarantine folder.

    The keyed state holds the last good record of every key, and each
    micro-batch writes the keys it changed; :func:`read_latest_table` gives
    the current users.  The two queries have a checkpoint sub-folder each.
    """
    root = checkpoint or run_folder(spark, "user-loading")
    records = record_stream(spark, input_path, USER_PAYLOADS)
    good = payloads.decode_records(records).filter(F.col("key").isNotNull() & (F.col("status") != "corrupt"))
    held = F.struct((F.col("status") == "tombstone").alias("deleted"), "topic", "partition", "offset", *payloads.USER_COLS)
    latest = good.groupBy("key").agg(F.max_by(held, F.struct(*ARRIVAL)).alias("latest"))
    loading = _start(latest, f"{root}/users", once, "users").outputMode("update").foreachBatch(_changelog_writer(output_path))
    bad = _start(payloads.quarantined_payloads(records), f"{root}/quarantine", once, "quarantine").format("parquet")
    return loading.start(), bad.option("path", quarantine_path).start()


def run_production_guard(
    spark: SparkSession, input_path: str, output_path: str, metrics_path: str, checkpoint: str | None = None, once: bool = True
) -> StreamingQuery:
    """Publish user records; those the target schema rejects or that are too large are skipped and counted by reason."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = errors.check_publishable(batch).persist()
        written = checked.filter("status = 'written'").drop("status", "error_class", "value_bytes")
        written.write.mode("overwrite").parquet(_batch_folder(output_path, batch_id))
        drop_counts(checked, F.col("error_class")).write.mode("overwrite").parquet(_batch_folder(metrics_path, batch_id))
        checked.unpersist()

    return _start(record_stream(spark, input_path), checkpoint, once, "production-guard").foreachBatch(write).start()


def run_keyed_processor(
    spark: SparkSession, input_path: str, output_path: str, counts_path: str, checkpoint: str | None = None, once: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Forward user records born in 1970 or later, and keep the forwarded and dropped counts per key.

    The counts live in restart-safe keyed state; each micro-batch writes the
    keys it changed, so the last row of a key holds its counts.  A null
    value or birth date stops both queries.
    """
    root = checkpoint or run_folder(spark, "keyed-processor")
    records = record_stream(spark, input_path)
    forwarded = _start(apply_policy(records, errors.user_rules()), f"{root}/forwarded", once, "forwarded").format("parquet")
    counts = _start(errors.processor_counts(records), f"{root}/counts", once, "counts").outputMode("update")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_folder(counts_path, batch_id))

    return forwarded.option("path", output_path).start(), counts.foreachBatch(write).start()


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def run_dead_letter(
    spark: SparkSession, input_path: str, output_path: str, dead_letter_path: str, checkpoint: str | None = None, once: bool = True
) -> StreamingQuery:
    """Pass user records on; send each failing one, unchanged and with its error class, to the dead-letter folder."""
    rules = [ErrorRule(r.error_class, r.when, tolerated=True) for r in errors.user_rules()]

    def write(batch: DataFrame, batch_id: int) -> None:
        routed = route(batch, rules).persist()
        routed.filter("status = 'passed'").drop("status", "error_class").write.mode("overwrite").parquet(
            _batch_folder(output_path, batch_id))
        routed.filter("status = 'dead_letter'").drop("status").write.mode("overwrite").parquet(
            _batch_folder(dead_letter_path, batch_id))
        routed.unpersist()

    return _start(record_stream(spark, input_path), checkpoint, once, "dead-letter").foreachBatch(write).start()


def run_nationality_counts(
    spark: SparkSession, input_path: str, output_path: str, checkpoint: str | None = None, once: bool = True
) -> StreamingQuery:
    """Running user count per nationality, each batch's changed counts appended as a changelog."""
    return run_aggregate_job(spark, "count_users_by_nationality", input_path, output_path, checkpoint, once)


def run_guarded_processor(
    spark: SparkSession, input_path: str, output_path: str, metrics_path: str, checkpoint: str | None = None, once: bool = True,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Forward records under the skip-or-stop policy and record dropped counts per batch.

    The processor's one-minute wall-clock timer fails with a tolerated error
    on every run; each minute boundary passed since the previous batch adds
    one timer failure to that batch's dropped count.
    """
    state = {"last_minute": int(clock() // 60)}

    def write(batch: DataFrame, batch_id: int) -> None:
        cls = errors.error_class_of_users()
        tagged = batch.withColumn("__err", cls).persist()
        skipped = tagged.filter(F.col("__err") == "invalid_argument").count()
        forwarded = apply_policy(tagged.drop("__err"), errors.user_rules())
        forwarded.write.mode("overwrite").parquet(_batch_folder(output_path, batch_id))
        tagged.unpersist()
        minute = int(clock() // 60)
        timer_runs, state["last_minute"] = minute - state["last_minute"], minute
        spark.createDataFrame(
            [(batch_id, skipped, timer_runs, skipped + timer_runs)],
            "batch_id long, skipped_records long, timer_failures long, dropped long",
        ).write.mode("overwrite").parquet(_batch_folder(metrics_path, batch_id))

    return _start(record_stream(spark, input_path), checkpoint, once, "guarded-processor").foreachBatch(write).start()


WINDOW = "5 minutes"
GRACE = "1 minute"
JOIN_GRACE = "6 minutes"
"""A record can find partners up to the join's span of 5 minutes behind stream time, and 1 minute of grace later."""


def run_window_lists(
    spark: SparkSession, input_path: str, output_path: str, checkpoint: str | None = None, once: bool = True, advance: str = WINDOW
) -> StreamingQuery:
    """Users per last name in 5-minute event-time windows, each window written once when it closes.

    With an ``advance`` shorter than the window, such as ``2 minutes``,
    windows overlap and a record is listed in each that holds it.

    The watermark (set on the input) trails the largest timestamp seen by
    the grace period;
    Spark drops records older than the watermark and emits a window, in
    append mode, once the watermark passes its end.  Lists are in arrival
    order.
    """
    recs = record_stream(spark, input_path, grace=GRACE)
    recs = recs.filter(F.col("value").isNotNull() & F.col("value.last_name").isNotNull())
    lists = recs.groupBy(F.window("timestamp", WINDOW, advance).alias("w"), F.col("value.last_name").alias("last_name")).agg(
        ordered_list(user_struct(), F.struct(*[F.col(c) for c in ARRIVAL])).alias("users")
    )
    out = lists.select("last_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "users")
    return _start(out, checkpoint, once, "window-lists").format("parquet").option("path", output_path).outputMode(
        "append"
    ).start()


def run_interval_join(
    spark: SparkSession, input_path: str, output_path: str, checkpoint: str | None = None, once: bool = True, how: str = "inner"
) -> StreamingQuery:
    """Pairs of users-east and users-west records with equal last names at most 5 minutes apart.

    With ``how`` as ``left_outer`` or ``full_outer``, users-east records or
    all records without a partner follow once no partner can arrive any more.

    A stream-stream join: both sides carry a watermark of the join's span
    and one minute of grace on the record timestamp, so Spark keeps each side's records in state only while a partner
    can still arrive, and the time-range condition bounds that state.
    """
    recs = record_stream(spark, input_path, grace=JOIN_GRACE)
    recs = recs.filter(F.col("value").isNotNull() & F.col("value.last_name").isNotNull())

    def side(topic: str, p: str) -> DataFrame:
        s = recs.filter(F.col("topic") == topic).select(
            F.col("value.last_name").alias(f"{p}_last_name"), F.col("partition").alias(f"{p}_partition"),
            F.col("offset").alias(f"{p}_offset"), F.col("value.id").alias(f"{p}_id"), F.col("timestamp").alias(f"{p}_timestamp"),
        )
        return s

    left, right = side(EAST, "left"), side(WEST, "right")
    cond = (
        (F.col("left_last_name") == F.col("right_last_name"))
        & (F.col("right_timestamp") >= F.col("left_timestamp") - F.expr(f"INTERVAL {WINDOW}"))
        & (F.col("right_timestamp") <= F.col("left_timestamp") + F.expr(f"INTERVAL {WINDOW}"))
    )
    pairs = left.join(right, cond, how)
    last_name = F.coalesce("left_last_name", "right_last_name").alias("last_name")
    out = pairs.select(last_name, *[c for c in pairs.columns if not c.endswith("last_name")])
    return _start(out, checkpoint, once, "interval-join").format("parquet").option("path", output_path).outputMode(
        "append"
    ).start()


def run_print_users(
    spark: SparkSession, input_path: str, text_path: str, checkpoint: str | None = None, once: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Labelled lines per user record: users-east appended to a text folder, users-west to the console.

    Two queries over one input, each with its own checkpoint sub-folder.
    """
    root = checkpoint or run_folder(spark, "print-users")
    lines = transforms.print_users_records(record_stream(spark, input_path))
    east = lines.filter(F.col("topic") == EAST).select("line")
    west = lines.filter(F.col("topic") == WEST).select("line")
    q_east = _start(east, f"{root}/east", once, "print-east").format("text").option("path", text_path).start()
    q_west = _start(west, f"{root}/west", once, "print-west").format("console").option("truncate", "false").start()
    return q_east, q_west


def run_foreach_users(
    spark: SparkSession, input_path: str, action: Callable, checkpoint: str | None = None, once: bool = True
) -> StreamingQuery:
    """Run ``action`` once per user record on the executors; the stream has no output.

    ``action`` is a function of one row, or an object with Spark's
    ``open``/``process``/``close`` methods for per-partition resources.
    """
    recs = transforms.foreach_users_records(record_stream(spark, input_path))
    return _start(recs, checkpoint, once, "foreach-users").foreach(action).start()


RECONCILE_OUT = (
    "key string, customer_topic string, customer_partition int, customer_offset bigint, customer_id bigint, "
    "order_partition int, order_offset bigint, order_id bigint, total_amount double, completed_at timestamp"
)
RECONCILE_STATE = (
    "has_customer boolean, c_topic string, c_partition int, c_offset bigint, c_id bigint, "
    "has_order boolean, o_partition int, o_offset bigint, o_id bigint, o_total double"
)


def _names(ddl: str) -> list[str]:
    return [f.strip().split(" ")[0] for f in ddl.split(",")]
_ARRIVAL_COLS = ["received_at", "topic", "partition", "offset"]


def _int(v):
    """A nullable integer column arrives in pandas as floats with NaN; state fields need Python ints."""
    import pandas as pd

    return None if pd.isna(v) else int(v)


def _reconcile_key(key, batches, state):
    """One key's records of one micro-batch, in arrival order, against its waiting customer and order."""
    import pandas as pd

    s = dict(zip(_names(RECONCILE_STATE), state.get)) if state.exists else {"has_customer": False, "has_order": False}
    out = []
    # One key's records of one micro-batch: bounded by the batch size the trigger sets.
    chunks = list(batches)
    rows = pd.concat(chunks).sort_values(_ARRIVAL_COLS).itertuples(index=False) if chunks else []
    for r in rows:
        if r.side == "customer":
            s.update(has_customer=True, c_topic=r.topic, c_partition=int(r.partition), c_offset=int(r.offset), c_id=_int(r.id))
        else:
            s.update(has_order=True, o_partition=int(r.partition), o_offset=int(r.offset), o_id=_int(r.order_id),
                     o_total=None if pd.isna(r.total_amount) else float(r.total_amount))
        if s["has_customer"] and s["has_order"]:
            out.append((key[0], s["c_topic"], s["c_partition"], s["c_offset"], s["c_id"], s["o_partition"],
                        s["o_offset"], s["o_id"], s["o_total"], r.timestamp))
            s = {"has_customer": False, "has_order": False}
    state.update(tuple(s.get(f) for f in _names(RECONCILE_STATE)))
    yield pd.DataFrame(out, columns=_names(RECONCILE_OUT))


def run_reconciliation(
    spark: SparkSession, users_path: str, orders_path: str, output_path: str, checkpoint: str | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Pair customers and orders of the same customer id, with waiting records in restart-safe keyed state.

    Per key the state holds at most one waiting customer and one waiting
    order, so it stays small however many records a key has; a newer
    record replaces the waiting one of its side, and a completed pair clears
    both.  Within a micro-batch each key's records are handled in arrival
    order, and micro-batches follow the arrival order of the input files.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    cust = record_stream(spark, users_path).filter(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "key", *_ARRIVAL_COLS, "timestamp", F.lit("customer").alias("side"), F.col("value.id").alias("id"),
        F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("double").alias("total_amount"),
    )
    orders = record_stream(spark, orders_path, ORDER_LOG).filter(
        F.col("value").isNotNull() & F.col("value.customer_id").isNotNull()
    ).select(
        F.col("value.customer_id").cast("string").alias("key"), *_ARRIVAL_COLS, "timestamp", F.lit("order").alias("side"),
        F.lit(None).cast("bigint").alias("id"), F.col("value.id").alias("order_id"),
        F.col("value.total_amount").alias("total_amount"),
    )
    pairs = cust.unionByName(orders).groupBy("key").applyInPandasWithState(
        _reconcile_key, RECONCILE_OUT, RECONCILE_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return _start(pairs, checkpoint, once, "reconciliation").format("parquet").option("path", output_path).outputMode(
        "append"
    ).start()


def run_latest_by_key(
    spark: SparkSession, input_path: str, output_path: str, checkpoint: str | None = None, once: bool = True
) -> StreamingQuery:
    """Keep the last user value written per record key, as a changelog of the keys each batch changed.

    An update-mode aggregation holds one row per key in the state store;
    each micro-batch writes its changed keys to a folder named by its batch
    id.  A tombstone shows as a change to a null value, which deletes the
    key.  :func:`read_latest_table` resolves the current table.
    """
    recs = record_stream(spark, input_path).filter(F.col("key").isNotNull())
    payload = F.struct(F.col("value").isNull().alias("deleted"), "value", "topic", "partition", "offset", "timestamp")
    latest = recs.groupBy("key").agg(F.max_by(payload, F.struct(*[F.col(c) for c in ARRIVAL])).alias("latest"))

    writer = _start(latest, checkpoint, once, "latest-by-key").outputMode("update")
    return writer.foreachBatch(_changelog_writer(output_path)).start()


def _changelog_writer(output_path: str) -> Callable[[DataFrame, int], None]:
    """Writes the ``latest`` record of the keys that a batch changed to the batch's own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("key", "latest.*").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_folder(output_path, batch_id))

    return write


def read_latest_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The current latest-value table from the changelog of :func:`run_latest_by_key`: last change per key, deletes removed."""
    changes = spark.read.parquet(output_path)
    last = changes.groupBy("key").agg(F.max_by(F.struct(*[c for c in changes.columns if c != "key"]), "batch_id").alias("l"))
    return last.filter(~F.col("l.deleted")).select("key", "l.*").drop("deleted", "batch_id")
