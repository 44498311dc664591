"""Tables derived from changelogs, and the output of periodic timers.

* latest value per key (a tombstone deletes the key) and log compaction;
* version history: one row per version with its validity interval;
* retained history per (key, timestamp) with a retention period;
* stream-time ticks: a timer firing after the first record and after each
  record that moves stream time into a new interval, with the snapshots and
  purges that such a timer emits.

Latest-value tables are one aggregate with map-side combine.  Version
history uses the block-decomposed previous/next lookups of
:mod:`logtide.operators.ordered`.  Tick tables hold one row per interval of
stream time, so their size is bounded by the time span of the log, not by
its volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.columns import bucket
from logtide.operators.ordered import neighbours


def latest_by_key(df: DataFrame, keys: list[str], order: list[str], payload: Column, keep_deleted: bool = False) -> DataFrame:
    """Per key, the record last in ``order``; keys whose last value is null are removed.

    ``payload`` is carried from the deciding record and must contain a
    ``value`` field; the result has the key columns and ``latest``.
    """
    out = df.groupBy(*keys).agg(F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("latest"))
    return out if keep_deleted else out.filter(F.col("latest.value").isNotNull())


def version_history(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str = "value",
    time_col: str = "received_at",
) -> DataFrame:
    """One row per version of each key's value, valid from its start to the next change.

    A non-null value equal to the current one (null fields equal) changes
    nothing; a different one closes the current version and opens a new one;
    a null value closes the current version.  Adds ``valid_from`` and
    ``valid_to`` (null while current) to the starting records.
    """
    wrapped = F.struct(F.col(value).alias("v"))
    prev = neighbours(df, [key], order, wrapped, prev="__prev", next=None)
    v = F.col(value)
    starts = v.isNotNull() & (F.col("__prev").isNull() | F.col("__prev.v").isNull() | ~F.col("__prev.v").eqNullSafe(v))
    events = prev.withColumn("__start", starts).filter(F.col("__start") | v.isNull()).drop("__prev")
    events = neighbours(events, [key], order, F.struct(F.col(time_col).alias("t")), prev=None, next="__close")
    return events.filter("__start").withColumn("valid_from", F.col(time_col)).withColumn(
        "valid_to", F.col("__close.t")
    ).drop("__start", "__close")


def ticks(df: DataFrame, st: str, st_before: str, interval_ms: int) -> tuple[DataFrame, DataFrame]:
    """Stream-time ticks of a timer firing every ``interval_ms``.

    A tick fires after the first record and after each record whose stream
    time ``st`` is in a later interval than the stream time before it
    (``st_before``).  Skipped intervals get no tick.

    Returns ``(records, tick_table)``.  Each record gets ``tick_no``, the
    interval of the first tick at or after it (null after the last tick),
    and ``tick_time``, the stream time at that tick.  The tick table has one
    row per tick: ``tick_no``, ``tick_time``, ``tick_idx`` (1, 2, ...) and
    ``tick_row`` (the arrival struct of the record that fired it).
    """
    m = bucket(st, interval_ms)
    fired = F.col(st_before).isNull() | (bucket(st_before, interval_ms) < m)
    recs = df.withColumn("__m", m).withColumn("__fired", fired)
    table = recs.filter("__fired").select(F.col("__m").alias("tick_no"), F.col(st).alias("tick_time"))
    # One tick per interval that stream time reaches: bounded by the log's time span.
    w = Window.partitionBy(F.lit(0)).orderBy("tick_no")
    table = (
        table.withColumn("tick_idx", F.row_number().over(w).cast("long"))
        .withColumn("__next_no", F.lead("tick_no").over(w))
        .withColumn("__next_time", F.lead("tick_time").over(w))
    )
    nxt = table.select(F.col("tick_no").alias("__m"), "__next_no", "__next_time", F.col("tick_time").alias("__own_time"))
    recs = recs.join(nxt, "__m", "left")
    recs = recs.withColumn("tick_no", F.when(F.col("__fired"), F.col("__m")).otherwise(F.col("__next_no"))).withColumn(
        "tick_time", F.when(F.col("__fired"), F.col("__own_time")).otherwise(F.col("__next_time"))
    )
    recs = recs.drop("__m", "__fired", "__next_no", "__next_time", "__own_time")
    return recs, table.drop("__next_no", "__next_time")


def snapshot_counts(
    recs: DataFrame,
    tick_table: DataFrame,
    key: str,
    counted: Column,
    period: Column | None = None,
) -> DataFrame:
    """Per tick, the running count of every key counted so far.

    ``recs`` come from :func:`ticks`.  ``counted`` marks the records that add
    one to their key.  With ``period`` (a non-decreasing value in arrival
    order, such as a wall-clock interval), all counts restart at zero when it
    changes, and keys seen before stay in the snapshots with their new count.
    Returns ``tick_time``, the key and ``count``.
    """
    per = period if period is not None else F.lit(0)
    tick_period = recs.filter(F.col("tick_no").isNotNull()).groupBy("tick_no").agg(F.max(per).alias("tick_period"))
    tt = tick_table.join(tick_period, "tick_no", "left")
    last_idx = tt.agg(F.max("tick_idx").alias("last_idx"))
    period_end = tt.groupBy(F.col("tick_period").alias("__pp")).agg(F.max("tick_idx").alias("period_last"))

    c = (
        recs.filter(counted & F.col("tick_no").isNotNull())
        .groupBy(key, "tick_no", per.alias("__p"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    c = c.join(tt.select("tick_no", "tick_idx", "tick_period"), "tick_no")
    known = c.groupBy(key).agg(F.min("tick_idx").alias("first_idx"))
    # Counts reach the ticks of their own period only, from their own tick on.
    live = c.filter(F.col("__p") == F.col("tick_period")).drop("tick_period")
    if period is None:
        live = live.withColumn("period_last", last_idx.scalar())
    else:
        live = live.join(period_end, F.col("__p") == F.col("__pp"), "left").drop("__pp")
    w = Window.partitionBy(key, "__p").orderBy("tick_idx")
    live = live.withColumn("cum", F.sum("n").over(w)).withColumn("__next", F.lead("tick_idx").over(w))
    live = live.select(
        key,
        F.explode(F.sequence(F.col("tick_idx"), F.coalesce(F.col("__next") - 1, F.col("period_last")))).alias("tick_idx"),
        F.col("cum").cast("long").alias("count"),
    )
    base = known.select(
        key, F.explode(F.sequence(F.col("first_idx"), last_idx.scalar())).alias("tick_idx"), F.lit(0).cast("long").alias("count")
    )
    snap = base.unionByName(live).groupBy(key, "tick_idx").agg(F.max("count").alias("count"))
    return snap.join(tt.select("tick_idx", "tick_time"), "tick_idx").select("tick_time", key, "count")


def purged_at_ticks(recs: DataFrame, key: str, order: list[str], carried: Column) -> DataFrame:
    """Keys held at each tick, where every tick purges all held keys.

    ``recs`` come from :func:`ticks`.  Within each run of records up to a
    tick, a key is held at the tick when its last record there has a value.
    Keys still held after the last tick get a null ``purged_at``.  Returns the
    key, ``purged_at`` and ``last``, the ``carried`` struct of the record that
    set the key.
    """
    last = recs.groupBy(key, "tick_no", "tick_time").agg(
        F.max_by(F.struct(F.col("value").isNotNull().alias("held"), carried.alias("c")), F.struct(*[F.col(c) for c in order])).alias("l")
    )
    return last.filter("l.held").select(key, F.col("tick_time").alias("purged_at"), F.col("l.c").alias("last"))
