"""Order-dependent operators that scale to hot keys.

Many results on a log depend on arrival order: the running count of a key,
stream time (the running maximum of timestamps), the previous record of a
key.  The textbook form is a window function partitioned by the key and
ordered by arrival, which puts every record of a key into one task.  On a
log where one key holds a third of all records that task never finishes.

These operators split the order into time blocks instead.  Rows are only
ever windowed inside one (key, block); per-block summaries are combined by
a second window over the (much smaller) block table, and a third over
super-blocks, then joined back.  Every window partition is bounded by the
block width, not by the key's share of the data:

* rows: partition (key, block), at most one block of one key's records;
* blocks: partition (key, super-block), at most ``super_ms / block_ms`` rows;
* super-blocks: partition (key), at most the time span / ``super_ms`` rows.

The aggregates must be associative (max, min, sum; max/min of a struct give
arg-max/arg-min).  Keys must be non-null: callers drop or replace null keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.columns import bucket

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def combine(kind: str, a: Column, b: Column) -> Column:
    """The ``kind`` of aggregate over two parts from the aggregates of each; null for a part without rows."""
    if kind == "max":
        return F.greatest(a, b)
    if kind == "min":
        return F.least(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _window(keys: list[str], extra: list[str]):
    cols = [*keys, *extra]
    return Window.partitionBy(*cols) if cols else Window.partitionBy(F.lit(0))


@dataclass(frozen=True)
class Scan:
    """A running aggregate in order: ``kind`` of ``expr`` over the rows so far.

    ``inclusive=False`` leaves the current row out (the value "before" it).
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True


HOT_KEY_ROWS = 100_000
"""Keys with more rows than this take the block decomposition; the others one window per key."""

MAX_HOT_KEYS = 200_000
"""Hot keys are broadcast; there are at most rows / HOT_KEY_ROWS of them, and above this many, every key takes blocks."""


def _plain_running(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan]) -> DataFrame:
    """Running aggregates with one window per key: for keys whose row count is known to be small."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df
    for s in scans:
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if s.inclusive else -1)
        val = _AGG[s.kind](s.expr).over(frame)
        if s.kind == "sum":
            val = F.coalesce(val, F.lit(0)).cast("long")
        out = out.withColumn(s.name, val)
    return out


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    scans: list[Scan],
    block_ms: int = 1_000,
    super_ms: int = 3_600_000,
    hot_key_rows: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Add running aggregates per key in the order given by ``order``.

    ``order[0]`` must be a timestamp column (the arrival time); the other
    columns break ties.  Null ``expr`` values are ignored, as in SQL.

    With ``hot_key_rows``, rows are counted per key first (a shuffle of the
    keys alone, combined map-side).  Keys above the threshold are hot: at
    most rows / ``hot_key_rows`` of them, broadcast after a size check, and
    they take the block decomposition.  The other keys take one window per
    key, whose partitions are bounded by the threshold.
    """
    if super_ms % block_ms:
        raise ValueError("super_ms must be a multiple of block_ms")
    if keys and hot_key_rows:
        from logtide.operators.joins import small_enough
        from logtide.operators.lineage import materialize

        # The input is read three times (counts, cold keys, hot keys): write it once.
        df = materialize(df)
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
        hot = counts.filter(F.col("__n") > hot_key_rows).select(*keys)
        if small_enough(hot, MAX_HOT_KEYS):
            hot = F.broadcast(hot)
            cold = _plain_running(df.join(hot, keys, "left_anti"), keys, order, scans)
            warm = running(df.join(hot, keys, "left_semi"), keys, order, scans, block_ms, super_ms, hot_key_rows=None)
            return cold.unionByName(warm)
    return _blocked_running(df, keys, order, scans, block_ms, super_ms)


def _blocked_running(
    df: DataFrame, keys: list[str], order: list[str], scans: list[Scan], block_ms: int, super_ms: int
) -> DataFrame:
    time_col = order[0]
    b0, b1 = "__blk", "__sup"
    rows = df.withColumn(b0, bucket(time_col, block_ms))
    w_in = _window(keys, [b0]).orderBy(*order)
    for s in scans:
        frame = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow if s.inclusive else -1)
        rows = rows.withColumn(f"__in_{s.name}", _AGG[s.kind](s.expr).over(frame))

    blocks = rows.groupBy(*keys, b0).agg(*[_AGG[s.kind](s.expr).alias(f"__tot_{s.name}") for s in scans])
    blocks = blocks.withColumn(b1, F.floor(F.col(b0) * F.lit(block_ms) / F.lit(super_ms)).cast("long"))
    w_blk = _window(keys, [b1]).orderBy(b0).rowsBetween(Window.unboundedPreceding, -1)
    for s in scans:
        blocks = blocks.withColumn(f"__bin_{s.name}", _AGG[s.kind](F.col(f"__tot_{s.name}")).over(w_blk))

    supers = blocks.groupBy(*keys, b1).agg(
        *[_AGG[s.kind](F.col(f"__tot_{s.name}")).alias(f"__stot_{s.name}") for s in scans]
    )
    w_sup = _window(keys, []).orderBy(b1).rowsBetween(Window.unboundedPreceding, -1)
    supers = supers.select(
        *keys, b1, *[_AGG[s.kind](F.col(f"__stot_{s.name}")).over(w_sup).alias(f"__sbefore_{s.name}") for s in scans]
    )

    blocks = blocks.join(supers, [*keys, b1], "left").select(
        *keys,
        b0,
        *[
            combine(s.kind, F.col(f"__sbefore_{s.name}"), F.col(f"__bin_{s.name}")).alias(f"__before_{s.name}")
            for s in scans
        ],
    )
    out = rows.join(blocks, [*keys, b0], "left")
    for s in scans:
        val = combine(s.kind, F.col(f"__before_{s.name}"), F.col(f"__in_{s.name}"))
        if s.kind == "sum":
            val = val.cast("long")
        out = out.withColumn(s.name, val)
    drop = [b0] + [c for s in scans for c in (f"__in_{s.name}", f"__before_{s.name}")]
    return out.drop(*drop)


def neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    prev: str | None = "prev",
    next: str | None = "next",
    block_ms: int = 1_000,
    hot_key_rows: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Add the ``value`` of the previous and/or next row of the same key in order.

    ``value`` should be a non-null struct so that "no neighbour" (null) can be
    told apart from a neighbour whose fields are null.  Keys are split by
    size as in :func:`running`: small keys take one window per key, hot keys
    the block decomposition.
    """
    if keys and hot_key_rows:
        from logtide.operators.joins import small_enough
        from logtide.operators.lineage import materialize

        df = materialize(df)
        hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > hot_key_rows).select(*keys)
        if small_enough(hot, MAX_HOT_KEYS):
            hot = F.broadcast(hot)
            cold = df.join(hot, keys, "left_anti").withColumn("__v", value)
            w = Window.partitionBy(*keys).orderBy(*order)
            if prev:
                cold = cold.withColumn(prev, F.lag("__v").over(w))
            if next:
                cold = cold.withColumn(next, F.lead("__v").over(w))
            warm = neighbours(df.join(hot, keys, "left_semi"), keys, order, value, prev, next, block_ms, hot_key_rows=None)
            return cold.drop("__v").unionByName(warm)
    time_col = order[0]
    b0 = "__blk"
    ordkey = F.struct(*[F.col(c) for c in order])
    rows = df.withColumn(b0, bucket(time_col, block_ms)).withColumn("__v", value)
    w = _window(keys, [b0]).orderBy(*order)
    rows = (
        rows.withColumn("__p_in", F.lag("__v").over(w))
        .withColumn("__n_in", F.lead("__v").over(w))
        .withColumn("__first", F.row_number().over(w) == 1)
        .withColumn("__last", F.lead(F.lit(1)).over(w).isNull())
    )
    blocks = rows.groupBy(*keys, b0).agg(
        F.min_by("__v", ordkey).alias("__bf"), F.max_by("__v", ordkey).alias("__bl")
    )
    wb = _window(keys, []).orderBy(b0)
    blocks = blocks.select(
        *keys, b0, F.lag("__bl").over(wb).alias("__pb"), F.lead("__bf").over(wb).alias("__nb")
    )
    out = rows.join(blocks, [*keys, b0], "left")
    if prev:
        out = out.withColumn(prev, F.when(F.col("__first"), F.col("__pb")).otherwise(F.col("__p_in")))
    if next:
        out = out.withColumn(next, F.when(F.col("__last"), F.col("__nb")).otherwise(F.col("__n_in")))
    return out.drop(b0, "__v", "__p_in", "__n_in", "__first", "__last", "__pb", "__nb")


def stream_time(
    df: DataFrame,
    ts: str = "timestamp",
    order: list[str] | None = None,
    name: str = "stream_time",
    before: str | None = None,
    block_ms: int = 1,
    super_ms: int = 60_000,
) -> DataFrame:
    """Stream time at each record: the greatest ``ts`` among records arrived so far.

    Arrival order is ``order`` (default: received_at, topic, partition,
    offset), across all keys, as one clock.  ``before`` also adds the stream
    time just before the record (null for the first record).  Blocks default
    to single milliseconds of arrival, so a window partition holds only the
    records appended in one millisecond.
    """
    from logtide.sources.logs import ARRIVAL

    scans = [Scan(name, "max", F.col(ts))]
    if before:
        scans.append(Scan(before, "max", F.col(ts), inclusive=False))
    return running(df, [], order or ARRIVAL, scans, block_ms=block_ms, super_ms=super_ms)
