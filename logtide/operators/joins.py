"""Joins of streams with streams, with changing tables and with lookup tables,
and the reconciliation of two streams.

* Interval join: equal keys and timestamps within a range.  The range is a
  residual filter, so the join key gets a time bucket as well; a hot key is
  then spread over its buckets and each record meets only the partners of
  three buckets.
* As-of join: each stream record sees the table as it stood when the record
  arrived.  A small table (checked by counting at most ``max_rows`` + 1 of
  its versions) is broadcast with each version's validity interval; a large
  one goes through a running scan over the union of table and stream rows.
* Lookup join against the table's final state, broadcast behind the same
  check, else a shuffle join.
* Reconciliation: per key, a record pairs with a waiting record of the other
  side; a completed pair clears both.  With at most one record waiting
  between records, a pair is always two adjacent records of a key: mark each
  record whose side differs from the one before it; in each unbroken run of
  marked records, the 1st, 3rd, 5th... complete a pair with their
  predecessor.  The runs and their parity come from two block-decomposed
  scans: the previous record and the record's index, then the index of the
  last unmarked record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.columns import bucket, millis
from logtide.operators.ordered import Scan, neighbours, running


def small_enough(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows`` + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ts: str,
    before_ms: int,
    after_ms: int,
) -> DataFrame:
    """Pairs with equal ``key`` and ``left.ts - before <= right.ts <= left.ts + after``.

    Both inputs have columns ``key`` and ``ts``; the output has the left
    columns prefixed ``l_`` and the right ones ``r_``.
    """
    width = max(before_ms, after_ms, 1)
    lt = left.select([F.col(c).alias(f"l_{c}") for c in left.columns]).withColumn("__b", bucket(f"l_{ts}", width))
    r = right.select([F.col(c).alias(f"r_{c}") for c in right.columns])
    rt = millis(f"r_{ts}")
    r = r.withColumn(
        "__b",
        F.explode(
            F.sequence(
                F.floor((rt - F.lit(after_ms)) / F.lit(width)).cast("long"),
                F.floor((rt + F.lit(before_ms)) / F.lit(width)).cast("long"),
            )
        ),
    )
    joined = lt.join(r, (F.col(f"l_{key}") == F.col(f"r_{key}")) & (lt["__b"] == r["__b"]))
    d = millis(f"r_{ts}") - millis(f"l_{ts}")
    return joined.filter((d >= -F.lit(before_ms)) & (d <= F.lit(after_ms))).drop("__b")


def unmatched(side: DataFrame, pairs: DataFrame, id_cols: list[str], prefix: str) -> DataFrame:
    """Rows of ``side`` that appear in no pair (matched on ``id_cols`` of that side)."""
    seen = pairs.select([F.col(f"{prefix}{c}").alias(c) for c in id_cols]).distinct()
    return side.join(seen, id_cols, "left_anti")


def table_versions(changes: DataFrame, key: str, order: list[str], value: Column, time_col: str) -> DataFrame:
    """Each table change with the arrival time of the next change of its key.

    Returns ``key``, ``valid_from``, ``valid_to`` (null while current) and
    ``version`` (``value`` wrapped so that a deletion is a null ``v``).
    """
    v = changes.select(
        F.col(key).alias("key"), *[F.col(c) for c in order if c != key], F.struct(value.alias("v")).alias("version")
    )
    # Only used on tables that passed the size check, so no key is hot.
    v = neighbours(v, ["key"], order, F.struct(F.col(time_col).alias("t")), prev=None, next="__next", hot_key_rows=None)
    return v.select("key", F.col(time_col).alias("valid_from"), F.col("__next.t").alias("valid_to"), "version")


def asof_join(
    stream: DataFrame,
    stream_key: Column,
    changes: DataFrame,
    key: str,
    order: list[str],
    value: Column,
    time_col: str = "received_at",
    max_rows: int = 200_000,
) -> DataFrame:
    """Each stream row with ``version.v``: the table value for its key when it arrived.

    A table change arriving at the same time as a stream record is applied
    before it.  ``version.v`` is null when the key was absent or deleted.
    """
    if small_enough(changes, max_rows):
        versions = table_versions(changes, key, order, value, time_col)
        s = stream.withColumn("__sk", stream_key)
        cond = (
            (s["__sk"] == versions["key"])
            & (versions["valid_from"] <= s[time_col])
            & (versions["valid_to"].isNull() | (versions["valid_to"] > s[time_col]))
        )
        out = s.join(F.broadcast(versions), cond, "left")
        return out.select(*[s[c] for c in stream.columns], versions["version"].alias("version"))
    return _asof_scan(stream, stream_key, changes, key, order, value, time_col)


def _asof_scan(stream, stream_key, changes, key, order, value, time_col):
    rest = [c for c in order if c != time_col]
    tab = changes.select(
        F.col(key).alias("__sk"),
        F.col(time_col).alias("__t"),
        F.lit(0).alias("__side"),
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(rest)],
        F.struct(value.alias("v")).alias("__ver"),
        F.lit(None).cast("struct<__row:int>").alias("__row"),
    )
    s = stream.withColumn("__sk", stream_key)
    row = F.struct(*[F.col(c) for c in stream.columns]).alias("__row")
    srows = s.select(
        "__sk",
        F.col(time_col).alias("__t"),
        F.lit(1).alias("__side"),
        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(rest)],
        F.lit(None).cast(tab.schema["__ver"].dataType).alias("__ver"),
        row,
    )
    tab = tab.withColumn("__row", F.lit(None).cast(srows.schema["__row"].dataType))
    both = tab.unionByName(srows).filter(F.col("__sk").isNotNull())
    ordc = ["__t", "__side", *[f"__o{i}" for i in range(len(rest))]]
    seen = F.when(F.col("__side") == 0, F.struct(*[F.col(c) for c in ordc], F.col("__ver").alias("ver")))
    scanned = running(both, ["__sk"], ordc, [Scan("__cur", "max", seen)])
    matched = scanned.filter(F.col("__side") == 1).select("__row.*", F.col("__cur.ver").alias("version"))
    missing = s.filter(F.col("__sk").isNull()).drop("__sk").withColumn("version", F.lit(None).cast(tab.schema["__ver"].dataType))
    return matched.unionByName(missing)


def lookup_join(stream: DataFrame, stream_key: Column, table: DataFrame, key: str, how: str = "inner", max_rows: int = 200_000) -> DataFrame:
    """Join to a table's final state on a key derived from the stream row."""
    s = stream.withColumn("__sk", stream_key)
    t = F.broadcast(table) if small_enough(table, max_rows) else table
    return s.join(t, s["__sk"] == table[key], how).drop("__sk")


def reconcile(df: DataFrame, key: str, order: list[str], side: str, payload: Column) -> DataFrame:
    """Per key, pair each record with a waiting record of the other side.

    Adds ``paired`` (this record completed a pair) and ``partner`` (the
    ``payload`` and side of the waiting record it paired with).  Keys must be
    non-null.
    """
    carried = F.struct(F.col(side).alias("side"), payload.alias("p"))
    # The previous record is the running maximum of (arrival, record) before
    # this one; it shares one ordered pass with the record's index.
    last = F.struct(F.struct(*[F.col(c) for c in order]).alias("o"), carried.alias("c"))
    df = running(df, [key], order, [Scan("__last", "max", last, inclusive=False), Scan("__idx", "sum", F.lit(1))])
    df = df.withColumn("__prev", F.col("__last.c")).drop("__last")
    df = df.withColumn("__marked", F.col("__prev").isNotNull() & (F.col("__prev.side") != F.col(side)))
    df = running(df, [key], order, [Scan("__head", "max", F.when(~F.col("__marked"), F.col("__idx")))])
    paired = F.col("__marked") & (F.pmod(F.col("__idx") - F.col("__head"), F.lit(2)) == 1)
    return (
        df.withColumn("paired", paired)
        .withColumn("partner", F.when(paired, F.col("__prev")))
        .drop("__prev", "__marked", "__idx", "__head")
    )
