"""Per-record transforms, routing and merging.

All of these are narrow: no shuffle, built-in expressions only, and they
work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logtide.functions.columns import append_headers, json_object

ROWS_OF_TASK = 4_000_000
"""Rows of an output partition that one task sorts."""


def keep(df: DataFrame, predicate: Column) -> DataFrame:
    """Records for which ``predicate`` is true (null counts as false)."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def drop_matching(df: DataFrame, predicate: Column) -> DataFrame:
    """The exact complement of :func:`keep`: records where ``predicate`` is not true."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def map_value_fields(df: DataFrame, changes: dict[str, Callable[[Column], Column]], value: str = "value") -> DataFrame:
    """Rewrite fields of the value struct in place; a null value stays null."""
    v = F.col(value)
    new = v
    for field, fn in changes.items():
        new = new.withField(field, fn(v[field]))
    return df.withColumn(value, F.when(v.isNull(), v).otherwise(new))


def select_key(df: DataFrame, key: Column) -> DataFrame:
    """Replace the record key; the value is unchanged."""
    return df.withColumn("key", key)


def flat_map(df: DataFrame, outputs: list[tuple[Column, Column]], position: str = "position") -> DataFrame:
    """One record to several (key, name) records, numbered from 0 in list order."""
    pairs = F.array(*[F.struct(k.alias("k"), v.alias("v")) for k, v in outputs])
    return df.select("*", F.posexplode(pairs).alias(position, "__kv")).select(
        *[c for c in df.columns if c != "key"], position, F.col("__kv.k").alias("key"), F.col("__kv.v").alias("name")
    )


def branch(df: DataFrame, branches: list[tuple[str, Column]], default: str = "default", name: str = "branch") -> DataFrame:
    """Label each record with the first branch whose predicate holds, else ``default``."""
    label = F.lit(default)
    for b, pred in reversed(branches):
        label = F.when(F.coalesce(pred, F.lit(False)), F.lit(b)).otherwise(label)
    return df.withColumn(name, label)


def merge(*dfs: DataFrame) -> DataFrame:
    """All records of several inputs, duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def key_partition(key: Column, partitions: int) -> Column:
    """Output partition of a key: the same hash Spark's ``repartition(n, key)`` uses."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def repartition_by_key(df: DataFrame, partitions: int, key: str = "key", most: int = ROWS_OF_TASK) -> DataFrame:
    """Redistribute by key into ``partitions`` partitions, keeping offset order within each.

    An output partition of more than about ``most`` rows is a run of several
    tasks.  Each takes the next part of every input partition's offsets, so
    order is kept from task to task and no task grows with the log.
    """
    source = ["topic", "partition"]
    ranges = df.groupBy(*source).agg(F.count("*").alias("__rows"), F.min("offset").alias("__from"), F.max("offset").alias("__to"))
    rows = ranges.agg(F.sum("__rows")).first()[0] or 0
    parts = -(-rows // (partitions * most)) or 1
    df, task = df.withColumn("out_partition", key_partition(F.col(key), partitions)), F.col("out_partition")
    columns = df.columns
    if parts > 1:
        df = df.join(F.broadcast(ranges), source)
        share = (F.col("offset") - F.col("__from")) / (F.col("__to") - F.col("__from") + 1)
        task = (task * parts + F.least(F.floor(share * parts), F.lit(parts - 1))).cast("int")
    return df.repartitionById(partitions * parts, task).select(columns).sortWithinPartitions("topic", "partition", "offset")


def with_metadata(df: DataFrame, user: Column, header: tuple[str, str] | None = None) -> DataFrame:
    """Wrap the value with its position, and optionally append a constant header."""
    out = df.withColumn("user", user)
    if header:
        out = out.withColumn("headers", append_headers("headers", [(header[0], F.lit(header[1]))]))
    return out


def print_line(label: Column, key: Column, value_json: Column) -> Column:
    """``[label]: Processing key = K, value = V``, nulls printed as null."""
    return F.concat(
        F.lit("["),
        label,
        F.lit("]: Processing key = "),
        F.coalesce(key, F.lit("null")),
        F.lit(", value = "),
        F.coalesce(value_json, F.lit("null")),
    )


def encode_payload(fields: list[tuple[str, Column]], tombstone: Column | None = None) -> Column:
    """UTF-8 JSON payload of the named fields; null where ``tombstone`` holds."""
    payload = json_object(fields).cast("binary")
    if tombstone is None:
        return payload
    return F.when(tombstone, F.lit(None).cast("binary")).otherwise(payload)


def peek(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Pass records on unchanged while computing ``metrics`` over them.

    Built on ``DataFrame.observe``: the metrics are aggregated alongside the
    job that consumes the result, with no extra pass over the data, and read
    from the returned ``Observation`` once that job has run.  On a stream,
    they are reported with each batch's progress.
    """
    obs = Observation(name)
    return df.observe(obs, *(metrics or (F.count(F.lit(1)).alias("records"),))), obs


def map_table_values(table: DataFrame, value: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Map the values of a keyed table (such as an aggregate's result), keys unchanged."""
    return table.withColumn(value, fn(F.col(value)))
