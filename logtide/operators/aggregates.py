"""Keyed aggregates, their final tables and their changelogs.

A final table is one ``groupBy().agg()`` with map-side partial aggregation,
so a hot key is folded on the map side before the shuffle.  A changelog (the
running value after every record) uses the block-decomposed scans of
:mod:`logtide.operators.ordered`, never a window over a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators.ordered import Scan, combine, running


def count_by(df: DataFrame, key: Column | str, name: str = "count") -> DataFrame:
    """Records per key (rows with a null key are left out)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.filter(k.isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias(name))


def running_from(df: DataFrame, key: str, order: list[str], scans: list[Scan], carried: DataFrame | None) -> DataFrame:
    """Running aggregates that go on from the values in ``carried``, which has ``key`` and a column for each scan."""
    out = running(df, [key], order, scans)
    if carried is None:
        return out
    before = carried.select(key, *(F.col(s.name).alias(f"__{s.name}") for s in scans))
    joined = out.join(before, key, "left")
    return joined.withColumns({s.name: combine(s.kind, F.col(s.name), F.col(f"__{s.name}")) for s in scans}).select(out.columns)


def first_by_order(df: DataFrame, key: str | list[str], value: Column, rank: Column, name: str) -> DataFrame:
    """Per key, ``value`` of the row with the smallest ``rank`` (a sortable struct)."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.min_by(value, rank).alias(name))


def last_by_order(df: DataFrame, key: str | list[str], value: Column, rank: Column, name: str) -> DataFrame:
    """Per key, ``value`` of the row with the greatest ``rank`` (a sortable struct)."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.max_by(value, rank).alias(name))


def ordered_list(items: Column, order: Column) -> Column:
    """Aggregate: ``items`` as a list sorted by ``order`` (a sortable struct), repeats kept.

    ``collect_list`` is partially aggregated on the map side; the sort runs
    once per group at the end.
    """
    collected = F.collect_list(F.struct(order.alias("o"), items.alias("v")))
    return F.transform(F.array_sort(collected), lambda x: x["v"])


def integer_mean(total: Column, count: Column) -> Column:
    """Integer quotient of a sum by a count, rounded down."""
    return F.floor(total / count).cast("long")
