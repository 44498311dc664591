"""Small helpers that the operators share."""

from __future__ import annotations

import re
import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words between ASCII white space.
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other character as it is."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def sample_by_hash(docs: DataFrame, id_col: str, most: int, by: str | None = None) -> DataFrame:
    """The rows of the ``most`` ids with the smallest hash, for each value of ``by`` if given; null ids and values are left out.

    Only ids take part in the choice, so no text is shuffled, and the chosen
    ids are few enough to send to every task.  Hashes are spread evenly, so
    the smallest ones lie below a bound that follows from the number of ids;
    only about twice ``most`` ids of a value are sorted, however many it has.
    ``by`` is for columns of few values, such as languages.
    """
    ids = docs.select(F.col(id_col).alias("_id"), (F.col(by) if by else F.lit(0)).alias("_by")).dropna().distinct()
    bounds = ids.groupBy("_by").agg(((2 * most + 100) / F.count("*")).alias("_bound"))
    low = ids.join(F.broadcast(bounds), "_by").filter(F.xxhash64("_id") / 2.0**64 + 0.5 <= F.col("_bound"))
    place = F.row_number().over(Window.partitionBy("_by").orderBy(F.xxhash64("_id"), "_id"))
    chosen = low.withColumn("_place", place).filter(F.col("_place") <= most).select("_id").distinct()
    return docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"), "left_semi")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name


def broadcast_if_small(df: DataFrame, most: int = 500_000) -> DataFrame:
    """``df``, marked to be sent to every task if it has at most ``most`` rows; a larger one is joined by shuffling.

    ``df`` is counted, so it should be a checkpoint or a table.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
