"""Error handling for record processing: classify, route, skip or fail.

A rule list maps each record to the first error class whose condition holds.
Tolerated classes are skipped or routed to a dead-letter output; any other
class fails the run with the record's position.  The decision is a column
expression, evaluated inside the same stage as the rest of the job, and the
failure is ``raise_error`` inside a filter, so it fires for every record
that reaches the job whatever columns the caller keeps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ErrorRule:
    """Records matching ``when`` fail processing with ``error_class``."""

    error_class: str
    when: Column
    tolerated: bool
    message: str = ""


def error_class(rules: list[ErrorRule]) -> Column:
    """The class of the first rule that matches, null when none does."""
    out = F.lit(None).cast("string")
    for r in reversed(rules):
        out = F.when(F.coalesce(r.when, F.lit(False)), F.lit(r.error_class)).otherwise(out)
    return out


def position_text() -> Column:
    return F.concat(F.col("topic"), F.lit("-"), F.col("partition").cast("string"), F.lit("@"), F.col("offset").cast("string"))


def fail_on(df: DataFrame, untolerated: Column, what: str) -> DataFrame:
    """Rows of ``df``; the run fails on the first row where ``untolerated`` holds."""
    msg = F.concat(F.lit(f"{what} at "), position_text())
    return df.filter(F.when(F.coalesce(untolerated, F.lit(False)), F.raise_error(msg)).otherwise(F.lit(True)))


def apply_policy(df: DataFrame, rules: list[ErrorRule]) -> DataFrame:
    """Records that pass every rule: tolerated errors are skipped, others fail the run."""
    classified = df.withColumn("__err", error_class(rules))
    stop = F.lit(False)
    for r in rules:
        if not r.tolerated:
            stop = stop | (F.col("__err") == r.error_class)
    return fail_on(classified, stop, "untolerated processing error").filter(F.col("__err").isNull()).drop("__err")


def route(df: DataFrame, rules: list[ErrorRule], passed: str = "passed", failed: str = "dead_letter") -> DataFrame:
    """Every record with ``status`` (passed or the dead-letter label) and its ``error_class``."""
    out = df.withColumn("error_class", error_class(rules))
    return out.withColumn("status", F.when(F.col("error_class").isNull(), F.lit(passed)).otherwise(F.lit(failed)))


def drop_counts(df: DataFrame, reason: Column) -> DataFrame:
    """Dropped records per reason (the metric a job reports), ignoring rows with a null reason."""
    return df.filter(reason.isNotNull()).groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("dropped"))
