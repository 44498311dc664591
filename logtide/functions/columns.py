"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time arithmetic goes through epoch milliseconds so that
results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000

NATIONALITIES = ["FR", "DE", "ES", "IT", "GB", "US", "BE"]
"""The values of the user schema's nationality enum, in declaration order."""


def millis(ts: Column | str) -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(ts: Column | str, width_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``width_ms`` holding ``ts``."""
    m = millis(ts)
    return F.timestamp_millis(F.floor(m / F.lit(width_ms)).cast("long") * F.lit(width_ms))


def bucket(ts: Column | str, width_ms: int) -> Column:
    """Index of the epoch-aligned interval of ``width_ms`` holding ``ts``."""
    return F.floor(millis(ts) / F.lit(width_ms)).cast("long")


def add_ms(ts: Column | str, delta_ms: int) -> Column:
    return F.timestamp_millis(millis(ts) + F.lit(delta_ms))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(millis(ts) / F.lit(MS_PER_DAY)).cast("int"))


def completed_years(birth: Column | str, as_of: date) -> Column:
    """Completed years from the UTC date of ``birth`` to the date ``as_of``.

    Uses the yyyymmdd difference, so a 29 February birthday advances on
    1 March in years without that day.
    """
    d = utc_date(birth)
    born = F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)
    today = as_of.year * 10000 + as_of.month * 100 + as_of.day
    return ((F.lit(today) - born) / F.lit(10000)).cast("long")


def iso_utc(ts: Column | str, always_millis: bool = False) -> Column:
    """ISO-8601 text of an instant in UTC with a trailing Z.

    Milliseconds are written only when not zero, unless ``always_millis``.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    wall = F.to_utc_timestamp(c, F.current_timezone())
    with_ms = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    if always_millis:
        return with_ms
    without = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.when(F.pmod(millis(c), F.lit(1000)) == 0, without).otherwise(with_ms)


def window_key(key: Column | str, start: Column | str, end: Column | str) -> Column:
    """A windowed key flattened to ``key@start->end``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(k, F.lit("@"), iso_utc(start), F.lit("->"), iso_utc(end))


def last_header(headers: Column | str, name: str) -> Column:
    """The last header called ``name`` (exact match), or null when there is none."""
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.try_element_at(F.filter(h, lambda x: x["key"] == F.lit(name)), F.lit(-1))


def header_text(headers: Column | str, name: str) -> Column:
    """UTF-8 text of the last header ``name``; "" when absent, null for a null value.

    Ill-formed byte sequences become U+FFFD.
    """
    h = last_header(headers, name)
    text = F.make_valid_utf8(h["value"].cast("string"))
    return F.when(h.isNull(), F.lit("")).otherwise(text)


def append_headers(headers: Column | str, pairs: list[tuple[str, Column]]) -> Column:
    """Headers followed by new UTF-8 headers; a null list counts as empty."""
    h = F.col(headers) if isinstance(headers, str) else headers
    new = F.array(*[F.struct(F.lit(n).alias("key"), v.cast("string").cast("binary").alias("value")) for n, v in pairs])
    empty = F.array().cast("array<struct<key:string,value:binary>>")
    return F.concat(F.coalesce(h, empty), new)


def starts_with(c: Column | str, prefix: str) -> Column:
    """Case-sensitive prefix test on the stored text; null for a null input."""
    col = F.col(c) if isinstance(c, str) else c
    return col.startswith(prefix)


def json_object(fields: list[tuple[str, Column]]) -> Column:
    """Compact JSON text of the named fields, in order, nulls written as null."""
    return F.to_json(
        F.struct(*[v.alias(n) for n, v in fields]),
        {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"},
    )


def utf8_length(c: Column) -> Column:
    """Length in UTF-8 bytes; 0 for null."""
    return F.coalesce(F.octet_length(c), F.lit(0)).cast("long")
