"""Decoding raw JSON payloads of the user topic.

A payload decodes when it is valid UTF-8 holding exactly one JSON object whose
known fields have their declared JSON types:

* ``id`` and ``birthDate`` (epoch milliseconds) are integers within 64 bits;
* ``firstName`` and ``lastName`` are strings;
* ``nationality`` is one of the enum values;

each of them may be missing or null, and other fields are ignored.  Parsing
uses Spark's variant type (``try_parse_json``), so it runs in the JVM over
whole batches; the JSON type of each field is read with
``schema_of_variant``, which tells an integer from a decimal, a string or a
boolean without a lossy cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.functions.columns import NATIONALITIES

USER_JSON_FIELDS = [
    ("id", "id", "bigint"),
    ("first_name", "firstName", "string"),
    ("last_name", "lastName", "string"),
    ("nationality", "nationality", "string"),
    ("birth_date", "birthDate", "bigint"),
]
"""(column, JSON field, type) of the decoded user."""

_JSON_TYPES = {"bigint": "BIGINT", "string": "STRING"}


def json_object(raw: Column) -> Column:
    """The payload parsed as a variant when it is UTF-8 text of one JSON object, else null.

    The parser stops after the first value and ignores what follows.  As an
    element of a list, a second value breaks the list or lengthens it, and as
    a field, anything after the first value hides the field behind it.
    """
    text = raw.cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    closed = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')))
    one = F.variant_get(listed, "$[1]", "variant").isNull() & (F.try_variant_get(closed, "$.end", "int") == 1)
    value = F.variant_get(listed, "$[0]", "variant")
    return F.when(F.is_valid_utf8(text) & one & F.schema_of_variant(value).startswith("OBJECT<"), value)


def field_type(v: Column, field: str) -> Column:
    """JSON type of a field as Spark names it (BIGINT, STRING, VOID for null...); null when missing."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def field_text(text: Column, field: str) -> Column:
    """A field's JSON value as text, read from the payload text of a JSON object.

    A string gives its own characters, another value its compact JSON in
    the original key order; null or missing gives null.
    """
    return F.get_json_object(text, f"$['{field}']")


def user_typed(v: Column) -> Column:
    """True when every known user field is missing, null or of its declared type."""
    ok = F.lit(True)
    for _col, field, typ in USER_JSON_FIELDS:
        ok = ok & F.coalesce(field_type(v, field), F.lit("VOID")).isin("VOID", _JSON_TYPES[typ])
    nat = F.variant_get(v, "$.nationality", "string")
    return ok & (nat.isNull() | nat.isin(*NATIONALITIES))


def decode_user(raw: Column) -> Column:
    """``struct<ok, user>``: whether a non-null payload decodes, and the typed user when it does."""
    return decode_parsed(json_object(raw))


def decode_parsed(v: Column) -> Column:
    """As :func:`decode_user`, from the parsed payload of :func:`json_object`.

    Jobs parse once into a column of their own and decode from it, so the
    parse is not repeated for each field.
    """
    ok = v.isNotNull() & user_typed(v)
    fields = []
    for col, field, typ in USER_JSON_FIELDS:
        x = F.variant_get(v, f"$.{field}", typ)
        if col == "birth_date":
            x = F.timestamp_millis(x)
        fields.append(F.when(ok, x).alias(col))
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), F.struct(*fields).alias("user"))


def decode_status(raw: Column, decoded: Column) -> Column:
    """``tombstone`` for a null payload, ``ok`` when it decodes, else ``corrupt``."""
    return F.when(raw.isNull(), F.lit("tombstone")).when(decoded["ok"], F.lit("ok")).otherwise(F.lit("corrupt"))
