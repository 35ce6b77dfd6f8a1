"""Strict JSON parsing into Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(text: Column) -> Column:
    """`text` parsed as one JSON value, or NULL.

    Spark's parser rejects malformed text and repeated keys but stops after
    the first complete value.  The text must parse inside two wrappers, as
    `[text,0]` with exactly two elements and as `{"a":text}`; no trailing
    content closes both an array and an object.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    ok = (F.size(items) == 2) & (F.try_variant_get(items[1], "$", "int") == 0) \
        & (F.schema_of_variant(items[1]) == "BIGINT")
    inside = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit("}")))
    return F.when(ok & inside.isNotNull(), items[0])


def variant_type(value: Column) -> Column:
    """The type name of a VARIANT value: OBJECT<...>, ARRAY<...>, STRING, ..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return F.coalesce(F.startswith(variant_type(value), F.lit("OBJECT")), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(variant_type(value) == "STRING", F.lit(False))
