"""Redaction of personal fields from shop app log events.

A shop log line is `date time LEVEL {json}`.  The payload is everything after
the third space.  It is parsed as strict JSON into a VARIANT, so unknown
keys, nesting and values survive untouched; only the listed personal fields
of the user object `u` are removed.  All of it is built-in JVM expressions.

Outcomes (`status`): `ok` (redacted), `no_user` (no `u`; payload unchanged),
`bad_json` (not one JSON object, or a repeated key; value `{}`), `bad_user`
(`u` is not an object and may hide personal data; value `{}`) and
`no_payload` (fewer than three spaces; value NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsift.functions.json import is_object, strict_json

# Personal fields of the user object that are removed, matched exactly.
PERSONAL_FIELDS = ["email", "phoneNbr", "birthday", "isRegistered", "isLogin", "addr", "gender"]

OK, NO_USER, BAD_JSON, BAD_USER, NO_PAYLOAD = "ok", "no_user", "bad_json", "bad_user", "no_payload"


def payload(value: Column, whole_tail: bool = True) -> Column:
    """The text after the third space, or NULL when there are fewer spaces.

    With `whole_tail=False` only the fourth space-separated token is taken,
    which cuts JSON that contains spaces short.
    """
    if whole_tail:
        parts = F.split(value, " ", 4)
        return F.when(F.size(parts) >= 4, F.get(parts, 3))
    parts = F.split(value, " ", -1)
    return F.when(F.size(parts) >= 4, F.get(parts, 3))


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def redacted_json(obj: Column, user_key: str = "u", fields: list[str] = PERSONAL_FIELDS) -> Column:
    """JSON text of object `obj` with `fields` removed from its `user_key` object."""
    drop = F.array(*[F.lit(f) for f in fields])

    def clean_user(k: Column, x: Column) -> Column:
        kept = F.map_filter(_as_map(x), lambda kk, _: ~F.array_contains(drop, kk))
        return F.when(k == user_key, F.to_variant_object(kept)).otherwise(x)
    return F.to_json(F.to_variant_object(F.transform_values(_as_map(obj), clean_user)))


# Numbers that VARIANT may round: many digits, or an exponent of three digits or more.
_LONG_NUMBER = r"[0-9.]{16}|[eE][+-]?[0-9]{3}"
# All up to the next number, strings whole, and the number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_MARK = r"\u0001"  # as it stands in JSON text


def redacted_exactly(text: Column, user_key: str, fields: list[str]) -> Column:
    """`redacted_json` of the JSON object `text`, with every number spelled as it was.

    Numbers pass through VARIANT as marked strings.
    """
    marked = F.regexp_replace(text, _NEXT_NUMBER, f'$1"\\{_MARK}$2"')
    return F.regexp_replace(redacted_json(F.try_parse_json(marked), user_key, fields),
                            f'"\\{_MARK}(-?[0-9][0-9.eE+-]*)"', "$1")


def redact_lines(lines: DataFrame, user_key: str = "u",
                 fields: list[str] = PERSONAL_FIELDS, whole_tail: bool = True) -> DataFrame:
    """`(value, status)` per non-empty line; see the module docstring."""
    text = payload(F.col("value"), whole_tail)
    parsed = lines.where(F.col("value") != "").select(
        text.alias("payload"), strict_json(text).alias("v"))
    obj = _as_map(F.col("v"))
    has_user = F.map_contains_key(obj, user_key)
    user = F.try_variant_get(F.col("v"), f"$.{user_key}", "variant")
    status = (F.when(F.col("payload").isNull(), F.lit(NO_PAYLOAD))
              .when(obj.isNull(), F.lit(BAD_JSON))
              .when(~has_user, F.lit(NO_USER))
              .when(~is_object(user), F.lit(BAD_USER))
              .otherwise(F.lit(OK)))
    value = (F.when(status == NO_PAYLOAD, F.lit(None).cast("string"))
             .when(status.isin(BAD_JSON, BAD_USER), F.lit("{}"))
             .when(status == NO_USER, F.col("payload"))
             .when(F.col("payload").rlike(_LONG_NUMBER) & ~F.contains("payload", F.lit(_MARK)),
                   redacted_exactly(F.col("payload"), user_key, fields))
             .otherwise(redacted_json(F.col("v"), user_key, fields)))
    return parsed.select(value.alias("value"), status.alias("status"))


def status_counts(redacted: DataFrame) -> DataFrame:
    return redacted.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
