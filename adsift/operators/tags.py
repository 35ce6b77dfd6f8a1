"""User tags: prefixed labels derived from each qualifying ad event.

Qualifying events carry a user id (first non-empty device id) and an app id
or name.  Every family turns an event into zero or more tags; counting them
per (user, tag) gives the weights of a profile.

The plan is one scan of the event table: all fixed families and the keyword
pieces of an event are produced by a single `explode` of an array of
(family, tag) pairs; stop words are removed by an anti-join on
keyword tags only; a partial aggregate then counts (user, tag)
pairs inside each task before the one shuffle, so a user who appears in a
large share of all events costs no more than the distinct tags they carry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsift.functions import ids
from adsift.functions.text import utf16_length
from adsift.operators import lookup

KEYWORD = "keyword"

# Columns of a qualifying event that the tag families read.
TAG_INPUT_COLUMNS = ["user_id", "adspacetype", "adplatformproviderid", "appid", "appname",
                     "client", "networkmannerid", "ispid", "provincename", "cityname", "keywords"]


def _str(col: str) -> Column:
    return F.col(col).cast("string")


def ad_slot_tag() -> list[Column]:
    """`LC0` + the ad slot type below 10, else `LC` + it (so -1 gives LC0-1)."""
    t = F.col("adspacetype")
    return [F.concat(F.when(t < 10, F.lit("LC0")).otherwise(F.lit("LC")), t.cast("string"))]


def channel_tag() -> list[Column]:
    return [F.concat(F.lit("CN"), _str("adplatformproviderid"))]


def app_tag() -> list[Column]:
    """`APP` + the event's display name (needs `app_display`)."""
    return [F.concat(F.lit("APP"), F.col("app_display"))]


def os_tag() -> list[Column]:
    return [F.concat(F.lit("D0001000"), _str("client"))]


def network_tag() -> list[Column]:
    return [F.concat(F.lit("D0002000"), _str("networkmannerid"))]


def carrier_tag() -> list[Column]:
    return [F.concat(F.lit("D0003000"), _str("ispid"))]


def region_tags() -> list[Column]:
    """`ZP` + province and `ZC` + city; a missing name gives the bare prefix."""
    return [F.concat(F.lit("ZP"), F.coalesce(F.col("provincename"), F.lit(""))),
            F.concat(F.lit("ZC"), F.coalesce(F.col("cityname"), F.lit("")))]


FIXED_FAMILIES: dict[str, Callable[[], list[Column]]] = {
    "ad_slot": ad_slot_tag,
    "channel": channel_tag,
    "app": app_tag,
    "os": os_tag,
    "network": network_tag,
    "carrier": carrier_tag,
    "region": region_tags,
}

CONTEXT = ["ad_slot", "channel", "os", "network", "region"]
BASIC = ["ad_slot", "channel", "app", "os", "network", "region", KEYWORD]
FULL = ["ad_slot", "channel", "app", "os", "network", "carrier", "region", KEYWORD]


def keyword_pieces() -> Column:
    """Pipe-separated keyword pieces longer than two UTF-16 code units."""
    pieces = F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1)
    return F.filter(pieces, lambda w: utf16_length(w) > 2)


def qualifying(events: DataFrame) -> DataFrame:
    """Events with a user id and an app id or name, with `user_id` added."""
    return events.withColumn("user_id", ids.user_id()).where(
        F.col("user_id").isNotNull() & ids.has_app())


def tag_rows(events: DataFrame, families: list[str], dictionary: DataFrame | None = None,
             stopwords: DataFrame | None = None,
             custom: dict[str, list[Column]] | None = None,
             keep_family: bool = False) -> DataFrame:
    """One `(user_id, tag)` row per tag produced by a qualifying event.

    `events` must already be qualifying (see `qualifying`).  The app family
    needs `dictionary`; the keyword family uses `stopwords` when given.
    `custom` adds caller-defined families: name to a list of string
    Columns, each giving one tag per event (NULL gives none).  With
    `keep_family` the rows also carry their `family`.
    """
    if "app" in families:
        if dictionary is None:
            raise ValueError("the app tag family needs the app dictionary")
        events = lookup.with_app_display(events, dictionary)
    pairs = [F.struct(F.lit(name).alias("family"), tag.alias("tag"))
             for name in families if name != KEYWORD for tag in FIXED_FAMILIES[name]()]
    pairs += [F.struct(F.lit(name).alias("family"), tag.cast("string").alias("tag"))
              for name, cols in (custom or {}).items() for tag in cols]
    fixed = F.array(*pairs) if pairs else F.array().cast("array<struct<family:string,tag:string>>")
    if KEYWORD in families:
        words = F.transform(keyword_pieces(), lambda w: F.struct(
            F.lit(KEYWORD).alias("family"), F.concat(F.lit("K"), w).alias("tag")))
        fixed = F.concat(fixed, words)
    rows = events.select("user_id", F.inline(fixed)).where(F.col("tag").isNotNull())
    if KEYWORD in families and stopwords is not None:
        stop = stopwords.select(F.lit(KEYWORD).alias("family"),
                                F.concat(F.lit("K"), F.col("word")).alias("tag"))
        rows = rows.join(stop, ["family", "tag"], "left_anti")
    return rows.select("user_id", "family", "tag") if keep_family else rows.select("user_id", "tag")


def count_tags(rows: DataFrame) -> DataFrame:
    """Weight of each (user, tag): the number of times it was produced.
    Rows that carry a `family` are counted per (user, family, tag)."""
    keys = ["user_id", "family", "tag"] if "family" in rows.columns else ["user_id", "tag"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("weight"))


def add_counts(*counts: DataFrame) -> DataFrame:
    """Sums several (user_id, tag, weight) tables on equal (user, tag)."""
    combined = counts[0]
    for more in counts[1:]:
        combined = combined.unionByName(more)
    return combined.groupBy("user_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))
