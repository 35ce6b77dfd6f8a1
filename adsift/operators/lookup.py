"""Dimension tables and the lookups that join them to ad events.

The joins carry no hints: Spark broadcasts a dimension that is small in bytes
and shuffles a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.functions import ids


def load_app_dictionary(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """App id to app name from tab-separated dictionary lines.

    Field 4 (0-based) is the id and field 1 the name, both as written.  Lines
    of fewer than five fields or with an empty id are skipped.  When an id
    repeats, the line with the greatest `order_col` wins.
    """
    f = F.split(F.col("value"), "\t", -1)
    fields = lines.select(F.col(order_col).alias("_order"), f.alias("f"))
    usable = fields.where((F.size("f") >= 5) & (F.get(F.col("f"), 4) != ""))
    return (usable.groupBy(F.get(F.col("f"), 4).alias("appid"))
            .agg(F.max_by(F.get(F.col("f"), 1), F.col("_order")).alias("appname")))


def with_line_order(lines: DataFrame) -> DataFrame:
    """Adds `line_no`, an order of lines that follows file and position, for
    dictionary files read as plain text."""
    return lines.select(F.col("value"), F.struct(
        F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id()).alias("line_no"))


def load_stopwords(lines: DataFrame) -> DataFrame:
    """The set of stop words: pieces of each line split on single spaces.

    Empty pieces (double or trailing spaces, empty lines) add nothing.
    """
    words = lines.select(F.explode(F.split(F.col("value"), " ", -1)).alias("word"))
    return words.where(F.col("word") != "").distinct()


def with_app_display(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Events with an app id or name, with `app_display`: the logged name,
    else the dictionary's name, else the app id."""
    dim = dictionary.select("appid", F.col("appname").alias("dict_appname"))
    joined = events.where(ids.has_app()).join(dim, "appid", "left")
    return joined.withColumn("app_display", ids.app_display("dict_appname")).drop("dict_appname")
