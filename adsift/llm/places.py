"""Numbering all rows of a table in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsift.session import stored


def with_places(rows: DataFrame, *order: Column) -> DataFrame:
    """Adds `place`: 1, 2, 3... in the given order.

    A window over the whole table would take all rows through one task.  Here every task
    numbers a range of the order, and only the ranges' sizes are added up in one place.
    """
    # The id holds the partition in its upper bits and the row's place there in the lower 33.
    numbered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("place", F.monotonically_increasing_id()), "rows-in-order")
    part = F.shiftright("place", 33)
    before = numbered.groupBy(part.alias("part")).count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    return numbered.withColumn("part", part).join(F.broadcast(before), "part").withColumn(
        "place", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("part", "before")
