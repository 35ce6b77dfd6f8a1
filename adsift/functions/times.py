"""Days and times read from the events' request time, which is text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(text: Column | str = "requestdate") -> Column:
    """The date with which a text begins if it is a real one written `yyyy-MM-dd`, else NULL."""
    start = F.substring(text, 1, 10)
    return F.when(start.rlike(r"^\d{4}-\d{2}-\d{2}\z"), start.try_cast("date"))


def exact_time(text: Column | str = "requestdate") -> Column:
    """The text itself if it is a real time written exactly `yyyy-MM-dd HH:mm:ss`, else NULL.

    Such texts sort as their times do.
    """
    text = F.col(text) if isinstance(text, str) else text
    exact = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    return F.when(exact & text.try_cast("timestamp_ntz").isNotNull(), text)
