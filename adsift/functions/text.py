"""String helpers shared by the tag and page jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def clip(text: str | None, width: int) -> str | None:
    """Text longer than `width` code points becomes its first `width - 1`
    code points followed by a full stop."""
    if text is None or len(text) <= width:
        return text
    return text[: width - 1] + "."
