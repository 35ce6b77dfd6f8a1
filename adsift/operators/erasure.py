"""Erasing all rows about given devices."""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_forms(device_ids: list[str]) -> list[str]:
    """The ids as they may stand in a field, compared by `mentions`: plain, as MD5 and as SHA-1.
    Blank ids are left out."""
    forms = {form for i in device_ids if i.strip(" ") for form in (
        i, hashlib.md5(i.encode()).hexdigest(), hashlib.sha1(i.encode()).hexdigest())}
    return sorted({form.strip(" ").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for form in forms})


def mentions(fields: Column, forms: list[str]) -> Column:
    """Whether any of an array of fields equals one of the `forms`, but for spaces around it and
    the case of ASCII letters."""
    def plain(field: Column) -> Column:
        return F.translate(F.trim(field), string.ascii_uppercase, string.ascii_lowercase)

    return F.coalesce(F.exists(fields, lambda field: F.coalesce(plain(field).isin(*forms), F.lit(False))), F.lit(False))
