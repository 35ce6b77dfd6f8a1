"""Column expressions that identify users and apps on ad events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adsift.schema import USER_ID_PRIORITY


def non_empty(col: Column | str) -> Column:
    """`col` with the empty string turned into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


def user_id(priority: list[str] = USER_ID_PRIORITY) -> Column:
    """First device id that is neither NULL nor empty, in priority order.

    The value is used as it is: no trimming, case change or type prefix.
    """
    return F.coalesce(*[non_empty(c) for c in priority])


def has_app() -> Column:
    """True for events that carry an app id or an app name."""
    return non_empty("appid").isNotNull() | non_empty("appname").isNotNull()


def app_display(dictionary_name: Column | str = "dict_appname") -> Column:
    """Logged app name, else the dictionary's name, else the app id."""
    return F.coalesce(non_empty("appname"), non_empty(dictionary_name), F.col("appid"))
