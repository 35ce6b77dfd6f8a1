"""Dimension loading, the keyed app-name store, and per-event lookups."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from adsift.functions import ids
from adsift.operators import lookup, store
from adsift.session import work_dir
from adsift.sources import tables


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id from the dictionary file; the last line wins."""
    lines = tables.lines(spark, data_dir, "app_dict_lines")
    if "line_no" not in lines.columns:
        lines = lookup.with_line_order(lines)
    return lookup.load_app_dictionary(lines)


def stopword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stop words of the stop-word file."""
    return lookup.load_stopwords(tables.lines(spark, data_dir, "stopword_lines"))


def resolve_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's user id: its first non-empty device id by priority."""
    return tables.events(spark, data_dir).select("sessionid", ids.user_id().alias("user_id"))


def resolve_app_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every event with an app id or name."""
    ev = tables.events(spark, data_dir).select("sessionid", "appid", "appname")
    return lookup.with_app_display(ev, app_dictionary(spark, data_dir)).select(
        "sessionid", "appid", "appname", "app_display")


def publish_dictionary(spark: SparkSession, dictionary: DataFrame, store_dir: str | None,
                       output: str) -> DataFrame:
    """Upserts `dictionary` into the app-name store at `store_dir` (if it
    exists) and writes the new store to `output`; new names win and ids
    absent from the dictionary keep their stored name."""
    old = spark.read.parquet(store_dir) if store_dir and tables.path_exists(spark, store_dir) else None
    merged = store.upsert(old, dictionary.select("appid", "appname"), ["appid"])
    merged.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def publish_app_dictionary(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Publishes the dictionary file into the keyed app-name store."""
    output = output or work_dir(spark, "app_dic")
    return publish_dictionary(spark, app_dictionary(spark, data_dir), store_dir, output)


# ------------------------------------------------------------ DuckDB SQL

APP_DICTIONARY_SQL = """
WITH s AS (SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines)
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM s WHERE len(f) >= 5 AND f[5] <> '' GROUP BY f[5]"""

PUBLISH_APP_DICTIONARY_SQL = APP_DICTIONARY_SQL

STOPWORD_SET_SQL = """
SELECT DISTINCT w AS word FROM (SELECT unnest(string_split(value, ' ')) AS w FROM stopword_lines)
WHERE w <> ''"""

_ID_COLS = ["imei", "idfa", "mac", "androidid", "openudid", "imeimd5", "idfamd5", "macmd5",
            "androididmd5", "openudidmd5", "imeisha1", "idfasha1", "macsha1", "androididsha1",
            "openudidsha1"]
USER_ID_SQL = "COALESCE(" + ", ".join(f"NULLIF({c}, '')" for c in _ID_COLS) + ")"

RESOLVE_USER_IDS_SQL = f"SELECT sessionid, {USER_ID_SQL} AS user_id FROM ad_events"

APP_EVENTS_SQL = f"""
WITH dict AS ({APP_DICTIONARY_SQL}),
app_events AS (
  SELECT e.*, {USER_ID_SQL} AS user_id,
         COALESCE(NULLIF(e.appname, ''), NULLIF(d.appname, ''), e.appid) AS app_display
  FROM ad_events e LEFT JOIN dict d ON e.appid = d.appid
  WHERE COALESCE(e.appid, '') <> '' OR COALESCE(e.appname, '') <> '')
"""

RESOLVE_APP_NAMES_SQL = APP_EVENTS_SQL + "SELECT sessionid, appid, appname, app_display FROM app_events"


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.plans.lookups publish_app_dictionary --input DIR --output DIR`."""
    from adsift.plans.cli import run_jobs

    def write(query):
        def job(spark, i, o):
            query(spark, i).write.mode("errorifexists").parquet(o)
            return spark.read.parquet(o)
        return job
    run_jobs({"app_dictionary": write(app_dictionary), "stopword_set": write(stopword_set),
              "resolve_user_ids": write(resolve_user_ids),
              "resolve_app_names": write(resolve_app_names),
              "publish_app_dictionary": lambda s, i, o, store_dir=None: publish_app_dictionary(
                  s, i, store_dir, o)}, argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
