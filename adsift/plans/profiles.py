"""Tag counts and user profiles from the basic tag families.

Each query takes a session and the folder holding the tables.  The families
are: ad slot, channel, app, operating system, network, carrier, region and
keywords; `context` is ad slot, channel, OS, network and region, and the
basic profile adds app and keywords.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adsift.operators import profiles as po
from adsift.operators import tags as to
from adsift.plans.lookups import (APP_DICTIONARY_SQL, USER_ID_SQL, app_dictionary,
                                  stopword_set)
from adsift.schema import PROFILE_TAGS_TYPE
from adsift.session import work_dir
from adsift.sources import sinks, tables

PROFILE_SCHEMA = T.StructType([T.StructField("user_id", T.StringType(), True),
                               T.StructField("tags", PROFILE_TAGS_TYPE, True)])


def family_counts(spark: SparkSession, data_dir: str, families: list[str]) -> DataFrame:
    """(user_id, tag, weight) over qualifying events for the given families."""
    ev = to.qualifying(tables.events(spark, data_dir))
    dictionary = app_dictionary(spark, data_dir) if "app" in families else None
    stop = stopword_set(spark, data_dir) if to.KEYWORD in families else None
    return to.count_tags(to.tag_rows(ev, families, dictionary, stop))


def basic_tag_counts(events: DataFrame, dictionary: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Every basic-profile tag per user of the given events."""
    return to.count_tags(to.tag_rows(to.qualifying(events), to.BASIC, dictionary, stopwords))


def ad_slot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_counts(spark, data_dir, ["ad_slot"])


def channel_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_counts(spark, data_dir, ["channel"])


def app_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_counts(spark, data_dir, ["app"])


def os_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_counts(spark, data_dir, ["os"])


def network_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_counts(spark, data_dir, ["network"])


def carrier_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_counts(spark, data_dir, ["carrier"])


def region_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_counts(spark, data_dir, ["region"])


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_counts(spark, data_dir, [to.KEYWORD])


def context_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return family_counts(spark, data_dir, to.CONTEXT)


def user_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every basic-profile tag per user with its true number of occurrences."""
    return family_counts(spark, data_dir, to.BASIC)


def user_profiles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Writes one basic profile per user as JSON lines (replacing `output`)
    and returns the profiles read back."""
    return write_profiles(user_tag_counts(spark, data_dir), output or work_dir(spark, "profiles"))


def write_profiles(counts: DataFrame, output: str) -> DataFrame:
    spark = counts.sparkSession
    sinks.write_json(po.nest_profiles(counts), output)
    return spark.read.schema(PROFILE_SCHEMA).json(output)


def profile_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = to.qualifying(tables.events(spark, data_dir))
    return po.result_counts(ev, user_tag_counts(spark, data_dir))


def tag_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.tag_audience_sizes(user_tag_counts(spark, data_dir))


def user_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.top_tags(user_tag_counts(spark, data_dir), 5)


# ------------------------------------------------------------ DuckDB SQL

UTF16_LEN_SQL = "(length({w}) + length(regexp_replace({w}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"

FAMILY_SQL = {
    "ad_slot": ["CASE WHEN adspacetype < 10 THEN 'LC0' ELSE 'LC' END || CAST(adspacetype AS VARCHAR)"],
    "channel": ["'CN' || CAST(adplatformproviderid AS VARCHAR)"],
    "app": ["'APP' || app_display"],
    "os": ["'D0001000' || CAST(client AS VARCHAR)"],
    "network": ["'D0002000' || CAST(networkmannerid AS VARCHAR)"],
    "carrier": ["'D0003000' || CAST(ispid AS VARCHAR)"],
    "region": ["'ZP' || COALESCE(provincename, '')", "'ZC' || COALESCE(cityname, '')"],
}

QUALIFYING_SQL = f"""
WITH dict AS ({APP_DICTIONARY_SQL}),
stop AS (SELECT DISTINCT w AS word FROM (
  SELECT unnest(string_split(value, ' ')) AS w FROM stopword_lines) WHERE w <> ''),
q AS (
  SELECT e.*, {USER_ID_SQL} AS user_id,
         COALESCE(NULLIF(e.appname, ''), NULLIF(d.appname, ''), e.appid) AS app_display
  FROM ad_events e LEFT JOIN dict d ON e.appid = d.appid
  WHERE (COALESCE(e.appid, '') <> '' OR COALESCE(e.appname, '') <> '')
    AND {USER_ID_SQL} IS NOT NULL)"""


def tag_rows_sql(families: list[str], source: str = "q") -> str:
    parts = [f"SELECT user_id, {expr} AS tag FROM {source}"
             for fam in families if fam != "keyword" for expr in FAMILY_SQL[fam]]
    if "keyword" in families:
        parts.append(
            "SELECT user_id, 'K' || w AS tag FROM (SELECT user_id, "
            f"unnest(string_split(COALESCE(keywords, ''), '|')) AS w FROM {source}) kw "
            f"WHERE {UTF16_LEN_SQL.format(w='w')} > 2 AND w NOT IN (SELECT word FROM stop)")
    return "\nUNION ALL ".join(parts)


def tag_counts_sql(families: list[str]) -> str:
    return (QUALIFYING_SQL + f",\nt AS ({tag_rows_sql(families)})\n"
            "SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM t GROUP BY ALL")


AD_SLOT_TAGS_SQL = tag_counts_sql(["ad_slot"])
CHANNEL_TAGS_SQL = tag_counts_sql(["channel"])
APP_TAGS_SQL = tag_counts_sql(["app"])
OS_TAGS_SQL = tag_counts_sql(["os"])
NETWORK_TAGS_SQL = tag_counts_sql(["network"])
CARRIER_TAGS_SQL = tag_counts_sql(["carrier"])
REGION_TAGS_SQL = tag_counts_sql(["region"])
KEYWORD_TAGS_SQL = tag_counts_sql(["keyword"])
CONTEXT_USER_TAGS_SQL = tag_counts_sql(["ad_slot", "channel", "os", "network", "region"])
USER_TAG_COUNTS_SQL = tag_counts_sql(
    ["ad_slot", "channel", "app", "os", "network", "region", "keyword"])

USER_PROFILES_SQL = (
    "SELECT user_id, list(struct_pack(tag := tag, weight := weight) ORDER BY tag) AS tags "
    f"FROM ({USER_TAG_COUNTS_SQL}) c GROUP BY user_id")

TAG_AUDIENCE_SIZES_SQL = (
    "SELECT tag, CAST(count(*) AS BIGINT) AS users, CAST(sum(weight) AS BIGINT) AS occurrences "
    f"FROM ({USER_TAG_COUNTS_SQL}) c GROUP BY tag")

USER_TOP_TAGS_SQL = (
    "SELECT user_id, rank, tag, weight FROM (SELECT user_id, tag, weight, CAST(row_number() "
    "OVER (PARTITION BY user_id ORDER BY weight DESC, tag ASC) AS INTEGER) AS rank "
    f"FROM ({USER_TAG_COUNTS_SQL}) c) r WHERE rank <= 5")

PROFILE_RESULT_COUNTS_SQL = (
    QUALIFYING_SQL + ",\nt AS (" + tag_rows_sql(
        ["ad_slot", "channel", "app", "os", "network", "region", "keyword"]) + "),\n"
    "c AS (SELECT user_id, tag, count(*) AS weight FROM t GROUP BY ALL)\n"
    "SELECT (SELECT CAST(count(*) AS BIGINT) FROM q) AS events, "
    "CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS user_tags, "
    "CAST(COALESCE(sum(weight), 0) AS BIGINT) AS total_weight FROM c")


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.plans.profiles user_profiles --input DIR --output DIR`."""
    from adsift.plans.cli import run_jobs

    def write(query):
        def job(spark, i, o):
            query(spark, i).write.mode("errorifexists").parquet(o)
            return spark.read.parquet(o)
        return job
    run_jobs({"user_profiles": lambda s, i, o: user_profiles(s, i, o),
              "user_tag_counts": write(user_tag_counts),
              "context_user_tags": write(context_user_tags),
              "tag_audience_sizes": write(tag_audience_sizes),
              "user_top_tags": write(user_top_tags)}, argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
