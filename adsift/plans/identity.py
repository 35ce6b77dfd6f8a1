"""Identity groups of device ids and the profiles merged over them."""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions.times import calendar_day
from adsift.operators import identity
from adsift.operators import profiles as po
from adsift.operators.store import upsert
from adsift.plans.profiles import USER_TAG_COUNTS_SQL, user_tag_counts
from adsift.session import stored, work_dir
from adsift.sources import sinks, tables


def link_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id with the smallest id of its identity group."""
    return identity.link_device_ids(tables.events(spark, data_dir))


def linked_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic profiles merged over identity groups: weights of equal tags add up."""
    groups = link_device_ids(spark, data_dir).select(F.col("device_id").alias("user_id"),
                                                     "group_id")
    counts = user_tag_counts(spark, data_dir).join(groups, "user_id")
    merged = counts.groupBy("group_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))
    return po.nest_profiles(merged, "group_id")


def export_audience(spark: SparkSession, data_dir: str, output: str | None = None,
                    wanted: tuple[str, ...] = ("D00010001",),
                    unwanted: tuple[str, ...] = ("D00010002",)) -> DataFrame:
    """Writes every device id of the people whose tags include all `wanted` and none of the
    `unwanted` ones (replacing `output`) and returns them read back.

    A person is an identity group with the tags of all its ids.
    """
    groups = stored(link_device_ids(spark, data_dir), "identity_groups")
    tags = user_tag_counts(spark, data_dir).select(F.col("user_id").alias("device_id"), "tag")
    if wanted:
        tags = tags.where(F.col("tag").isin(*wanted, *unwanted))
    found = tags.join(groups, "device_id").groupBy("group_id").agg(F.collect_set(
        F.when(F.col("tag").isin(*wanted, *unwanted), F.col("tag"))).alias("tags"))
    matches = reduce(lambda a, b: a & b, [F.array_contains("tags", t) for t in wanted]
                     + [~F.array_contains("tags", t) for t in unwanted], F.lit(True))
    output = output or work_dir(spark, "audience")
    audience = groups.join(found.where(matches).select("group_id"), "group_id", "left_semi")
    sinks.replace_output(audience.select("device_id", "group_id"), output)
    return spark.read.parquet(output)


def update_identity_groups(spark: SparkSession, data_dir: str, output: str | None = None,
                           store_dir: str | None = None, day: str | None = None) -> DataFrame:
    """Adds the events of one day, by default the last one, to the stored identity groups; writes
    the updated groups to the new folder `output` and returns every device id whose group changed.

    `store_dir` holds the groups stored so far; then only the day's events are read.  Without
    it, they are first built from all other events.
    """
    events = tables.events(spark, data_dir)
    if day is None:
        day = str(events.agg(F.max(calendar_day())).first()[0])
    is_new = F.coalesce(F.substring("requestdate", 1, 10) == day, F.lit(False))
    groups = spark.read.parquet(store_dir) if store_dir else stored(
        identity.link_device_ids(events.where(~is_new)), "identity_groups")
    changes = stored(identity.changed_groups(groups, tables.events(spark, data_dir, (day, day))), "changed_groups")
    upsert(groups, changes.select("device_id", "group_id"), ["device_id"]).write.mode("errorifexists").parquet(
        output or work_dir(spark, "identity_groups"))
    return changes


# ------------------------------------------------------------ DuckDB SQL

_IDS = ", ".join(["imei", "mac", "idfa", "openudid", "androidid", "imeimd5", "macmd5", "idfamd5",
                  "openudidmd5", "androididmd5", "imeisha1", "macsha1", "idfasha1", "openudidsha1",
                  "androididsha1"])

LINK_DEVICE_IDS_SQL = f"""
WITH RECURSIVE ids AS (
  SELECT list_distinct(list_filter([{_IDS}], lambda x: x IS NOT NULL AND x <> '')) AS l
  FROM ad_events),
edges AS (SELECT DISTINCT unnest(l) AS a, list_min(l) AS b FROM ids WHERE len(l) > 0),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(node, lab) AS (SELECT a, a FROM und UNION SELECT r.node, u.b FROM reach r JOIN und u ON r.lab = u.a)
SELECT node AS device_id, min(lab) AS group_id FROM reach GROUP BY node"""

LINKED_USER_PROFILES_SQL = f"""
WITH g AS ({LINK_DEVICE_IDS_SQL}),
c AS ({USER_TAG_COUNTS_SQL}),
m AS (SELECT g.group_id, c.tag, CAST(sum(c.weight) AS BIGINT) AS weight
      FROM c JOIN g ON g.device_id = c.user_id GROUP BY ALL)
SELECT group_id, list(struct_pack(tag := tag, weight := weight) ORDER BY tag) AS tags
FROM m GROUP BY group_id"""


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.plans.identity link_device_ids --input DIR --output DIR`."""
    from adsift.plans.cli import run_jobs

    def write(query):
        def job(spark, i, o):
            query(spark, i).write.mode("errorifexists").parquet(o)
            return spark.read.parquet(o)
        return job
    run_jobs({"link_device_ids": write(link_device_ids),
              "linked_user_profiles": write(linked_user_profiles),
              "export_audience": export_audience,
              "update_identity_groups": update_identity_groups}, argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
