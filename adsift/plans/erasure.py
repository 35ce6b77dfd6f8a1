"""Privacy requests: erasing all stored rows about given devices."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adsift.functions.ids import non_empty
from adsift.operators.erasure import id_forms, mentions
from adsift.session import work_dir
from adsift.sources import tables

TABLES = ["ad_log_lines", "ad_events", "tag_cell_puts"]
# Columns that hold several fields, separated by commas.
_LINES = {"ad_log_lines": "value", "tag_cell_puts": "line"}


def _fields(name: str, rows: DataFrame) -> Column:
    if name in _LINES:
        return F.split(_LINES[name], ",")
    return F.array(*(c for c, kind in rows.dtypes if kind == "string"))


def forget_devices(spark: SparkSession, data_dir: str, output: str | None = None,
                   device_ids: tuple[str, ...] | None = None) -> DataFrame:
    """Writes the log, the events and the tag-cell puts without the rows that hold one of the
    device ids, plain or hashed, to the new folder `output`; returns how many rows each table had
    and lost.

    By default the most frequent imei is erased.  All other rows stay as they are.
    """
    output = output or work_dir(spark, "erased")
    if device_ids is None:
        imeis = tables.events(spark, data_dir).select(non_empty("imei").alias("imei")).where("imei is not null")
        top = imeis.groupBy("imei").count().orderBy(F.desc("count"), "imei").first()
        device_ids = (top.imei,) if top else ()
    forms = id_forms(list(device_ids))
    report = []
    for name in TABLES:
        rows = tables.table(spark, data_dir, name)
        gone = mentions(_fields(name, rows), forms) if forms else F.lit(False)
        seen = Observation(name)
        rows.withColumn("_gone", gone).observe(
            seen, F.count(F.lit(1)).alias("rows_read"), F.count_if("_gone").alias("rows_removed")) \
            .where("not _gone").drop("_gone").write.mode("errorifexists").parquet(tables.table_path(output, name))
        report.append((name, seen.get["rows_read"], seen.get["rows_removed"]))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_removed bigint")


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.plans.erasure forget_devices --input DIR --output DIR --device-ids ID,ID`."""
    from adsift.plans.cli import run_jobs
    run_jobs({"forget_devices": forget_devices}, argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
