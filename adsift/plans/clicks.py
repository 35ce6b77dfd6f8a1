"""Reports on clicks and what led to them, and predictions of clicks to come."""

from __future__ import annotations

import sys

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.operators import attribution, prediction
from adsift.plans.lookups import USER_ID_SQL
from adsift.sources import tables


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits every ad click to the user's latest earlier impression of that advertiser."""
    return attribution.credited_clicks(tables.events(spark, data_dir))


def click_prediction(spark: SparkSession, data_dir: str, day: str = "2024-03-25") -> DataFrame:
    """The probability that an ad is clicked, for every ad shown or clicked from `day` on, learned
    from the days before.  Without both clicks and impressions to learn from there are no rows."""
    ads = prediction.shown_ads(tables.events(spark, data_dir))
    before = F.col("day") < F.lit(day).cast("date")
    model = prediction.learn_clicks(ads.where(before))
    if model is None:
        return spark.createDataFrame([], "sessionid string, click_probability double")
    return prediction.click_probabilities(model, ads.where(~before), "sessionid")


def run_click_prediction(spark: SparkSession, input_dir: str, output: str, day: str = "2024-03-25",
                         store_dir: str | None = None) -> DataFrame:
    """Writes `predictions`, `log_loss` (per predicted day) and what was learned, `model`, to
    `output`, which must be new.  With `store_dir`, the output of an earlier run, its model
    is used and nothing is learned."""
    ads = prediction.shown_ads(tables.events(spark, input_dir))
    before = F.col("day") < F.lit(day).cast("date")
    if store_dir:
        model = PipelineModel.load(f"{store_dir}/model")
    else:
        model = prediction.learn_clicks(ads.where(before))
        if model is None:
            raise ValueError(f"no clicks or no impressions before {day} to learn from")
        model.save(f"{output}/model")
    prediction.click_probabilities(model, ads.where(~before), "sessionid", "day", "clicked") \
        .write.mode("errorifexists").parquet(f"{output}/predictions")
    predictions = spark.read.parquet(f"{output}/predictions")
    prediction.daily_log_loss(predictions).coalesce(1).write.parquet(f"{output}/log_loss")
    spark.read.parquet(f"{output}/log_loss").orderBy("day").show(366, truncate=False)
    return predictions


# ------------------------------------------------------------ DuckDB SQL

EXACT_TIME_SQL = ("CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                  "AND TRY_CAST(requestdate AS TIMESTAMP) IS NOT NULL THEN requestdate END")

CLICK_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT row_number() OVER () AS id, sessionid, advertisersid, {USER_ID_SQL} AS user_id, requestdate,
                  {EXACT_TIME_SQL} AS time, requestmode, adcreativeid FROM ad_events e WHERE iseffective = 1),
i AS (SELECT c.id, max((i.time, i.sessionid, i.adcreativeid)) AS shown
      FROM e c JOIN e i ON c.requestmode = 3 AND i.requestmode = 2 AND c.user_id = i.user_id
        AND c.advertisersid = i.advertisersid AND i.time <= c.time GROUP BY c.id)
SELECT sessionid, advertisersid, user_id, requestdate AS click_time, shown[2] AS impression_sessionid,
       shown[1] AS impression_time, shown[3] AS adcreativeid
FROM e LEFT JOIN i USING (id) WHERE requestmode = 3"""


def main(argv: list[str] | None = None) -> None:
    """`python -m adsift.plans.clicks click_prediction --input DIR --output DIR [--day FIRST] [--store DIR]`."""
    from adsift.plans.cli import run_jobs, writing
    run_jobs({"click_attribution": writing(click_attribution), "click_prediction": run_click_prediction},
             argv, __name__)


if __name__ == "__main__":
    main(sys.argv[1:])
