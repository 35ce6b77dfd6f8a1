"""Predicting clicks from where and to whom an ad is shown."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsift.functions.times import calendar_day
from adsift.session import stored, work_dir

FEATURES = ["appid", "provincename", "cityname", "adspacetype", "adplatformproviderid", "ispid",
            "networkmannerid", "client"]
# So many rows of evidence hold a value's weight at zero; the best of these is chosen.
PRIORS = (1.0, 10.0, 100.0)


def shown_ads(events: DataFrame) -> DataFrame:
    """Effective impressions and clicks that have a real day: `sessionid, day, clicked` (0 or 1)
    and the columns to predict from."""
    return events.where("iseffective = 1 and requestmode in (2, 3)").select(
        "sessionid", calendar_day().alias("day"), (F.col("requestmode") == 3).cast("double").alias("clicked"),
        *FEATURES).where("day is not null")


def _log_loss(clicked: str = "clicked", probability: str = "click_probability"):
    p = F.col(probability)
    return -F.log(F.when(F.col(clicked) == 1, p).otherwise(1 - p))


def learn_clicks(ads: DataFrame, slots: int = 1 << 18) -> PipelineModel | None:
    """A logistic regression of `clicked` on the values of `FEATURES`, or None if `ads` lacks
    clicks or impressions.

    Values are hashed to `slots` weights, so the model stays small however many apps there are;
    a value never seen adds nothing.  How far weights are held back is chosen on a quarter of
    the ads, with which copies of an ad stay together.  Equal ads are learned from as one weighted row.
    """
    held_out = F.pmod(F.xxhash64("sessionid"), F.lit(4)) == 0
    hasher = FeatureHasher(inputCols=FEATURES, categoricalCols=FEATURES, numFeatures=slots, outputCol="features")
    rows = stored(ads.groupBy("clicked", *FEATURES, held_out.alias("held_out")).agg(
        F.count("*").cast("double").alias("ads")), "ads-to-learn-from")
    totals = {(r.clicked, r.held_out): r.ads for r in rows.groupBy("clicked", "held_out").agg(F.sum("ads").alias("ads")).collect()}
    if len({clicked for clicked, _ in totals}) < 2:
        return None

    def fit(part: DataFrame, total: float, prior: float) -> PipelineModel:
        regression = LogisticRegression(labelCol="clicked", weightCol="ads", regParam=prior / total,
                                        standardization=False, maxIter=50, tol=1e-4)
        # A fitted model holds on to its session, which can't always be sent to tasks; a loaded one doesn't.
        path = work_dir(ads.sparkSession, "click-model")
        PipelineModel([hasher, regression.fit(hasher.transform(part))]).save(path)
        return PipelineModel.load(path)

    def loss(model: PipelineModel) -> float:
        scored = click_probabilities(model, rows.where("held_out"), "clicked", "ads")
        return scored.agg(F.sum(F.col("ads") * _log_loss())).first()[0]

    prior = PRIORS[-1]
    if len(totals) == 4:  # both outcomes on both sides
        seen = totals[0.0, False] + totals[1.0, False]
        prior = min(PRIORS, key=lambda prior: loss(fit(rows.where("not held_out"), seen, prior)))
    return fit(rows, sum(totals.values()), prior)


def click_probabilities(model: PipelineModel, ads: DataFrame, *keep: str) -> DataFrame:
    """The columns `keep` of every ad and `click_probability`, strictly between 0 and 1."""
    probability = vector_to_array("probability")[1]
    return model.transform(ads).select(*keep, F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), probability)).alias(
        "click_probability"))


def daily_log_loss(scored: DataFrame) -> DataFrame:
    """Per `day` the number of ads and clicks and the mean log loss of `click_probability`."""
    return scored.groupBy("day").agg(F.count("*").alias("ads"), F.sum("clicked").cast("bigint").alias("clicks"),
                                     F.avg(_log_loss()).alias("log_loss"))
