import math
import random

import pytest
from pyspark.sql import functions as F

from adsift.operators import prediction
from adsift.plans import clicks
from adsift.sources import tables

SCHEMA = ("sessionid string, requestdate string, requestmode int, iseffective int, appid string, provincename string, "
          "cityname string, adspacetype int, adplatformproviderid int, ispid int, networkmannerid int, client int")


def made_up_events(n, clicked, seed=0):
    """Made-up ads of March 2024, two thirds of them before the 21st; `clicked` decides by app and chance."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        app = rng.randrange(n // 150)
        rows.append((f"s{i}", f"2024-03-{rng.randrange(1, 31):02} 10:00:00", 3 if clicked(app, rng) else 2, 1, f"AX{app}",
                     rng.choice(["A", "B", None]), f"city{rng.randrange(200)}", rng.randrange(4), rng.randrange(30),
                     rng.randrange(4), rng.randrange(5), rng.randrange(3)))
    return rows


def loss_ratio(spark, rows):
    """The log loss of the days from the 21st on, by that of predicting the share of clicks before."""
    ads = prediction.shown_ads(spark.createDataFrame(rows, SCHEMA)).cache()
    learning, later = ads.where("day < '2024-03-21'"), ads.where("day >= '2024-03-21'")
    model = prediction.learn_clicks(learning, slots=1 << 14)
    scored = prediction.click_probabilities(model, later, "clicked").collect()
    share = learning.agg({"clicked": "avg"}).first()[0]
    loss = lambda p, clicked: -math.log(p if clicked else 1 - p)
    return sum(loss(r.click_probability, r.clicked) for r in scored) / sum(loss(share, r.clicked) for r in scored)


@pytest.mark.parametrize("share", [0.5, 0.05])
def test_chance_is_not_learned(spark, share):
    assert loss_ratio(spark, made_up_events(1600, lambda app, rng: rng.random() < share)) <= 1.05


@pytest.mark.parametrize("every", [2, 10])
def test_a_deciding_column_is_learned(spark, every):
    assert loss_ratio(spark, made_up_events(3000, lambda app, rng: app % every == 0)) <= 0.5


def test_predicts_every_later_ad_from_earlier_days_only(spark, sf):
    ads = prediction.shown_ads(tables.events(spark, sf))
    got = clicks.click_prediction(spark, sf).collect()
    want = ads.where("day >= '2024-03-25'").collect()
    assert sorted(r.sessionid for r in got) == sorted(r.sessionid for r in want)
    assert all(0 < r.click_probability < 1 for r in got)


def test_later_outcomes_change_nothing(spark):
    rows = made_up_events(600, lambda app, rng: rng.random() < 0.3)
    swapped = [(s, d, 5 - mode if d >= "2024-03-25" else mode, *rest) for s, d, mode, *rest in rows]
    got = []
    for events in (rows, swapped):
        ads = prediction.shown_ads(spark.createDataFrame(events, SCHEMA))
        model = prediction.learn_clicks(ads.where("day < '2024-03-25'"), slots=1 << 14)
        got.append({r.sessionid: r.click_probability for r in prediction.click_probabilities(
            model, ads.where("day >= '2024-03-25'"), "sessionid").collect()})
    assert got[0].keys() == got[1].keys() and all(abs(got[0][s] - got[1][s]) < 1e-9 for s in got[0])


def test_nothing_to_learn_from(spark, sf, odd):
    assert clicks.click_prediction(spark, sf, day="2023-01-01").collect() == []
    assert clicks.click_prediction(spark, odd).columns == ["sessionid", "click_probability"]
    one_side = spark.createDataFrame(made_up_events(300, lambda app, rng: False), SCHEMA)
    assert prediction.learn_clicks(prediction.shown_ads(one_side)) is None


def test_a_stored_model_scores_without_learning(spark, sf, scratch, capsys):
    first = clicks.run_click_prediction(spark, sf, f"{scratch}/first").collect()
    again = clicks.run_click_prediction(spark, sf, f"{scratch}/again", day="2024-03-28", store_dir=f"{scratch}/first").collect()
    known = {r.sessionid: r.click_probability for r in first}
    assert again and all(r.click_probability == known[r.sessionid] for r in again)
    losses = {r.day: r for r in spark.read.parquet(f"{scratch}/first/log_loss").collect()}
    assert sum(r.ads for r in losses.values()) == len(first) and "log_loss" in capsys.readouterr().out
    day = [r for r in first if r.day == min(losses)]
    mean = sum(-math.log(r.click_probability if r.clicked else 1 - r.click_probability) for r in day) / len(day)
    assert math.isclose(losses[min(losses)].log_loss, mean)


def test_works_in_a_session_that_observed_metrics(spark):
    from pyspark.sql import Observation
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    assert loss_ratio(spark, made_up_events(300, lambda app, rng: rng.random() < 0.5)) > 0
