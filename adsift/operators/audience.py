"""Audiences from tag counts: users like a campaign's, tags that go together, tag periods."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsift.session import stored


def lookalike_scores(counts: DataFrame, seeds: DataFrame) -> DataFrame:
    """`user_id, score` for every user of `counts` (`user_id`, `tag`, `weight`) who is not
    among the `seeds` (`user_id`).

    The score is the cosine between a user's weights and the seed profile: the sum of the
    seeds' weights, each seed's scaled to length 1.  Without seeds there are no rows.

    Users are compared with the profile, never with each other: one join on the tag and sums
    per tag and per user, all of which combine before they are shuffled.
    """
    # Stored, so that the joins are between plain shuffles and a very active user or a very
    # common tag can be split.
    counts = stored(counts.select("user_id", "tag", F.col("weight").cast("double").alias("weight")), "tag-counts")
    users = stored(counts.groupBy("user_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
                   .join(seeds.select("user_id", F.lit(True).alias("seed")).distinct(), "user_id", "left"),
                   "user-lengths")
    profile = stored(counts.join(users.where("seed"), "user_id").groupBy("tag").agg(
        F.sum(F.col("weight") / F.col("length")).alias("share")), "seed-profile")
    length = profile.agg(F.sqrt(F.sum(F.col("share") * F.col("share")))).first()[0]
    common = counts.join(profile, "tag").groupBy("user_id").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    cosine = F.coalesce("product", F.lit(0.0)) / (F.col("length") * F.lit(length))
    return users.where(F.col("seed").isNull() & F.lit(length is not None)).join(common, "user_id", "left") \
        .select("user_id", F.least(cosine, F.lit(1.0)).alias("score"))


def tag_associations(counts: DataFrame, least_support: float = 0.05) -> DataFrame:
    """Ordered pairs of different tags that at least `least_support` of all users have both.

    Returns `tag, other_tag, users, confidence, lift`.  Only tags that are frequent enough by
    themselves can be in such a pair; there are at most (tags of an average user) /
    `least_support` of them.  Users with equal sets of frequent tags are counted first, and
    each set forms its pairs once.
    """
    if not 0 < least_support <= 1:
        raise ValueError("least_support must be over 0 and at most 1")
    tags = stored(counts.select("user_id", "tag").distinct(), "user-tags")
    total = tags.select("user_id").distinct().count()
    least = math.ceil(Fraction(str(least_support)) * total)
    frequent = stored(tags.groupBy("tag").agg(F.count("*").alias("n")).where(F.col("n") >= least), "frequent-tags")
    sets = tags.join(frequent.select("tag"), "tag").groupBy("user_id").agg(
        F.sort_array(F.collect_list("tag")).alias("tags")).groupBy("tags").agg(F.count("*").alias("users"))
    pairs = sets.select("users", "tags", F.explode("tags").alias("tag")) \
        .select("users", "tag", F.explode("tags").alias("other_tag")).where("tag != other_tag") \
        .groupBy("tag", "other_tag").agg(F.sum("users").alias("users")).where(F.col("users") >= least)
    return pairs.join(frequent, "tag").join(
        frequent.select(F.col("tag").alias("other_tag"), F.col("n").alias("other_n")), "other_tag").select(
        "tag", "other_tag", "users", (F.col("users") / F.col("n")).alias("confidence"),
        (F.col("users") / F.col("n") / (F.col("other_n") / F.lit(total))).alias("lift"))


def tag_periods(daily: DataFrame) -> DataFrame:
    """Merges `user_id, tag, day, weight` (one row per user, tag and day) into unbroken runs of
    days: `user_id, tag, first_day, last_day, weight`."""
    # Within a run, the day and its number among the tag's days grow together.
    number = F.row_number().over(Window.partitionBy("user_id", "tag").orderBy("day"))
    return daily.withColumn("run", F.date_sub("day", number)).groupBy("user_id", "tag", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("weight").alias("weight")).drop("run")
