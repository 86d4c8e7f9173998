"""Routing current reviews into processed and discarded outputs.

``profane`` tests the rounded ratio, so the effective threshold is 0.195.
By default a review failing exactly one test is both processed and
discarded; ``exclusive`` makes processed the complement of discarded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsift.operators.versions import KEY

PROFANITY_THRESHOLD = 0.20
OUTPUT_COLUMNS = [*KEY, "text", "rating", "published_at"]


def profane() -> Column:
    return F.col("swear_word_ratio") >= F.lit(PROFANITY_THRESHOLD)


def discarded_condition() -> Column:
    return profane() | F.col("is_outdated")


def processed_condition(exclusive: bool = False) -> Column:
    if exclusive:
        return ~discarded_condition()
    return ~(profane() & F.col("is_outdated"))


def filter_processed(current: DataFrame, exclusive: bool = False) -> DataFrame:
    return current.where(processed_condition(exclusive)).select(*OUTPUT_COLUMNS)


def filter_discarded(current: DataFrame) -> DataFrame:
    return current.where(discarded_condition()).select(*OUTPUT_COLUMNS)


def routing_case_counts(current: DataFrame) -> DataFrame:
    """Per venue, current reviews in each profane/outdated case."""
    p, o = profane(), F.col("is_outdated")
    return current.groupBy("restaurant_id").agg(
        F.count_if(~p & ~o).alias("clean"),
        F.count_if(p & ~o).alias("profane_only"),
        F.count_if(~p & o).alias("outdated_only"),
        F.count_if(p & o).alias("both"),
    )


def future_dated_reviews(current_detail: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Current reviews published after ``as_of``, with their (non-positive) ages."""
    from reviewsift.functions.timefn import as_of_literal

    return current_detail.where(F.col("published_ts") > as_of_literal(as_of)).select(
        *KEY, "published_at", "review_age"
    )


def audit_sample(discarded: DataFrame, seed: int, per_venue: int = 5) -> DataFrame:
    """Up to ``per_venue`` discarded reviews per venue, uniformly at random.

    The random order is a seeded hash of the review key, so the sample does
    not depend on partitioning and the same seed gives the same rows.  The
    ``rank <= k`` filter is applied per map task before the shuffle, so a hot
    venue sends at most ``k`` rows per task.
    """
    draw = F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY])
    order = Window.partitionBy("restaurant_id").orderBy(draw, *KEY)
    ranked = discarded.withColumn("_draw_rank", F.row_number().over(order))
    return ranked.where(F.col("_draw_rank") <= per_venue).select(*OUTPUT_COLUMNS)
