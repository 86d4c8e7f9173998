"""Each venue's busiest days, to spot review campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsift.functions.timefn import MICROS_PER_DAY
from reviewsift.operators.summary import round_half_up_2

_SUMS = ("reviews", "rated", "ratings")


def venue_review_bursts(current: DataFrame, days: int = 7) -> DataFrame:
    """Per venue: the window of ``days`` times 24 hours that holds the most reviews, and its mean rating.

    A window begins with one of the venue's reviews and leaves out its own end; of
    equal windows the earliest is taken.  ``current`` has one row per review.

    Time is cut into blocks as long as a window, so a window meets two blocks at
    most: reviews go to their own block and the one before, and a venue's blocks
    spread over the tasks.  Within a block, running sums at a window's start and
    end give its contents, so the work grows with the reviews, not with the
    reviews per window.
    """
    length = F.lit(days * MICROS_PER_DAY)
    rating = F.col("rating").try_cast("decimal(28,10)")
    instants = current.groupBy("restaurant_id", F.unix_micros("published_ts").alias("start")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count(rating).alias("rated"), F.coalesce(F.sum(rating), F.lit(0)).cast("decimal(38,10)").alias("ratings")
    )
    start = F.col("start")
    block = ((start - F.pmod(start, length)) / length).cast("long")

    def mark(block, at, of_window, ends):
        sums = [F.col(name) if not ends else F.lit(0).cast(instants.schema[name].dataType) for name in _SUMS]
        return F.struct(block.alias("block"), at.alias("at"), F.lit(not ends).alias("holds"), of_window.alias("window"), *(s.alias(n) for s, n in zip(sums, _SUMS)))

    marks = instants.select(
        "restaurant_id",
        F.inline(F.array(
            mark(block, start, start, False),
            mark(block - 1, start, F.lit(None).cast("long"), False),
            mark(block, start + length, start, True),
        )),
    )
    # A window's end comes before reviews of the same instant, which are not part of it.
    until = Window.partitionBy("restaurant_id", "block").orderBy("at", "holds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = marks.select("*", *(F.sum(name).over(until).alias(f"_{name}") for name in _SUMS)).where(F.col("window").isNotNull())
    inside = [F.sum(F.when(F.col("holds"), F.col(name) - F.col(f"_{name}")).otherwise(F.col(f"_{name}"))).alias(f"in_{name}") for name in _SUMS]
    windows = running.groupBy("restaurant_id", "block", "window").agg(*inside, *(F.sum(name).alias(name) for name in _SUMS))

    busiest = F.max(F.struct("in_reviews", (-F.col("window")).alias("before"), "in_rated", "in_ratings"))
    venues = windows.groupBy("restaurant_id").agg(busiest.alias("burst"), *(F.sum(name).alias(name) for name in _SUMS))

    def mean(total, n):
        return round_half_up_2(F.try_divide(F.col(total).cast("double"), F.col(n)))

    return venues.select(
        "restaurant_id",
        F.timestamp_micros(-F.col("burst.before")).alias("window_start"),
        F.col("burst.in_reviews").alias("burst_reviews"),
        mean("burst.in_ratings", "burst.in_rated").alias("burst_rating"),
        F.col("reviews").alias("venue_reviews"),
        mean("ratings", "rated").alias("venue_rating"),
    )
