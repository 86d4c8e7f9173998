"""Per-venue summary of current reviews.

One grouping by venue.  Every aggregate is algebraic, so Spark combines
partial aggregates map-side and a hot venue sends one row per task to the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsift.functions.contract import FieldRule, ObjectRule
from reviewsift.functions.text import whole_div

SUMMARY_COLUMNS = [
    "restaurant_id", "review_count", "average_rating", "average_review_length",
    "age_oldest", "age_newest", "age_average",
]


def round_half_up_2(value):
    """Round a double half up to two places."""
    return F.round(value, 2)


def restaurant_summary(current_detail: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Count, mean rating, mean masked length and review ages per venue.

    Expects ``review_length`` and ``review_age`` columns (see
    ``moderation.moderate``).  Truncating means use integer sums, so they are
    exact.
    """
    keys = [*group_cols, "restaurant_id"]
    agg = current_detail.groupBy(*keys).agg(
        F.count("review_id").alias("review_count"),
        F.avg("rating").alias("_mean_rating"),
        F.sum("review_length").alias("_length_sum"),
        F.count("review_length").alias("_length_n"),
        F.max("review_age").alias("age_oldest"),
        F.min("review_age").alias("age_newest"),
        F.sum("review_age").alias("_age_sum"),
        F.count("review_age").alias("_age_n"),
    )
    return agg.select(
        *keys,
        "review_count",
        round_half_up_2(F.col("_mean_rating")).alias("average_rating"),
        whole_div(F.col("_length_sum"), F.col("_length_n")).alias("average_review_length"),
        "age_oldest",
        "age_newest",
        whole_div(F.col("_age_sum"), F.col("_age_n")).alias("age_average"),
    )


def review_ages(current: DataFrame) -> DataFrame:
    """Oldest, newest and mean age in whole days of each venue's current reviews."""
    return current.groupBy("restaurant_id").agg(
        F.max("review_age").alias("age_oldest"),
        F.min("review_age").alias("age_newest"),
        whole_div(F.sum("review_age"), F.count("review_age")).alias("age_average"),
    )


def nested_summary(summary: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The summary under the feed's field names, with review ages nested."""
    return summary.select(
        F.col("restaurant_id").alias("restaurantId"),
        F.col("review_count").alias("reviewCount"),
        F.col("average_rating").alias("averageRating"),
        F.col("average_review_length").alias("averageReviewLength"),
        F.struct(
            F.col("age_oldest").alias("oldest"),
            F.col("age_newest").alias("newest"),
            F.col("age_average").alias("average"),
        ).alias("reviewAge"),
        *keep,
    )


def check_summary_contract(summary: DataFrame, rule) -> DataFrame:
    """``restaurant_id, valid``: each summary checked against the summary contract.

    The summary row is rendered as the JSON record it would be written as
    and checked with the same rules as feed lines.  Null values are left out
    of the record, so a null mean rating fails the required-key rule.
    """
    from reviewsift.operators.validation import check_lines

    records = nested_summary(summary).select(
        F.col("restaurantId").alias("restaurant_id"),
        F.to_json(F.struct("*")).alias("value"),
    )
    return check_lines(records, rule).select("restaurant_id", "valid")


def contract_failures(summary: DataFrame, rule: ObjectRule) -> DataFrame:
    """``restaurant_id, field, rule``: every rule of the summary contract that a venue's summary breaks.

    The contract becomes one condition per field and keyword, all judged in one
    pass.  A missing value breaks ``type`` and is not judged further.  Nested
    fields are named with a dot.
    """
    records = nested_summary(summary)
    checks: list[Column] = []

    def add(fields: tuple[FieldRule, ...], above: str) -> None:
        for field in fields:
            name = above + field.name
            if field.nested:
                add(field.nested.properties, name + ".")
                continue
            value = F.col(name)
            missing = value.isNull() | F.isnan(value.cast("double"))
            broken = {
                "type": missing,
                "exclusiveMinimum": ~missing & (value <= F.lit(field.exclusive_minimum)),
                "minimum": ~missing & (value < F.lit(field.minimum)),
                "maximum": ~missing & (value > F.lit(field.maximum)),
            }
            checks.extend(F.when(failed, F.struct(F.lit(name).alias("field"), F.lit(keyword).alias("rule"))) for keyword, failed in broken.items())

    add(rule.properties, "")
    return records.select(F.col("restaurantId").alias("restaurant_id"), F.inline(F.array_compact(F.array(*checks))))


def venue_rating_trend(current_detail: DataFrame) -> DataFrame:
    """Per venue and publication month (UTC): current reviews and their mean rating.

    Grouping by venue and month keeps a hot venue's rows spread over its
    months, and the aggregates combine map-side before the shuffle.
    """
    micros = F.unix_micros("published_ts")
    day = F.lit(86_400_000_000)
    utc_date = F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))
    month = F.date_format(utc_date, "yyyy-MM")
    monthly = current_detail.groupBy("restaurant_id", month.alias("month")).agg(
        F.count("review_id").alias("review_count"),
        F.avg("rating").alias("_mean_rating"),
    )
    return monthly.select(
        "restaurant_id", "month", "review_count", round_half_up_2(F.col("_mean_rating")).alias("average_rating")
    )
