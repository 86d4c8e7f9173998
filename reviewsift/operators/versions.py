"""Review versions: one review, several stored rows.

A review is keyed by ``(restaurant_id, review_id)``; a version is that key
plus its publication instant.  Every operator here shuffles once, on the
review key, which spreads a hot venue across tasks because its reviews have
distinct ids.  Top-1 filters let Spark cut each group to one row before the
shuffle (``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["restaurant_id", "review_id"]


def keep_latest_version(rows: DataFrame) -> DataFrame:
    """The row with the latest published instant per review; ties go to the first arrival."""
    order = Window.partitionBy(*KEY).orderBy(F.col("published_ts").desc(), F.col("line_id").asc())
    return rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


def drop_duplicate_versions(rows: DataFrame) -> DataFrame:
    """One row per review and instant: the first to arrive, whatever its text or rating."""
    order = Window.partitionBy(*KEY, "published_ts").orderBy(F.col("line_id").asc())
    kept = rows.withColumn("_rank", F.row_number().over(order)).where("_rank = 1")
    return kept.select("line_id", *KEY, "text", "rating", "published_at")


def late_versions(rows: DataFrame) -> DataFrame:
    """Rows that arrived after a newer version of the same review.

    The smallest line_id among rows published strictly later is found with a
    range frame over the instant; if it is smaller than the row's own
    line_id, a newer version had already arrived, and it is the earliest one.
    """
    instants = rows.withColumn("_micros", F.unix_micros("published_ts"))
    # From the newest version on, so that the frame only ever grows.
    later = Window.partitionBy(*KEY).orderBy(F.desc("_micros")).rangeBetween(Window.unboundedPreceding, -1)
    flagged = instants.withColumn("newer_line_id", F.min("line_id").over(later))
    return flagged.where(F.col("newer_line_id") < F.col("line_id")).select(
        "line_id", "run_id", *KEY, "published_at", "newer_line_id"
    )


def version_conflicts(rows: DataFrame) -> DataFrame:
    """Versions sent more than once with different text or rating."""
    grouped = rows.groupBy(*KEY, "published_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("text", "rating")).alias("contents"),
        F.min("line_id").alias("first_line_id"),
    )
    return grouped.where(F.col("contents") > 1).select(*KEY, "published_ts", "rows", "contents", "first_line_id")


def review_version_counts(rows: DataFrame) -> DataFrame:
    """Per review: stored rows, distinct versions, first and last publication."""
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("published_ts").alias("versions"),
        F.min("published_ts").alias("first_published"),
        F.max("published_ts").alias("last_published"),
    )
