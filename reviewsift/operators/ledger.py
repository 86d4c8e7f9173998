"""Accounting for every line of every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsift.operators.versions import KEY


def run_ledger(runs: DataFrame, checked: DataFrame, history: DataFrame) -> DataFrame:
    """One row per run: its rejected lines, and its stored rows by what they brought.

    ``checked`` holds feed lines with ``valid`` and their typed fields,
    ``history`` the rows stored by earlier runs.  A stored row is compared with
    the rows of its review that arrived before it: it is a new review without
    any, a newer version if it is later than all of them, a repeat if one has the
    same instant, and a late version otherwise.  ``rejected`` is null for runs
    whose lines were not kept, ``reviews_after`` counts the reviews known when
    the run ended.

    Lines travel without their text and are shuffled once, on the review key; a
    rejected line is a group of its own.
    """
    fed = checked.select(
        "run_id", "line_id", *(F.when(F.col("valid"), F.col(name)).alias(name) for name in (*KEY, "published_ts")), F.when(~F.col("valid"), F.col("line_id")).alias("_invalid")
    )
    stored = history.select("run_id", "line_id", *KEY, "published_ts", F.lit(None).cast("long").alias("_invalid"))
    rows = fed.withColumn("_fed", F.lit(True)).unionByName(stored.withColumn("_fed", F.lit(False)))

    review = Window.partitionBy(*KEY, "_invalid")
    earlier = review.orderBy("line_id").rangeBetween(Window.unboundedPreceding, -1)
    same_instant = Window.partitionBy(*KEY, "_invalid", "published_ts")
    placed = rows.select(
        "run_id",
        "_fed",
        F.col("_invalid").isNotNull().alias("_rejected"),
        (F.min("line_id").over(review) == F.col("line_id")).alias("_first"),
        (F.max("published_ts").over(earlier) < F.col("published_ts")).alias("_newest"),
        (F.min("line_id").over(same_instant) < F.col("line_id")).alias("_repeat"),
    )
    case = F.when(F.col("_rejected"), "rejected").when(F.col("_first"), "new").when(F.col("_newest"), "newer").when(F.col("_repeat"), "repeat").otherwise("late")
    counts = placed.select("run_id", "_fed", case.alias("_case")).groupBy("run_id").agg(
        F.when(F.bool_or("_fed"), F.count_if(F.col("_case") == "rejected")).alias("rejected"),
        F.count_if(F.col("_case") != "rejected").alias("stored"),
        F.count_if(F.col("_case") == "new").alias("new_reviews"),
        F.count_if(F.col("_case") == "newer").alias("newer_versions"),
        F.count_if(F.col("_case") == "repeat").alias("repeats"),
        F.count_if(F.col("_case") == "late").alias("late_versions"),
    )
    names = ["stored", "new_reviews", "newer_versions", "repeats", "late_versions"]
    ledger = runs.select("run_id", "started_at").join(counts, "run_id", "left").na.fill(0, names)
    # One small row per run, so a running total over all of them fits one task.
    so_far = Window.orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ledger.select("run_id", "rejected", *names, F.sum("new_reviews").over(so_far).alias("reviews_after"))
