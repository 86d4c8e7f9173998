"""What became of every feed line, from rejection to the outputs it is part of."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsift.functions.timefn import is_outdated
from reviewsift.operators.moderation import mask_words, with_text_measures
from reviewsift.operators.routing import discarded_condition, processed_condition
from reviewsift.operators.versions import KEY


def feed_line_outcomes(checked: DataFrame, history: DataFrame, entries: Sequence[str], as_of: dt.datetime | str) -> DataFrame:
    """``line_id, outcome, current_line_id`` for every line of ``checked``.

    ``checked`` holds feed lines with ``valid`` and their typed fields,
    ``history`` the rows stored by earlier runs.  A line is ``invalid``,
    ``repeated`` (an earlier row has the same review and instant), ``superseded``
    (another version is current), or else ``processed``, ``discarded`` or
    ``both``, by the outputs its review is in.  ``current_line_id`` is the row
    that is current for the line's review, null for an invalid line.

    All rows are shuffled once, on the review key; an invalid line is a group of
    its own.  Stored rows travel without their text, and only lines that are
    current are masked.
    """
    lines = checked.select(
        "line_id", *(F.when(F.col("valid"), F.col(name)).alias(name) for name in (*KEY, "text", "published_ts")), F.when(~F.col("valid"), F.col("line_id")).alias("_invalid")
    )
    stored = history.select("line_id", *KEY, F.lit(None).cast("string").alias("text"), "published_ts", F.lit(None).cast("long").alias("_invalid"))
    rows = lines.withColumn("_fed", F.lit(True)).unionByName(stored.withColumn("_fed", F.lit(False)))

    newest_first = Window.partitionBy(*KEY, "_invalid").orderBy(F.col("published_ts").desc(), F.col("line_id").asc())
    placed = rows.select(
        "*",
        F.first("line_id").over(newest_first).alias("_current"),
        F.lag("published_ts").over(newest_first).alias("_before"),
    ).where("_fed")
    is_current = (F.col("_current") == F.col("line_id")) & F.col("_invalid").isNull()
    measured = with_text_measures(mask_words(placed.withColumn("text", F.when(is_current, F.col("text"))), entries))
    judged = measured.withColumn("is_outdated", is_outdated(F.col("published_ts"), as_of))
    outcome = (
        F.when(F.col("_invalid").isNotNull(), "invalid")
        .when(F.col("_before") == F.col("published_ts"), "repeated")
        .when(~is_current, "superseded")
        .when(processed_condition() & discarded_condition(), "both")
        .when(processed_condition(), "processed")
        .otherwise("discarded")
    )
    return judged.select("line_id", outcome.alias("outcome"), F.when(F.col("_invalid").isNull(), F.col("_current")).alias("current_line_id"))
