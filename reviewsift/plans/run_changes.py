"""What every completed run changes in the processed output, as a change log.

A stored row is the current version of its review in a range of runs.  Within
that range its output only changes when a run knows new words that mask the text
further, or when the review becomes outdated.  Each row therefore names the few
runs at which its own output begins, changes or ends.  Of the rows of one review
at most one is current at a time, so its events at a run are at most one end and
one beginning, which together say whether the review was added, removed or
changed.  Rows are shuffled once, on the review key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewsift.functions import text as X
from reviewsift.functions.columns import with_column_once
from reviewsift.functions.timefn import outdated_cutoff
from reviewsift.operators.routing import PROFANITY_THRESHOLD
from reviewsift.operators.versions import KEY

_VALUES = ("text", "rating", "published_at")


def _masked_versions(rows: DataFrame, lexicon_versions: list[tuple[int, list[str]]]) -> DataFrame:
    """Add ``_texts`` and ``_profane``: the text and its verdict under 0, 1, 2 ... versions of the word list."""
    names = ["_text0"]
    every_word = [word for _, words in lexicon_versions for word in words]
    rows = with_column_once(rows, "_masked", X.has_entry(F.col("text"), every_word) if every_word else F.lit(False))
    rows = rows.withColumn("_text0", F.col("text"))
    for number, (_, words) in enumerate(lexicon_versions, start=1):
        names.append(f"_text{number}")
        before = F.col(names[-2])
        rows = with_column_once(rows, names[-1], F.when(F.col("_masked"), X.mask_text(before, words)).otherwise(before))
    profane = [X.mask_ratio(X.mask_count(F.col(name)), X.token_count(F.col(name))) >= PROFANITY_THRESHOLD for name in names]
    return with_column_once(rows.withColumn("_texts", F.array(*names)), "_profane", F.array(*profane)).drop(*names)


def processed_changes(
    stored: DataFrame, snapshots: list[tuple[int, dt.datetime]], lexicon_versions: list[tuple[int, list[str]]]
) -> DataFrame:
    """One row per completed run and review whose processed output differs from the run before.

    ``snapshots`` lists the completed runs in start order; each sees the stored
    rows and words of runs up to its own id, at its own start time.  ``change``
    is ``added``, ``removed`` or ``changed``; ``text``, ``rating`` and
    ``published_at`` are the run's own values, null for a removed review.
    """
    # Configuration of a few entries per run: id, words known and cutoff.
    run_ids = F.lit([run_id for run_id, _ in snapshots]).cast("array<long>")
    known = F.lit([sum(added <= run_id for added, _ in lexicon_versions) for run_id, _ in snapshots]).cast("array<int>")
    cutoffs = F.array(*(F.lit(outdated_cutoff(started)).cast("timestamp") for _, started in snapshots)).cast("array<timestamp>")

    better = Window.partitionBy(*KEY).orderBy(F.col("published_ts").desc(), F.col("line_id").asc()).rowsBetween(Window.unboundedPreceding, -1)
    ranged = stored.withColumn("_until", F.coalesce(F.min("run_id").over(better), F.lit(2**62)))
    masked = _masked_versions(ranged, lexicon_versions)

    def shown(run_id: Column, at: Column) -> Column:
        """The text that the run at position ``at`` puts out for this row, null if none."""
        version = F.get(known, at)
        current = (run_id >= F.col("run_id")) & (run_id < F.col("_until"))
        outdated = F.col("published_ts") < F.get(cutoffs, at)
        return F.when(current & ~(F.get("_profane", version) & outdated), F.get("_texts", version))

    outputs = with_column_once(masked, "_outputs", F.transform(run_ids, shown))
    events = F.transform("_outputs", lambda text, at: F.struct(F.get(run_ids, at).alias("at_run"), F.get("_outputs", at - 1).alias("before"), text.alias("after")))
    events = F.filter(events, lambda event: ~event["before"].eqNullSafe(event["after"]))
    own = outputs.select(*KEY, "rating", "published_at", F.inline(events))

    def values(text: str) -> Column:
        return F.first(F.when(F.col(text).isNotNull(), F.struct(F.col(text).alias("text"), "rating", "published_at")), ignorenulls=True)

    met = own.groupBy(*KEY, "at_run").agg(values("before").alias("before"), values("after").alias("after"))
    differs = F.lit(False)
    for name in _VALUES:
        differs |= ~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return met.where(F.col("before").isNull() | F.col("after").isNull() | differs).select(
        F.col("at_run").alias("run_id"), *KEY, change.alias("change"), *(f"after.{name}" for name in _VALUES)
    )
