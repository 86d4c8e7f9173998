"""Taking one wrongly loaded run back out of a store."""

from __future__ import annotations

import datetime as dt
from itertools import takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewsift.functions import text as X
from reviewsift.functions.timefn import run_stamp
from reviewsift.operators import moderation as M
from reviewsift.operators.versions import KEY
from reviewsift.plans.file_run import ReviewStore
from reviewsift.plans.review_run import stage, write_review_outputs
from reviewsift.sinks.outputs import RunOutputs

_SHOWN = [name for name in M.CURRENT_COLUMNS if name not in KEY]
_MEASURES = [*_SHOWN, "published_ts", "review_length", "review_age"]


def with_and_without(stored: DataFrame, words: list[tuple[int, str]], run_id: int, as_of: dt.datetime | str) -> DataFrame:
    """Per review, its current row ``before``, with the run, and ``after``, without it; null where there is none.

    ``words`` lists (run, word) in the order in which they apply.  Rows are
    shuffled once, on the review key; of each review at most two are masked.
    """
    newest_first = Window.partitionBy(*KEY).orderBy(F.col("published_ts").desc(), F.col("line_id").asc())
    remains = F.col("run_id") != run_id
    placed = stored.select(
        "*",
        (F.row_number().over(newest_first) == 1).alias("_before"),
        (remains & (F.count(F.when(remains, 1)).over(newest_first.rowsBetween(Window.unboundedPreceding, 0)) == 1)).alias("_after"),
    ).where("_before or _after")

    # Words ahead of the run's first one mask both texts alike.
    shared = [word for _, word in takewhile(lambda entry: entry[0] != run_id, words)]
    later = words[len(shared):]
    masked = M.mask_words(placed, shared)
    sides = [
        F.when(F.col("_before"), F.struct(F.lit("before").alias("side"), X.mask_text(F.col("text"), [word for _, word in later]).alias("text"))),
        F.when(F.col("_after"), F.struct(F.lit("after").alias("side"), X.mask_text(F.col("text"), [word for run, word in later if run != run_id]).alias("text"))),
    ]
    texts = masked.select(*KEY, "rating", "published_at", "published_ts", F.inline(F.array_compact(F.array(*sides))))
    measured = M.with_time_measures(M.with_text_measures(texts), as_of)

    def row(side: str):
        return F.first(F.when(F.col("side") == side, F.struct(*_MEASURES)), ignorenulls=True).alias(side)

    return measured.groupBy(*KEY).agg(row("before"), row("after"))


def roll_back_run(store: ReviewStore, run_id: int, as_of: dt.datetime | str, output_path: str) -> DataFrame:
    """Take the run out of ``store``, write the outputs anew from what remains, return the reviews that change.

    ``change`` is ``removed`` where no row of the review remains, else
    ``changed``; the other columns are the values without the run.  A rollback
    that stopped midway is finished by repeating it, which returns the same rows.
    """
    reviews = store.reviews(running=run_id)
    known = store.words.read().join(reviews._run_ids.distinct(), "run_id", "left_semi").orderBy("entry_id").collect()
    stamp = run_stamp(as_of)
    sides = with_and_without(reviews.read(), [(word.run_id, word.word) for word in known], run_id, as_of)
    sides = stage(sides, f"{output_path}/_staging/run_ts={stamp}/sides")

    store.take_back(run_id)
    outputs = RunOutputs(store.spark, output_path)
    write_review_outputs(sides.where(F.col("after").isNotNull()).select(*KEY, "after.*"), outputs, stamp)

    differs = F.col("after").isNull()
    for name in _SHOWN:
        differs |= ~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}"))
    change = F.when(F.col("after").isNull(), "removed").otherwise("changed")
    return sides.where(differs).select(*KEY, change.alias("change"), *(f"after.{name}" for name in _SHOWN))
