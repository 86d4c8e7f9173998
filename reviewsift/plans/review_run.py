"""One run of the review job: check, store, mask, keep latest, route, summarise.

The run writes five outputs under one stamp.  Intermediate results that feed
several outputs are written once to a staging folder and read back, which
cuts lineage (a lost executor recomputes from the staged files, not from the
raw feed) and keeps each line parsed and each review masked exactly once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsift.functions.contract import ObjectRule
from reviewsift.functions.timefn import run_stamp
from reviewsift.operators import moderation as M
from reviewsift.operators import routing as R
from reviewsift.operators import summary as S
from reviewsift.operators import validation as V
from reviewsift.sinks import outputs as O
from reviewsift.sources.history import STORED_COLUMNS, HistoryStore, conform

CHECKED_COLUMNS = [
    "line_id", "run_id", "file_name", "line_no", "value", "valid",
    "restaurant_id", "review_id", "text", "rating", "published_at", "published_ts",
]


@dataclass
class RunResult:
    stamp: str
    outputs: O.RunOutputs
    checked: DataFrame
    current: DataFrame


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def checked_feed(feed_lines: DataFrame, rule: ObjectRule) -> DataFrame:
    """Every feed line with its verdict and, when valid, its typed fields."""
    return V.typed_fields(V.check_lines(feed_lines, rule), rule).select(*CHECKED_COLUMNS)


def write_review_outputs(current: DataFrame, outputs: O.RunOutputs, stamp: str, exclusive: bool = False) -> None:
    """Write the processed, discarded and summary outputs of the current reviews."""
    O.write_json(O.review_records(R.filter_processed(current, exclusive)), outputs.path("processed"), stamp)
    O.write_json(O.review_records(R.filter_discarded(current)), outputs.path("discarded"), stamp)
    O.write_json(S.nested_summary(S.restaurant_summary(current)), outputs.path("summary"), stamp)


def run_review_job(
    spark: SparkSession,
    feed_lines: DataFrame,
    rule: ObjectRule,
    entries: Sequence[str],
    as_of: dt.datetime | str,
    output_root: str,
    history: HistoryStore | None = None,
    exclusive: bool = False,
    stamp: str | None = None,
    summary_root: str | None = None,
) -> RunResult:
    """Run the whole job once; outputs land under ``output_root/<dataset>/run_ts=<stamp>``.

    The contract is compiled before this is called, so a malformed contract
    fails before any line is read.  With ``history``, this run's valid rows
    are appended first and every output covers all stored rows; without it
    the run behaves as a first run.  ``stamp`` defaults to the time in ``as_of``,
    ``summary_root``, the folder of the summary output, to ``output_root``.
    """
    stamp = stamp or run_stamp(as_of)
    outputs = O.RunOutputs(spark, output_root, summary_root)
    staging = f"{outputs.root}/_staging/run_ts={stamp}"

    checked = stage(checked_feed(feed_lines, rule), f"{staging}/checked")
    O.write_lines(checked.where(F.col("valid")), outputs.path("valid"), stamp)
    O.write_lines(checked.where(~F.col("valid")), outputs.path("invalid"), stamp)

    batch = checked.where(F.col("valid")).select(*[c for c in STORED_COLUMNS if c in CHECKED_COLUMNS])
    if history is not None:
        history.append(batch)
        stored = history.read()
    else:
        stored = conform(batch)

    current = stage(M.current_reviews_detail(stored, entries, as_of), f"{staging}/current")
    write_review_outputs(current, outputs, stamp, exclusive)
    return RunResult(stamp, outputs, checked, current)
