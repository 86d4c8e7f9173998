"""Masking and the per-review moderation columns.

Masking runs after the latest version is chosen: the choice never depends on
text, so only current rows pay for the regular expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsift.functions import text as X
from reviewsift.functions.columns import with_column_once
from reviewsift.functions import timefn as TF
from reviewsift.operators.versions import KEY, keep_latest_version

CURRENT_COLUMNS = [*KEY, "text", "rating", "published_at", "swear_word_ratio", "is_outdated"]


def mask_words(rows: DataFrame, entries: Sequence[str], text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` with its masked form, masked once per row however many measures read it."""
    return with_column_once(rows, text_col, X.mask_text(F.col(text_col), entries))


def with_text_measures(rows: DataFrame) -> DataFrame:
    """Add mask count, token count, ratio and length of already masked ``text``."""
    return (
        rows.withColumn("swear_word_count", X.mask_count(F.col("text")))
        .withColumn("tokens", X.token_count(F.col("text")))
        .withColumn("swear_word_ratio", X.mask_ratio(F.col("swear_word_count"), F.col("tokens")))
        .withColumn("review_length", X.review_length(F.col("text")))
    )


def with_time_measures(rows: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    return rows.withColumn("is_outdated", TF.is_outdated(F.col("published_ts"), as_of)).withColumn(
        "review_age", TF.review_age(F.col("published_ts"), as_of)
    )


def moderate(rows: DataFrame, entries: Sequence[str], as_of: dt.datetime | str) -> DataFrame:
    """Mask ``text`` and add every moderation measure."""
    return with_time_measures(with_text_measures(mask_words(rows, entries)), as_of)


def current_reviews_detail(history: DataFrame, entries: Sequence[str], as_of: dt.datetime | str) -> DataFrame:
    """Latest version of every review, masked, with all measures and ``published_ts``."""
    return moderate(keep_latest_version(history), entries, as_of)


def current_reviews(history: DataFrame, entries: Sequence[str], as_of: dt.datetime | str) -> DataFrame:
    """The cleaned current reviews; no row is dropped on its flags."""
    return current_reviews_detail(history, entries, as_of).select(*CURRENT_COLUMNS)
