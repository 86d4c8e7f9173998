"""What a new record contract would change in the current reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsift.functions import json_rules as J
from reviewsift.functions.columns import with_column_once
from reviewsift.functions.contract import ObjectRule
from reviewsift.operators.validation import check_lines, typed_fields
from reviewsift.operators.versions import KEY


def lines_under_both(feed_lines: DataFrame, rule: ObjectRule, proposed: ObjectRule) -> DataFrame:
    """Typed feed lines with ``old_valid``, ``new_valid`` and ``broken``, the proposed contract's broken keywords.

    Lines are parsed once; the proposed contract judges the parsed fields.
    """
    checked = typed_fields(check_lines(feed_lines, rule), rule)
    failures = J.object_failures(F.col("_map"), proposed)
    broken = F.array_compact(F.array(*(F.when(failures[keyword], keyword) for keyword in sorted(failures)))).cast("array<string>")
    judged = with_column_once(checked, "broken", broken)
    published = F.try_element_at(F.col("_map"), F.lit(J.TIMESTAMP_FIELD))
    accepted = F.col("_map").isNotNull() & (F.size("broken") == 0) & (published.isNull() | F.col("published_ts").isNotNull())
    return judged.select("line_id", *KEY, "published_ts", F.col("valid").alias("old_valid"), accepted.alias("new_valid"), "broken")


def contract_change_impact(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Reviews whose current line would differ, with both lines and the keywords that the old one breaks.

    ``lines`` comes from ``lines_under_both``; stored ``history`` counts under
    both contracts.  Only ids and instants are shuffled, combined per review
    before the shuffle.
    """
    stored = history.select("line_id", *KEY, "published_ts", F.lit(True).alias("old_valid"), F.lit(True).alias("new_valid"), F.lit([]).cast("array<string>").alias("broken"))
    rows = stored.unionByName(lines.where("old_valid or new_valid"))
    newest = F.struct("published_ts", -F.col("line_id"))
    line = F.struct("line_id", "broken")
    kept = rows.groupBy(*KEY).agg(
        F.max_by(line, F.when(F.col("old_valid"), newest)).alias("old"), F.max_by(line, F.when(F.col("new_valid"), newest)).alias("new")
    )
    return kept.where(~F.col("old.line_id").eqNullSafe(F.col("new.line_id"))).select(
        *KEY, F.col("old.line_id").alias("old_line_id"), F.col("new.line_id").alias("new_line_id"), "old.broken"
    )
