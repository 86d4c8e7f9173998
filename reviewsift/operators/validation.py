"""Checking feed lines against a record contract and loading the valid ones.

Validation is one narrow stage: each line is parsed once, every rule reads
the parsed value, and nothing is shuffled.  A rule's column is null when the
line is not a single JSON object, because the rule has nothing to judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsift.functions import json_rules as J
from reviewsift.functions.contract import ObjectRule

# Feed field names and the column names reviews are stored under.
REVIEW_FIELDS = {
    "restaurantId": "restaurant_id",
    "reviewId": "review_id",
    "text": "text",
    "rating": "rating",
    "publishedAt": "published_at",
}

CHECK_COLUMNS = {kind: f"{kind}_ok" for kind in J.RULE_KINDS}


def parsed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_map``: the line's fields, or null when it is not exactly one JSON object."""
    staged = lines.withColumn("_clean", J.strip_bom(F.col(value_col))).withColumn(
        "_wrapped", J.wrapped_parse(F.col("_clean"))
    )
    parsed = F.when(
        J.single_value_guard(F.col("_wrapped"), F.col("_clean")),
        J.as_object_map(J.first_value(F.col("_wrapped"))),
    )
    # explode(array(x)) yields exactly one row per line.  It is a barrier the
    # optimizer does not push filters or projections through, so the parse
    # below it runs once per line however many rules read its result.
    return staged.select("*", F.explode(F.array(parsed)).alias("_map")).drop("_clean", "_wrapped")


def check_lines(lines: DataFrame, rule: ObjectRule, value_col: str = "value") -> DataFrame:
    """Add ``json_ok``, one ``<rule>_ok`` column per rule kind and ``valid``.

    Also keeps the staged field columns (``_f*``, named by
    ``json_rules.staged_names``) so typed values can be read without parsing
    again; ``typed_fields`` uses them.
    """
    staged, fields = J.stage_object(parsed_lines(lines, value_col), "_map", rule)
    json_ok = F.col("_map").isNotNull()
    rules = J.object_rules(fields)
    checks = [F.when(json_ok, rules[kind]).alias(CHECK_COLUMNS[kind]) for kind in J.RULE_KINDS]
    valid = json_ok
    for kind in J.RULE_KINDS:
        valid = valid & rules[kind]
    verdict = F.struct(json_ok.alias("json_ok"), *checks, F.coalesce(valid, F.lit(False)).alias("valid"))
    # A second one-row generate: filters on ``valid`` then read a plain
    # column instead of re-evaluating every rule inside the filter.
    return staged.select("*", F.inline(F.array(verdict)))


def rule_check(lines: DataFrame, rule: ObjectRule, kind: str) -> DataFrame:
    """``line_id, ok`` for one rule kind (null when the line is not an object)."""
    return check_lines(lines, rule).select("line_id", F.col(CHECK_COLUMNS[kind]).alias("ok"))


def json_object_check(lines: DataFrame) -> DataFrame:
    """``line_id, ok``: the line is exactly one JSON object."""
    return parsed_lines(lines).select("line_id", F.col("_map").isNotNull().alias("ok"))


def split_by_contract(lines: DataFrame, rule: ObjectRule) -> DataFrame:
    """``line_id, valid``: every line lands on exactly one side."""
    return check_lines(lines, rule).select("line_id", "valid")


def typed_fields(checked: DataFrame, rule: ObjectRule) -> DataFrame:
    """Typed review columns read from the staged fields of lines checked under ``rule``."""
    fields = J.staged_names(rule)
    value = {
        name: F.col(fields.value[name]) if name in fields.value else F.try_element_at(F.col("_map"), F.lit(name))
        for name in REVIEW_FIELDS
    }
    ts = F.col(fields.ts)
    return checked.select(
        "*",
        J.as_long(value["restaurantId"]).alias("restaurant_id"),
        J.as_long(value["reviewId"]).alias("review_id"),
        J.as_string(value["text"]).alias("text"),
        J.as_double(value["rating"]).alias("rating"),
        J.as_string(value["publishedAt"]).alias("published_at"),
        ts.alias("published_ts"),
    )


LOADED_COLUMNS = ["line_id", "run_id", "restaurant_id", "review_id", "text", "rating", "published_at", "published_ts"]


def load_reviews(lines: DataFrame, rule: ObjectRule) -> DataFrame:
    """Typed rows of the valid lines, repeats kept, in arrival (line_id) order."""
    checked = check_lines(lines, rule)
    return typed_fields(checked, rule).where("valid").select(*LOADED_COLUMNS)


def rejection_reasons(checked: DataFrame) -> DataFrame:
    """Add ``reasons``: sorted distinct codes of the rules a line breaks."""
    per_rule = [F.when(~F.col(CHECK_COLUMNS[k]), F.lit(J.REASON_CODES[k])) for k in J.RULE_KINDS]
    reasons = F.when(~F.col("json_ok"), F.array(F.lit(J.NOT_OBJECT))).otherwise(
        F.array_sort(F.array_distinct(F.array_compact(F.array(*per_rule))))
    )
    return checked.withColumn("reasons", reasons)


def line_rejection_reasons(lines: DataFrame, rule: ObjectRule) -> DataFrame:
    """Rejected lines with their position, their text and every rule they break."""
    checked = rejection_reasons(check_lines(lines, rule))
    return checked.where(~F.col("valid")).select("line_id", "run_id", "file_name", "line_no", "reasons", "value")


ALL_REASON_CODES = sorted([J.NOT_OBJECT, *J.REASON_CODES.values()])


def rejection_reason_counts(lines: DataFrame, rule: ObjectRule) -> DataFrame:
    """Per run and reason: rejected lines with that reason, rejected lines, feed lines.

    One aggregation pass: each reason becomes a conditional count, so the
    feed is scanned and parsed once and partial aggregates are combined
    map-side before the shuffle.
    """
    checked = rejection_reasons(check_lines(lines, rule))
    counts = checked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("feed"),
        F.count_if(~F.col("valid")).alias("rejected"),
        *[F.count_if(~F.col("valid") & F.array_contains("reasons", code)).alias(code) for code in ALL_REASON_CODES],
    )
    stacked = ", ".join(f"'{code}', `{code}`" for code in ALL_REASON_CODES)
    return (
        counts.select("run_id", "rejected", "feed", F.expr(f"stack({len(ALL_REASON_CODES)}, {stacked}) as (reason, lines)"))
        .where(F.col("lines") > 0)
        .select("run_id", "reason", F.col("lines").cast("long").alias("lines"), "rejected", "feed")
    )


def validation_rate_by_file(lines: DataFrame, rule: ObjectRule) -> DataFrame:
    """Per run and feed file: lines, valid lines, invalid lines and the valid share."""
    checked = check_lines(lines, rule)
    return (
        checked.groupBy("run_id", "file_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid_lines"))
        .select(
            "run_id",
            "file_name",
            "lines",
            "valid_lines",
            (F.col("lines") - F.col("valid_lines")).alias("invalid_lines"),
            (F.col("valid_lines") / F.col("lines")).alias("valid_share"),
        )
    )
