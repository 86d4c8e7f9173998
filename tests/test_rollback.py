"""Taking a run out of the store, and changing the record contract, against the model."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reviewsift import jobs
from reviewsift.functions.contract import MORE_KEYWORDS, ContractError, compile_contract
from reviewsift.operators.contract_impact import lines_under_both
from reviewsift.operators.validation import split_by_contract
from reviewsift.plans.file_run import ReviewStore
from tests import brute
from tests.tables import entries, rows, stored_rows

AS_OF = dt.datetime(2024, 10, 4, 3, 14, 46, tzinfo=dt.timezone.utc)
FOLDERS = ["mid_dir", "odd_dir"]


def _shown(stored, words):
    out = {}
    for key, row in brute.latest(stored).items():
        masked = brute.mask(row["text"], words)
        out[key] = (masked, row["rating"], row["published_at"], brute.ratio(masked), row["published_ts"] < brute.cutoff(AS_OF))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("run_id", [13, 5])
def test_run_rollback(spark, request, folder, run_id):
    tables_dir = request.getfixturevalue(folder)
    stored = stored_rows(tables_dir)
    lexicon = sorted(rows(tables_dir, "lexicon_lines"), key=lambda r: r["entry_id"])
    left = [word for r in lexicon if r["run_id"] != run_id and (word := brute.trim_entry(r["line"]))]
    before, after = _shown(stored, entries(tables_dir)), _shown([r for r in stored if r["run_id"] != run_id], left)
    expected = {
        (*key, "changed" if key in after else "removed", *after.get(key, (None,) * 5)) for key, shown in before.items() if after.get(key) != shown
    }
    found = [tuple(r) for r in jobs.run_rollback(spark, tables_dir, run_id).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert folder == "odd_dir" or {row[2] for row in expected} == {"changed", "removed"}


def _broken_by_short_texts(value):
    """Keywords of the contract for short texts that a line valid under the review contract breaks."""
    found = json.loads(value.removeprefix("﻿"), parse_float=Decimal)
    return [keyword for keyword, broken in (("maxLength", len(found["text"]) > 2000), ("multipleOf", found["rating"] % Decimal("0.5") != 0)) if broken]


@pytest.mark.parametrize("folder", FOLDERS)
def test_contract_change_impact(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    stored = stored_rows(tables_dir)
    values = {r["line_id"]: r["value"] for r in rows(tables_dir, "feed_lines")}
    fed = {line_id for line_id, value in values.items() if brute.check(value).get("valid")}
    history = {r["line_id"] for r in rows(tables_dir, "review_history")}
    broken = {line_id: _broken_by_short_texts(values[line_id]) for line_id in fed - history}
    old, new = brute.latest(stored), brute.latest([r for r in stored if not broken.get(r["line_id"])])
    expected = {}
    for key, row in old.items():
        line_id, new_id = row["line_id"], new[key]["line_id"] if key in new else None
        if line_id != new_id:
            expected[key] = (line_id, new_id, broken.get(line_id, []))
    found = jobs.contract_change_impact(spark, tables_dir).collect()
    assert len(found) == len(expected)
    assert {(r.restaurant_id, r.review_id): (r.old_line_id, r.new_line_id, r.broken) for r in found} == expected
    assert folder == "odd_dir" or len(expected) > 10


def test_looser_contract_brings_reviews(spark, mid_dir):
    t = jobs.ReviewTables(spark, mid_dir)
    optional = t.contract(jobs.RATING_OPTIONAL_CONTRACT_ID)
    both = lines_under_both(t.feed_lines, t.contract(), optional)
    accepted = {r.line_id for r in split_by_contract(t.feed_lines, optional).where("valid").collect()}
    assert {r.line_id for r in both.where("new_valid").collect()} == accepted
    impact = jobs.contract_change_impact(spark, mid_dir, jobs.RATING_OPTIONAL_CONTRACT_ID)
    assert impact.where("old_line_id is null and broken is null").count() > 0
    assert impact.where("new_line_id is null").count() == 0


def test_unusable_contract_raises_first(spark, small_dir):
    with pytest.raises(ContractError):
        jobs.contract_change_impact(spark, small_dir, 5)
    with pytest.raises(ContractError):
        jobs.split_by_contract(spark, small_dir, jobs.SHORT_TEXT_CONTRACT_ID)


# Objects made up for the test, and the keywords of RULES that each breaks.
RULES = {
    "type": "object",
    "required": ["n"],
    "properties": {"n": {"type": "number", "multipleOf": 0.1}, "publishedAt": {}},
    "additionalProperties": {"type": ["string", "object"], "maxLength": 3, "required": ["x"], "properties": {"x": {"minimum": 2}}},
}
CASES = [
    ('{"n": 7.3}', []),
    ('{"n": 73e-1, "more": "abc"}', []),
    ('{"n": 7.35}', ["multipleOf"]),
    ('{"n": 1.1000000000000000000000001}', ["multipleOf"]),
    ('{"n": 123456789012345678901234567890}', []),
    ('{"n": "7"}', ["type"]),
    ('{"more": "\U0001f600\U0001f600\U0001f600"}', ["required"]),
    ('{"n": 1, "more": "abcd", "other": null}', ["maxLength", "type"]),
    ('{"n": 1, "more": {"x": 1}}', ["minimum"]),
    ('{"n": 1, "more": {"y": 1}}', ["required"]),
    ('{"n": 1, "more": {"x": 2}, "other": ""}', []),
]


def test_rules_for_unlisted_keys(spark):
    rule = compile_contract(json.dumps(RULES), MORE_KEYWORDS)
    lines = spark.createDataFrame([(i, 1, value) for i, (value, _) in enumerate(CASES)], "line_id long, run_id long, value string")
    found = lines_under_both(lines, rule, rule).orderBy("line_id").collect()
    assert [r.broken for r in found] == [broken for _, broken in CASES]
    assert [r.old_valid for r in found] == [r.new_valid for r in found] == [not broken for _, broken in CASES]
    usual = {**RULES, "properties": {"n": {"type": "number"}}, "additionalProperties": {"type": "string"}}
    valid = split_by_contract(lines, compile_contract(json.dumps(usual))).where(F.col("valid"))
    assert {r.line_id for r in valid.collect()} == {0, 1, 2, 3, 4}


def test_adopted_reviews_are_made_once(spark, tmp_path):
    from reviewsift.plans.file_run import ReviewStore

    made = spark.sparkContext.accumulator(0)

    def counted(row):
        made.add(1)
        return row

    reviews = spark.createDataFrame(spark.sparkContext.parallelize([(k, 1 + k % 2) for k in range(6)], 2).map(counted), "line_id long, run_id long")
    store = ReviewStore(spark, str(tmp_path / "store"))
    store.adopt(reviews, spark.createDataFrame([(1, 3, "darn")], "entry_id long, run_id long, word string"))
    assert made.value == 6
    assert sorted(row.run_id for row in store.completed().collect()) == [1, 2, 3]
