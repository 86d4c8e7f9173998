"""Rejected lines, readmission, outcomes, contract failures and word list tools against the model."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from reviewsift import jobs
from reviewsift.operators.lexicon_tools import lexicon_near_misses
from reviewsift.plans.quarantine import Quarantine
from reviewsift.session import shared_dir
from reviewsift.sources.history import HistoryStore
from tests import brute
from tests.tables import entries, rows, stored_rows

AS_OF = dt.datetime(2024, 10, 4, 3, 14, 46, tzinfo=dt.timezone.utc)
FOLDERS = ["mid_dir", "odd_dir"]


def _outputs(masked, published):
    profane, outdated = brute.ratio(masked) >= 0.2, published < brute.cutoff(AS_OF)
    return {(False, False): "processed", (True, True): "discarded"}.get((profane, outdated), "both")


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_line_outcomes(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    stored, words = stored_rows(tables_dir), entries(tables_dir)
    current = brute.latest(stored)
    first = {}
    for r in stored:
        key = (r["restaurant_id"], r["review_id"], r["published_ts"])
        first[key] = min(first.get(key, r["line_id"]), r["line_id"])
    by_line = {r["line_id"]: r for r in stored}
    expected = {}
    for line in rows(tables_dir, "feed_lines"):
        row = by_line.get(line["line_id"])
        if row is None or not brute.check(line["value"]).get("valid"):
            expected[line["line_id"]] = ("invalid", None)
            continue
        kept = current[(row["restaurant_id"], row["review_id"])]["line_id"]
        if first[(row["restaurant_id"], row["review_id"], row["published_ts"])] != row["line_id"]:
            outcome = "repeated"
        elif kept != row["line_id"]:
            outcome = "superseded"
        else:
            outcome = _outputs(brute.mask(row["text"], words), row["published_ts"])
        expected[line["line_id"]] = (outcome, kept)
    found = jobs.feed_line_outcomes(spark, tables_dir).collect()
    assert len(found) == len(expected)
    assert {r.line_id: (r.outcome, r.current_line_id) for r in found} == expected


def _without_rating(value):
    """The typed row of a line that is valid but for a missing rating."""
    found = brute.parse_object(value)
    if found is None or "rating" in found:
        return None
    row = brute.check(json.dumps({**found, "rating": 5})).get("row")
    return row and (*row[:3], None, *row[4:])


@pytest.mark.parametrize("folder", FOLDERS)
def test_readmitted_lines(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    readmitted = []
    for line in rows(tables_dir, "feed_lines"):
        if row := _without_rating(line["value"]):
            names = ("restaurant_id", "review_id", "text", "rating", "published_at", "published_ts")
            readmitted.append({"line_id": line["line_id"], "run_id": line["run_id"], **dict(zip(names, row))})
    current = {r["line_id"] for r in brute.latest([*stored_rows(tables_dir), *readmitted]).values()}
    expected = {(r["line_id"], r["run_id"], r["restaurant_id"], r["review_id"], r["text"], None, r["published_at"], r["line_id"] in current) for r in readmitted}
    found = [tuple(r) for r in jobs.quarantine_reprocess(spark, tables_dir).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert folder == "odd_dir" or expected


def test_readmitting_twice_adds_nothing(spark, small_dir):
    t = jobs.ReviewTables(spark, small_dir)
    root = shared_dir(spark, "test-quarantine")
    store, quarantine = HistoryStore(spark, f"{root}/history"), Quarantine(spark, f"{root}/quarantine")
    # Made-up lines: one lacks its rating, one its closing brace.
    value = '{"restaurantId": 1, "reviewId": 2, "text": "fine", "publishedAt": "2024-01-01T00:00:00.000Z"}'
    lines = [(1, 13, "a", 1, value), (2, 13, "a", 2, value[:-1])]
    quarantine.add(spark.createDataFrame(lines, "line_id long, run_id long, file_name string, line_no long, value string"))
    store.append(t.loaded_feed().limit(3))
    assert [r.line_id for r in quarantine.readmit(t.contract(3), store).collect()] == [1]
    stored = store.read().count()
    assert quarantine.readmit(t.contract(3), store).count() == 0
    assert (store.read().count(), stored) == (4, 4)
    assert [r.line_id for r in quarantine.lines().collect()] == [2]


def test_an_interrupted_readmission_is_finished(spark, small_dir):
    t = jobs.ReviewTables(spark, small_dir)
    root = shared_dir(spark, "test-quarantine")
    store, quarantine = HistoryStore(spark, f"{root}/history"), Quarantine(spark, f"{root}/quarantine")
    value = '{"restaurantId": 1, "reviewId": 2, "text": "made up", "publishedAt": "2024-01-01T00:00:00.000Z"}'
    quarantine.add(spark.createDataFrame([(1, 13, "a", 1, value)], "line_id long, run_id long, file_name string, line_no long, value string"))
    # As if the job had stopped after storing the review and before noting its line.
    store.append(spark.createDataFrame([(1, 13, 1, 2)], "line_id long, run_id long, restaurant_id long, review_id long"))
    assert quarantine.readmit(t.contract(3), store).count() == 1
    assert store.read().count() == 1 and quarantine.lines().count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_lines_handed_over(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    values = {r["line_id"]: r for r in rows(tables_dir, "feed_lines")}
    found = jobs.rejected_line_samples(spark, tables_dir).collect()
    for r in found:
        line = values[r.line_id]
        assert (r.value, r.run_id, r.file_name, r.line_no) == (line["value"], line["run_id"], line["file_name"], line["line_no"])
    reasons = {r.line_id: set(r.reasons) for r in jobs.line_rejection_reasons(spark, tables_dir).collect()}
    assert Counter(r.line_id for r in found) == {line_id: len(codes) for line_id, codes in reasons.items()}
    assert all(r.reason in reasons[r.line_id] for r in found)
    counts = {(r.run_id, r.reason): r.lines for r in jobs.rejection_reason_counts(spark, tables_dir).collect()}
    assert Counter((r.run_id, r.reason) for r in found) == counts


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_contract_failures(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = {(r.restaurant_id, r.field, r.rule) for r in jobs.summary_contract_failures(spark, tables_dir).collect()}
    invalid = {r.restaurant_id for r in jobs.check_summary_contract(spark, tables_dir).where("not valid").collect()}
    assert {venue for venue, _, _ in found} == invalid


def test_every_broken_summary_rule_is_named(spark, small_dir):
    from reviewsift.operators.summary import SUMMARY_COLUMNS, contract_failures

    schema = ", ".join(f"{name} {'double' if name == 'average_rating' else 'long'}" for name in SUMMARY_COLUMNS)
    made_up = [(1, 2, 5.0, 10, 3, 0, 1), (2, 0, None, 0, 3, -1, 1), (-3, 1, 10.5, 1, -2, -2, -2), (4, 1, 0.5, 1, None, 0, 0), (5, 1, float("nan"), 1, 0, 0, 0)]
    found = contract_failures(spark.createDataFrame(made_up, schema), jobs.ReviewTables(spark, small_dir).contract(2)).collect()
    assert sorted(tuple(r) for r in found) == [
        (-3, "averageRating", "maximum"), (-3, "restaurantId", "exclusiveMinimum"),
        (-3, "reviewAge.average", "minimum"), (-3, "reviewAge.newest", "minimum"), (-3, "reviewAge.oldest", "minimum"),
        (2, "averageRating", "type"), (2, "averageReviewLength", "minimum"), (2, "reviewAge.newest", "minimum"), (2, "reviewCount", "exclusiveMinimum"),
        (4, "averageRating", "minimum"), (4, "reviewAge.oldest", "type"),
        (5, "averageRating", "type"),
    ]


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _words(text):
    return "".join(c if c == "_" or c.isalnum() else " " for c in text).split()


def _near_misses(texts, words):
    listed = {brute.fold(word) for word in words if len(_words(word)) == 1 and _words(word)[0] == word}
    occurrences, reviews = Counter(), Counter()
    for text in texts:
        found = _words("".join(map(brute._fold_char, text)))
        occurrences.update(found)
        reviews.update(set(found))
    return {(word, entry, occurrences[word], reviews[word]) for word in occurrences for entry in listed if _one_edit(word, entry)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_misses(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    words = entries(tables_dir)
    texts = [brute.mask(r["text"], words) for r in brute.latest(stored_rows(tables_dir)).values()]
    found = jobs.lexicon_near_misses(spark, tables_dir)
    assert {tuple(r) for r in found.collect()} == _near_misses(texts, words)
    assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_misses_of_made_up_words(spark):
    texts = ["dran darm Darm därn daрn darns darnn ddarn", "arn darm, d_arn x darn heck hekc hec \U0001f642 ſarn", "x" * 30_000, "", "darm " * 50]
    words = ["darn", "DARN", "heck", "two words", "a.b", "y", "ä"]
    lexicon = spark.createDataFrame(list(enumerate(words)), "entry_id long, word string")
    found = lexicon_near_misses(spark.createDataFrame([(t,) for t in texts], "text string"), lexicon).collect()
    expected = _near_misses(texts, words)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert not any(word in ("dran", "hekc") for word, *_ in expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_lexicon_at_every_run(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lines = sorted(rows(tables_dir, "lexicon_lines"), key=lambda r: r["entry_id"])
    expected = set()
    for run in rows(tables_dir, "runs"):
        known = [(r["entry_id"], brute.trim_entry(r["line"])) for r in lines if r["run_id"] <= run["run_id"] and brute.trim_entry(r["line"])]
        expected |= {(run["run_id"], k, *entry) for k, entry in enumerate(known, start=1)}
    found = jobs.append_lexicon(spark, tables_dir).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_changes_lead_from_run_to_run(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    changes = defaultdict(dict)
    for r in jobs.processed_run_changes(spark, tables_dir).collect():
        key = (r.restaurant_id, r.review_id)
        assert key not in changes[r.run_id]
        changes[r.run_id][key] = (r.change, (r.text, r.rating, r.published_at))
    stored, output = stored_rows(tables_dir), {}
    runs = sorted((r for r in rows(tables_dir, "runs") if r["status"] == "completed"), key=lambda r: (r["started_at"], r["run_id"]))
    for run in runs:
        words, cutoff = entries(tables_dir, run["run_id"]), brute.cutoff(run["started_at"].astimezone(dt.timezone.utc))
        now = {}
        for key, r in brute.latest([r for r in stored if r["run_id"] <= run["run_id"]]).items():
            masked = brute.mask(r["text"], words)
            if brute.ratio(masked) < 0.2 or r["published_ts"] >= cutoff:
                now[key] = (masked, r["rating"], r["published_at"])
        expected = {key: ("removed", (None, None, None)) for key in output if key not in now}
        expected |= {key: ("changed" if key in output else "added", value) for key, value in now.items() if output.get(key) != value}
        assert changes.pop(run["run_id"], {}) == expected
        output = now
    assert not changes
