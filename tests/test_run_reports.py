"""Run accounts, field profiles, discard explanations and review bursts against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from reviewsift import jobs
from reviewsift.operators.bursts import venue_review_bursts
from reviewsift.operators.lexicon_tools import discard_explanations
from tests import brute
from tests.tables import entries, rows, stored_rows

AS_OF = dt.datetime(2024, 10, 4, 3, 14, 46, tzinfo=dt.timezone.utc)
FOLDERS = ["mid_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_ledger(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    reviews, counts, rejected = defaultdict(list), defaultdict(Counter), {}
    for r in stored_rows(tables_dir):
        reviews[(r["restaurant_id"], r["review_id"])].append(r)
    for versions in reviews.values():
        for r in versions:
            earlier = [o["published_ts"] for o in versions if o["line_id"] < r["line_id"]]
            case = (
                "new" if not earlier else "newer" if r["published_ts"] > max(earlier) else "repeat" if r["published_ts"] in earlier else "late"
            )
            counts[r["run_id"]][case] += 1
    for line in rows(tables_dir, "feed_lines"):
        rejected[line["run_id"]] = rejected.get(line["run_id"], 0) + (not brute.check(line["value"]).get("valid"))
    expected, reviews_after = [], 0
    for run in sorted(rows(tables_dir, "runs"), key=lambda r: (r["started_at"], r["run_id"])):
        found = counts[run["run_id"]]
        reviews_after += found["new"]
        expected.append((run["run_id"], rejected.get(run["run_id"]), sum(found.values()), *(found[c] for c in ("new", "newer", "repeat", "late")), reviews_after))
    assert sorted(tuple(r) for r in jobs.run_ledger(spark, tables_dir).collect()) == sorted(expected)


def _type(value):
    if value is None:
        return "null"
    for kinds, name in ((bool, "boolean"), (str, "string"), (dict, "object"), (list, "array")):
        if isinstance(value, kinds):
            return name
    return "integer" if value == int(value) else "number"


def _profile(lines):
    found, objects = defaultdict(list), Counter()
    for line in lines:
        fields = brute.parse_object(line["value"])
        if fields is not None:
            objects[line["run_id"]] += 1
            for key, value in fields.items():
                found[(line["run_id"], key, _type(value))].append(line["line_id"])
    return sorted((*key, len(ids), objects[key[0]], min(ids)) for key, ids in found.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_field_profile(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert sorted(tuple(r) for r in jobs.feed_field_profile(spark, tables_dir).collect()) == _profile(rows(tables_dir, "feed_lines"))


def _explanation(text, published, words):
    """Mask entry by entry, noting each replaced word."""
    masked_words, entry_ids = [], []
    for entry_id, entry in words:
        found = _matches(text, entry)
        text, count = brute.mask_entry(text, entry)
        assert len(found) == count
        masked_words += found
        entry_ids += [entry_id] * count
    profane, outdated = brute.ratio(text) >= 0.2, published < brute.cutoff(AS_OF)
    return (profane, outdated, masked_words, entry_ids) if profane or outdated else None


def _matches(text, entry):
    plain = re.finditer(r"(?<!\w)" + re.escape(brute.mask_fold(entry)) + r"\w*", brute.mask_fold(text))
    return [text[m.start() : m.end()] for m in plain]


def _explained(found):
    return {(r.restaurant_id, r.review_id): (r.profane, r.outdated, r.masked_words, r.entry_ids) for r in found}


@pytest.mark.parametrize("folder", FOLDERS)
def test_discard_explanations(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lines = sorted(rows(tables_dir, "lexicon_lines"), key=lambda r: r["entry_id"])
    words = [(r["entry_id"], brute.trim_entry(r["line"])) for r in lines if brute.trim_entry(r["line"])]
    assert [word for _, word in words] == list(entries(tables_dir))
    told = {key: _explanation(r["text"], r["published_ts"], words) for key, r in brute.latest(stored_rows(tables_dir)).items()}
    found = jobs.discard_explanations(spark, tables_dir).collect()
    assert _explained(found) == {key: why for key, why in told.items() if why}
    assert len(found) == sum(why is not None for why in told.values())


def test_explanations_of_made_up_reviews(spark):
    words = [(3, "darn"), (5, "heck no"), (6, "dar"), (7, "DARN"), (9, "heck")]
    texts = ["Darned dark heck no DARN", "***** typed", "heck heck nobody", "", "nothing here at all"]
    published = AS_OF - dt.timedelta(days=1)
    data = [(1, n, text, published) for n, text in enumerate(texts)]
    latest = spark.createDataFrame(data, "restaurant_id long, review_id long, text string, published_ts timestamp")
    told = {(1, n): _explanation(text, published, words) for n, text in enumerate(texts)}
    assert _explained(discard_explanations(latest, words, AS_OF).collect()) == {key: why for key, why in told.items() if why}
    assert told[(1, 0)][2:] == (["Darned", "DARN", "heck no", "dark"], [3, 3, 5, 6])
    assert _explained(discard_explanations(latest, [], AS_OF).collect()) == {(1, 1): (True, False, [], [])}


def _bursts(reviews, days):
    venues = defaultdict(list)
    for venue, published, rating in reviews:
        venues[venue].append((published, rating))

    def mean(found):
        rated = [rating for _, rating in found if rating is not None]
        return sum(rated) / len(rated) if rated else None

    out = {}
    for venue, all_ in venues.items():
        windows = [(start, [r for r in all_ if start <= r[0] < start + dt.timedelta(days=days)]) for start, _ in all_]
        start, burst = min(windows, key=lambda w: (-len(w[1]), w[0]))
        out[venue] = (start, len(burst), mean(burst), len(all_), mean(all_))
    return out


def _same_bursts(found, expected):
    assert len(found) == len(expected)
    for r in found:
        start, n, rating, of, overall = expected[r.restaurant_id]
        assert (r.start, r.burst_reviews, r.venue_reviews) == (round(start.timestamp() * 1_000_000), n, of)
        assert r.burst_rating == (rating and pytest.approx(rating, abs=0.00501)) and r.venue_rating == (overall and pytest.approx(overall, abs=0.00501))


@pytest.mark.parametrize("folder", FOLDERS)
def test_venue_review_bursts(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    current = [(r["restaurant_id"], r["published_ts"], r["rating"]) for r in brute.latest(stored_rows(tables_dir)).values()]
    by_venue = Counter(venue for venue, *_ in current)
    small = {venue for venue, n in by_venue.items() if n <= 1500}
    found = jobs.venue_review_bursts(spark, tables_dir).selectExpr("*", "unix_micros(window_start) start").collect()
    assert {r.restaurant_id: r.venue_reviews for r in found} == by_venue
    _same_bursts([r for r in found if r.restaurant_id in small], _bursts([r for r in current if r[0] in small], 7))


def test_burst_windows_leave_out_their_end(spark):
    day = lambda n, micros=0: AS_OF + dt.timedelta(days=n, microseconds=micros)
    reviews = [(1, day(0), 1.0), (1, day(7), 2.0), (1, day(14, -1), None), (2, day(3), None), (3, day(-40_000), 4.125), (3, day(-40_000), 4.13), (3, day(-39_999), 9.0), (3, day(0), 1.0)]
    frame = spark.createDataFrame(reviews, "restaurant_id long, published_ts timestamp, rating double")
    for days in (1, 7):
        found = venue_review_bursts(frame, days).selectExpr("*", "unix_micros(window_start) start").collect()
        _same_bursts(found, _bursts(reviews, days))
