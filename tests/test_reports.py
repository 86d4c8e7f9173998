"""Version, quality, lexicon and sketch reports against the brute-force model."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewsift import jobs
from reviewsift.functions import timefn as TF
from reviewsift.functions.contract import ContractError
from tests import brute
from tests.tables import entries, rows, stored_rows

AS_OF = dt.datetime(2024, 10, 4, 3, 14, 46, tzinfo=dt.timezone.utc)


def test_version_reports(spark, mid_dir):
    stored = stored_rows(mid_dir)
    by_key = defaultdict(list)
    for r in stored:
        by_key[(r["restaurant_id"], r["review_id"])].append(r)

    dedup = {r.line_id for r in jobs.drop_duplicate_versions(spark, mid_dir).collect()}
    want = set()
    groups = defaultdict(list)
    for r in stored:
        groups[(r["restaurant_id"], r["review_id"], r["published_ts"])].append(r)
    for g in groups.values():
        want.add(min(x["line_id"] for x in g))
    assert dedup == want

    late = {r.line_id: r.newer_line_id for r in jobs.late_versions(spark, mid_dir).collect()}
    want_late = {}
    for rs in by_key.values():
        for x in rs:
            newer = [y["line_id"] for y in rs if y["line_id"] < x["line_id"] and y["published_ts"] > x["published_ts"]]
            if newer:
                want_late[x["line_id"]] = min(newer)
    assert late == want_late

    conflicts = {(r.restaurant_id, r.review_id, r.first_line_id): (r.rows, r.contents) for r in jobs.version_conflicts(spark, mid_dir).collect()}
    want_conf = {}
    for (rid, rev, _), g in groups.items():
        contents = {(x["text"], x["rating"]) for x in g}
        if len(contents) > 1:
            want_conf[(rid, rev, min(x["line_id"] for x in g))] = (len(g), len(contents))
    assert conflicts == want_conf

    counts = {(r.restaurant_id, r.review_id): (r.rows, r.versions) for r in jobs.review_version_counts(spark, mid_dir).collect()}
    assert counts == {k: (len(v), len({x["published_ts"] for x in v})) for k, v in by_key.items()}


def test_feed_quality_reports(spark, mid_dir):
    feed = rows(mid_dir, "feed_lines")
    dup = {r.value: (r.copies, r.first_line_id, r.last_line_id, r.runs) for r in jobs.feed_duplicate_lines(spark, mid_dir).collect()}
    by_value = defaultdict(list)
    for r in feed:
        by_value[r["value"]].append(r)
    want = {v: (len(g), min(x["line_id"] for x in g), max(x["line_id"] for x in g), len({x["run_id"] for x in g}))
            for v, g in by_value.items() if len(g) >= 2}
    assert dup == want

    replay = {(r.file_name, r.line_no): (r.copies, list(r.run_ids), r.first_line_id) for r in jobs.replayed_lines(spark, mid_dir).collect()}
    pos = defaultdict(list)
    for r in rows(mid_dir, "review_history") + feed:
        pos[(r["file_name"], r["line_no"])].append(r)
    assert replay == {k: (len(g), sorted({x["run_id"] for x in g}), min(x["line_id"] for x in g)) for k, g in pos.items() if len(g) >= 2}

    reasons = {r.line_id: list(r.reasons) for r in jobs.line_rejection_reasons(spark, mid_dir).collect()}
    codes = {"required": "missing_key", "no_extra_keys": "extra_key", "types": "bad_type", "ranges": "out_of_range",
             "min_length": "empty_text", "timestamp": "bad_timestamp"}
    want_reasons = {}
    for r in feed:
        c = brute.check(r["value"])
        if not c["json_ok"]:
            want_reasons[r["line_id"]] = ["not_object"]
        elif not c["valid"]:
            want_reasons[r["line_id"]] = sorted(code for k, code in codes.items() if not c[k])
    assert reasons == want_reasons

    counts = {(r.run_id, r.reason): (r.lines, r.rejected, r.feed) for r in jobs.rejection_reason_counts(spark, mid_dir).collect()}
    run_of = {r["line_id"]: r["run_id"] for r in feed}
    per_run = Counter(r["run_id"] for r in feed)
    rejected = Counter(run_of[i] for i in want_reasons)
    reason_lines = Counter((run_of[i], code) for i, cs in want_reasons.items() for code in cs)
    assert counts == {k: (n, rejected[k[0]], per_run[k[0]]) for k, n in reason_lines.items()}

    rate = {(r.run_id, r.file_name): (r.lines, r.valid_lines, r.invalid_lines) for r in jobs.validation_rate_by_file(spark, mid_dir).collect()}
    files = defaultdict(lambda: [0, 0])
    for r in feed:
        f = files[(r["run_id"], r["file_name"])]
        f[0] += 1
        f[1] += bool(brute.check(r["value"]).get("valid"))
    assert rate == {k: (a, b, a - b) for k, (a, b) in files.items()}


def _fold(s):
    return s.lower()


def test_lexicon_reports(spark, mid_dir):
    lex = [(r["entry_id"], brute.trim_entry(r["line"])) for r in sorted(rows(mid_dir, "lexicon_lines"), key=lambda r: r["entry_id"])]
    lex = [(i, w) for i, w in lex if w]
    dead = {r.entry_id: r.covered_by for r in jobs.lexicon_dead_entries(spark, mid_dir).collect()}
    want = {}
    for i, w in lex:
        cover = [j for j, p in lex if j < i and (p[0].isalnum() or p[0] == "_") and _fold(w).startswith(_fold(p))]
        if cover:
            want[i] = min(cover)
    assert dead == want

    latest = brute.latest(stored_rows(mid_dir)).values()
    hits = {r.entry_id: (r.reviews, r.replacements) for r in jobs.lexicon_entry_hits(spark, mid_dir).collect()}
    want_hits = {i: [0, 0] for i, _ in lex}
    for r in latest:
        text = r["text"]
        for i, w in lex:
            text, n = brute.mask_entry(text, w)
            want_hits[i][0] += n > 0
            want_hits[i][1] += n
    assert hits == {i: tuple(v) for i, v in want_hits.items()}

    impact = {(r.restaurant_id, r.review_id): (r.old_ratio, r.new_ratio, r.became_profane) for r in jobs.lexicon_change_impact(spark, mid_dir).collect()}
    old_words, new_words = entries(mid_dir, 19), entries(mid_dir, 20)
    want_impact = {}
    for r in latest:
        a, b = brute.mask(r["text"], old_words), brute.mask(r["text"], new_words)
        if a != b:
            ra, rb = brute.ratio(a), brute.ratio(b)
            want_impact[(r["restaurant_id"], r["review_id"])] = (ra, rb, ra < 0.2 <= rb)
    assert impact == want_impact


def test_sketches_within_bounds(spark, mid_dir):
    approx = {r.restaurant_id: r.approx_reviews for r in jobs.approx_distinct_reviews(spark, mid_dir).collect()}
    exact = defaultdict(set)
    for r in stored_rows(mid_dir):
        exact[r["restaurant_id"]].add(r["review_id"])
    for rid, ids in exact.items():
        assert abs(approx[rid] - len(ids)) <= 0.05 * len(ids)

    current = jobs.current_reviews(spark, mid_dir)
    ratings = defaultdict(list)
    for r in current.select("restaurant_id", "rating").collect():
        if r.rating is not None:
            ratings[r.restaurant_id].append(r.rating)
    for r in jobs.approx_rating_quantiles(spark, mid_dir).collect():
        values = sorted(ratings[r.restaurant_id])
        n = len(values)
        assert r.n_ratings == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.rating_p50), (0.9, r.rating_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)

    top = jobs.approx_top_masked_words(spark, mid_dir).collect()
    assert 0 < len(top) <= 20
    assert all(r.word == r.word.lower() for r in top)


def test_time_rules(spark):
    assert TF.outdated_cutoff("2024-02-29T10:00:00.5Z") == dt.datetime(2023, 3, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("2023-10-04T03:14:46.000Z",), ("2023-10-04T03:14:45.999Z",), ("2024-10-03T04:14:46.0Z",),
         ("2024-10-04T15:14:46.0Z",), ("2024-10-05T15:14:46.0Z",)], "p string")
    out = df.select(TF.published_ts(F.col("p")).alias("ts")).select(
        TF.is_outdated(F.col("ts"), AS_OF).alias("o"), TF.review_age(F.col("ts"), AS_OF).alias("a")).collect()
    assert [r.o for r in out] == [False, True, False, False, False]
    assert [r.a for r in out] == [366, 366, 0, 0, -1]


def test_contracts_and_summary_checks(spark, mid_dir):
    usable = {r.contract_id: r.usable for r in jobs.contract_document_check(spark, mid_dir).collect()}
    assert usable == {1: True, 2: True, 3: True, 4: False, 5: False}
    for broken in (4, 5):
        with pytest.raises(ContractError):
            jobs.split_by_contract(spark, mid_dir, contract_id=broken)
    optional = {r.line_id: r.valid for r in jobs.split_by_contract(spark, mid_dir, contract_id=3).collect()}
    strict = {r.line_id: r.valid for r in jobs.split_by_contract(spark, mid_dir).collect()}
    assert all(optional[i] for i, v in strict.items() if v)

    summary = {r.restaurant_id: r for r in jobs.restaurant_summary(spark, mid_dir).collect()}
    for r in jobs.check_summary_contract(spark, mid_dir).collect():
        s = summary[r.restaurant_id]
        expected = (s.review_count > 0 and s.average_rating is not None and 1 <= s.average_rating <= 10
                    and s.average_review_length >= 1 and min(s.age_oldest, s.age_newest, s.age_average) >= 0)
        assert r.valid == expected


def test_audit_sample(spark, mid_dir):
    a = jobs.moderation_audit_sample(spark, mid_dir)
    b = jobs.moderation_audit_sample(spark, mid_dir)
    assert sorted(a.collect()) == sorted(b.collect())
    discarded = Counter(r.restaurant_id for r in jobs.filter_discarded(spark, mid_dir).select("restaurant_id").collect())
    picked = Counter(r.restaurant_id for r in a.select("restaurant_id").collect())
    assert picked == {k: min(5, n) for k, n in discarded.items()}
    assert a.join(jobs.filter_discarded(spark, mid_dir), a.columns).count() == a.count()
