"""Masking, current reviews and venue summaries agree with the brute-force model."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reviewsift import jobs
from reviewsift.functions import text as X
from tests import brute
from tests.tables import entries, stored_rows

AS_OF = dt.datetime(2024, 10, 4, 3, 14, 46, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_mask_words_matches_sequential_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r.line_id: r.text for r in jobs.mask_words(spark, tables_dir).collect()}
    words = entries(tables_dir)
    stored = stored_rows(tables_dir)
    assert len(got) == len(stored)
    bad = [(r["text"][:80], got[r["line_id"]][:80]) for r in stored if got[r["line_id"]] != brute.mask(r["text"], words)]
    assert not bad, bad[:5]


def test_merged_alternation_equals_one_pass_per_entry(spark):
    # Made-up texts and entries covering prefixes, phrases, wildcard-looking characters and case.
    words = ["darn", "DARNit", "mud bucket", "gr*nk", "heck", "sn.rf", "bucket mud", "é"]
    texts = ["Darnit mud bucket of gr*nkers", "bucket mud bucket", "snarf sn.rfing HECKLE", "édarn é", "x_darn darn_x", ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    merged = df.select(X.mask_text(F.col("text"), words).alias("m")).collect()
    for row, t in zip(merged, texts):
        assert row.m == brute.mask(t, words)


def test_mask_examples(spark):
    cases = [
        ("DARNED socks", "***** socks", 0.5),
        ("undarned socks", "undarned socks", 0.0),
        ("darn's", "*****'s", 1.0),
        ("darn,darn", "*****,*****", 2.0),
        ("darné édarn", "***** édarn", 0.5),
        ("a ***** place", "a ***** place", 0.33),
        ("darn a b c d", "***** a b c d", 0.2),
        ("darn a b c d e", "***** a b c d e", 0.17),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "text string")
    masked = df.select(X.mask_text(F.col("text"), ["darn"]).alias("t"))
    out = masked.select("t", X.mask_ratio(X.mask_count(F.col("t")), X.token_count(F.col("t"))).alias("r")).collect()
    for (src, want_text, want_ratio), row in zip(cases, out):
        assert row.t == want_text
        assert row.r == want_ratio


def test_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(39, 200), (1, 6), (29, 200), (0, 3)], "k long, n long")
    got = [r.r for r in df.select(X.mask_ratio(F.col("k"), F.col("n")).alias("r")).collect()]
    assert got == [0.2, 0.17, 0.15, 0.0]


def _model_current(tables_dir):
    words = entries(tables_dir)
    cut = brute.cutoff(AS_OF)
    current = []
    for r in brute.latest(stored_rows(tables_dir)).values():
        m = brute.mask(r["text"], words)
        current.append({**r, "masked": m, "ratio": brute.ratio(m), "outdated": r["published_ts"] < cut})
    return current


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_current_reviews_match_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {(r.restaurant_id, r.review_id): r for r in jobs.current_reviews(spark, tables_dir).collect()}
    model = _model_current(tables_dir)
    assert len(got) == len(model)
    for m in model:
        g = got[(m["restaurant_id"], m["review_id"])]
        assert (g.text, g.rating, g.published_at) == (m["masked"], m["rating"], m["published_at"])
        assert g.swear_word_ratio == m["ratio"]
        assert g.is_outdated == m["outdated"]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_summary_matches_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r.restaurant_id: r for r in jobs.restaurant_summary(spark, tables_dir).collect()}
    model = brute.summary(_model_current(tables_dir), AS_OF)
    assert set(got) == set(model)
    for rid, m in model.items():
        g = got[rid]
        assert g.review_count == m["review_count"]
        if m["average_rating"] is None:
            assert g.average_rating is None
        else:
            assert abs(g.average_rating - m["average_rating"]) <= 0.005 + 1e-9
        assert (g.average_review_length, g.age_oldest, g.age_newest, g.age_average) == (
            m["average_review_length"], m["age_oldest"], m["age_newest"], m["age_average"]
        )


def test_routing_partitions_current_reviews(spark, mid_dir):
    current = jobs.current_reviews(spark, mid_dir)
    processed = jobs.filter_processed(spark, mid_dir)
    discarded = jobs.filter_discarded(spark, mid_dir)
    exclusive = jobs.filter_processed_exclusive(spark, mid_dir)
    keys = ["restaurant_id", "review_id"]
    n = current.count()
    assert processed.select(*keys).union(discarded.select(*keys)).distinct().count() == n
    assert exclusive.count() + discarded.count() == n
    assert exclusive.join(discarded, keys).count() == 0
    counts = jobs.routing_case_counts(spark, mid_dir).agg(F.sum(F.col("clean") + F.col("profane_only") + F.col("outdated_only") + F.col("both"))).first()[0]
    assert counts == n


def test_venue_rating_trend_matches_model(spark, mid_dir):
    from collections import defaultdict

    got = {(r.restaurant_id, r.month): (r.review_count, r.average_rating) for r in jobs.venue_rating_trend(spark, mid_dir).collect()}
    groups = defaultdict(list)
    for r in _model_current(mid_dir):
        groups[(r["restaurant_id"], r["published_ts"].strftime("%Y-%m"))].append(r["rating"])
    assert set(got) == set(groups)
    for key, ratings in groups.items():
        rated = [x for x in ratings if x is not None]
        count, mean = got[key]
        assert count == len(ratings)
        if rated:
            assert abs(mean - sum(rated) / len(rated)) <= 0.005 + 1e-9
        else:
            assert mean is None


def test_processed_summary_and_future_reviews_match_model(spark, mid_dir):
    current = _model_current(mid_dir)
    processed = [r for r in current if not (r["ratio"] >= 0.2 and r["outdated"])]
    model = brute.summary(processed, AS_OF)
    got = {r.restaurant_id: r for r in jobs.processed_summary(spark, mid_dir).collect()}
    assert set(got) == set(model)
    for rid, m in model.items():
        g = got[rid]
        assert (g.review_count, g.average_review_length, g.age_oldest, g.age_newest, g.age_average) == (
            m["review_count"], m["average_review_length"], m["age_oldest"], m["age_newest"], m["age_average"]
        )
    future = {(r.restaurant_id, r.review_id): r.review_age for r in jobs.future_dated_reviews(spark, mid_dir).collect()}
    assert future == {
        (r["restaurant_id"], r["review_id"]): brute.age(r["published_ts"], AS_OF) for r in current if r["published_ts"] > AS_OF
    }


def test_routing_counts_and_age_quantiles_match_model(spark, mid_dir):
    import math
    from collections import Counter, defaultdict

    current = _model_current(mid_dir)
    cases = Counter()
    ages = defaultdict(list)
    for r in current:
        p, o = r["ratio"] >= 0.2, r["outdated"]
        cases[(r["restaurant_id"], "clean" if not p and not o else "profane_only" if p and not o else "outdated_only" if o and not p else "both")] += 1
        ages[r["restaurant_id"]].append(brute.age(r["published_ts"], AS_OF))
    for r in jobs.routing_case_counts(spark, mid_dir).collect():
        for case in ("clean", "profane_only", "outdated_only", "both"):
            assert getattr(r, case) == cases[(r.restaurant_id, case)]
    for r in jobs.approx_review_age_quantiles(spark, mid_dir).collect():
        values = sorted(ages[r.restaurant_id])
        n = len(values)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.age_p50), (0.9, r.age_p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - math.ceil(q * n)) <= slack for k in ranks)


def test_masking_takes_case_forms_for_one_another(spark):
    from pyspark.sql import functions as F

    from reviewsift.functions.text import mask_text

    # Made-up words with letters whose case forms differ between folding rules.
    words = ["dirt", "Kelvin", "mess", "σας", "a.b", "stra\u00dfe", "x", "xy"]
    texts = ["D\u0130rt d\u0131rt DIRTY", "\u212aelvins kelvin", "me\u017f\u017f MESS", "\u03a3\u0391\u03a3 \u03c3\u03b1\u03c3", "A.B a-b", "STRA\u1e9eE strasse", "xylo ax _x X"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", mask_text(F.col("text"), words).alias("masked")).collect()
    assert {r.text: r.masked for r in rows} == {t: brute.mask(t, words) for t in texts}
    assert brute.mask(texts[0], words) == "***** ***** *****"


def test_masking_examples(spark):
    from pyspark.sql import functions as F

    from reviewsift.functions.text import mask_text

    # Made-up texts around one mild word.
    expected = {"DARNED socks": "***** socks", "undarned": "undarned", "darn's": "*****'s", "darn,darn": "*****,*****", "darn\u00e9 \u00e9darn": "***** \u00e9darn"}
    rows = spark.createDataFrame([(t,) for t in expected], "text string").select("text", mask_text(F.col("text"), ["darn"]).alias("masked")).collect()
    assert {r.text: r.masked for r in rows} == expected


def test_entry_hits_count_all_forms_of_i(spark):
    from reviewsift.operators.lexicon_tools import lexicon_entry_hits

    # Made-up reviews.
    reviews = spark.createDataFrame([(1, 1, "D\u0130RTY d\u0131rt"), (1, 2, "dirt"), (1, 3, "clean")], "restaurant_id long, review_id long, text string")
    lexicon = spark.createDataFrame([(1, "dirt"), (2, "d\u0131rty")], "entry_id long, word string")
    hits = lexicon_entry_hits(reviews, lexicon, [(1, "dirt"), (2, "d\u0131rty")]).collect()
    assert {(r.entry_id, r.reviews, r.replacements) for r in hits} == {(1, 2, 3), (2, 0, 0)}


def test_masking_with_a_long_word_list(spark):
    from pyspark.sql import functions as F

    from reviewsift.functions.text import mask_text

    words = [f"w{k:05d}x" for k in range(25_000)]
    row = spark.createDataFrame([("w00000x w24999xyz w25000x w1x",)], "text string").select(mask_text(F.col("text"), words).alias("m")).first()
    assert row.m == "***** ***** w25000x w1x"


def test_whole_division_truncates(spark):
    from pyspark.sql import functions as F

    from reviewsift.functions.text import whole_div

    pairs = [(409_999_997, 10_000_000, 40), (-7, 2, -3), (2**62, 3, 2**62 // 3), (1, 0, None)]
    rows = spark.createDataFrame(pairs, "a long, b long, want long").select("want", whole_div(F.col("a"), F.col("b")).alias("got")).collect()
    assert [r.got for r in rows] == [r.want for r in rows]


def test_texts_without_entries_skip_the_patterns(spark):
    from reviewsift.functions.text import first_char_guard, has_entry, mask_text

    words = ["darn", "mud pie", "heck"]
    # One flat class: a union of classes takes three times as long.
    assert first_char_guard(words).count("[") == 1
    texts = {"a fine day": False, "amud pies": False, "Mud Pies": True, "what the HECKLER": True, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.found for r in rows.select("text", has_entry(F.col("text"), words).alias("found")).collect()} == texts
    masked = {r.text: r.masked for r in rows.select("text", mask_text(F.col("text"), words).alias("masked")).collect()}
    assert masked == {"a fine day": "a fine day", "amud pies": "amud pies", "Mud Pies": "*****", "what the HECKLER": "what the *****", None: None}


def test_texts_with_plain_words_only_take_one_pass(spark):
    words = ["darn", "mud bucket", "gr*nk", "heck", "dar", "a b", "crud"]
    assert X.plain_entries(words) == [0, 3, 4, 6]
    # These can match only after a plain word before them is masked, or beside its mask.
    for other in ("-x", "mud *", "a *****b"):
        assert X.plain_entries(["darn", other, "heck"]) == []
    pieces = ["darn", "Darned", "heck", "dark", "mud", "bucket", "gr", "*", "gr*nk", "*****", "nk", "a", "b", "crud", " ", " ", "-", "x", "é"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(3000)]
    data = spark.createDataFrame([(text,) for text in texts], "text string")
    for listed in (words, ["darn", "-x", "heck", "mud *"]):
        found = data.select("text", X.mask_text(F.col("text"), listed).alias("masked")).collect()
        assert {r.text: r.masked for r in found} == {text: brute.mask(text, listed) for text in texts}
