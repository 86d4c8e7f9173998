"""Each feed line's verdicts agree with the brute-force model."""

import pytest

from reviewsift import jobs
from reviewsift.operators import validation as V
from tests import brute
from tests.tables import rows

KINDS = ["required", "no_extra_keys", "types", "ranges", "min_length", "timestamp"]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_every_check_matches_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    t = jobs.ReviewTables(spark, tables_dir)
    checked = V.check_lines(t.read("feed_lines"), t.contract())
    got = {
        r.line_id: r
        for r in checked.select("line_id", "json_ok", "valid", *[V.CHECK_COLUMNS[k] for k in KINDS]).collect()
    }
    feed = rows(tables_dir, "feed_lines")
    assert len(got) == len(feed)
    mismatches = []
    for line in feed:
        want = brute.check(line["value"])
        g = got[line["line_id"]]
        if g.json_ok != want["json_ok"]:
            mismatches.append((line["value"][:120], "json_ok", g.json_ok))
            continue
        if not want["json_ok"]:
            assert all(getattr(g, V.CHECK_COLUMNS[k]) is None for k in KINDS)
            assert g.valid is False
            continue
        for k in KINDS:
            if getattr(g, V.CHECK_COLUMNS[k]) != want[k]:
                mismatches.append((line["value"][:120], k, getattr(g, V.CHECK_COLUMNS[k])))
        assert g.valid == want["valid"]
    assert not mismatches, mismatches[:10]


def test_loaded_rows_match_model(spark, mid_dir):
    got = {r.line_id: r for r in jobs.load_reviews(spark, mid_dir).collect()}
    expected = {}
    for line in rows(mid_dir, "feed_lines"):
        c = brute.check(line["value"])
        if c.get("valid"):
            expected[line["line_id"]] = c["row"]
    assert set(got) == set(expected)
    for line_id, (rid, rev, text, rating, pub, ts) in expected.items():
        g = got[line_id]
        assert (g.restaurant_id, g.review_id, g.text, g.rating, g.published_at) == (rid, rev, text, rating, pub)
        assert g.published_ts.replace(tzinfo=None) == ts.replace(tzinfo=None)


ODD_LINES = [
    # Made-up feed lines, one rule broken or stretched per line.
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000Z"}', True),
    ('﻿{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000Z"}', True),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000Z"} x', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000Z"}{}', False),
    ('{"restaurantId": 1.0, "reviewId": 2e0, "text": " ", "rating": 10, "publishedAt": "2024-1-1t0:0:0.1z"}', True),
    ('{"restaurantId": 1.5, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000Z"}', False),
    ('{"restaurantId": 9223372036854775808, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000Z"}', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": NaN, "publishedAt": "2024-01-01T00:00:00.000Z"}', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 10.01, "publishedAt": "2024-01-01T00:00:00.000Z"}', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-02-30T00:00:00.000Z"}', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T24:00:00.000Z"}', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T00:00:60.000Z"}', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "0000-01-01T00:00:00.000Z"}', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T00:00:00.0000000Z"}', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000+00:00"}', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 5, "rating": 7, "publishedAt": "2024-01-01T00:00:00.000Z"}', True),
    ('{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": "5", "publishedAt": "2024-01-01T00:00:00.000Z"}', False),
    ('{"restaurantId": 1, "reviewId": 2, "text": "", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000Z"}', False),
    ('{"restaurantid": 1, "reviewId": 2, "text": "ok", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000Z"}', False),
    ("{'restaurantId': 1}", False),
    ("", False),
    ("[1]", False),
]


def test_hand_made_lines(spark):
    from reviewsift.functions.contract import compile_contract
    import json

    rule = compile_contract(json.dumps({
        "type": "object", "additionalProperties": False,
        "properties": {
            "restaurantId": {"type": "integer", "exclusiveMinimum": 0},
            "reviewId": {"type": "integer", "exclusiveMinimum": 0},
            "text": {"type": "string", "minLength": 1},
            "rating": {"type": "number", "minimum": 1, "maximum": 10},
            "publishedAt": {"type": "string", "format": "date-time"},
        },
        "required": ["restaurantId", "reviewId", "text", "rating", "publishedAt"],
    }))
    lines = spark.createDataFrame(
        [(i, 1, "f", i, v) for i, (v, _) in enumerate(ODD_LINES)], "line_id long, run_id long, file_name string, line_no long, value string"
    )
    got = {r.line_id: r.valid for r in V.split_by_contract(lines, rule).collect()}
    for i, (value, expected) in enumerate(ODD_LINES):
        assert got[i] == expected, value
        assert brute.check(value)["json_ok"] is False or brute.check(value).get("valid", False) == expected, value


def test_optional_rating_contract(spark):
    import json

    from reviewsift.functions.contract import compile_contract

    rule = compile_contract(json.dumps({
        "type": "object", "additionalProperties": False,
        "properties": {
            "restaurantId": {"type": "integer", "exclusiveMinimum": 0},
            "reviewId": {"type": "integer", "exclusiveMinimum": 0},
            "text": {"type": "string", "minLength": 1},
            "rating": {"type": "number", "minimum": 1, "maximum": 10},
            "publishedAt": {"type": "string", "format": "date-time"},
        },
        "required": ["restaurantId", "reviewId", "text", "publishedAt"],
    }))
    # Made-up feed lines: no rating, a bad rating, and a good one.
    lines = [
        '{"restaurantId": 1, "reviewId": 1, "text": "ok", "publishedAt": "2024-01-01T00:00:00.000Z"}',
        '{"restaurantId": 1, "reviewId": 2, "text": "ok", "rating": 0, "publishedAt": "2024-01-01T00:00:00.000Z"}',
        '{"restaurantId": 1, "reviewId": 3, "text": "ok", "rating": 7, "publishedAt": "2024-01-01T00:00:00.000Z"}',
    ]
    df = spark.createDataFrame([(i, 1, "f", i, v) for i, v in enumerate(lines)], "line_id long, run_id long, file_name string, line_no long, value string")
    loaded = {r.review_id: r.rating for r in V.load_reviews(df, rule).collect()}
    assert loaded == {1: None, 3: 7.0}


def test_property_with_several_types(spark):
    import json

    from reviewsift.functions.contract import ContractError, compile_contract

    def contract(types):
        return json.dumps({"properties": {"rating": {"type": types, "minimum": 1, "maximum": 10}}, "required": ["rating"]})

    rule = compile_contract(contract(["number", "null"]))
    # Made-up feed lines that differ in the rating only.
    ratings = {"7": True, "2.5": True, "null": True, "0": False, '"7"': False, "true": False, "[7]": False}
    lines = [(i, 1, "f", i, f'{{"rating": {rating}, "publishedAt": "2024-01-01T00:00:00.000Z"}}') for i, rating in enumerate(ratings)]
    df = spark.createDataFrame(lines, "line_id long, run_id long, file_name string, line_no long, value string")
    got = {r.line_id: r.valid for r in V.split_by_contract(df, rule).collect()}
    assert got == dict(enumerate(ratings.values()))
    for unknown in (["number", "date"], [], [["number"]], 3):
        with pytest.raises(ContractError):
            compile_contract(contract(unknown))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_json_object_job_matches_model(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r.line_id: r.ok for r in jobs.check_json_object(spark, tables_dir).collect()}
    want = {line["line_id"]: brute.check(line["value"])["json_ok"] for line in rows(tables_dir, "feed_lines")}
    assert got == want
