"""The job from paths: a growing store, kept outputs, line endings and stopped calls."""

import json
import os
import re

import pytest

from reviewsift.functions.contract import ContractError
from reviewsift.plans import file_run
from reviewsift.session import shared_dir
from reviewsift.sources.feed import numbered_lines
from tests.tables import rows

AS_OF = "2024-06-01T00:00:00Z"


def _review(venue, review, text, day, rating=5):
    """A made-up feed line."""
    return json.dumps({"restaurantId": venue, "reviewId": review, "text": text, "rating": rating, "publishedAt": f"2024-05-{day:02}T00:00:00.000Z"})


FIRST = [_review(1, 1, "a darn good meal", 1), "", _review(1, 2, "heck of a meal", 2), "{broken", _review(2, 1, "older words", 9)]
SECOND = [_review(1, 1, "a heck of a darn meal", 3), _review(2, 1, "late version", 4), _review(3, 1, "new venue", 5)]


@pytest.fixture
def folder(spark, small_dir):
    root = shared_dir(spark, "test-file-run")
    os.makedirs(root)
    contract = next(r["body"] for r in rows(small_dir, "record_contracts") if r["contract_id"] == 1)
    broken = next(r["body"] for r in rows(small_dir, "record_contracts") if r["contract_id"] == 5)
    files = {
        "first.jsonl": "\n".join(FIRST), "second.jsonl": "\r\n".join(SECOND[:2]) + "\r" + SECOND[2] + "\n", "both.jsonl": "\n".join(FIRST + SECOND),
        "first.txt": " darn \n\n", "second.txt": "heck\r\n  \r\n", "both.txt": "darn\nheck", "contract.json": contract, "broken.json": broken,
    }
    for name, content in files.items():
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(content)
    return root


def _run(spark, root, name, store, contract="contract.json"):
    paths = (f"{root}/{name}.jsonl", f"{root}/{name}.txt", f"{root}/{contract}", f"{root}/{store}-out", f"{root}/{store}-summary", f"{root}/{store}-store")
    return file_run.run_review_files(spark, *paths, AS_OF)


def _outputs(result):
    found = {side: sorted(tuple(r)[:-1] for r in result.outputs.reviews(side, result.stamp).collect()) for side in ("processed", "discarded")}
    return {**found, "summary": sorted(str(tuple(r)[:-1]) for r in result.outputs.summary(result.stamp).collect())}


def test_two_calls_equal_one(spark, folder):
    first = _run(spark, folder, "first", "two")
    before = _outputs(first)
    second = _run(spark, folder, "second", "two")
    assert _outputs(second) == _outputs(_run(spark, folder, "both", "one"))
    assert [r[2] for r in _outputs(second)["processed"]] == ["a ***** of a ***** meal", "***** of a meal", "older words", "new venue"]
    # The first call's outputs are still there.
    assert first.stamp != second.stamp and _outputs(first) == before
    assert sorted(r.value for r in first.outputs.lines("invalid", first.stamp).collect()) == ["", "{broken"]
    assert sorted(r.value for r in second.outputs.lines("valid", second.stamp).collect()) == sorted(SECOND)
    assert os.path.isdir(f"{folder}/two-summary/summary") and not os.path.exists(f"{folder}/two-out/summary")


def test_an_unusable_contract_stops_before_lines_are_read(spark, folder):
    with pytest.raises(ContractError):
        file_run.run_review_files(spark, "/nowhere", "/nowhere", f"{folder}/broken.json", *(f"{folder}/x{k}" for k in range(3)), AS_OF)
    assert not os.path.exists(f"{folder}/x2")


def test_a_stopped_call_leaves_nothing_behind(spark, folder, monkeypatch):
    _run(spark, folder, "first", "stopped")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(file_run.ReviewStore, "log", stop)
        with pytest.raises(RuntimeError):
            _run(spark, folder, "second", "stopped")
    again = _run(spark, folder, "second", "stopped")
    assert _outputs(again) == _outputs(_run(spark, folder, "both", "one"))
    assert file_run.ReviewStore(spark, f"{folder}/stopped-store").reviews().read().count() == 6


def test_lines_are_numbered_and_stored_without_a_shuffle(spark, folder):
    plan = numbered_lines(spark, f"{folder}/both.jsonl")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    result = _run(spark, folder, "both", "small")
    stored = file_run.ReviewStore(spark, f"{folder}/small-store").reviews().read()
    assert re.search(r"BroadcastHashJoin .* LeftSemi", stored._jdf.queryExecution().sparkPlan().toString())
    written = [name for side in ("valid", "invalid", "processed", "discarded") for name in os.listdir(f"{folder}/small-out/{side}/run_ts={result.stamp}")]
    assert all(name.endswith((".gz", ".crc")) for name in written)
