"""Raw feed files and word-list files read as lines, then checked and loaded."""

import os

from reviewsift.functions.contract import compile_contract
from reviewsift.operators import validation as V
from reviewsift.session import shared_dir
from reviewsift.sources.feed import read_feed_files
from reviewsift.sources.lexicon import lexicon_entries, load_lexicon, read_lexicon_file
from tests.tables import rows


def test_feed_and_word_list_files(spark, small_dir):
    root = shared_dir(spark, "test-files")
    os.makedirs(root, exist_ok=True)
    # Made-up feed: a valid line, a blank line, a line with a carriage return inside, a bad line.
    lines = [
        '{"restaurantId": 1, "reviewId": 1, "text": "darn fine", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000Z"}',
        "",
        '{"restaurantId": 1, "reviewId": 2, "text": "x", "rating": 5, "publishedAt": "2024-01-01T00:00:00.000Z"}\r',
        "{'restaurantId': 1}",
    ]
    with open(f"{root}/feed.jsonl", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    with open(f"{root}/words.txt", "w", encoding="utf-8") as f:
        f.write("  darn\n\n\theck \n")
    feed = read_feed_files(spark, f"{root}/feed.jsonl", run_id=1)
    assert sorted(r.value for r in feed.collect()) == sorted(lines)
    body = [r["body"] for r in rows(small_dir, "record_contracts") if r["contract_id"] == 1][0]
    loaded = V.load_reviews(feed, compile_contract(body)).collect()
    # A carriage return is JSON white space, so the third line is valid too.
    assert sorted(r.review_id for r in loaded) == [1, 2]
    words = lexicon_entries(load_lexicon(read_lexicon_file(spark, f"{root}/words.txt", run_id=1)))
    assert words == ["darn", "heck"]


def test_line_numbers_across_splits(spark):
    root = shared_dir(spark, "test-line-numbers")
    os.makedirs(root, exist_ok=True)
    # Made-up lines of varied length in two files, split into many small pieces below.
    files = {"a.jsonl": [f"line {i} " + "x" * (i % 7) for i in range(40)], "b.jsonl": ["", "only", "", "three"]}
    for name, content in files.items():
        with open(f"{root}/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(content) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = read_feed_files(spark, root, run_id=3).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.value
    for name, content in files.items():
        assert by_file[name] == {i + 1: v for i, v in enumerate(content)}
    ordered = sorted(got, key=lambda r: r.line_id)
    assert [r.line_id for r in ordered] == list(range(1, len(got) + 1))
    assert [(os.path.basename(r.file_name), r.line_no) for r in ordered] == sorted(
        (os.path.basename(r.file_name), r.line_no) for r in got
    )
