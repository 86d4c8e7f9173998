"""Operators on single texts against plain Python versions of the same rules."""

import base64
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewsift.llm import personal_data, quality_rules, secret_scan
from reviewsift.llm.decontamination import benchmark_overlap

OTHER = "By nightfall every shop near our quay had closed its heavy wooden shutters."


def test_long_blank_runs_are_one_match(spark):
    from reviewsift.llm.byte_bpe import pieces

    text = "a" + " " * 20_000 + "b" + "\n" * 15_000
    assert [(len(part), single) for part, single in pieces(text)] == [(1, False), (19_999, True), (2, False), (15_000, True)]


def test_spans_are_described_by_kind_and_place(spark):
    text = "+49 30 123456 or a@example.org, b@example.org at 10.0.0.1"  # made up for the test
    found = personal_data.with_personal_data(spark.createDataFrame([(text,), (None,)], "text string"))
    described = personal_data.described(F.col("personal_data"), personal_data.BASE_KINDS)
    rows = {row["text"]: row["spans"] for row in found.select("text", described.alias("spans")).collect()}
    assert rows == {text: "email:17:30,email:32:45,ip:49:57,phone:0:13", None: ""}


def test_spans_of_texts_with_many_matches(spark):
    for count in (199, 200, 201, 1234):
        text = "".join(f"write to n{k}@example.org, " for k in range(count))
        found = personal_data.with_personal_data(spark.createDataFrame([(text,)], "text string")).first()["personal_data"]["email"]
        assert [text[s["start"] : s["end"]] for s in found] == [f"n{k}@example.org" for k in range(count)]


def test_random_tokens_are_told_from_ordinary_ones(spark):
    import random
    import string

    rng = random.Random(7)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(60)]
    names = ["".join(rng.choice(["get", "User", "Account", "internal", "Value", "Of", "list"]) for _ in range(8)) for _ in range(300)]
    texts = spark.createDataFrame([(f"see {token} there",) for token in keys + names], "text string")
    limits = secret_scan.rarity_limits(texts)
    flagged = texts.select("text", F.size(secret_scan.secret_spans(F.col("text"), limits)).alias("n")).collect()
    assert sum(row["n"] for row in flagged if row["text"][4:-6] in keys) >= 50
    assert sum(row["n"] for row in flagged if row["text"][4:-6] in names) <= 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.judged(none).count() == 0
    assert personal_data.with_personal_data(none).count() == 0
    assert secret_scan.rarity_limits(none) == {}
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert spark.createDataFrame([("a b",)], "text string").select(benchmark_overlap(F.col("text"), benchmark).alias("o")).first()["o"]["n_words"] == 2


def test_random_keys_of_every_encoding_are_found(spark):
    import random
    import string

    rng = random.Random(9)
    alphabets = ["0123456789ABCDEF", string.ascii_uppercase + "234567", string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/"]
    keys = {"".join(rng.choices(alphabet, k=40)): k for k, alphabet in enumerate(alphabets) for _ in range(40)}  # made up for the test
    words = ["get", "user", "account", "internal", "value", "2024", "list", "north"]
    names = [case("".join(rng.choices(words, k=7))) for case in (str.upper, str.lower) for _ in range(200)]
    texts = spark.createDataFrame([(f"see {token} there",) for token in [*keys, *names]], "text string")
    limits = secret_scan.rarity_limits(texts)
    flagged = [row["text"][4:-6] for row in texts.filter(F.size(secret_scan.secret_spans(F.col("text"), limits)) > 0).collect()]
    found = Counter(keys[token] for token in flagged if token in keys)
    assert all(found[k] >= 30 for k in range(len(alphabets))), found
    assert sum(token not in keys for token in flagged) <= 4


def test_account_numbers_end_before_other_words(spark):
    # Example numbers from the standard's own documentation.
    text = "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX, account GB82WEST12345698765432 2024 and NO93 8601 1117 947 GB82 WEST 1234 5698 7654 32 OK"
    found = personal_data.with_personal_data(spark.createDataFrame([(text,)], "text string")).first()["personal_data"]["iban"]
    assert [text[s["start"] : s["end"]] for s in found] == ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32"]


def test_sentence_ends_of_other_scripts(spark):
    hindi = "नदी पुराने पत्थर के पुल के ऊपर धीरे धीरे बढ़ रही थी और लोग देख रहे थे।"
    urdu = "دریا پرانے پتھر کے پل کے اوپر آہستہ آہستہ بڑھ رہا تھا اور لوگ دیکھ رہے تھے۔"
    thai = "แม่น้ำ ค่อยๆ สูงขึ้น เหนือ สะพานหิน เก่า ขณะที่ ผู้คน เฝ้าดู จาก ริมฝั่ง อย่างเงียบๆ"
    menu = "नदी पुराने पत्थर के पुल के ऊपर धीरे धीरे बढ़ रही थी और"
    rows = quality_rules.judged(spark.createDataFrame([(text,) for text in (hindi, urdu, thai, menu)], "text string")).collect()
    assert {row["text"]: row["quality"]["kept"] for row in rows} == {hindi: True, urdu: True, thai: True, menu: False}
