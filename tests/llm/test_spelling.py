"""Spelling variants against a plain comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from reviewsift.llm import spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected(words, least):
    n = {word: k for word, k in Counter(words).items() if word and len(word) >= least and k >= 2}
    near = {word: [other for other in n if _near(word, other)] for word in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None
    rows = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return rows


def _words(seed, letters, sizes, count):
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(count)]
    return [word for word in words for _ in range(rng.choice((1, 2, 3, 25, 300)) if rng.random() < 0.5 else 2)]


@pytest.mark.parametrize("least, letters, sizes", [(7, "abc", (6, 7, 8, 9)), (1, "ab", (1, 2, 3, 4, 5)), (2, "aé漢🙂", (2, 3, 4, 5))])
def test_variants(spark, least, letters, sizes):
    words = _words(least, letters, sizes, 400) + [None, None, "", "", "x" * 30_000, "x" * 30_000, "x" * 29_999, "x" * 29_999]
    df = spark.createDataFrame([(word, 1) for word in words], "word string, n int").repartition(3)
    assert {tuple(row) for row in spelling.spelling_variants(df, least=least).collect()} == _expected(words, least)


def test_large_groups_are_compared_in_tiles(spark):
    rng = random.Random(8)
    words = list({"common" + "".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)})
    pairs = {frozenset((word, word[:k] + new + word[k + 1 :])) for word in words for k in range(6, 12) for new in "abcdefgh" if new != word[k]}
    known = set(words)
    expected = Counter(word for pair in pairs if pair <= known for word in pair)
    found = spelling.spelling_variants(spark.createDataFrame([(word,) for word in words * 2], "word string"))
    assert {row["word"]: row["n_near"] for row in found.collect()} == {word: expected[word] for word in words}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
