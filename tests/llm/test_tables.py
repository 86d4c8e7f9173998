"""Operators on whole tables against plain Python versions of the same rules."""

import base64
import hashlib
import os
import random
import re
from importlib.resources import files as resources

import pytest

from reviewsift.llm import licenses, near_duplicates, warc
from reviewsift.llm.fm_index import FmIndex
from reviewsift.llm.url_rules import HOST_WORDS, UrlRule, judged_urls
from reviewsift.session import ship_package


def test_fm_index_finds_every_occurrence():
    import numpy as np

    rng = np.random.default_rng(3)
    for size, letters in ((1, 2), (50, 2), (700, 3), (3000, 40)):
        text = rng.integers(1, letters + 1, size)
        text = np.concatenate((text, text[: size // 2]))
        index = FmIndex(text, 6)
        phrases = np.zeros((60, 5), dtype=np.int64)
        lengths = rng.integers(1, 6, 60)
        for k, length in enumerate(lengths):
            phrases[k, 5 - length :] = rng.integers(1, letters + 1, length)
        low, high = index.search(phrases, lengths)
        for k, length in enumerate(lengths):
            phrase = phrases[k, 5 - length :]
            expected = [i for i in range(len(text) - length + 1) if (text[i : i + length] == phrase).all()]
            assert sorted(index.locate(np.arange(low[k], max(low[k], high[k]))).tolist()) == expected


def test_url_verdicts(spark):
    rules = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es"), UrlRule("block", "a-b.org", "/x.y/")]
    urls = [
        None, "", "example.com/en/", "http://", "http://Example.COM/en/1?x#y", "https://www.example.com/en/", "https://m.www.example.com/en", "http://notexample.com/en/",
        "http://x.net/espresso", "http://net/es", "http://x.net?/es", "http://a-b.org/x.y/z", "http://a-b.org/xzy/z", "http://com", "http://com/", "http://ÉX.com/EN/", "http://cheap-pills.org/",
        "http://x.org/a://b.com/", "http://pillsbury.org/", "http://user@h.com:80/a b", "http://x.com#/en/",
    ]
    urls += urls[4:6]
    pages = spark.createDataFrame([(k, url, "mine") for k, url in enumerate(urls)], "page_id long, url string, rule string")
    rows = judged_urls(pages, [*rules, *HOST_WORDS]).orderBy("page_id").collect()
    assert len(rows) == len(urls)
    for url, row in zip(urls, rows):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.name), default=None)
        found = row["url_verdict"]
        assert (found["host"], found["path"], found["rule"]) == (host, path, best and best.name), url
        assert found["verdict"] == (best.verdict if best else "block" if host == "cheap-pills.org" else "allow"), url


def test_damaged_archives_are_noticed():
    good = warc.record(1, "http://h/", b"made-up page", None, "2024-01-01T00:00:00Z")
    assert warc.read_record(next(warc.members([good[:10], good[10:]])))["payload"] == b"made-up page"
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.members([good[:-9]]))
    text = next(warc.members([good]))
    with pytest.raises(ValueError, match="digest"):
        warc.read_record(text.replace(b"made-up", b"MADE-UP"))
    with pytest.raises(ValueError, match="length"):
        warc.read_record(text.replace(b"made-up", b"made up ,"))


def _groups(docs, width=5, threshold=75):
    sets = {}
    for key, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    label = {key: key for key in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_parities_never_overstate_a_difference():
    import numpy as np

    rng = np.random.default_rng(5)
    for size in (1, 3, 40, 500, 3000):
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        b = np.unique(np.concatenate((a[size // 4 :], rng.integers(0, 1 << 63, size // 3).astype(np.uint64))))
        one, other = near_duplicates.parities(np.concatenate((a, b)), np.array([0, len(a), len(a) + len(b)]))
        differ = int(np.bitwise_count(one ^ other).sum())
        apart = len(np.setxor1d(a, b))
        assert differ <= apart and (apart - differ) % 2 == 0


@pytest.mark.parametrize("text", ["a", "a b", "a b c", "a b c d"])
def test_near_duplicates_of_a_single_short_text(spark, text):
    found = near_duplicates.near_duplicates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in found] == [(1, 1, True)]


def test_components_of_long_chains(spark):
    rng = random.Random(5)
    names = rng.sample(range(1000), 200)
    edges = list(zip(names[:150], names[1:150])) + [(names[150], name) for name in names[151:]]
    rng.shuffle(edges)
    found = {r["node"]: r["component"] for r in near_duplicates.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(names[:150], min(names[:150])), **dict.fromkeys(names[150:], min(names[150:]))}


def test_licenses(spark):
    files = [
        ("a/LICENSE", "Apache License\nLicensed under the Apache License, Version 2.0 (the License)."),
        ("a/b/c/x.txt", "plain words"),
        ("a/b/own.txt", "Some text.\nReleased under the MIT License."),
        ("a/b/own.txt", "Some text.\nReleased under the MIT License."),
        ("a/d/COPYING", "This program is licensed under the GNU General Public License, version 3."),
        ("a/d/e/y.txt", None),
        ("ab/z.txt", "A driving licence costs money."),
        ("top.txt", ""),
        (None, None),
    ]
    rows = licenses.file_licenses(spark.createDataFrame([(*f, "x") for f in files], "path string, text string, license string")).collect()
    assert {r["path"]: (r["license"], r["source"]) for r in rows} == {
        "a/LICENSE": ("Apache-2.0", "own"),
        "a/b/c/x.txt": ("Apache-2.0", "inherited"),
        "a/b/own.txt": ("MIT", "own"),
        "a/d/COPYING": ("GPL-3.0", "own"),
        "a/d/e/y.txt": ("GPL-3.0", "inherited"),
        "ab/z.txt": (None, None),
        "top.txt": (None, None),
        "": (None, None),
    }
    assert len(rows) == 8


def test_prose_about_a_license_is_no_notice(spark):
    files = [("a/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/news.txt", "MIT raised license fees again.")]
    rows = licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["license"], r["source"]) for r in rows} == {"a/COPYING": ("GPL-3.0", "own"), "a/news.txt": ("GPL-3.0", "inherited")}


def test_license_texts_and_headers(spark):
    texts = resources("reviewsift.llm").joinpath("license_texts")
    full = {text.name.removesuffix(".txt"): text.read_text("utf-8") for text in texts.iterdir()}
    files = [(f"full/{name}/LICENSE", text, name) for name, text in full.items()]
    files.append(("body/LICENSE", full["MIT"].split("\n", 1)[1].replace("<year> <copyright holders>", "2020 Some Body"), "MIT"))
    gnu = "Draws maps.\n\nThis program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version.\n\nThis program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU General Public License for more details."
    files += [(f"head/{k}.c", "/* " + gnu.format(k) + " */\nint main;", f"GPL-{k}.0") for k in (2, 3)]
    files += [("head/mit.py", "#!/usr/bin/python\n" + "".join(f"# {line}\n" for line in full["MIT"].splitlines()) + "\nimport os\n", "MIT")]
    files += [
        ("line/gpl", "This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("line/long", "It runs everywhere and has many friends. Released under the MIT License. Send us patches.", "MIT"),
        ("line/other", "Licensed under the Made Up License, Version 2.0", None),
        ("line/spdx", "// SPDX-License-Identifier: GPL-2.0-or-later OR Zlib\nint x;", "GPL-2.0 OR Zlib"),
    ]
    rows = licenses.file_licenses(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in rows} == {path: name for path, _, name in files}


def test_texts_with_enough_words_of_their_own_are_never_compared(spark):
    # Made-up words; every two neighbours share a passage of two fifths of their text.
    ship_package(spark)
    word = random.Random(5).random
    made = lambda n: [f"w{word():.12f}" for _ in range(n)]
    docs = []
    for k in range(0, 300, 2):
        passage = made(400)
        docs += [(k, " ".join(made(600) + passage)), (k + 1, " ".join(made(600) + passage))]
    # The last two texts are alike but for their last words.
    docs += [(300, docs[0][1] + " one end"), (301, docs[0][1] + " other end")]
    texts = spark.createDataFrame(docs, "doc_id long, text string")
    chosen = texts.selectExpr("doc_id", "doc_id AS component")
    pairs = near_duplicates._apart(near_duplicates._rare_shingles(texts, chosen, 5, 75), 75).collect()
    assert sorted(map(tuple, pairs)) == [(0, 300), (0, 301), (300, 301)]
