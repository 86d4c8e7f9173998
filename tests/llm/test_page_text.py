"""The block labeller: parsing, gradients, accuracy on pages it has not seen, and odd pages."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewsift.llm import page_text
from reviewsift.llm.page_blocks import blocks
from reviewsift.llm.page_samples import PageSample


def _texts(page):
    return [block.text for block in blocks(page)]


def test_blocks():
    page = """<!DOCTYPE html><title>No <b>title</title><script>var t="</p><p>not me";</script><body class=x><p title="a > b">One &amp; <b>bold
    text<br>here<p>Two<!-- <p>gone</p> --> parts<ul><li>a<li><a href=/x>b</a> c</ul><table><tr><td>1<td>2</table>tail&nbsp;end<style>p{}"""
    assert _texts(page) == ["One & bold text here", "Two parts", "a", "b c", "1", "2", "tail end"]
    found = blocks("<div class='siteFooter main-nav' id=top><p>x <a>link</a></div>after")
    assert {"div", "p", ".site", ".footer", ".main", ".nav", ".top"} <= found[0].path and found[0].linked == 4
    assert found[1].path == frozenset()


@pytest.mark.parametrize("page, texts", [("", []), ("plain", ["plain"]), ("a < b <3 c", ["a < b <3 c"]), ("<p", []), ("x<!-- open", ["x"]), ('a<p class="open>b', ["a"]), ("</p></div>a</b>b", ["ab"]), ("<title>never closed<p>text", ["never closed", "text"])])
def test_blocks_of_broken_pages(page, texts):
    assert _texts(page) == texts


def test_very_long_and_deep_pages():
    assert len(_texts("<p>a" * 50_000)) == 50_000
    assert _texts("<div class=a>" * 20_000 + "deep" + "<!-- " * 20_000) == ["deep"]
    assert len(_texts("<a href='" * 20_000 + "x")) == 0


def test_gradients_are_those_of_the_loss():
    pages, labels = page_text.sample_pages(range(3))
    weights, wanted = page_text.new_weights(), np.concatenate(labels)

    def loss(name, at, step):
        moved = {key: value.astype(np.float64) for key, value in weights.items()}
        moved[name][at] += step
        run = page_text.Pass(moved, pages)
        score = run.score[run.place]
        return -np.mean(wanted * np.log(score) + (1 - wanted) * np.log(1 - score))

    for name, gradient in page_text.Pass(weights, pages).gradients(wanted).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert (loss(name, at, 0.01) - loss(name, at, -0.01)) / 0.02 == pytest.approx(gradient[at], rel=0.02), name


def test_accuracy_on_unseen_pages(spark):
    samples = [PageSample(seed) for seed in range(10**6, 10**6 + 500)]
    df = spark.createDataFrame([(k, sample.html) for k, sample in enumerate(samples)], "k int, html string")
    found = {row["k"]: row["text"] for row in df.select("k", page_text.main_text(spark, F.col("html")).alias("text")).collect()}
    assert sum(found[k] == " ".join(sample.main) for k, sample in enumerate(samples)) >= 0.93 * len(samples)


def test_training_learns():
    weights = page_text.train(*page_text.sample_pages(range(400)), epochs=3)
    pages, labels = page_text.sample_pages(range(2000, 2100))
    assert np.mean(np.concatenate(page_text.main_blocks(weights, pages)) == np.concatenate(labels)) > 0.95


def test_stored_pages(spark):
    """The stored pages keep their main text in one article element."""
    from reviewsift.llm import jobs

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = jobs.table(spark, tables, "pages").collect()
    expected = sorted((str(row["page_id"]), str(row["url"]), " ".join(b.text for b in blocks(row["html"] or "") if "article" in b.path)) for row in pages)
    rows = jobs.page_texts(spark, tables).collect()
    assert sorted((str(row["page_id"]), str(row["url"]), row["text"]) for row in rows) == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
