"""Run outputs survive a write and read-back, and stamps do not disturb each other."""

from reviewsift import jobs
from reviewsift.plans.review_run import run_review_job
from reviewsift.session import shared_dir


def test_second_stamp_leaves_first_untouched(spark, small_dir):
    t = jobs.ReviewTables(spark, small_dir)
    root = shared_dir(spark, "test-stamps")
    first = run_review_job(spark, t.feed_lines, t.contract(), t.entries(), "2024-10-04T03:14:46Z", root)
    before = {r.dataset: r.rows for r in first.outputs.counts(first.stamp).collect()}
    first_summary = sorted(tuple(r) for r in first.outputs.summary(first.stamp).collect())
    second = run_review_job(spark, t.feed_lines, t.contract(), t.entries(), "2024-11-04T00:00:00Z", root)
    assert second.stamp != first.stamp
    assert {r.dataset: r.rows for r in first.outputs.counts(first.stamp).collect()} == before
    assert sorted(tuple(r) for r in first.outputs.summary(first.stamp).collect()) == first_summary
    again = run_review_job(spark, t.feed_lines, t.contract(), t.entries(), "2024-10-04T03:14:46Z", root)
    assert {r.dataset: r.rows for r in again.outputs.counts(again.stamp).collect()} == before
