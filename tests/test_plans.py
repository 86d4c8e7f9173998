"""Plan shapes that keep the jobs cheap at scale, read from ``explain``."""

import contextlib
import io

from reviewsift import jobs
from reviewsift.functions.text import mask_patterns


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_summary_aggregates_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.restaurant_summary(spark, small_dir))
    assert "partial_count" in plan and "partial_avg" in plan
    assert "SortAggregate" not in plan
