"""Reviews and words that stream in together end as the batch job has them."""

from reviewsift import jobs
from reviewsift.operators import routing as R


def _rows(df):
    return sorted(map(repr, df.collect()))


def _expected(spark, tables_dir):
    detail = jobs.ReviewTables(spark, tables_dir).current_detail()
    return detail.select(*R.OUTPUT_COLUMNS, R.processed_condition().alias("processed"), R.discarded_condition().alias("discarded"))


def test_one_run_equals_the_batch_job(spark, mid_dir, odd_dir):
    for tables_dir in (mid_dir, odd_dir):
        assert _rows(jobs.moderation_stream_run(spark, tables_dir)) == _rows(_expected(spark, tables_dir))
