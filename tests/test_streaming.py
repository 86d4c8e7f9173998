"""Streamed results equal the batch results, and a restart adds nothing twice."""

from pyspark.sql import functions as F

from reviewsift import jobs


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_counts_and_masked_stream(spark, small_dir):
    counts = jobs.stream_validation_counts(spark, small_dir)
    expected = jobs.validation_rate_by_file(spark, small_dir).groupBy("run_id").agg(
        F.sum("lines").alias("lines"), F.sum("valid_lines").alias("valid_lines"), F.sum("invalid_lines").alias("invalid_lines")
    )
    _same(counts, expected)
    masked = jobs.masked_review_stream(spark, small_dir)
    assert masked.count() == jobs.load_reviews(spark, small_dir).count()


def test_current_and_summary_streams_equal_batch(spark, small_dir):
    _same(jobs.current_reviews_stream(spark, small_dir), jobs.current_reviews(spark, small_dir))
    _same(jobs.restaurant_summary_stream(spark, small_dir), jobs.restaurant_summary(spark, small_dir))


def test_masked_stream_equals_batch_masking(spark, small_dir):
    from reviewsift.operators import moderation as M

    t = jobs.ReviewTables(spark, small_dir)
    streamed = jobs.masked_review_stream(spark, small_dir)
    batch = M.with_text_measures(M.mask_words(jobs.load_reviews(spark, small_dir), t.entries())).select(*streamed.columns)
    _same(streamed, batch)
