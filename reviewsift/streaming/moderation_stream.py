"""The whole job without pause: review lines and word lists stream in together.

Lines and words are read by one query with one checkpoint, so a stop at any
point loses and repeats nothing, whichever of the two is ahead.  A batch stores
its valid reviews, sets its invalid lines aside unchanged, stores its words, and
then brings the moderated reviews and the summary up to date.  New words also
mask reviews that came before them, because masking starts from the stored text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsift.functions.contract import ObjectRule
from reviewsift.operators import routing as R
from reviewsift.sources.lexicon import lexicon_entries, load_lexicon
from reviewsift.sources.tables import LEXICON_LINES
from reviewsift.streaming import feed_stream as FS
from reviewsift.streaming.summary_state import ModeratedReviews


def read_word_stream(spark: SparkSession, landing: str) -> DataFrame:
    return spark.readStream.schema(LEXICON_LINES).option("maxBytesPerTrigger", FS.BATCH_BYTES).parquet(landing)


def with_routes(current: DataFrame) -> DataFrame:
    """Current reviews with ``processed`` and ``discarded``: the outputs each one is in."""
    return current.select(*R.OUTPUT_COLUMNS, R.processed_condition().alias("processed"), R.discarded_condition().alias("discarded"))


def moderate_streams(
    lines: DataFrame, word_lines: DataFrame, stored: DataFrame, rule: ObjectRule, as_of: dt.datetime | str, root: str
) -> ModeratedReviews:
    """Take in what both streams hold now, on top of the ``stored`` reviews; call again to go on.

    ``lines`` are feed lines, ``word_lines`` word list lines.  Under ``root`` lie
    ``history``, ``quarantine``, ``words``, the tables and the checkpoint.
    """
    spark = lines.sparkSession
    reviews = ModeratedReviews(spark, f"{root}/tables", as_of)
    if reviews.summaries.latest() < 0:  # the first call, or one that stopped before the stored reviews were in
        reviews.apply(stored, [], 0)

    fed = lines.select(F.lit(False).alias("is_word"), *FS.QUARANTINE_COLUMNS)
    words = word_lines.select(
        F.lit(True).alias("is_word"), F.col("entry_id").alias("line_id"), "run_id", F.lit(None).cast("string").alias("file_name"), "line_no", F.col("line").alias("value")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        FS.store_checked(batch.where("not is_word"), rule, f"{root}/history", f"{root}/quarantine", batch_id)
        arrived = batch.where("is_word").select(F.col("line_id").alias("entry_id"), "run_id", "line_no", F.col("value").alias("line"))
        arrived.write.mode("overwrite").parquet(f"{root}/words/batch_id={batch_id}")
        stored_words = load_lexicon(spark.read.parquet(f"{root}/words").where(F.col("batch_id") <= batch_id))
        new_words = not spark.read.parquet(f"{root}/words/batch_id={batch_id}").isEmpty()
        reviews.apply(spark.read.parquet(f"{root}/history/batch_id={batch_id}"), lexicon_entries(stored_words), batch_id + 1, new_words)

    FS.run_to_end(fed.unionByName(words).writeStream.foreachBatch(write_batch), f"{root}/checkpoint")
    return reviews
