"""Moderated reviews and venue summaries kept up to date while reviews stream in.

Every batch is compared with the reviews that it touches.  Where it brings a
newer version, or new words that mask a text further, the review's new row is
logged together with the measures of the row that it replaces.  The log's newest
row of a review is its current one.  Each change becomes signed contributions:
minus the replaced row, plus the new one.  They are added to two small tables:

- per venue: review count, rating sum and count, masked-length sum, age sum;
- per venue and age in days: number of current reviews of that age, so the
  oldest and newest ages stay exact when a version is withdrawn.

Everything that a batch writes goes to folders of its own number, so a replayed
batch overwrites its own attempt, and a batch reads only what earlier ones wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewsift.functions import text as X
from reviewsift.functions.columns import with_column_once
from reviewsift.operators import moderation as M
from reviewsift.operators.summary import SUMMARY_COLUMNS, round_half_up_2
from reviewsift.operators.versions import KEY, keep_latest_version
from reviewsift.streaming.feed_stream import run_to_end

VERSION = ["line_id", "source_text", "rating", "published_at", "published_ts"]
REPLACED = ["rating", "review_length", "review_age"]
LOGGED = (
    "restaurant_id long, review_id long, line_id long, source_text string, rating double, published_at string, published_ts timestamp, "
    "text string, swear_word_ratio double, is_outdated boolean, review_length long, review_age long, "
    "replaced struct<rating: double, review_length: long, review_age: long>, number long"
)


def _add(old: DataFrame | None, delta: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    if old is None:
        return delta
    merged = old.alias("o").join(delta.alias("d"), keys, "full_outer")
    return merged.select(
        *keys, *[(F.coalesce(F.col(f"o.{v}"), F.lit(0)) + F.coalesce(F.col(f"d.{v}"), F.lit(0))).alias(v) for v in values]
    )


SUM_VALUES = ["n", "rating_sum", "rating_n", "length_sum", "age_sum"]


class IncrementalSummary:
    """The two summary tables, one version per batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, table: str, batch_id: int) -> DataFrame | None:
        if batch_id < 0:
            return None
        return self.spark.read.parquet(f"{self.root}/{table}/v={batch_id}")

    def apply(self, contrib: DataFrame, batch_id: int) -> None:
        signed = contrib.select(
            "restaurant_id",
            "review_age",
            F.col("sign").cast("long").alias("n"),
            F.when(F.col("rating").isNotNull(), F.col("sign") * F.col("rating")).otherwise(F.lit(0.0)).alias("rating_sum"),
            F.when(F.col("rating").isNotNull(), F.col("sign")).otherwise(F.lit(0)).cast("long").alias("rating_n"),
            (F.col("sign") * F.col("review_length")).cast("long").alias("length_sum"),
            (F.col("sign") * F.col("review_age")).cast("long").alias("age_sum"),
        )
        sums = signed.groupBy("restaurant_id").agg(*[F.sum(v).alias(v) for v in SUM_VALUES])
        ages = signed.groupBy("restaurant_id", "review_age").agg(F.sum("n").alias("n"))
        new_sums = _add(self._read("sums", batch_id - 1), sums, ["restaurant_id"], SUM_VALUES).where(F.col("n") != 0)
        new_ages = _add(self._read("ages", batch_id - 1), ages, ["restaurant_id", "review_age"], ["n"]).where(F.col("n") != 0)
        new_sums.write.mode("overwrite").parquet(f"{self.root}/sums/v={batch_id}")
        new_ages.write.mode("overwrite").parquet(f"{self.root}/ages/v={batch_id}")
        # Recorded last, so a version is visible only once both tables are complete.
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
            f"{self.root}/commits/v={batch_id}"
        )

    def latest(self) -> int:
        """The last committed batch id, or -1 before the first batch."""
        try:
            row = self.spark.read.parquet(f"{self.root}/commits").agg(F.max("batch_id")).first()
        except AnalysisException:  # no batch committed yet: the folder does not exist
            return -1
        return -1 if row[0] is None else int(row[0])

    def summary(self, batch_id: int) -> DataFrame:
        sums = self._read("sums", batch_id)
        ages = self._read("ages", batch_id).groupBy("restaurant_id").agg(
            F.max("review_age").alias("age_oldest"), F.min("review_age").alias("age_newest")
        )
        joined = sums.join(ages, "restaurant_id")
        return joined.select(
            "restaurant_id",
            F.col("n").alias("review_count"),
            round_half_up_2(F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n"))).alias("average_rating"),
            X.whole_div(F.col("length_sum"), F.col("n")).alias("average_review_length"),
            "age_oldest",
            "age_newest",
            X.whole_div(F.col("age_sum"), F.col("n")).alias("age_average"),
        ).select(*SUMMARY_COLUMNS)


class ModeratedReviews:
    """The log of current reviews and the summary tables under ``root``, as of a fixed time."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime | str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.summaries = IncrementalSummary(spark, f"{self.root}/summary")

    def current(self, before: int | None = None) -> DataFrame:
        """The current row of every review, masked; ``before`` leaves out the batches from that number on."""
        try:
            log = self.spark.read.schema(LOGGED).parquet(f"{self.root}/reviews")
        except AnalysisException:  # no batch has been logged yet
            return self.spark.createDataFrame([], LOGGED)
        if before is not None:
            log = log.where(F.col("number") < before)
        newest = Window.partitionBy(*KEY).orderBy(F.col("published_ts").desc(), F.col("line_id").asc(), F.col("number").desc())
        return log.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")

    def apply(self, rows: DataFrame, entries: Sequence[str], number: int, new_words: bool = False) -> None:
        """Take in a batch of typed reviews; ``new_words`` tells that the word list has grown since the last batch.

        Without new words only the reviews of the batch are looked up.
        """
        best = keep_latest_version(rows).withColumnRenamed("text", "source_text").select(*KEY, F.struct(*VERSION).alias("new"))
        known = self.current(before=number)
        old = known.select(*KEY, F.struct(*VERSION, "text", "review_length", "review_age").alias("old"))
        pairs = best.join(old, KEY, "full_outer" if new_words else "left")

        def rank(side: str):
            return F.struct(F.col(f"{side}.published_ts"), -F.col(f"{side}.line_id"))

        newer = F.col("new").isNotNull() & (F.col("old").isNull() | (rank("new") > rank("old")))
        judged = pairs.withColumn("newer", newer)
        if new_words:
            version = F.when(F.col("newer"), F.col("new")).otherwise(F.struct(*(F.col(f"old.{name}").alias(name) for name in VERSION)))
        else:
            judged, version = judged.where("newer"), F.col("new")
        chosen = with_column_once(judged, "version", version).select(*KEY, "newer", "old", "version.*")
        measured = M.moderate(chosen.withColumn("text", F.col("source_text")), entries, self.as_of)
        changed = measured.where(F.col("newer") | (F.col("text") != F.col("old.text"))) if new_words else measured
        replaced = F.when(F.col("old").isNotNull(), F.struct(*(F.col(f"old.{name}").cast("double" if name == "rating" else "long").alias(name) for name in REPLACED)))
        logged = changed.select(
            *KEY, *VERSION, "text", "swear_word_ratio", "is_outdated", *(F.col(name).cast("long").alias(name) for name in REPLACED[1:]), replaced.alias("replaced")
        )
        folder = f"{self.root}/reviews/number={number}"
        logged.write.mode("overwrite").parquet(folder)

        written = self.spark.read.schema(logged.schema).parquet(folder)
        sides = F.array_compact(F.array(
            F.when(F.col("replaced").isNotNull(), F.struct(F.lit(-1).alias("sign"), *(F.col(f"replaced.{name}").alias(name) for name in REPLACED))),
            F.struct(F.lit(1).alias("sign"), *REPLACED),
        ))
        self.summaries.apply(written.select("restaurant_id", F.inline(sides)), number)


def maintain_summary(
    rows: DataFrame, entries: Sequence[str], as_of: dt.datetime | str, root: str, checkpoint: str
) -> IncrementalSummary:
    """Run the stream to the end of its current input, updating the tables after each batch."""
    reviews = ModeratedReviews(rows.sparkSession, root, as_of)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        reviews.apply(batch, entries, batch_id)

    run_to_end(rows.writeStream.foreachBatch(write_batch), checkpoint)
    return reviews.summaries
