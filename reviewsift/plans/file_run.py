"""The whole job from paths, called again and again on one growing store.

A call reads review files, a word list file and a contract document, adds the
valid reviews and the words to those of earlier calls, and writes its outputs
over everything stored.  A call is entered in the store's log when its outputs
are written; what a stopped call left behind is never read, so the same files
can simply be given again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewsift.functions.contract import ContractError, ObjectRule, compile_contract
from reviewsift.functions.timefn import run_stamp
from reviewsift.plans.review_run import RunResult, run_review_job
from reviewsift.session import apply_required_conf
from reviewsift.sources.feed import numbered_lines, read_feed_files
from reviewsift.sources.history import HistoryStore, conform
from reviewsift.sources.lexicon import LexiconStore, lexicon_entries, trim_white_space


def read_contract(spark: SparkSession, path: str) -> ObjectRule:
    """Compile the contract document at ``path``; raises if it is unusable."""
    bodies = [row.value for row in spark.read.text(path, wholetext=True).limit(3).collect() if row.value.strip()]
    if len(bodies) != 1:
        raise ContractError(f"{path} does not hold one contract document")
    return compile_contract(bodies[0])


class _CompletedHistory(HistoryStore):
    """Stored reviews of logged calls and of the one that is running."""

    def __init__(self, spark: SparkSession, path: str, run_ids: DataFrame):
        super().__init__(spark, path)
        self._run_ids = run_ids

    def append(self, rows: DataFrame) -> None:
        # All rows belong to the running call, so they need not be brought together.
        self._write(conform(rows))

    def read(self) -> DataFrame:
        return super().read().join(F.broadcast(self._run_ids), "run_id", "left_semi")


MARKS = "run_id long, number long, taken_back boolean"


class ReviewStore:
    """Reviews, words and a log of completed calls under one path.

    A run can be taken back and put back.  Its rows stay where they are; a log of
    marks, of which the last one for a run counts, decides whether they are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.words = LexiconStore(spark, f"{self.path}/words")

    def _log(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException:  # nothing is logged yet
            return self.spark.createDataFrame([], schema)

    def completed(self) -> DataFrame:
        """Ids of the completed runs that are not taken back."""
        last = self._log("marks", MARKS).groupBy("run_id").agg(F.max_by("taken_back", "number").alias("taken_back"))
        return self._log("completed", "run_id long").join(last.where("taken_back"), "run_id", "left_anti")

    def _mark(self, run_id: int, taken_back: bool) -> None:
        mark = (run_id, self._log("marks", MARKS).count(), taken_back)
        self.spark.createDataFrame([mark], MARKS).write.mode("append").parquet(f"{self.path}/marks")

    def take_back(self, run_id: int) -> None:
        """Read the store from now on as if this run had never been; repeating it changes nothing."""
        self._mark(run_id, True)

    def put_back(self, run_id: int) -> None:
        """Undo ``take_back``."""
        self._mark(run_id, False)

    def adopt(self, reviews: DataFrame, words: DataFrame) -> None:
        """Take over reviews and words that other runs stored, with their run ids; those runs count as complete."""
        # The runs are noted while the reviews are written, so that these are made only once.
        stored = Observation()
        HistoryStore(self.spark, f"{self.path}/reviews").append(reviews.observe(stored, F.collect_set("run_id").alias("run_ids")))
        self.words.append(words)
        run_ids = self.spark.createDataFrame([(run_id,) for run_id in stored.get["run_ids"]], "run_id long")
        run_ids.union(words.select("run_id")).distinct().write.mode("append").parquet(f"{self.path}/completed")

    def log(self, run_id: int) -> None:
        self.spark.createDataFrame([(run_id,)], "run_id long").write.mode("append").parquet(f"{self.path}/completed")

    def reviews(self, running: int | None = None) -> HistoryStore:
        """The stored reviews; those of the call ``running`` count as well."""
        run_ids = self.completed()
        if running is not None:
            run_ids = run_ids.union(self.spark.createDataFrame([(running,)], "run_id long"))
        return _CompletedHistory(self.spark, f"{self.path}/reviews", run_ids)

    def next_numbers(self) -> tuple[int, int, int]:
        """The next call's id, and the last line and word numbers in use, left-overs included."""
        try:
            last_run, last_line = HistoryStore(self.spark, f"{self.path}/reviews").read().agg(F.max("run_id"), F.max("line_id")).first()
        except AnalysisException:  # nothing stored yet
            last_run = last_line = None
        word_run, last_word = self.words.read().agg(F.max("run_id"), F.max("entry_id")).first()
        logged = self._log("completed", "run_id long").agg(F.max("run_id")).first()[0]
        return max(last_run or 0, word_run or 0, logged or 0) + 1, last_line or 0, last_word or 0


def run_review_files(
    spark: SparkSession,
    feed_path: str,
    words_path: str,
    contract_path: str,
    output_path: str,
    summary_path: str,
    store_path: str,
    as_of: dt.datetime | str,
) -> RunResult:
    """Run the job on files and return where its outputs are.

    Lines end with LF, CR or CRLF; files count in the order of their names.
    Reviews and words arrive after those stored before, so two calls leave the
    same store as one call given both inputs.  Outputs go to
    ``<output_path>/{valid,invalid,processed,discarded}`` and
    ``<summary_path>/summary``, each under this call's own stamp.  An unusable
    contract raises before any line is read.
    """
    apply_required_conf(spark)
    rule = read_contract(spark, contract_path)
    store = ReviewStore(spark, store_path)
    run_id, last_line, last_word = store.next_numbers()

    words = numbered_lines(spark, words_path, line_sep=None).select(
        (F.col("number") + last_word).alias("entry_id"), trim_white_space(F.col("value")).alias("word"), F.lit(run_id).alias("run_id")
    )
    store.words.append(words.where(F.length("word") > 0))
    reviews = store.reviews(running=run_id)
    known = store.words.read().join(reviews._run_ids, "run_id", "left_semi")

    feed = read_feed_files(spark, feed_path, run_id, line_sep=None).withColumn("line_id", F.col("line_id") + last_line)
    result = run_review_job(
        spark, feed, rule, lexicon_entries(known), as_of, output_path, history=reviews, stamp=f"{run_stamp(as_of)}_{run_id}", summary_root=summary_path
    )
    store.log(run_id)
    return result
