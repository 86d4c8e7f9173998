"""Histories that tolerate re-runs: lines keyed by position, reviews keyed by id.

``PositionKeyedHistory`` stores each delivered line once, keyed by
``(file_name, line_no)``: a run repeated after a stop, or resumed from any
point, adds nothing twice.  ``CurrentVersionTable`` keeps one row per review
and merges batches so that only strictly newer versions replace a stored one;
each merge adds its changes to those stored and never replaces any, so a job
may open the table again at any time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewsift.operators.versions import KEY

POSITION = ["file_name", "line_no"]


class PositionKeyedHistory:
    """Stored lines keyed by position; the first delivery of a position wins.

    An append-only table partitioned by ``run_id``.  An append writes only
    the rows whose position is not stored yet, checked against the stored
    rows of the same files (a re-run reads the files of the run it repeats),
    so it never rewrites what is stored.  Completed runs go to a run log
    after their rows, so a run resumed after a stop skips what it already
    stored and adds the rest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame | None:
        try:
            stored = self.spark.read.parquet(f"{self.path}/rows")
        except AnalysisException:  # nothing stored yet
            return None
        # Spark guesses the type of a folder's name.
        return stored.withColumn("run_id", F.col("run_id").cast("long"))

    def append_once(self, batch: DataFrame, run_ids: list[int]) -> None:
        """Store the runs' lines; does nothing when all of them are complete already."""
        if set(run_ids) <= {row.run_id for row in self.completed_runs().where(F.col("run_id").isin(run_ids)).collect()}:
            return
        order = Window.partitionBy(*POSITION).orderBy(F.col("line_id").asc())
        first = batch.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")
        stored = self.read()
        if stored is not None:
            files = first.select("file_name").distinct()
            same_files = stored.select(*POSITION).join(files, "file_name", "left_semi")
            first = first.join(same_files, POSITION, "left_anti")
        first.write.mode("append").partitionBy("run_id").parquet(f"{self.path}/rows")
        self.spark.createDataFrame([(r,) for r in run_ids], "run_id long").write.mode("append").parquet(
            f"{self.path}/run_log"
        )

    def completed_runs(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.path}/run_log").distinct()
        except AnalysisException:  # no run is complete yet
            return self.spark.createDataFrame([], "run_id long")


class CurrentVersionTable:
    """One current version per review, merged batch by batch.

    A merge writes only the incoming versions that beat the stored one (a
    strictly later published instant; ties keep what is stored), as one
    delta per merge.  The table is the latest version per review over all
    deltas: every delta row beat whatever was current when it was written.
    A merge therefore writes its changes, not the table, and merging a batch
    again writes an empty delta.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _deltas(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/deltas")
        except AnalysisException:  # nothing merged yet
            return None

    def read(self) -> DataFrame | None:
        deltas = self._deltas()
        if deltas is None:
            return None
        order = Window.partitionBy(*KEY).orderBy(F.col("published_ts").desc(), F.col("merge_seq").asc())
        return deltas.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n", "merge_seq")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/run_log")
        except AnalysisException:  # nothing merged yet
            return None

    def merge(self, incoming: DataFrame, run_ids: list[int]) -> None:
        """Merge the runs' rows; does nothing when all of them are merged already."""
        log = self._log()
        if log is not None and log.where(F.col("run_id").isin(run_ids)).select("run_id").distinct().count() == len(set(run_ids)):
            return
        order = Window.partitionBy(*KEY).orderBy(F.col("published_ts").desc(), F.col("line_id").asc())
        best = incoming.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")
        deltas = self._deltas()
        if deltas is not None:
            # Each delta row beat its predecessor, so the stored instant is the
            # latest instant logged for the key; only keys and instants are read.
            stored = (
                deltas.select(*KEY, "published_ts")
                .join(best.select(*KEY), KEY, "left_semi")
                .groupBy(*KEY)
                .agg(F.max("published_ts").alias("_stored_ts"))
            )
            best = best.join(stored, KEY, "left").where(
                F.col("_stored_ts").isNull() | (F.col("published_ts") > F.col("_stored_ts"))
            ).drop("_stored_ts")
        # The number follows what is stored, a merge that stopped before its log entry included.
        stored_seqs = [table.agg(F.max("merge_seq")).first()[0] or 0 for table in (deltas, log) if table is not None]
        merge_seq = max(stored_seqs, default=0) + 1
        best.withColumn("merge_seq", F.lit(merge_seq)).write.mode("append").partitionBy("merge_seq").parquet(f"{self.path}/deltas")
        self.spark.createDataFrame([(r, merge_seq) for r in run_ids], "run_id long, merge_seq long").write.mode(
            "append"
        ).parquet(f"{self.path}/run_log")
