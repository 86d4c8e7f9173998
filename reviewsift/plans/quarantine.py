"""Rejected lines: a lasting quarantine, readmission under another contract, and hand-over."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsift.functions.contract import ObjectRule
from reviewsift.operators import validation as V
from reviewsift.operators.versions import KEY
from reviewsift.session import shared_dir
from reviewsift.sources.history import HISTORY_COLUMNS, HistoryStore

LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
HANDED_OVER = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


class Quarantine:
    """Rejected lines with their text, kept until a contract accepts them.

    Two append-only tables: the lines, and the ids of those readmitted since.
    The stored reviews are written before the ids, and a line that is already
    among them is never added again, so a readmission that stops midway is
    finished by repeating it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def add(self, lines: DataFrame) -> None:
        lines.select(*LINE.names).write.mode("append").parquet(f"{self.path}/lines")

    def _readmitted(self) -> DataFrame:
        try:
            return self.spark.read.schema("line_id long").parquet(f"{self.path}/readmitted")
        except AnalysisException:  # none so far
            return self.spark.createDataFrame([], "line_id long")

    def lines(self) -> DataFrame:
        """The lines still in quarantine."""
        held = self.spark.read.schema(LINE).parquet(f"{self.path}/lines")
        return held.join(self._readmitted(), "line_id", "left_anti")

    def readmit(self, rule: ObjectRule, store: HistoryStore) -> DataFrame:
        """Add the lines that ``rule`` accepts to the stored reviews; return the ids of this call's.

        ``rule`` is compiled, so an unusable contract has failed before.
        """
        accepted, folder = V.load_reviews(self.lines(), rule), shared_dir(self.spark, "readmitted")
        accepted.write.parquet(folder)
        accepted = self.spark.read.schema(accepted.schema).parquet(folder)
        runs = accepted.select("run_id").distinct()
        stored = store.read().join(runs, "run_id", "left_semi").select("line_id")
        store.append(accepted.join(stored, "line_id", "left_anti"))
        accepted.select("line_id").write.mode("append").parquet(f"{self.path}/readmitted")
        return accepted.select("line_id")


def readmitted_reviews(stored: DataFrame, readmitted: DataFrame) -> DataFrame:
    """The readmitted rows among ``stored``, and whether each is its review's current version."""
    marked = stored.select(*HISTORY_COLUMNS).join(readmitted.select("line_id", F.lit(True).alias("_readmitted")), "line_id", "left")
    newest_first = Window.partitionBy(*KEY).orderBy(F.col("published_ts").desc(), F.col("line_id").asc())
    placed = marked.withColumn("is_current", F.row_number().over(newest_first) == 1).where("_readmitted")
    return placed.select("line_id", "run_id", *KEY, "text", "rating", "published_at", "is_current")


def hand_over_rejected(rejected: DataFrame, path: str) -> DataFrame:
    """Write every rejected line once per broken rule, apart by run and reason; return them read back.

    The lines are stored as they came.  Text files would break those that hold a
    line break, so the folders hold Parquet.
    """
    rows = rejected.withColumn("reason", F.explode("reasons")).select(*HANDED_OVER.names)
    # Lines of one run and reason come together; a large group is split again.
    rows.hint("rebalance", F.col("run_id"), F.col("reason")).write.partitionBy("run_id", "reason").parquet(path)
    return rows.sparkSession.read.schema(HANDED_OVER).parquet(path).select("line_id", "reason", "run_id", "file_name", "line_no", "value")
