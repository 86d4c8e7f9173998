"""Raw feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEED_COLUMNS = ["line_id", "run_id", "file_name", "line_no", "value"]


def scan_lines(feed_lines: DataFrame) -> DataFrame:
    """Every feed line exactly as stored: nothing trimmed, decoded or dropped."""
    return feed_lines.select(*FEED_COLUMNS)


def numbered_lines(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """``file_name, line_no, number, value`` for every line of the text files at ``path``.

    Lines end with ``line_sep``; without one, LF, CR or CRLF ends a line.
    ``number`` counts over all files, in the order of their names.

    A line belongs to the file split it starts in, and a split's lines keep
    their order inside one task, so ``line_no`` is the number of lines in the
    file's earlier splits plus the position within the split.  Only a small
    table with one row per split is aggregated and joined back; the lines
    themselves are not shuffled.
    """
    lines = spark.read.text(path, lineSep=line_sep).select(
        F.input_file_name().alias("file_name"),
        F.input_file_block_start().alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    splits = lines.groupBy("file_name", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    files = splits.groupBy("file_name").agg(F.sum("_n").alias("_lines"))
    earlier_files = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier_files), F.lit(0))).drop("_lines")
    numbered = lines.join(F.broadcast(splits), ["file_name", "_split"]).join(F.broadcast(files), "file_name")
    line_no = F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return numbered.select(
        "file_name", line_no.cast("long").alias("line_no"), (F.col("_offset") + line_no).cast("long").alias("number"), "value"
    )


def read_feed_files(spark: SparkSession, path: str, run_id: int, line_sep: str | None = "\n") -> DataFrame:
    """Read JSON Lines files as raw text lines, blank ones included, numbered per file.

    By default a carriage return stays part of its line; see ``numbered_lines``.
    ``line_id`` orders lines by file name, then line number.
    """
    lines = numbered_lines(spark, path, line_sep)
    return lines.select(F.col("number").alias("line_id"), F.lit(run_id).cast("long").alias("run_id"), "file_name", "line_no", "value")
