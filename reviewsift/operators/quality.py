"""Feed quality reports: resends, replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference SQL for the two reports, over tables registered under their own
# names; used to check the DataFrame versions with another engine.
FEED_DUPLICATE_LINES_SQL = """
SELECT min(line_id) AS first_line_id, value, count(*) AS copies,
       max(line_id) AS last_line_id, count(DISTINCT run_id) AS runs
FROM feed_lines
GROUP BY value
HAVING count(*) >= 2
"""

REPLAYED_LINES_SQL = """
WITH positions AS (
    SELECT file_name, line_no, run_id, line_id FROM review_history
    UNION ALL
    SELECT file_name, line_no, run_id, line_id FROM feed_lines
)
SELECT file_name, line_no, count(*) AS copies,
       list_sort(list(DISTINCT run_id)) AS run_ids, min(line_id) AS first_line_id
FROM positions
GROUP BY file_name, line_no
HAVING count(*) >= 2
"""


def feed_duplicate_lines(feed_lines: DataFrame) -> DataFrame:
    """Line values that arrived more than once, compared exactly.

    Grouping by the value combines partial counts map-side, so a value sent
    very often (a blank line, say) costs one row per task in the shuffle.
    """
    grouped = feed_lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        # The set of runs per value is bounded by the number of runs, so it
        # merges map-side and the long value is shuffled only once.
        F.size(F.collect_set("run_id")).cast("long").alias("runs"),
    )
    return grouped.where(F.col("copies") >= 2).select("first_line_id", "value", "copies", "last_line_id", "runs")


def replayed_lines(positions: DataFrame) -> DataFrame:
    """Feed positions ``(file_name, line_no)`` delivered more than once.

    ``positions`` holds ``file_name, line_no, run_id, line_id`` rows from
    every source of stored or delivered lines.  The run list per position is
    bounded by the number of runs.
    """
    grouped = positions.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("run_id")).alias("run_ids"),
        F.min("line_id").alias("first_line_id"),
    )
    return grouped.where(F.col("copies") >= 2)
