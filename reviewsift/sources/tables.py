"""Declared schemas of the stored tables and readers that apply them.

Tables are always read with these schemas, never an inferred one, so a file
with drifted types fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

REVIEW_HISTORY = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("published_at", T.StringType()),
])

RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("feed_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rerun_of", T.LongType()),
])

LEXICON_LINES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RECORD_CONTRACTS = T.StructType([
    T.StructField("contract_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("applies_to", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "feed_lines": FEED_LINES,
    "review_history": REVIEW_HISTORY,
    "runs": RUNS,
    "lexicon_lines": LEXICON_LINES,
    "record_contracts": RECORD_CONTRACTS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
