"""The stored review history: an append-only Parquet table partitioned by run.

Stored text is never masked in place; masking happens on read with the
lexicon known at that time, so a word added later also masks older reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewsift.functions.timefn import with_published_ts

STORED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("published_ts", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
])
STORED_COLUMNS = [f.name for f in STORED.fields]
HISTORY_COLUMNS = ["line_id", "run_id", "restaurant_id", "review_id", "text", "rating", "published_at", "published_ts"]


def typed_history(review_history: DataFrame) -> DataFrame:
    """Stored review rows with ``published_ts``, the instant ``published_at`` names."""
    return with_published_ts(review_history)


def conform(rows: DataFrame) -> DataFrame:
    """Rows in the stored layout; position columns are null when unknown."""
    cols = []
    for f in STORED.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


class HistoryStore:
    """An append-only history table at ``path``, partitioned by ``run_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, rows: DataFrame) -> None:
        # Rows of one run come together, so a run has few files; a large run is split again.
        self._write(conform(rows).hint("rebalance", F.col("run_id")))

    def _write(self, stored: DataFrame) -> None:
        stored.write.mode("append").option("compression", "zstd").partitionBy("run_id").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(self.path)


def append_history(store: HistoryStore, batch: DataFrame) -> DataFrame:
    """Append a batch of loaded reviews and return every stored row."""
    store.append(batch)
    return store.read().select(*HISTORY_COLUMNS)
