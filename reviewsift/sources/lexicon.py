"""The unwanted-word list.

One entry per line: leading and trailing white space (any Unicode white
space) is trimmed, blank lines are skipped, and case, inner spaces, order and
repeats are kept.  ``entry_id`` order is the order in which entries apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space as a trimming rule sees it: the White_Space property
# plus the information separators U+001C to U+001F.
EDGE_WHITE_SPACE = r"(?U)\A[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"


# Reference SQL for the loaded word list, over lexicon_lines registered under
# its own name: the same trimming written with the White_Space code points
# and U+001C to U+001F spelled out.
LOAD_LEXICON_SQL = r"""
WITH trimmed AS (
    SELECT entry_id, run_id,
           regexp_replace(line,
               '^[\t\n\x{0B}\x{0C}\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS word
    FROM lexicon_lines
)
SELECT entry_id, run_id, word FROM trimmed WHERE length(word) > 0
"""


def trim_white_space(line):
    return F.regexp_replace(line, F.lit(EDGE_WHITE_SPACE), F.lit(""))


def load_lexicon(lexicon_lines: DataFrame) -> DataFrame:
    """``entry_id, run_id, word`` for every non-blank line."""
    return (
        lexicon_lines.select("entry_id", "run_id", trim_white_space(F.col("line")).alias("word"))
        .where(F.length("word") > 0)
    )


def read_lexicon_file(spark: SparkSession, path: str, run_id: int, first_entry_id: int = 1) -> DataFrame:
    """Lines of a plain-text word list file as ``lexicon_lines`` rows."""
    lines = spark.read.option("lineSep", "\n").text(path).coalesce(1)
    numbered = lines.withColumn("line_no", F.monotonically_increasing_id() + 1)
    return numbered.select(
        (F.col("line_no") + F.lit(first_entry_id - 1)).alias("entry_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        "line_no",
        F.col("value").alias("line"),
    )


def lexicon_entries(lexicon: DataFrame, up_to_run: int | None = None) -> list[str]:
    """Entry words in application order, for compiling into masking expressions.

    The list is configuration that people maintain; it does not grow with the
    reviews.
    """
    if up_to_run is not None:
        lexicon = lexicon.where(F.col("run_id") <= F.lit(up_to_run))
    rows = lexicon.select("entry_id", "word").orderBy("entry_id").collect()
    return [r.word for r in rows]


def lexicon_versions(lexicon: DataFrame) -> list[tuple[int, list[str]]]:
    """(run_id, words added by that run) in run order; each run extends the list."""
    rows = (
        lexicon.select("entry_id", "run_id", "word").orderBy("entry_id").collect()
    )
    versions: dict[int, list[str]] = {}
    for r in rows:
        versions.setdefault(r.run_id, []).append(r.word)
    return sorted(versions.items())


WORDS = T.StructType(
    [T.StructField("entry_id", T.LongType()), T.StructField("word", T.StringType()), T.StructField("run_id", T.LongType())]
)


class LexiconStore:
    """The stored word list: every run adds its words, and none changes or removes any.

    Words that are stored already are not added again, so a run can be repeated
    after a stop.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, words: DataFrame) -> None:
        """Store ``entry_id, word, run_id`` rows of one or more runs."""
        rows = words.select(*(F.col(field.name).cast(field.dataType) for field in WORDS.fields))
        new = rows.join(self.read().select("entry_id", "run_id"), ["entry_id", "run_id"], "left_anti")
        new.coalesce(1).write.mode("append").partitionBy("run_id").parquet(self.path)

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(WORDS).parquet(self.path)
        except AnalysisException:  # no run has stored words yet
            return self.spark.createDataFrame([], WORDS)


def lexicon_in_force(words: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """``run_id, position, entry_id, word``: the list as each run applies it.

    A run applies its own words and those of runs with smaller ids.  Every word
    is repeated for the runs that know it, so no pair of a run and an unknown
    word is formed, and positions are counted per run.
    """
    later = F.filter(F.lit(list(run_ids)).cast("array<long>"), lambda run_id: run_id >= F.col("added_by"))
    known = words.withColumnRenamed("run_id", "added_by").select("entry_id", "word", F.explode(later).alias("run_id"))
    position = F.row_number().over(Window.partitionBy("run_id").orderBy("entry_id")).cast("long")
    return known.select("run_id", position.alias("position"), "entry_id", "word")
