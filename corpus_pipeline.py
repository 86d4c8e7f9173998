"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the stage before it kept and returns the
same columns; the last one returns the encoded documents.  Only ``doc_id`` and
``text`` are read, and ``n_chars`` follows the text; any other column comes
through as it is, whatever its name.  Rows that repeat an id are each judged by
their own text, but near-duplicates go by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsift.functions.columns import with_column_once
from reviewsift.llm import jobs, near_duplicates, quality_rules, secret_scan
from reviewsift.llm.decontamination import benchmark_overlap, is_contaminated
from reviewsift.llm.staging import staged


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and its length; other columns stay."""
    changed = with_column_once(docs, "text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if a column is called that."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failed lines; documents that the rules reject go, null and empty ones among them."""
    name = _free_name(docs, "judged")
    judged = quality_rules.judged(docs, into=name).filter(F.col(name)["kept"])
    return _with_text(judged, F.col(name)["cleaned"]).select(docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Documents without words or without id are in no group and stay, as do all
    rows that repeat the id that is kept.
    """
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more; those without words stay."""
    overlap, name = benchmark_overlap(F.col("text"), jobs.table(spark, sf_dir, "benchmark")), _free_name(docs, "overlap")
    return docs.withColumn(name, overlap).filter(~is_contaminated(F.col(name))).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays, and a null text stays null."""
    limits = secret_scan.rarity_limits(docs)
    name = _free_name(docs, "secrets")
    found = docs.withColumn(name, secret_scan.secret_spans(F.col("text"), limits))
    return _with_text(found, secret_scan.redacted(F.col("text"), F.col(name))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, null ones as empty; the digest of the decoded bytes lets a reader check them."""
    return jobs.encoded_documents(spark, docs)


STAGES = [
    ("quality", quality),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("redact_secrets", redact_secrets),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result written and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
