"""Corpus jobs over whole stored tables, each a function of (spark, tables_dir).

``documents`` has doc_id and text, ``pages`` page_id, url and html, and
``benchmark`` item_id and text.  Every job reads all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsift.llm import near_duplicates, personal_data, quality_rules, secret_scan, token_store, warc
from reviewsift.llm.byte_bpe import ByteBpe
from reviewsift.llm.decontamination import benchmark_overlap, is_contaminated
from reviewsift.llm.page_text import main_text
from reviewsift.llm.token_alignment import align_tokenizers
from reviewsift.llm.url_rules import HOST_WORDS, UrlRule, judged_urls

URL_RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]
END_OF_DOCUMENT = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of what they decode to."""
    docs = encoded_documents(spark, table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "n_tokens", _sha256(F.array_join("ids", " ")).alias("ids_sha256"), "decoded_sha256")


def encoded_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token ids of every document, their number and the digest of the decoded bytes."""
    bpe = ByteBpe(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    both = encoded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("decoded"))
    return both.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judged_urls(pages, [*URL_RULES, *HOST_WORDS]).select("page_id", "url_verdict.*")


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    archives = warc.write_archives(table(spark, tables_dir, "pages"))
    return warc.read_archives(spark, archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    overlap = benchmark_overlap(F.col("text"), table(spark, tables_dir, "benchmark"))
    found = table(spark, tables_dir, "documents").select("doc_id", overlap.alias("overlap"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        _sha256(F.array_join("overlap.items", ",")).alias("items_sha256"),
        is_contaminated(F.col("overlap")).alias("contaminated"),
        "overlap.spans",
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern and all spans."""
    docs = table(spark, tables_dir, "documents")
    limits = secret_scan.rarity_limits(docs)
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), limits).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        _sha256(joined(F.filter("spans", lambda s: s["kind"] != "random"))).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.with_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    return found.select(
        "doc_id",
        *(F.size(spans[kind]).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        _sha256(personal_data.described(spans, personal_data.BASE_KINDS)).alias("base_sha256"),
        personal_data.described(spans, tuple(kind.name for kind in personal_data.KINDS)).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and repetition measures of every document and whether it is kept."""
    judged = quality_rules.judged(table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(f"quality.{name}" for name in names))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ids of all documents in key order and list what is read back."""
    docs = table(spark, tables_dir, "documents")
    manifest = token_store.write_token_store(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    stored = token_store.read_token_store(manifest, docs)
    return stored.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), token_store.ids_crc32(F.col("ids")).alias("ids_crc32"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return align_tokenizers(table(spark, tables_dir, "documents"), *files).documents


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", main_text(spark, F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
