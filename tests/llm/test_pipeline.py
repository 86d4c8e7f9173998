"""Every stage of the corpus pipeline on small made-up documents, and the whole of it."""

import hashlib

import pyarrow as pa
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, quality int, _secrets string, _overlap string, judged int, overlap string, secrets string, n_chars long"
PASSAGE = " ".join(f"w{k}" for k in range(40))


def _docs(spark, texts):
    return spark.createDataFrame([(k, text, k, f"s{k}", f"o{k}", 7, "own", "mine", len(text or "")) for k, text in enumerate(texts)], SCHEMA).repartition(2)


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([("b1", PASSAGE), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def _run(spark, tables, stage, texts):
    docs = _docs(spark, texts)
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    assert found.columns == docs.columns
    rows = found.collect()
    for row in rows:
        # Other columns come through unchanged, whatever they are called.
        assert tuple(row)[2:8] == (row.doc_id, f"s{row.doc_id}", f"o{row.doc_id}", 7, "own", "mine")
        assert row.n_chars == (None if row.text is None and stage == "redact_secrets" else len(row.text or ""))
    return {row.doc_id: row.text for row in rows}


def test_empty_table(spark, tables):
    _docs(spark, ["x"]).limit(0).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0


def test_long_texts_reach_workers_in_small_batches(spark):
    from reviewsift.session import ARROW_BATCH_BYTES, ship_package

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    session = spark.newSession()
    ship_package(session)
    texts = session.range(0, 40, 1, 1).selectExpr("repeat('a word ', 100000) AS text")
    found = [row["bytes"] for row in texts.mapInArrow(sizes, "bytes long").collect()]
    assert sum(found) > 28_000_000 and max(found) < 10_000_000
    session.conf.set(ARROW_BATCH_BYTES, "1m")
    ship_package(session)
    assert session.conf.get(ARROW_BATCH_BYTES) == "1m"
