"""The stages from a raw corpus to packed sequences."""

import pyarrow as pa
import pytest

import corpus_pipeline

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize("name", ["toxicity", "near_duplicates", "repeated_passages", "packing"])
def test_stages_send_few_texts_at_a_time_to_python(spark, corpus, monkeypatch, name):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(batch)], pa.int64())})

    monkeypatch.setattr(corpus_pipeline, "read_labels", lambda *_: spark.range(40).selectExpr("id AS doc_id", "id % 2 AS toxic"))
    usual = spark.conf.get(BATCH_ROWS)
    try:
        spark.conf.set(BATCH_ROWS, 10_000)
        dict(corpus_pipeline.STAGES)[name](spark, corpus, "")
        found = [r.n for r in spark.range(0, 2_000, 1, 1).mapInArrow(sizes, "n long").collect()]
        assert sum(found) == 2_000
        assert max(found) <= 500
        spark.conf.set(BATCH_ROWS, 7)
        corpus_pipeline.limit_batches(spark)
        assert spark.conf.get(BATCH_ROWS) == "7"
    finally:
        spark.conf.set(BATCH_ROWS, usual)
