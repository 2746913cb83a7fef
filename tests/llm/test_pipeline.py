"""The corpus pipeline on small invented documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents


def test_stages_keep_the_columns_and_the_clean_documents(spark, tmp_path):
    rows = documents(200)
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), SCHEMA)
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    good = {i for i, text, *_ in rows[:200] if len(text.split()) >= 20}
    assert good <= left["quality rules"]
    assert good <= left["language identification"]
    assert good <= left["near-duplicates"]
    copies = {i for i, text, *_ in rows if text == rows[200][1]}
    assert left["near-duplicates"] & copies == {rows[200][0]}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= left["near-duplicates"]
    assert len({r.doc_id for r in packed}) > 0.5 * len(left["near-duplicates"])


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
