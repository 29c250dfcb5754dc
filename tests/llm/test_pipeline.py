"""The stages one after the other on a small folder of made-up tables."""

import corpus_pipeline
from tests.llm.helpers import ODD, documents, sentence


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    item = sentence(50, 40)
    clean = [sentence(i, 120) for i in range(6)]
    texts = [*clean, clean[0], clean[1] + " more", clean[2] + " " + item, "few words", *ODD]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == list(range(6))
    assert all(len(ids) >= 120 for ids in found.values())
