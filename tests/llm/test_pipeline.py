"""The corpus preparation runs through on documents without labels, and on none."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tillroll.llm import toxicity


@pytest.mark.parametrize("rows", [0, 3])
def test_without_labels(spark, scratch_dir, rows):
    text = " ".join(f"word{i}" for i in range(40))  # made-up text
    docs = spark.createDataFrame([(i, f"{text} {i} {i * i}", "en", "web", 300) for i in range(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in got) == list(range(rows)) and all(r.piece_ids for r in got)
    scores = toxicity.document_toxicity(spark, scratch_dir).collect()
    assert len(scores) == rows and all(r.score < 0.5 and r.predicted == 0 for r in scores)
