"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_one_document_of_each_group_stays_without_a_broadcast_of_the_ids(spark):
    texts = ["the cat sat on the mat", "rain fell on the old stone bridge", "the cat sat on the mat", None, ""]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(0, texts[0], "x"), (1, texts[1], "x"), (3, None, "x")]
    # The outermost join is that of the texts with the ids; it must be the same for small and large inputs.
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "Join" in plan and next(line for line in plan.splitlines() if "Join" in line).lstrip(" +-:").startswith("SortMergeJoin")
