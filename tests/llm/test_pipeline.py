"""The stages of the corpus pipeline in a row."""

from __future__ import annotations

import corpus_pipeline
from flowlab.sources.tables import read_table


def test_stages_keep_the_columns(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    kept, counts = docs, []
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, small_dir)
        counts.append(kept.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns
    assert docs.count() > counts[0] > counts[1] >= counts[2] > 0 and counts[3] == counts[4] > 0
    assert {"doc_id", "text", "shard", "slot"} <= set(kept.columns)
