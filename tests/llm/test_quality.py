"""The classifier on held-out labels and on odd rows."""

from __future__ import annotations

import numpy as np

from flowlab.llm import quality
from flowlab.sources.tables import read_table


def test_held_out_accuracy(spark, sf_dir):
    scored = quality.score_quality(spark, sf_dir).join(read_table(spark, sf_dir, "labels"), "doc_id").where("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) >= 0.9


def test_trees_learn_an_interaction():
    x = np.random.default_rng(3).random((4000, 3)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = quality.fit_boosted_trees(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_odd_rows_and_missing_labels(spark, odd_docs, docs, workspace):
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.keep_good(odd_docs, none, workspace)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()  # nothing learned, nothing dropped
    assert quality.keep_good(docs([]), none, workspace).count() == 0
