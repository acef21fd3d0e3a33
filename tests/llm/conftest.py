"""Small document tables with odd rows, made up for these tests."""

from __future__ import annotations

import pytest

from flowlab.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string, label int, part int, word string"


def rows_of(texts, sources=("a",)):
    return [(i, t, "en", sources[i % len(sources)], len(t or ""), 7, "mine", 0, 1, "w") for i, t in enumerate(texts)]


@pytest.fixture
def docs(spark):
    """Builds documents with extra columns whose names operators might use themselves."""
    return lambda texts, **k: spark.createDataFrame(rows_of(texts, **k), SCHEMA)


@pytest.fixture
def odd_docs(spark):
    """Null ids, texts and sources, empty and blank texts, repeated rows, one long text."""
    plain = "the quick brown fox jumps over the lazy dog near the old river bank today"
    rows = rows_of([plain, plain, None, "", " \n\t ", "word", "Émile a dit: ça va? 日本語 テキスト", "long " * 30_000])
    rows += [rows[0], (None, plain, None, None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "test")
