"""Turn raw documents into sharded training text, one stage after another.

Low-quality documents go first, then near duplicates and documents that hold benchmark items; the
rest is mixed to the sources' target shares in training order and placed into shards. Each stage
takes the documents its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlab.llm.contamination import drop_contaminated
from flowlab.llm.mixing import mix_documents
from flowlab.llm.near_duplicates import keep_one_of_each
from flowlab.llm.quality import keep_good
from flowlab.llm.sharding import document_dimensions, document_size, hilbert_shards
from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels table, accepts."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"), Workspace(spark, "quality"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that is linked by 80 percent of equal five-word runs."""
    return keep_one_of_each(docs, Workspace(spark, "near-duplicates"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their targets, in training order."""
    return mix_documents(docs, Workspace(spark, "mix"))


def place_in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their ``shard`` and their ``slot`` in it."""
    return hilbert_shards(docs, document_dimensions(), document_size(), 16, "doc_id", Workspace(spark, "shards"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_items", drop_benchmark_items),
    ("mix", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, saving each stage's result before the next reads it."""
    workspace = Workspace(spark, "corpus")
    docs, last = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, tables_dir), name)
        if last:
            workspace.remove(last)
        last = name
    return docs
