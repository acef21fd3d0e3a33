"""Running counts of flow records per label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.text import normalize_label
from flowlab.session import scratch_dir
from flowlab.sources.tables import table_path
from flowlab.streaming.sources import file_stream, run_until_caught_up


def label_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: rows per trimmed label (a missing label is its own group)."""
    return stream.groupBy(normalize_label(F.col("label"), None).alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def run_label_counts(spark: SparkSession, folder: str, glob: str, out_dir: str, max_files: int | None = None):
    """Bring the running counts in ``out_dir``/counts up to date with the files in ``folder``.

    The totals are kept in the query's state store; each batch overwrites the
    counts table with the complete totals, so a replayed batch is harmless.
    """
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    stream = file_stream(spark, folder, glob, schema, max_files=max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts")

    builder = label_counts(stream).writeStream.outputMode("complete").foreachBatch(write)
    return run_until_caught_up(builder, f"{out_dir}/_checkpoint")


def stream_class_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running rows per label of flow_records, read as a stream."""
    out_dir = out_dir or scratch_dir(spark, "label-counts")
    run_label_counts(spark, table_path(tables_dir, "flow_records"), "*", out_dir)
    return spark.read.parquet(f"{out_dir}/counts")
