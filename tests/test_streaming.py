"""Streaming jobs survive stops and restarts: every file counted exactly once."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flowlab.functions.text import normalize_label
from flowlab.streaming import counts


def _chunks(sf_dir, folder, parts):
    t = pq.read_table(f"{sf_dir}/flow_records.parquet")
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def test_label_counts_restart(spark, sf_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    out = str(tmp_path / "out")
    t = pq.read_table(f"{sf_dir}/flow_records.parquet")
    step = -(-t.num_rows // 4)
    pq.write_table(t.slice(0, step), f"{src}/part-000.parquet")
    pq.write_table(t.slice(step, step), f"{src}/part-001.parquet")
    counts.run_label_counts(spark, str(src), "*.parquet", out, max_files=1)
    pq.write_table(t.slice(2 * step, step), f"{src}/part-002.parquet")
    pq.write_table(t.slice(3 * step, step), f"{src}/part-003.parquet")
    counts.run_label_counts(spark, str(src), "*.parquet", out, max_files=1)
    counts.run_label_counts(spark, str(src), "*.parquet", out)
    got = {r["label"]: r["rows"] for r in spark.read.parquet(f"{out}/counts").collect()}
    exp = {r["label"]: r["rows"] for r in spark.read.parquet(f"{sf_dir}/flow_records.parquet")
           .groupBy(normalize_label("label", None).alias("label")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    assert got == exp


def test_label_counts_read_a_file_and_a_folder(spark, small_dir, tmp_path):
    """A table may be one Parquet file or a folder of parts."""
    flows = spark.read.parquet(f"{small_dir}/flow_records.parquet")
    flows.repartition(3).write.parquet(f"{tmp_path}/flow_records.parquet")
    one = counts.stream_class_counts(spark, small_dir).collect()
    assert sum(r["rows"] for r in one) == flows.count()
    assert sorted(map(str, one)) == sorted(map(str, counts.stream_class_counts(spark, str(tmp_path)).collect()))
