"""Jobs that rebalance, shuffle and split prepared tables with exact, seeded sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import clean as C
from flowlab.operators import labels as L
from flowlab.operators import sampling as S
from flowlab.operators import splitting as SP
from flowlab.sources.tables import read_table

# Rows per side drawn by the balancing job, which fails when a side is short.
BALANCE_N = 5_000
# Total draws of the class balancer (split evenly over the K classes).
BALANCE_TOTAL = 20_000
# Largest class size kept by the class cap.
CLASS_CAP = 60_000


def balance_binary(spark: SparkSession, tables_dir: str, n: int = BALANCE_N) -> DataFrame:
    """Exactly ``n`` benign and ``n`` attack rows of prepared_flows, without replacement."""
    df = read_table(spark, tables_dir, "prepared_flows").select("row_id", "binary_label")
    return S.balance_binary(df, n, "binary_label", keys=["row_id"])


def balance_classes(spark: SparkSession, tables_dir: str, total: int = BALANCE_TOTAL) -> DataFrame:
    """``total // K`` draws per class of reduced_multiclass; small classes with replacement."""
    df = read_table(spark, tables_dir, "reduced_multiclass") \
        .select("row_id", F.col("multiclass_label").cast("int").alias("class_id"))
    out = S.balance_classes(df, "class_id", total, ["row_id"])
    return out.select("class_id", F.col("draw_no").cast("int").alias("draw_no"), "row_id")


def downsample_benign(spark: SparkSession, tables_dir: str, ratio: float = 1.2) -> DataFrame:
    """Clean flows: keep every attack and ``floor(ratio * attacks)`` benign rows (case-insensitive benign)."""
    flows = C.clean_rows(read_table(spark, tables_dir, "flow_records"))
    flows = flows.withColumn("binary_label", L.binary_label("label", case_sensitive=False))
    before = flows.groupBy("binary_label").agg(F.count(F.lit(1)).alias("rows_before"))
    kept = S.downsample_majority(flows, "binary_label", ratio)
    after = kept.groupBy("binary_label").agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, "binary_label", "left").fillna(0, subset=["rows_after"]) \
        .select("binary_label", "rows_before", "rows_after")


def oversample_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """reduced_binary oversampled with replacement until every class matches the largest."""
    df = read_table(spark, tables_dir, "reduced_binary")
    before = df.groupBy("binary_label").agg(F.count(F.lit(1)).alias("rows_before"))
    out = S.oversample_minority(df, "binary_label", keys=["row_id"])
    after = out.groupBy("binary_label").agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, "binary_label").select(
        "binary_label", "rows_before", "rows_after", (F.col("rows_after") - F.col("rows_before")).alias("added"))


def cap_per_class(spark: SparkSession, tables_dir: str, cap: int = CLASS_CAP) -> DataFrame:
    """reduced_multiclass with at most ``cap`` rows per class."""
    df = read_table(spark, tables_dir, "reduced_multiclass") \
        .withColumn("class_id", F.col("multiclass_label").cast("int"))
    before = df.groupBy("class_id").agg(F.count(F.lit(1)).alias("rows_before"))
    out = S.cap_per_class(df, "class_id", cap, keys=["row_id"])
    after = out.groupBy("class_id").agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, "class_id").select("class_id", "rows_before", "rows_after")


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared_flows row with its place in a seeded permutation."""
    df = read_table(spark, tables_dir, "prepared_flows").select("row_id")
    return S.shuffle_rows(df, ["row_id"]).select("row_id", F.col("position").cast("long"))


def split_stratified(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """prepared_flows re-split 80/20 with exact per-class test quotas."""
    df = read_table(spark, tables_dir, "prepared_flows").select("row_id", "binary_label")
    return SP.split_stratified(df, "binary_label", ["row_id"], fraction)


def split_random(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """reduced_binary split with exactly ceil(0.2 n) test rows, regardless of class."""
    df = read_table(spark, tables_dir, "reduced_binary").select("row_id")
    return SP.split_random(df, ["row_id"], fraction)


def split_validation(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """A stratified 20% of prepared_flows' train rows relabelled 'validation'."""
    df = read_table(spark, tables_dir, "prepared_flows").select("row_id", "binary_label", "split")
    return SP.split_validation(df, "binary_label", ["row_id"], fraction)


def split_keeping_copies(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """reduced_binary split 80/20 by class, with all copies of an oversampled row on the same side."""
    df = read_table(spark, tables_dir, "reduced_binary")
    features = [c for c in df.columns if c not in ("row_id", "binary_label")]
    return SP.split_keeping_copies(df, features, "binary_label", fraction).select("row_id", "copies", "split")
