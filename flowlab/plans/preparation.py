"""End-to-end preparation of training sets from raw flow records, and split writing.

* ``prepare_binary``: clean, draw n benign and n attack rows, standardize, split
  80/20 by class, write train/test/full tables, feature manifest and scaler.
* ``prepare_multiclass``: clean, drop benign rows, draw total // K rows per
  class, encode classes, standardize, split 80/20 by class, write tables,
  class mapping, manifest and scaler.
* ``prepare_reduced``: from all clean, deduplicated rows, reduce benign to 1.2x
  attacks, standardize the numeric columns, then per target oversample
  (binary) or cap (multiclass), append a k-means cluster, project to 20
  principal components and split 80/20; everything fitted is saved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.text import normalize_label
from flowlab.operators import clean as C
from flowlab.operators import labels as L
from flowlab.operators import sampling as S
from flowlab.operators import splitting as SP
from flowlab.operators.ordering import seeded_rank
from flowlab.operators.features import KMeansModel, PcaModel, StandardScalerModel
from flowlab.session import checkpoint_root, scratch_dir, sql_conf
from flowlab.sources.tables import read_table

# Rows per side drawn by the binary preparation.
BINARY_N = 5_000
# Total rows of the multiclass preparation (split evenly over the classes).
MULTI_TOTAL = 20_000
# Largest class kept by the reduced multiclass set.
REDUCED_CAP = 60_000


def write_prepared(df: DataFrame, out_dir: str, label: str, features: Sequence[str],
                   extra: Sequence[str] = ()) -> None:
    """Write the full table and the train/test tables (partitioned by split), features
    in order and the label last."""
    cols = [*extra, *features]
    df.select(*cols, "split", label).write.mode("overwrite").parquet(f"{out_dir}/full")
    df.select(*cols, label, "split").write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/splits")


def write_manifest(spark: SparkSession, features: Sequence[str], path: str) -> None:
    spark.createDataFrame([(i + 1, c) for i, c in enumerate(features)], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def split_and_scale(df: DataFrame, label: str, keys: Sequence[str], measures: Sequence[str],
                    fit_on: str = "all") -> tuple[DataFrame, StandardScalerModel]:
    """Number the rows (``row_id`` from 1), hold out a stratified 20% as test, and standardize.

    ``fit_on`` says which rows give means and deviations: ``all``, or ``train`` to keep the test
    rows out of everything that is fitted. ``keys`` tell rows apart; equal rows are interchangeable.
    """
    if fit_on not in ("all", "train"):
        raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
    numbered = seeded_rank(df, [], keys, S.SEED, "row", out="row_id").checkpoint(eager=True)
    split = SP.split_stratified(numbered, label, ["row_id"], 0.2).persist()
    scaler = StandardScalerModel.fit(split.where(F.col("split") == "train") if fit_on == "train" else split, measures)
    return scaler.transform(split), scaler


def prepare_binary(spark: SparkSession, tables_dir: str, n: int = BINARY_N, out_dir: str | None = None,
                   fit_on: str = "all") -> DataFrame:
    """Balanced, standardized, stratified binary set; returns rows per split and label.

    The ``full`` table can be given to the binary training jobs."""
    checkpoint_root(spark)
    flows = read_table(spark, tables_dir, "flow_records")
    measures = C.measure_columns(flows)
    clean = C.clean_rows(flows).withColumn("binary_label", L.binary_label("label"))
    keys = ["capture_file", "label", *measures]
    drawn = S.balance_binary(clean, n, "binary_label", keys=keys)
    split, scaler = split_and_scale(drawn, "binary_label", keys, measures, fit_on)
    out = out_dir or scratch_dir(spark, "prepared-binary")
    write_prepared(split, out, "binary_label", [*measures, "row_id"])
    write_manifest(spark, measures, f"{out}/feature_manifest")
    scaler.save(spark, f"{out}/scaler")
    return spark.read.parquet(f"{out}/full").groupBy("split", "binary_label").agg(F.count(F.lit(1)).alias("rows"))


def prepare_multiclass(spark: SparkSession, tables_dir: str, total: int = MULTI_TOTAL,
                       out_dir: str | None = None, fit_on: str = "all") -> DataFrame:
    """Balanced attack-only set with encoded classes; returns rows per split and class."""
    checkpoint_root(spark)
    flows = read_table(spark, tables_dir, "flow_records")
    measures = C.measure_columns(flows)
    clean = C.clean_rows(flows).where(F.col("label") != L.BENIGN)
    dictionary = L.class_dictionary(clean.select("label")).persist()
    keys = ["capture_file", "label", *measures]
    drawn = S.balance_classes(clean, "label", total, keys)
    drawn = L.encode_labels(drawn, dictionary, "label")
    split, scaler = split_and_scale(drawn, "class_id", ["class_id", "draw_no"], measures, fit_on)
    out = out_dir or scratch_dir(spark, "prepared-multiclass")
    write_prepared(split, out, "class_id", [*measures, "row_id"])
    write_manifest(spark, measures, f"{out}/feature_manifest")
    dictionary.coalesce(1).write.mode("overwrite").parquet(f"{out}/class_mapping")
    scaler.save(spark, f"{out}/scaler")
    full = spark.read.parquet(f"{out}/full")
    counts = full.groupBy("split", "class_id").agg(F.count(F.lit(1)).alias("rows"))
    return L.decode_labels(counts, spark.read.parquet(f"{out}/class_mapping"), "class_id") \
        .select("split", "class_id", "class_name", "rows")


def prepare_reduced(spark: SparkSession, tables_dir: str, out_dir: str | None = None, components: int = 20,
                    cap: int = REDUCED_CAP) -> DataFrame:
    """Reduced binary and multiclass sets (20 components); returns rows per set, split and label.

    The plan filters and aliases every column; Catalyst's constraint propagation
    grows combinatorially on such plans, so it is switched off for this job.
    """
    with sql_conf(spark, "spark.sql.constraintPropagation.enabled", "false"):
        return _prepare_reduced(spark, tables_dir, out_dir, components, cap)


def complete_flows(flows: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Distinct rows in which every column is present and finite, identifiers too, with trimmed labels.

    Also returns the columns other than the label, and those of them that are numeric throughout.
    """
    cols = [c for c in flows.columns if c != "label"]
    texts = C.text_columns(flows)
    # Every column but the label must be present and finite (identifiers too);
    # text columns that are not fully numeric are not features.
    bad = flows.agg(*[F.count_if(F.col(c).isNotNull() & C.parsed_measure(flows, c).isNull()).alias(c)
                      for c in cols if c in texts]).first().asDict() if texts else {}
    features = [c for c in cols if c not in texts or bad.get(c, 1) == 0]
    parsed = flows.select(*[C.finite_or_null(C.parsed_measure(flows, c)).alias(c) if c in features else F.col(c)
                            for c in cols], F.col("label"))
    clean = parsed.na.drop("any").dropDuplicates()
    clean = clean.withColumn("label", normalize_label(F.col("label"))).checkpoint(eager=True)
    return clean, cols, features


def _prepare_reduced(spark, tables_dir, out_dir, components, cap):
    checkpoint_root(spark)
    clean, cols, features = complete_flows(read_table(spark, tables_dir, "flow_records"))
    dictionary = L.class_dictionary(clean.select("label")).persist()
    clean = L.encode_labels(clean, dictionary, "label")
    clean = clean.withColumn("binary_label", L.binary_label("label", case_sensitive=False))
    kept = S.downsample_majority(clean, "binary_label", 1.2, keys=cols + ["label"])
    scaler = StandardScalerModel.fit(kept, features)
    # Both targets reuse this table: checkpoint it to the shared folder, which also
    # cuts the long plan before the per-target steps.
    scaled = scaler.transform(kept).select(*cols, "label", "class_id", "binary_label")
    scaled = scaled.checkpoint(eager=True)
    out = out_dir or scratch_dir(spark, "prepared-reduced")
    scaler.save(spark, f"{out}/scaler")
    write_manifest(spark, features, f"{out}/feature_manifest")
    dictionary.coalesce(1).write.mode("overwrite").parquet(f"{out}/class_mapping")
    keys = cols + ["label"]
    results = []
    for target, k in (("binary", 6), ("multiclass", 10)):
        if target == "binary":
            part = S.oversample_minority(scaled, "binary_label", keys=keys)
            label, rank_keys = "binary_label", keys + ["copy_no"]
        else:
            part = S.cap_per_class(scaled, "class_id", cap, keys=keys)
            label, rank_keys = "class_id", keys
        part = part.persist()
        km = KMeansModel.fit(part, features, k)
        clustered = km.transform(part, out="cluster")
        inputs = [*features, "cluster"]
        pca = PcaModel.fit(clustered, inputs, components)
        reduced = pca.transform(clustered, keep=[*rank_keys, label])
        reduced = SP.split_random(reduced, rank_keys, 0.2)
        pcs = [f"pc{j + 1}" for j in range(pca.k)]
        reduced.select(*pcs, label, "split").write.mode("overwrite").parquet(f"{out}/{target}")
        km.save(spark, f"{out}/{target}_kmeans")
        pca.save(spark, f"{out}/{target}_pca")
        written = spark.read.parquet(f"{out}/{target}")
        results.append(written.groupBy("split", F.col(label).cast("int").alias("label"))
                       .agg(F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit(target)))
        part.unpersist()
    return results[0].unionByName(results[1]).select("dataset", "split", "label", "rows")


def write_splits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write prepared_flows as full and per-split tables (label last), read each back
    and compare it with its source rows as a multiset."""
    df = read_table(spark, tables_dir, "prepared_flows")
    feats = [c for c in df.columns if c not in ("row_id", "binary_label", "split")]
    out = out_dir or scratch_dir(spark, "splits")
    write_prepared(df, out, "binary_label", feats, extra=["row_id"])
    cols = ["row_id", *feats, "binary_label"]
    checks = []
    for name in ("train", "test", "full"):
        if name == "full":
            src = df.select(*cols, "split")
            back = spark.read.parquet(f"{out}/full")
            ordered = back.columns[-1] == "binary_label"
            back = back.select(*cols, "split")
        else:
            src = df.where(F.col("split") == name).select(*cols)
            back = spark.read.parquet(f"{out}/splits/split={name}")
            ordered = back.columns[-1] == "binary_label"
            back = back.select(*cols)
        n_src, n_back = src.count(), back.count()
        # Equal sizes and nothing of the source missing from the copy (as multisets)
        # mean the two are equal; one anti-join shuffle instead of two.
        same = n_src == n_back and src.exceptAll(back).isEmpty()
        checks.append((name, n_src, n_back, same and ordered))
    return spark.createDataFrame(checks, "table_name string, rows_source bigint, rows_read bigint, equal boolean")
