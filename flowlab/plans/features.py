"""Jobs that fit, apply, save and reload feature transforms on prepared tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators.features import (
    KMeansModel,
    PcaModel,
    StandardScalerModel,
    feature_columns,
    quantile_boundaries,
)
from flowlab.session import scratch_dir
from flowlab.sources.tables import read_table

PREPARED_META = ("row_id", "binary_label", "split")
COMPONENTS = [f"pc{i}" for i in range(1, 21)]


def _prepared(spark, tables_dir):
    df = read_table(spark, tables_dir, "prepared_flows")
    return df, feature_columns(df, PREPARED_META)


def standardize_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """pc1..pc20 of reduced_binary standardized (population sd); the fitted scaler is saved."""
    df = read_table(spark, tables_dir, "reduced_binary")
    model = StandardScalerModel.fit(df, COMPONENTS)
    model.save(spark, f"{out_dir or scratch_dir(spark, 'scaler')}/scaler")
    scaled = model.transform(df.select("row_id", *COMPONENTS))
    return scaled.unpivot("row_id", COMPONENTS, "feature", "value")


def kmeans_cluster_feature(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Cluster number (k-means, k = 10, seed 42) of every reduced_multiclass row; centroids saved."""
    df = read_table(spark, tables_dir, "reduced_multiclass")
    model = KMeansModel.fit(df, COMPONENTS, k)
    model.save(spark, f"{out_dir or scratch_dir(spark, 'kmeans')}/kmeans")
    return model.transform(df.select("row_id", *COMPONENTS)).select("row_id", "cluster")


def pca_projection(spark: SparkSession, tables_dir: str, k: int = 20, out_dir: str | None = None) -> DataFrame:
    """Every prepared_flows row projected onto its top principal components (long format)."""
    df, feats = _prepared(spark, tables_dir)
    model = PcaModel.fit(df, feats, k)
    model.save(spark, f"{out_dir or scratch_dir(spark, 'pca')}/pca")
    proj = model.project(df, keep=["row_id"])
    return proj.select("row_id", F.posexplode("_proj").alias("pos", "value")) \
        .select("row_id", (F.col("pos") + 1).cast("int").alias("component"), "value")


def pca_explained_variance(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Share of total variance of each of the first k components, and the running total."""
    df, feats = _prepared(spark, tables_dir)
    ratio = PcaModel.fit(df, feats, k).explained_variance_ratio()
    cum = np.cumsum(ratio)
    rows = [(j + 1, float(ratio[j]), float(cum[j])) for j in range(len(ratio))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def pca_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two principal components of each reduced_multiclass row, with its class."""
    df = read_table(spark, tables_dir, "reduced_multiclass")
    model = PcaModel.fit(df, COMPONENTS, 2)
    proj = model.project(df, keep=["row_id", "multiclass_label"])
    return proj.select("row_id", F.col("_proj")[0].alias("x"), F.col("_proj")[1].alias("y"),
                       F.col("multiclass_label").cast("int").alias("class_id"))


def top_pca_loadings(spark: SparkSession, tables_dir: str, k: int = 20, top: int = 12) -> DataFrame:
    """For each component, the features with the largest absolute loadings, sign kept."""
    df, feats = _prepared(spark, tables_dir)
    comp = PcaModel.fit(df, feats, k).components
    rows = []
    for j in range(comp.shape[1]):
        order = sorted(range(len(feats)), key=lambda i: (-abs(comp[i, j]), i))[: min(top, len(feats))]
        rows += [(j + 1, r + 1, feats[i], float(comp[i, j])) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "component int, rank int, feature string, loading double")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prepared row's features gathered in column order into one array."""
    df, feats = _prepared(spark, tables_dir)
    return df.select("row_id", F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
                     "binary_label", "split")


def feature_quantile_bins(spark: SparkSession, tables_dir: str, bins: int = 256) -> DataFrame:
    """255 approximate quantile boundaries per prepared feature, for histogram tree learning."""
    df, feats = _prepared(spark, tables_dir)
    return quantile_boundaries(df, feats, bins)


def save_fitted_transforms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a scaler, k-means (k = 6) and a 20-component projection; save, reload and
    check that the reloaded transforms give identical output on every row."""
    df, feats = _prepared(spark, tables_dir)
    out_dir = out_dir or scratch_dir(spark, "fitted-transforms")
    scaler = StandardScalerModel.fit(df, feats)
    kmeans = KMeansModel.fit(df, feats, 6)
    pca = PcaModel.fit(df, feats, 20)
    scaler.save(spark, f"{out_dir}/scaler")
    kmeans.save(spark, f"{out_dir}/kmeans")
    pca.save(spark, f"{out_dir}/pca")
    loaded = {
        "scaler": StandardScalerModel.load(spark, f"{out_dir}/scaler"),
        "kmeans": KMeansModel.load(spark, f"{out_dir}/kmeans"),
        "pca": PcaModel.load(spark, f"{out_dir}/pca"),
    }
    base = df.select("row_id", *feats)

    def outputs(name, model):
        if name == "scaler":
            return model.transform(base).select("row_id", F.array(*feats).alias("out"))
        if name == "kmeans":
            return model.transform(base).select("row_id", F.array(F.col("cluster").cast("double")).alias("out"))
        return model.project(base, keep=["row_id"]).select("row_id", F.col("_proj").alias("out"))

    parts = []
    for name, model in (("scaler", scaler), ("kmeans", kmeans), ("pca", pca)):
        a = outputs(name, model).withColumnRenamed("out", "a")
        b = outputs(name, loaded[name]).withColumnRenamed("out", "b")
        parts.append(a.join(b, "row_id", "full")
                     .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("diff"))
                     .select(F.lit(name).alias("transform"), "rows", (F.col("diff") == 0).alias("identical")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

# Reference SQL (DuckDB) for the fully determined jobs above.

STANDARDIZE_FEATURES_SQL = """
WITH u AS (UNPIVOT (SELECT row_id, COLUMNS('^pc[0-9]+$') FROM reduced_binary)
           ON COLUMNS('^pc[0-9]+$') INTO NAME feature VALUE x)
SELECT row_id, feature,
       CASE WHEN stddev_pop(x) OVER w > 0 THEN (x - avg(x) OVER w) / stddev_pop(x) OVER w ELSE 0.0 END AS value
FROM u WINDOW w AS (PARTITION BY feature)
"""

ASSEMBLE_FEATURES_SQL = """
WITH u AS (UNPIVOT (SELECT row_id, CAST(COLUMNS(* EXCLUDE (row_id, binary_label, split)) AS DOUBLE) FROM prepared_flows)
           ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE x),
o AS (SELECT column_name AS feature, column_index FROM duckdb_columns() WHERE table_name = 'prepared_flows')
SELECT p.row_id, f.features, p.binary_label, p.split
FROM prepared_flows p
JOIN (SELECT row_id, list(x ORDER BY column_index) AS features FROM u JOIN o USING (feature) GROUP BY row_id) f
  USING (row_id)
"""
