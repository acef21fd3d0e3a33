"""Evaluation jobs against their reference SQL, and small hand-computed cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlab.operators import metrics as M
from flowlab.plans import evaluation as E
from tests.conftest import assert_matches_sql, assert_same_rows

CASES = [
    (E.accuracy_by_split, E.ACCURACY_BY_SPLIT_SQL),
    (E.binary_metrics, E.BINARY_METRICS_SQL),
    (E.macro_metrics, E.MACRO_METRICS_SQL),
    (E.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    (E.classification_report, E.CLASSIFICATION_REPORT_SQL),
    (E.roc_auc, E.ROC_AUC_SQL),
    (E.roc_curve, E.ROC_CURVE_SQL),
    (E.pr_curve, E.PR_CURVE_SQL),
    (E.roc_one_vs_rest, E.ROC_ONE_VS_REST_SQL),
    (E.roc_micro, E.ROC_MICRO_SQL),
    (E.pr_micro, E.PR_MICRO_SQL),
    (E.model_comparison, E.MODEL_COMPARISON_SQL),
    (E.model_summary, E.MODEL_SUMMARY_SQL),
    (E.binarize_labels, E.BINARIZE_LABELS_SQL),
    (E.distinct_classes, E.DISTINCT_CLASSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


def _tied(spark):
    # Made-up labels and scores with ties at 0.8.
    rows = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (0, 0.8), (1, 0.9)]
    return spark.createDataFrame([("m", "test", y, s) for y, s in rows],
                                 "model string, split string, y int, s double")


def test_tied_scores_auc_and_curve(spark):
    df = _tied(spark)
    a = M.auc(df, ["model", "split"], "y", "s").first()
    assert abs(a["auc"] - 13 / 18) < 1e-12
    pr = M.pr_curve(df, ["model", "split"], "y", "s").orderBy("point_no").collect()
    assert [r["threshold"] for r in pr] == [None, 0.9, 0.8, 0.4, 0.35, 0.1]
    # Cumulative tp 1 2 2 3 3 and fp 0 1 2 2 3 at thresholds .9 .8 .4 .35 .1.
    assert [round(r["precision"], 6) for r in pr[1:]] == [1.0, 0.666667, 0.5, 0.6, 0.5]
    roc = M.roc_curve(df, ["model", "split"], "y", "s").orderBy("point_no").collect()
    assert [(r["fpr"], r["tpr"]) for r in roc][0] == (0.0, 0.0)
    assert roc[-1]["fpr"] == 1.0 and roc[-1]["tpr"] == 1.0


def test_crowded_scores_spread_over_ranges(spark):
    # Made-up scores: nearly all within a millionth of 0, a few near 1.
    df = spark.range(20_000).select(
        F.when(F.col("id") < 19_990, F.col("id") * 5e-11).otherwise(1 - F.col("id") * 1e-6).alias("s"),
        (F.col("id") % 3 == 0).cast("int").alias("y"))
    fullest = M._score_table(df, [], "y", "s").groupBy("_range").count().agg(F.max("count")).first()[0]
    assert fullest <= 40
    rows = sorted(((r["s"], r["y"]) for r in df.collect()))
    wins, below = 0, 0
    for _, y in rows:
        wins, below = (wins + below, below) if y else (wins, below + 1)
    ones = len(rows) - below
    assert abs(M.auc(df, [], "y", "s").first()["auc"] - wins / (ones * below)) < 1e-12
    curve = M.pr_curve(df, [], "y", "s")
    assert curve.count() == 20_001 and curve.agg(F.max("recall")).first()[0] == 1.0


def test_class_never_predicted(spark):
    # Made-up labels and predictions; class 2 is never predicted.
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (2, 1)]
    df = spark.createDataFrame([("m", "s", y, p) for y, p in rows], "model string, split string, y int, p int")
    r = M.macro_metrics(df, ["model", "split"], "y", "p").first()
    assert round(r["macro_precision"], 6) == 0.5
    assert round(r["macro_recall"], 6) == 0.555556
    assert round(r["macro_f1"], 6) == 0.488889
    assert round(r["weighted_f1"], 6) == 0.622222


def test_confusion_counts_and_rates(spark):
    # Made-up confusion counts: 990 true negatives, 2 false negatives, 998 true positives.
    rows = [(0, 0)] * 990 + [(1, 0)] * 2 + [(1, 1)] * 998
    df = spark.createDataFrame([("m", "test", y, p) for y, p in rows], "model string, split string, y int, p int")
    r = M.binary_counts(df, ["model", "split"], "y", "p").first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (990, 0, 2, 998)
    assert round(r["precision"], 4) == 1.0 and round(r["recall"], 4) == 0.998
    assert round(r["f1"], 6) == 0.998999


def test_results_survive_repartition(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/binary_scores.parquet")
    a = M.auc(df, ["model", "split"], "binary_label", "score")
    b = M.auc(df.repartition(7, "row_id"), ["model", "split"], "binary_label", "score")
    assert_same_rows(a, [tuple(r) for r in b.collect()], a.columns)


def test_calibration_rises_with_score(spark, sf_dir):
    out = E.calibrate_scores(spark, sf_dir)
    scores = spark.read.parquet(f"{sf_dir}/binary_scores.parquet").where("model = 'kernel_svm'")
    joined = out.join(scores, "row_id").select("score", "calibrated").orderBy("score").collect()
    cal = [r["calibrated"] for r in joined]
    assert all(0 <= c <= 1 for c in cal)
    assert all(b >= a - 1e-12 for a, b in zip(cal, cal[1:]))


def test_written_report_reads_back_rounded(spark, sf_dir):
    back = E.write_classification_report(spark, sf_dir)
    exact = M.classification_report(
        spark.read.parquet(f"{sf_dir}/binary_scores.parquet").where("split = 'test'"),
        ["model"], "binary_label", "prediction")
    exp = exact.select("model", "row_name", F.bround("precision", 2).alias("precision"),
                       F.bround("recall", 2).alias("recall"), F.bround("f1", 2).alias("f1"), "support")
    assert_same_rows(back, [tuple(r) for r in exp.collect()], exp.columns)
