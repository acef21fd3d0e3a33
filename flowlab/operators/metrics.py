"""Evaluation of scored rows: counts, per-class metrics, ROC and precision-recall.

Every operator takes a scored DataFrame and the grouping columns (for example
model and split), whatever model produced the scores. Aggregations reduce rows
to counts per (group, label, prediction) or per (group, score) before anything
else, so the later steps work on small tables. Running sums along the score
order use the bucketed running index over score ranges of about equal size, so a
group with billions of distinct scores is not sorted by one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.operators.joins import join_null_safe, sized_broadcast
from flowlab.operators.ordering import running_index

# Score ranges for running sums along the score order.
SCORE_RANGES = 4096


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def accuracy(df: DataFrame, group: Sequence[str], label: str, prediction: str) -> DataFrame:
    """rows, correct and accuracy per group."""
    return (df.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col(label) == F.col(prediction)).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def binary_counts(df: DataFrame, group: Sequence[str], label: str, prediction: str) -> DataFrame:
    """tp, fp, fn, tn and precision, recall, F1 of class 1 per group (0 for 0/0)."""
    y, p = F.col(label), F.col(prediction)
    c = df.groupBy(*group).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"), F.count_if((p == 1) & (y != 1)).alias("fp"),
        F.count_if((p != 1) & (y == 1)).alias("fn"), F.count_if((p != 1) & (y != 1)).alias("tn"))
    prec = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    c = c.withColumn("precision", prec).withColumn("recall", rec)
    return c.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def pair_counts(df: DataFrame, group: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Rows per (group, actual, predicted): at most groups x K x K rows."""
    return df.groupBy(*group, F.col(label).alias("actual"), F.col(prediction).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def class_stats(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group and class (classes that occur as actual or predicted there):
    tp, actual and predicted rows, precision, recall and F1 (0 for 0/0)."""
    recs = F.array(
        F.struct(F.col("actual").alias("class_id"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0).alias("tp"),
                 F.col("rows").alias("actual_rows"), F.lit(0).cast("long").alias("predicted_rows")),
        F.struct(F.col("predicted").alias("class_id"), F.lit(0).cast("long").alias("tp"),
                 F.lit(0).cast("long").alias("actual_rows"), F.col("rows").alias("predicted_rows")),
    )
    s = (pairs.select(*group, F.explode(recs).alias("r")).select(*group, "r.*")
         .groupBy(*group, "class_id")
         .agg(F.sum("tp").alias("tp"), F.sum("actual_rows").alias("actual_rows"),
              F.sum("predicted_rows").alias("predicted_rows")))
    s = s.withColumn("precision", _ratio(F.col("tp"), F.col("predicted_rows")))
    s = s.withColumn("recall", _ratio(F.col("tp"), F.col("actual_rows")))
    return s.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))


def macro_metrics(df: DataFrame, group: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Macro precision, recall, F1 and support-weighted F1 per group."""
    s = class_stats(pair_counts(df, group, label, prediction), group)
    return s.groupBy(*group).agg(
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("actual_rows")) / F.sum("actual_rows")).alias("weighted_f1"))


def confusion_matrix(df: DataFrame, group: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Dense matrix per group: every (actual, predicted) pair of the group's classes,
    zero cells included. The grid joins each group's class list with itself."""
    pairs = pair_counts(df, group, label, prediction).persist()
    classes = class_stats(pairs, group).select(*group, "class_id")
    grid = join_null_safe(classes.withColumnRenamed("class_id", "actual"),
                          classes.withColumnRenamed("class_id", "predicted"), group)
    out = join_null_safe(grid, pairs, [*group, "actual", "predicted"], "left")
    return out.fillna(0, subset=["rows"]).select(*group, "actual", "predicted", "rows")


def classification_report(df: DataFrame, group: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Per-class rows (named by the class code), then 'accuracy', 'macro avg' and
    'weighted avg', per group; unrounded."""
    s = class_stats(pair_counts(df, group, label, prediction), group).persist()
    per_class = s.select(*group, F.col("class_id").cast("string").alias("row_name"), "precision", "recall",
                         "f1", F.col("actual_rows").alias("support"), F.lit(0).alias("_order"),
                         F.col("class_id").cast("long").alias("_code"))
    tot = s.groupBy(*group).agg(
        F.sum("tp").alias("tp"), F.sum("actual_rows").alias("n"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("actual_rows")).alias("wp"),
        F.sum(F.col("recall") * F.col("actual_rows")).alias("wr"),
        F.sum(F.col("f1") * F.col("actual_rows")).alias("wf"))
    names = ["row_name", "precision", "recall", "f1", "support", "_order"]

    def rec(*vals):
        return F.struct(*[v.alias(n) for v, n in zip(vals, names)])

    none = F.lit(None).cast("double")
    n = F.col("n")
    summary = tot.select(*group, F.explode(F.array(
        rec(F.lit("accuracy"), none, none, F.col("tp") / n, n, F.lit(1)),
        rec(F.lit("macro avg"), F.col("mp"), F.col("mr"), F.col("mf"), n, F.lit(2)),
        rec(F.lit("weighted avg"), F.col("wp") / n, F.col("wr") / n, F.col("wf") / n, n, F.lit(3)),
    )).alias("r")).select(*group, "r.*").withColumn("_code", F.lit(None).cast("long"))
    return per_class.unionByName(summary)


def _score_table(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per (group, distinct score): ties form one threshold.

    ``_range`` numbers score ranges cut at quantiles of the distinct scores, so scores that
    crowd near one value still spread over many ranges.
    """
    y = F.col(label)
    table = df.groupBy(*group, F.col(score).alias("score")).agg(
        F.count_if(y == 1).cast("double").alias("pos"), F.count_if(y != 1).cast("double").alias("neg")).persist()
    shares = [i / SCORE_RANGES for i in range(1, SCORE_RANGES)]
    cuts = sorted(set(table.approxQuantile("score", shares, 0.5 / SCORE_RANGES))) or [0.0]
    return Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="score", outputCol="_range",
                      handleInvalid="keep").transform(table)


def _descending(d: DataFrame, group: Sequence[str], sums=(), nexts=()) -> DataFrame:
    """Running index and sums in descending score order."""
    return running_index(
        d, group, order=[F.col("score").desc()], first_key=-F.col("score"),
        bucket=-F.col("_range"), sums=sums, nexts=nexts)


def _totals(d: DataFrame, group: Sequence[str]) -> DataFrame:
    """Positives, negatives and distinct scores per group of a score table."""
    return d.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count(F.lit(1)).alias("_last"))


def auc(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """Trapezoid ROC area per group (ties count half); null without both labels.
    Adds ``positives`` and ``negatives``."""
    d = _descending(_score_table(df, group, label, score), group, sums=["pos"])
    part = d.groupBy(*group).agg(
        F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") / 2)).alias("area"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    a = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("area") / (F.col("P") * F.col("N")))
    return part.select(*group, F.col("P").cast("long").alias("positives"),
                       F.col("N").cast("long").alias("negatives"), a.alias("auc"))


def roc_curve(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """ROC points per group: the origin, then one per distinct score (descending),
    with interior points dropped when their step equals the next step."""
    table = _score_table(df, group, label, score)
    d = _descending(table, group, sums=["pos", "neg"], nexts=["pos", "neg"])
    d = join_null_safe(d, sized_broadcast(_totals(table, group)), group)
    keep = (F.col("_idx") == 1) | (F.col("_idx") == F.col("_last")) | \
        (F.col("pos") != F.col("pos_next")) | (F.col("neg") != F.col("neg_next"))
    kept = d.where(keep)
    kept = _descending(kept.drop("_idx"), group)
    pts = kept.select(
        *group, F.col("_idx").cast("int").alias("point_no"), F.col("score").alias("threshold"),
        F.when(F.col("N") > 0, F.col("neg_cum") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("pos_cum") / F.col("P")).alias("tpr"))
    origin = df.select(*group).distinct().select(
        *group, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def pr_curve(df: DataFrame, group: Sequence[str], label: str, score: str) -> DataFrame:
    """Precision-recall points per group: (recall 0, precision 1) first, then one per
    distinct score in descending order; none dropped."""
    table = _score_table(df, group, label, score)
    d = _descending(table, group, sums=["pos", "neg"])
    d = join_null_safe(d, sized_broadcast(_totals(table, group)), group)
    pts = d.select(
        *group, F.col("_idx").cast("int").alias("point_no"), F.col("score").alias("threshold"),
        (F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("pos_cum") / F.col("P")).otherwise(F.lit(1.0)).alias("recall"))
    origin = df.select(*group).distinct().select(
        *group, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return origin.unionByName(pts)


def binarize(df: DataFrame, label: str, probabilities: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per class position of ``probabilities``: class_id, is_class (label == position)
    and the probability at that position."""
    return df.select(*keep, F.col(label).alias("_y"), F.posexplode(probabilities).alias("class_id", "probability")) \
        .select(*keep, F.col("class_id").cast("int").alias("class_id"),
                (F.col("_y") == F.col("class_id")).cast("int").alias("is_class"), "probability")
