"""Jobs that evaluate stored predictions (tables ``binary_scores`` and ``class_scores``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.operators import metrics as M
from flowlab.session import scratch_dir
from flowlab.sources.tables import read_table

GROUP = ["model", "split"]


def _binary(spark, tables_dir):
    return read_table(spark, tables_dir, "binary_scores")


def _classes(spark, tables_dir):
    return read_table(spark, tables_dir, "class_scores")


def _pairs(spark, tables_dir) -> DataFrame:
    """Each class_scores row as 13 (row, class) pairs: is_class and probability."""
    return M.binarize(_classes(spark, tables_dir), "multiclass_label", "probabilities", keep=["row_id", *GROUP])


def accuracy_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct predictions per task, model and split."""
    b = M.accuracy(_binary(spark, tables_dir), GROUP, "binary_label", "prediction").withColumn("task", F.lit("binary"))
    m = M.accuracy(_classes(spark, tables_dir), GROUP, "multiclass_label", "prediction") \
        .withColumn("task", F.lit("multiclass"))
    return b.unionByName(m).select("task", *GROUP, "rows", "correct", "accuracy")


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the attack class per model and split."""
    return M.binary_counts(_binary(spark, tables_dir), GROUP, "binary_label", "prediction")


def macro_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro precision, recall, F1 and weighted F1 per multiclass model and split."""
    return M.macro_metrics(_classes(spark, tables_dir), GROUP, "multiclass_label", "prediction")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense confusion matrix per multiclass model and split."""
    return M.confusion_matrix(_classes(spark, tables_dir), GROUP, "multiclass_label", "prediction")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and summary report rows per multiclass model and split."""
    r = M.classification_report(_classes(spark, tables_dir), GROUP, "multiclass_label", "prediction")
    return r.select(*GROUP, "row_name", "precision", "recall", "f1", "support")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per binary model and split."""
    return M.roc_curve(_binary(spark, tables_dir), GROUP, "binary_label", "score")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC per binary model and split."""
    return M.auc(_binary(spark, tables_dir), GROUP, "binary_label", "score").select(*GROUP, "auc")


def roc_one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest ROC AUC for every class position of every multiclass model and split."""
    return M.auc(_pairs(spark, tables_dir), [*GROUP, "class_id"], "is_class", "probability") \
        .select(*GROUP, "class_id", "positives", "negatives", "auc")


def roc_micro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-averaged ROC AUC over all (row, class) pairs per model and split."""
    a = M.auc(_pairs(spark, tables_dir), GROUP, "is_class", "probability")
    return a.select(*GROUP, (F.col("positives") + F.col("negatives")).alias("pairs"), "auc")


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points per binary model and split."""
    return M.pr_curve(_binary(spark, tables_dir), GROUP, "binary_label", "score")


def pr_micro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-averaged precision-recall points over all (row, class) pairs."""
    return M.pr_curve(_pairs(spark, tables_dir), GROUP, "is_class", "probability")


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 indicator and probability per class position for every scored row."""
    return M.binarize(_classes(spark, tables_dir), "multiclass_label", "probabilities", keep=["row_id", "model"])


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per binary model: test size, train and test accuracy, test precision,
    recall, F1 and ROC AUC."""
    df = _binary(spark, tables_dir)
    acc = M.accuracy(df, ["model", "split"], "binary_label", "prediction")
    wide = acc.groupBy("model").agg(
        F.sum(F.when(F.col("split") == "test", F.col("rows"))).alias("test_rows"),
        F.max(F.when(F.col("split") == "train", F.col("accuracy"))).alias("train_accuracy"),
        F.max(F.when(F.col("split") == "test", F.col("accuracy"))).alias("test_accuracy"))
    test = df.where(F.col("split") == "test")
    counts = M.binary_counts(test, ["model"], "binary_label", "prediction").select("model", "precision", "recall", "f1")
    area = M.auc(test, ["model"], "binary_label", "score").select("model", F.col("auc").alias("roc_auc"))
    out = wide.join(counts, "model", "left").join(area, "model", "left")
    return out.select("model", F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
                      "train_accuracy", "test_accuracy", "precision", "recall", "f1", "roc_auc")


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per task and model over the stored scores: train and test rows, the
    number of classes seen (as label or prediction), test accuracy and test macro F1,
    to compare binary and multiclass models side by side."""
    parts = []
    for task, df, label in (("binary", _binary(spark, tables_dir), "binary_label"),
                            ("multiclass", _classes(spark, tables_dir), "multiclass_label")):
        sizes = df.groupBy("model").agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
            F.array_size(F.array_union(F.collect_set(label), F.collect_set("prediction"))).cast("int").alias("classes"))
        test = df.where(F.col("split") == "test")
        acc = M.accuracy(test, ["model"], label, "prediction").select("model", F.col("accuracy").alias("test_accuracy"))
        mac = M.macro_metrics(test, ["model"], label, "prediction").select("model", F.col("macro_f1").alias("test_macro_f1"))
        parts.append(sizes.join(acc, "model", "left").join(mac, "model", "left").withColumn("task", F.lit(task)))
    return parts[0].unionByName(parts[1]).select("task", "model", "train_rows", "test_rows", "classes",
                                                 "test_accuracy", "test_macro_f1")


def distinct_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct class codes of the reduced multiclass table, their order and count."""
    df = read_table(spark, tables_dir, "reduced_multiclass")
    per = df.groupBy(F.col("multiclass_label").cast("int").alias("class_id")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("class_id")
    return per.select("class_id", (F.row_number().over(w) - 1).cast("int").alias("position"),
                      F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("classes"), "rows")


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platt-calibrated probability for every kernel_svm row, fitted on train rows."""
    from flowlab.operators.calibration import fit_platt, apply_platt
    df = _binary(spark, tables_dir).where(F.col("model") == "kernel_svm")
    a, b = fit_platt(df.where(F.col("split") == "train"), "score", "binary_label")
    return df.select("row_id", apply_platt(F.col("score"), a, b).alias("calibrated"))


REPORT_HEADER = "{:>12} {:>9} {:>9} {:>9} {:>9}".format("", "precision", "recall", "f1-score", "support")


def write_report_text(report: DataFrame, path: str, group: Sequence[str] = ()) -> None:
    """Write classification-report rows as aligned text (figures rounded half to even
    to 2 places), one text file per value of ``group``."""
    group = list(group)

    def fig(c):
        return F.when(F.col(c).isNull(), F.lit("")).otherwise(F.format_string("%.2f", F.bround(F.col(c), 2)))

    line = F.format_string("%12s %9s %9s %9s %9d", F.col("row_name"), fig("precision"), fig("recall"),
                           fig("f1"), F.col("support"))
    text = report.select(*group, "_order", "_code", line.alias("value"))
    header = (report.select(*group).distinct() if group else report.limit(1).select()) \
        .select(*group, F.lit(-1).alias("_order"), F.lit(None).cast("long").alias("_code"),
                F.lit(REPORT_HEADER).alias("value"))
    lines = text.unionByName(header)
    lines = lines.repartition(*group) if group else lines.coalesce(1)
    writer = lines.sortWithinPartitions(*group, "_order", "_code").select(*group, "value").write.mode("overwrite")
    if group:
        writer = writer.partitionBy(*group)
    writer.text(path)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Figures of a written report back as a table (partition columns kept)."""
    back = spark.read.text(path).where(~F.col("value").contains("precision"))
    pat = r"^\s*(.*?)\s+(\d+\.\d+)?\s+(\d+\.\d+)?\s+(\d+\.\d+)\s+(\d+)\s*$"
    cols = [F.regexp_extract("value", pat, i) for i in range(1, 6)]
    extra = [c for c in back.columns if c != "value"]
    return back.select(
        *extra, cols[0].alias("row_name"),
        F.when(cols[1] != "", cols[1].cast("double")).alias("precision"),
        F.when(cols[2] != "", cols[2].cast("double")).alias("recall"),
        cols[3].cast("double").alias("f1"), cols[4].cast("long").alias("support"))


def write_classification_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each binary model's test classification report as text (figures rounded
    half to even to 2 places) and read the figures back."""
    df = _binary(spark, tables_dir).where(F.col("split") == "test")
    rep = M.classification_report(df, ["model"], "binary_label", "prediction")
    out_dir = out_dir or scratch_dir(spark, "classification-report")
    write_report_text(rep, out_dir, ["model"])
    return read_report_text(spark, out_dir).select("model", "row_name", "precision", "recall", "f1", "support")


# Reference SQL (DuckDB) stating the results of the fully determined jobs above,
# over views named after the tables. Tests compare each job with its SQL.

ACCURACY_BY_SPLIT_SQL = """
SELECT 'binary' AS task, model, split, count(*) AS rows,
       count(*) FILTER (WHERE prediction = binary_label) AS correct,
       count(*) FILTER (WHERE prediction = binary_label) / count(*) AS accuracy
FROM binary_scores GROUP BY model, split
UNION ALL
SELECT 'multiclass', model, split, count(*),
       count(*) FILTER (WHERE prediction = multiclass_label),
       count(*) FILTER (WHERE prediction = multiclass_label) / count(*)
FROM class_scores GROUP BY model, split
"""

BINARY_METRICS_SQL = """
WITH c AS (
  SELECT model, split,
         count(*) FILTER (WHERE prediction = 1 AND binary_label = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND binary_label <> 1) AS fp,
         count(*) FILTER (WHERE prediction <> 1 AND binary_label = 1) AS fn,
         count(*) FILTER (WHERE prediction <> 1 AND binary_label <> 1) AS tn
  FROM binary_scores GROUP BY model, split),
p AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0
               ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM p
"""

# Per-class statistics of class_scores, shared by the multiclass reports.
_CLASS_STATS = """
WITH cls AS (
  SELECT model, split, multiclass_label AS class_id FROM class_scores
  UNION SELECT model, split, prediction FROM class_scores),
s AS (
  SELECT cls.model, cls.split, cls.class_id,
         (SELECT count(*) FROM class_scores x WHERE x.model = cls.model AND x.split = cls.split
            AND x.multiclass_label = cls.class_id AND x.prediction = cls.class_id) AS tp,
         (SELECT count(*) FROM class_scores x WHERE x.model = cls.model AND x.split = cls.split
            AND x.multiclass_label = cls.class_id) AS actual_rows,
         (SELECT count(*) FROM class_scores x WHERE x.model = cls.model AND x.split = cls.split
            AND x.prediction = cls.class_id) AS predicted_rows
  FROM cls),
pr AS (
  SELECT *, CASE WHEN predicted_rows = 0 THEN 0 ELSE tp / predicted_rows END AS precision,
            CASE WHEN actual_rows = 0 THEN 0 ELSE tp / actual_rows END AS recall FROM s),
st AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr)
"""

MACRO_METRICS_SQL = _CLASS_STATS + """
SELECT model, split, avg(precision) AS macro_precision, avg(recall) AS macro_recall,
       avg(f1) AS macro_f1, sum(f1 * actual_rows) / sum(actual_rows) AS weighted_f1
FROM st GROUP BY model, split
"""

CONFUSION_MATRIX_SQL = """
WITH cls AS (
  SELECT model, split, multiclass_label AS class_id FROM class_scores
  UNION SELECT model, split, prediction FROM class_scores)
SELECT a.model, a.split, a.class_id AS actual, p.class_id AS predicted,
       (SELECT count(*) FROM class_scores x WHERE x.model = a.model AND x.split = a.split
          AND x.multiclass_label = a.class_id AND x.prediction = p.class_id) AS rows
FROM cls a JOIN cls p ON a.model = p.model AND a.split = p.split
"""

CLASSIFICATION_REPORT_SQL = _CLASS_STATS + """
SELECT model, split, CAST(class_id AS VARCHAR) AS row_name, precision, recall, f1,
       actual_rows AS support FROM st
UNION ALL
SELECT model, split, 'accuracy', NULL, NULL, sum(tp) / sum(actual_rows), sum(actual_rows)
FROM st GROUP BY model, split
UNION ALL
SELECT model, split, 'macro avg', avg(precision), avg(recall), avg(f1), sum(actual_rows)
FROM st GROUP BY model, split
UNION ALL
SELECT model, split, 'weighted avg', sum(precision * actual_rows) / sum(actual_rows),
       sum(recall * actual_rows) / sum(actual_rows), sum(f1 * actual_rows) / sum(actual_rows),
       sum(actual_rows)
FROM st GROUP BY model, split
"""

# Distinct-score table of binary_scores with running counts in descending score order.
_BINARY_STEPS = """
WITH d AS (
  SELECT model, split, score, count(*) FILTER (WHERE binary_label = 1) AS pos,
         count(*) FILTER (WHERE binary_label <> 1) AS neg
  FROM binary_scores GROUP BY model, split, score),
r AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         row_number() OVER (PARTITION BY model, split ORDER BY score DESC) AS idx,
         count(*) OVER (PARTITION BY model, split) AS m,
         lead(pos) OVER (PARTITION BY model, split ORDER BY score DESC) AS pos_next,
         lead(neg) OVER (PARTITION BY model, split ORDER BY score DESC) AS neg_next,
         sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N
  FROM d WINDOW w AS (PARTITION BY model, split ORDER BY score DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

ROC_AUC_SQL = _BINARY_STEPS + """
SELECT model, split,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS auc
FROM r GROUP BY model, split
"""

ROC_CURVE_SQL = _BINARY_STEPS + """,
k AS (SELECT * FROM r WHERE idx = 1 OR idx = m OR pos <> pos_next OR neg <> neg_next)
SELECT DISTINCT model, split, 0 AS point_no, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM binary_scores
UNION ALL
SELECT model, split, CAST(row_number() OVER (PARTITION BY model, split ORDER BY score DESC) AS INTEGER),
       score, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END
FROM k
"""

PR_CURVE_SQL = _BINARY_STEPS + """
SELECT DISTINCT model, split, 0 AS point_no, CAST(NULL AS DOUBLE) AS threshold, 1.0 AS precision, 0.0 AS recall
FROM binary_scores
UNION ALL
SELECT model, split, CAST(idx AS INTEGER), score, tp / (tp + fp), CASE WHEN P > 0 THEN tp / P ELSE 1.0 END
FROM r
"""

# (row, class) pairs of class_scores with running counts per model and split (and class).
_CLASS_PAIRS = """
WITH pairs AS (
  SELECT model, split, CAST(i - 1 AS INTEGER) AS class_id,
         CASE WHEN multiclass_label = i - 1 THEN 1 ELSE 0 END AS y, probabilities[i] AS score
  FROM class_scores, range(1, 14) t(i))
"""

ROC_ONE_VS_REST_SQL = _CLASS_PAIRS + """,
d AS (SELECT model, split, class_id, score, sum(y) AS pos, count(*) - sum(y) AS neg
      FROM pairs GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER (PARTITION BY model, split, class_id ORDER BY score DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp FROM d)
SELECT model, split, class_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY model, split, class_id
"""

ROC_MICRO_SQL = _CLASS_PAIRS + """,
d AS (SELECT model, split, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM pairs GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER (PARTITION BY model, split ORDER BY score DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp FROM d)
SELECT model, split, CAST(sum(pos) + sum(neg) AS BIGINT) AS pairs,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY model, split
"""

PR_MICRO_SQL = _CLASS_PAIRS + """,
d AS (SELECT model, split, score, sum(y) AS pos, count(*) - sum(y) AS neg FROM pairs GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             row_number() OVER (PARTITION BY model, split ORDER BY score DESC) AS idx,
             sum(pos) OVER (PARTITION BY model, split) AS P
      FROM d WINDOW w AS (PARTITION BY model, split ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT DISTINCT model, split, 0 AS point_no, CAST(NULL AS DOUBLE) AS threshold, 1.0 AS precision, 0.0 AS recall
FROM class_scores
UNION ALL
SELECT model, split, CAST(idx AS INTEGER), score, tp / (tp + fp), CASE WHEN P > 0 THEN tp / P ELSE 1.0 END
FROM r
"""

MODEL_COMPARISON_SQL = _BINARY_STEPS.replace("FROM binary_scores GROUP BY", "FROM binary_scores WHERE split = 'test' GROUP BY") + """,
a AS (SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
      FROM r GROUP BY model),
c AS (
  SELECT model,
         count(*) FILTER (WHERE split = 'test') AS test_rows,
         count(*) FILTER (WHERE split = 'train' AND prediction = binary_label)
           / nullif(count(*) FILTER (WHERE split = 'train'), 0) AS train_accuracy,
         count(*) FILTER (WHERE split = 'test' AND prediction = binary_label)
           / nullif(count(*) FILTER (WHERE split = 'test'), 0) AS test_accuracy,
         count(*) FILTER (WHERE split = 'test' AND prediction = 1 AND binary_label = 1) AS tp,
         count(*) FILTER (WHERE split = 'test' AND prediction = 1) AS pp,
         count(*) FILTER (WHERE split = 'test' AND binary_label = 1) AS ap
  FROM binary_scores GROUP BY model),
m AS (SELECT *, CASE WHEN pp = 0 THEN 0 ELSE tp / pp END AS precision,
                CASE WHEN ap = 0 THEN 0 ELSE tp / ap END AS recall FROM c)
SELECT m.model, test_rows, train_accuracy, test_accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       roc_auc
FROM m LEFT JOIN a USING (model)
"""

BINARIZE_LABELS_SQL = """
SELECT row_id, model, CAST(i - 1 AS INTEGER) AS class_id,
       CASE WHEN multiclass_label = i - 1 THEN 1 ELSE 0 END AS is_class, probabilities[i] AS probability
FROM class_scores, range(1, 14) t(i)
"""

DISTINCT_CLASSES_SQL = """
SELECT CAST(multiclass_label AS INTEGER) AS class_id,
       CAST(row_number() OVER (ORDER BY CAST(multiclass_label AS INTEGER)) - 1 AS INTEGER) AS position,
       CAST(count(*) OVER () AS INTEGER) AS classes, count(*) AS rows
FROM (SELECT multiclass_label FROM reduced_multiclass) GROUP BY CAST(multiclass_label AS INTEGER)
"""

MODEL_SUMMARY_SQL = """
WITH s AS (
  SELECT 'binary' AS task, model, split, binary_label AS y, prediction FROM binary_scores
  UNION ALL
  SELECT 'multiclass', model, split, multiclass_label, prediction FROM class_scores),
sizes AS (
  SELECT task, model, count(*) FILTER (WHERE split = 'train') AS train_rows,
         count(*) FILTER (WHERE split = 'test') AS test_rows,
         CAST((SELECT count(*) FROM (SELECT y FROM s s2 WHERE s2.task = s.task AND s2.model = s.model
                                     UNION SELECT prediction FROM s s3 WHERE s3.task = s.task AND s3.model = s.model))
              AS INTEGER) AS classes
  FROM s GROUP BY task, model),
t AS (SELECT * FROM s WHERE split = 'test'),
cls AS (SELECT task, model, y AS c FROM t UNION SELECT task, model, prediction FROM t),
per AS (
  SELECT cls.task, cls.model,
         count(*) FILTER (WHERE t.y = cls.c AND t.prediction = cls.c) AS tp,
         count(*) FILTER (WHERE t.y = cls.c) AS actual,
         count(*) FILTER (WHERE t.prediction = cls.c) AS predicted
  FROM cls JOIN t ON t.task = cls.task AND t.model = cls.model GROUP BY cls.task, cls.model, cls.c),
f AS (
  SELECT task, model,
         CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS p,
         CASE WHEN actual = 0 THEN 0 ELSE tp / actual END AS r FROM per),
mac AS (SELECT task, model, avg(CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END) AS test_macro_f1
        FROM f GROUP BY task, model),
acc AS (SELECT task, model, count(*) FILTER (WHERE y = prediction) / count(*) AS test_accuracy
        FROM t GROUP BY task, model)
SELECT sizes.task, sizes.model, train_rows, test_rows, classes, test_accuracy, test_macro_f1
FROM sizes LEFT JOIN acc USING (task, model) LEFT JOIN mac USING (task, model)
"""
