"""Jobs that train, evaluate, save and reload classifiers on prepared tables.

Each ``train_evaluate_*`` job trains on the train split only, scores train and
test (and validation where there is one), writes the model and its reports
(confusion counts, per-class report, curves, importances) below an output
folder, and returns one metrics row per split. Fit and scoring times are written too.

The binary jobs read ``prepared_flows`` in the tables folder, or the table at path
``table``, such as the ``full`` table that a preparation job wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import metrics as M
from flowlab.operators import models as MD
from flowlab.operators import splitting as SP
from flowlab.operators.attention import mean_masks, train_attentive
from flowlab.operators.boosting import BoostParams, train_boosted
from flowlab.operators.features import feature_columns
from flowlab.operators.neural import train_neural
from flowlab.operators.ordering import seeded_rank
from flowlab.operators.sampling import class_sizes
from flowlab.session import scratch_dir
from flowlab.sources.tables import read_table

PREPARED_META = ("row_id", "binary_label", "split")
COMPONENTS = [f"pc{i}" for i in range(1, 21)]


def _prepared(spark, tables_dir, table=None):
    df = spark.read.parquet(table) if table else read_table(spark, tables_dir, "prepared_flows")
    return df, feature_columns(df, PREPARED_META)


def _out(spark, out_dir, name):
    return out_dir or scratch_dir(spark, name)


def binary_report(scored: DataFrame, split: str = "split", label: str = "binary_label") -> DataFrame:
    """rows, accuracy, precision, recall, F1 and ROC AUC of class 1 per split."""
    acc = M.accuracy(scored, [split], label, "prediction").select(split, "rows", "accuracy")
    cnt = M.binary_counts(scored, [split], label, "prediction").select(split, "precision", "recall", "f1")
    auc = M.auc(scored, [split], label, "score").select(split, F.col("auc").alias("roc_auc"))
    return acc.join(cnt, split).join(auc, split).select(
        F.col(split).alias("split"), "rows", "accuracy", "precision", "recall", "f1", "roc_auc")


def multiclass_report(scored: DataFrame, split: str = "split", label: str = "class_id") -> DataFrame:
    """rows, accuracy and macro F1 per split."""
    acc = M.accuracy(scored, [split], label, "prediction").select(split, "rows", "accuracy")
    mac = M.macro_metrics(scored, [split], label, "prediction").select(split, "macro_f1")
    return acc.join(mac, split).select(F.col(split).alias("split"), "rows", "accuracy", "macro_f1")


def importance_table(spark: SparkSession, features: Sequence[str], values: Sequence[float]) -> DataFrame:
    rows = [(i + 1, f, float(v)) for i, (f, v) in enumerate(zip(features, values))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def top_k(imp: DataFrame, k: int) -> DataFrame:
    """The k largest importances, ties by feature position."""
    from pyspark.sql import Window
    w = Window.orderBy(F.col("importance").desc(), F.col("position"))
    return imp.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance") \
        .where(F.col("rank") <= k)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


TIMES_SCHEMA = ("task string, model string, train_rows bigint, test_rows bigint, fit_seconds double, "
                "score_seconds double, rows_per_second double")


def timed_fit(df: DataFrame, task: str, name: str, fit: Callable, out: str):
    """Fit a model on ``df`` (a table with ``split``), predict the test rows, and write both times
    to ``<out>/times``. ``df`` is held in memory first, so that preparing it does not count."""
    df = df.persist()
    rows = {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}
    n_test = rows.pop("test", 0)
    start = perf_counter()
    model = fit(df)
    fitted = perf_counter()
    model.transform(df.where(F.col("split") == "test")).write.format("noop").mode("overwrite").save()
    scored = perf_counter() - fitted
    df.sparkSession.createDataFrame([(task, name, sum(rows.values()), n_test, fitted - start, scored, n_test / scored)],
                                    TIMES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out}/times")
    df.unpersist()
    return model


def _train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") != "test")


def _binary_job(spark, tables_dir, name, fit, importances, out_dir, extra=None, table=None) -> DataFrame:
    df, feats = _prepared(spark, tables_dir, table)
    out = _out(spark, out_dir, name)
    model = timed_fit(df, "binary", name.replace("-", "_"), partial(fit, feats=feats), out)
    model.save(f"{out}/model")
    scored = model.transform(df).persist()
    _write(M.binary_counts(scored, ["split"], "binary_label", "prediction"), f"{out}/confusion")
    imp = importance_table(spark, feats, importances(model, scored, feats))
    _write(top_k(imp, 15), f"{out}/top_importances")
    if extra:
        extra(model, scored, out)
    return binary_report(scored)


def fit_decision_tree(df: DataFrame, feats: Sequence[str]):
    """Gini tree: depth <= 15, >= 5 rows per leaf, seed 42."""
    return MD.train_decision_tree(_train_rows(df), feats, "binary_label")


def fit_random_forest(df: DataFrame, feats: Sequence[str]):
    """120 bootstrap Gini trees: depth <= 20, sqrt features, seed 42.

    Three rows per leaf also keep nodes of fewer than six rows from splitting."""
    return MD.train_random_forest(_train_rows(df), feats, "binary_label", min_leaf=3)


BINARY_BOOST = BoostParams(rounds=150, max_depth=8, learning_rate=0.08, subsample=0.8, colsample=0.8,
                           reg_lambda=1.0, reg_alpha=0.1, seed=42)


def fit_boosted_binary(df: DataFrame, feats: Sequence[str], params: BoostParams = BINARY_BOOST):
    return train_boosted(_train_rows(df), feats, "binary_label", 2, params)


def fit_kernel_svm(df: DataFrame, feats: Sequence[str]):
    """Gaussian-kernel SVM, calibrated on margins of a held-out 20% of the train rows."""
    parts = SP.split_stratified(_train_rows(df), "binary_label", ["row_id"], 0.2, salt="calibration", out="_part")
    return MD.train_kernel_svm(parts.where(F.col("_part") == "train").drop("_part"), feats, "binary_label",
                               calibration=parts.where(F.col("_part") == "test").drop("_part"))


def train_evaluate_decision_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 table: str | None = None) -> DataFrame:
    """Train one Gini tree on a prepared binary set and report it per split."""
    return _binary_job(spark, tables_dir, "decision-tree", fit_decision_tree, lambda m, s, f: m.importances(),
                       out_dir, table=table)


def train_evaluate_random_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 table: str | None = None) -> DataFrame:
    """Train a Gini forest on a prepared binary set and report it per split."""
    return _binary_job(spark, tables_dir, "random-forest", fit_random_forest, lambda m, s, f: m.importances(),
                       out_dir, table=table)


def train_evaluate_boosted_binary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                  table: str | None = None, params: BoostParams = BINARY_BOOST) -> DataFrame:
    """150 rounds of logistic-loss boosted trees (depth <= 8, rate 0.08, 80% rows and
    features, L2 1, L1 0.1) on a prepared binary set."""
    return _binary_job(spark, tables_dir, "boosted", partial(fit_boosted_binary, params=params),
                       lambda m, s, f: m.importances(), out_dir, table=table)


def permutation_importances(spark: SparkSession, model, rows: DataFrame, features: Sequence[str], label: str,
                            seed: int = 42) -> list[float]:
    """Drop in accuracy when one feature's values are permuted among ``rows``.

    Rows get positions 1..n in a seeded order; feature i of the row at position p
    takes the value of the row at position ``(p - 1 + s_i) mod n + 1`` for a
    seeded offset ``s_i`` (a permutation with no fixed point). All features are
    done in one pass: each row is expanded once per feature, joined to its source
    row, scored together and grouped by feature. Negative drops count as 0; the
    drops are normalized to sum 1.
    """
    import numpy as np

    feats = list(features)
    base_acc = model.transform(rows).agg(F.avg((F.col("prediction") == F.col(label)).cast("double"))).first()[0]
    ranked = seeded_rank(rows.select("row_id", label, *feats), [], ["row_id"], seed, "permute", out="_p").persist()
    n = ranked.count()
    if n < 2:
        return [0.0] * len(feats)
    shifts = np.random.default_rng(seed).integers(1, n, size=len(feats))
    source = ranked.select(F.col("_p").alias("_src"), *[F.col(c).alias(f"_v{i}") for i, c in enumerate(feats)])
    pairs = ranked.select("*", F.posexplode(F.array(*[F.lit(int(x)) for x in shifts])).alias("_i", "_s")) \
        .withColumn("_src", F.pmod(F.col("_p") - 1 + F.col("_s"), F.lit(n)) + 1)
    joined = pairs.join(source, "_src")
    permuted = joined.select(
        "_i", label,
        *[F.when(F.col("_i") == i, F.col(f"_v{i}")).otherwise(F.col(c)).alias(c) for i, c in enumerate(feats)])
    acc = model.transform(permuted).groupBy("_i") \
        .agg(F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("acc")).collect()
    by_feature = {r["_i"]: r["acc"] for r in acc}
    ranked.unpersist()
    drops = [max(base_acc - by_feature.get(i, base_acc), 0.0) for i in range(len(feats))]
    total = sum(drops)
    return [x / total for x in drops] if total > 0 else drops


def _svm_extra(model, scored, out):
    """Write the training rows on or inside the margin per class."""
    train = scored.where(F.col("split") == "train")
    sv = train.withColumn("_y", F.when(F.col("binary_label") == 1, 1.0).otherwise(-1.0))
    n = train.count()
    summary = sv.groupBy("binary_label").agg(F.count_if(F.col("_y") * F.col("margin") <= 1).alias("support_rows")) \
        .withColumn("share", F.col("support_rows") / F.lit(n))
    _write(summary, f"{out}/support_vectors")


def train_evaluate_kernel_svm(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              table: str | None = None) -> DataFrame:
    """Gaussian-kernel SVM (C = 1, gamma = 1 / (d * pooled variance)) approximated by
    random Fourier features; Platt probabilities from margins of a held-out 20% of train."""
    def imps(model, scored, feats):
        test = scored.where(F.col("split") == "test").select("row_id", "binary_label", *feats)
        return permutation_importances(test.sparkSession, model, test, feats, "binary_label")

    return _binary_job(spark, tables_dir, "kernel-svm", fit_kernel_svm, imps, out_dir, extra=_svm_extra, table=table)


def support_vector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train rows on or inside the kernel classifier's margin, per class, and their share."""
    df, feats = _prepared(spark, tables_dir)
    train = df.where(F.col("split") == "train")
    model = MD.train_kernel_svm(train, feats, "binary_label")
    m = model.margins(train).withColumn("_y", F.when(F.col("binary_label") == 1, 1.0).otherwise(-1.0))
    n = train.count()
    return m.groupBy("binary_label").agg(F.count_if(F.col("_y") * F.col("margin") <= 1).alias("support_rows")) \
        .select(F.col("binary_label").cast("int"), "support_rows", (F.col("support_rows") / F.lit(n)).alias("share"))


def _forest(spark, tables_dir):
    df, feats = _prepared(spark, tables_dir)
    model = MD.train_random_forest(df.where(F.col("split") == "train"), feats, "binary_label")
    return importance_table(spark, feats, model.importances())


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized impurity-decrease importance of each feature in a 120-tree forest."""
    return _forest(spark, tables_dir)


def top_importances(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The k most important features of the binary forest, most important first."""
    return top_k(_forest(spark, tables_dir), k)


def save_load_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a tree, save it, load it, and count rows scored identically by both."""
    df, feats = _prepared(spark, tables_dir)
    model = MD.train_decision_tree(df.where(F.col("split") == "train"), feats, "binary_label")
    path = f"{_out(spark, out_dir, 'saved-tree')}/model"
    model.save(path)
    loaded = MD.SparkPipelineClassifier.load(spark, path)
    a = model.transform(df).select("row_id", "split", F.col("prediction").alias("p1"), F.col("score").alias("s1"))
    b = loaded.transform(df).select("row_id", F.col("prediction").alias("p2"), F.col("score").alias("s2"))
    j = a.join(b, "row_id")
    return j.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(F.col("p1") == F.col("p2")).alias("same_prediction"),
                                  F.count_if(F.col("s1").eqNullSafe(F.col("s2"))).alias("same_score"))


def score_saved_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a forest on the train split, save it, load it back and score every row;
    the scores table is written and returned."""
    df, feats = _prepared(spark, tables_dir)
    out = _out(spark, out_dir, "scored")
    model = MD.train_random_forest(df.where(F.col("split") == "train"), feats, "binary_label")
    model.save(f"{out}/model")
    loaded = MD.SparkPipelineClassifier.load(spark, f"{out}/model")
    scores = loaded.transform(df).select("row_id", "prediction", "score")
    _write(scores, f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


# Multiclass jobs on the reduced table.

def _reduced_multiclass(spark, tables_dir, fraction, salt="split", keep_single=False):
    df = read_table(spark, tables_dir, "reduced_multiclass") \
        .withColumn("class_id", F.col("multiclass_label").cast("int"))
    return SP.split_stratified(df, "class_id", ["row_id"], fraction, salt=salt, keep_single=keep_single)


def _n_outputs(df: DataFrame, label: str) -> int:
    return int(df.agg(F.max(label)).first()[0]) + 1


def _multiclass_reports(scored, out, importances, k_imp, micro=False):
    """Write the confusion matrix, per-class report, ROC curves (one-vs-rest with AUC per
    class, or micro-averaged with the precision-recall curve) and top importances."""
    spark = scored.sparkSession
    _write(M.confusion_matrix(scored, ["split"], "class_id", "prediction"), f"{out}/confusion_matrix")
    _write(M.classification_report(scored, ["split"], "class_id", "prediction").drop("_order", "_code"),
           f"{out}/classification_report")
    pairs = M.binarize(scored, "class_id", "probabilities", keep=["split"])
    if micro:
        _write(M.roc_curve(pairs, ["split"], "is_class", "probability"), f"{out}/roc_micro")
        _write(M.pr_curve(pairs, ["split"], "is_class", "probability"), f"{out}/pr_micro")
    else:
        _write(M.roc_curve(pairs, ["split", "class_id"], "is_class", "probability"), f"{out}/roc_one_vs_rest")
        _write(M.auc(pairs, ["split", "class_id"], "is_class", "probability"), f"{out}/auc_one_vs_rest")
    _write(top_k(importance_table(spark, importances[0], importances[1]), k_imp), f"{out}/top_importances")


MULTI_BOOST = BoostParams(rounds=250, max_depth=10, learning_rate=0.08, subsample=0.9, colsample=0.9, seed=42)


def fit_forest_multiclass(df: DataFrame, n_classes: int):
    """200 Gini trees (depth <= 25) with every class weighing the same in total."""
    train = _train_rows(df)
    weights = MD.balanced_weights(class_sizes(train, "class_id"))
    wmap = F.create_map(*[x for c, w in weights.items() for x in (F.lit(c), F.lit(float(w)))])
    return MD.train_random_forest(train.withColumn("_w", wmap[F.col("class_id")]), COMPONENTS, "class_id",
                                  n_classes=n_classes, trees=200, max_depth=25, min_leaf=2, weight_col="_w")


def fit_boosted_multiclass(df: DataFrame, n_classes: int, params: BoostParams = MULTI_BOOST):
    return train_boosted(_train_rows(df), COMPONENTS, "class_id", max(n_classes, 3), params)


def fit_neural(df: DataFrame, n_classes: int):
    """Network trained on the rows of split 'train', stopped by those of 'validation'."""
    return train_neural(df.where(F.col("split") == "train"), df.where(F.col("split") == "validation"),
                        COMPONENTS, "class_id", n_classes)


def _multiclass_job(spark, df, name, fit, importances, out_dir) -> DataFrame:
    df = df.persist()
    out = _out(spark, out_dir, f"{name}-multiclass")
    model = timed_fit(df, "multiclass", name.replace("-", "_"), partial(fit, n_classes=_n_outputs(df, "class_id")), out)
    model.save(f"{out}/model")
    scored = model.transform(df).persist()
    _multiclass_reports(scored, out, (COMPONENTS, importances(model, df)), 20)
    return multiclass_report(scored)


def train_evaluate_forest_multiclass(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class-weighted forest (200 trees, depth <= 25) on a stratified 80/20 split of reduced_multiclass."""
    return _multiclass_job(spark, _reduced_multiclass(spark, tables_dir, 0.2), "random-forest", fit_forest_multiclass,
                           lambda m, df: m.importances(), out_dir)


def train_evaluate_boosted_multiclass(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                      params: BoostParams = MULTI_BOOST) -> DataFrame:
    """250 rounds of softmax boosted trees (depth <= 10, rate 0.08, 90% rows and features)."""
    return _multiclass_job(spark, _reduced_multiclass(spark, tables_dir, 0.2), "boosted",
                           partial(fit_boosted_multiclass, params=params), lambda m, df: m.importances(), out_dir)


def train_evaluate_neural_multiclass(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed-forward network trained in epochs of 2,048-row mini-batches, early-stopped on a
    stratified 20% validation carve of train (patience 10, at most 100 epochs)."""
    df = SP.split_validation(_reduced_multiclass(spark, tables_dir, 0.2), "class_id", ["row_id"], 0.2)
    return _multiclass_job(
        spark, df, "neural", fit_neural, lambda m, rows: permutation_importances(
            spark, m, rows.where(F.col("split") == "test"), COMPONENTS, "class_id"), out_dir)


def train_attention_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a network that picks its features by attention; return each feature's mean weight per step.

    A random fifth of the rows is held out as test and a fifth of the others stops the training. The
    model, the test accuracy, the confusion matrix and every test row's masks are written.
    """
    out = _out(spark, out_dir, "attention")
    rows = read_table(spark, tables_dir, "reduced_multiclass").withColumn("class_id", F.col("multiclass_label").cast("int"))
    df = SP.split_random(rows, ["row_id"], 0.2).persist()
    others = SP.split_random(df.where(F.col("split") == "train").drop("split"), ["row_id"], 0.2, salt="validation").persist()
    model = train_attentive(others.where(F.col("split") == "train"), others.where(F.col("split") == "test"), COMPONENTS, "class_id",
                            _n_outputs(df, "class_id"))
    model.save(f"{out}/model")
    test = df.where(F.col("split") == "test")
    _write(model.transform(test).select("row_id", "split", "class_id", "prediction"), f"{out}/predictions")
    scored = spark.read.parquet(f"{out}/predictions")
    _write(multiclass_report(scored), f"{out}/report")
    _write(M.confusion_matrix(scored, ["split"], "class_id", "prediction"), f"{out}/confusion_matrix")
    _write(model.masks(test, ["row_id"]), f"{out}/masks")
    others.unpersist()
    df.unpersist()
    return mean_masks(spark.read.parquet(f"{out}/masks"), COMPONENTS)


def model_fit_times(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    binary_boost: BoostParams = BINARY_BOOST, multi_boost: BoostParams = MULTI_BOOST) -> DataFrame:
    """Train every binary and multiclass model with its job's settings; return how long each took
    to fit and to predict the test rows, as written below the output folder."""
    out = _out(spark, out_dir, "fit-times")
    flows, feats = _prepared(spark, tables_dir)
    reduced = _reduced_multiclass(spark, tables_dir, 0.2, keep_single=True).persist()
    n_classes = _n_outputs(reduced, "class_id")
    carved = SP.split_validation(reduced, "class_id", ["row_id"], 0.2, keep_single=True)
    binary = {"decision_tree": fit_decision_tree, "random_forest": fit_random_forest,
              "boosted": partial(fit_boosted_binary, params=binary_boost), "kernel_svm": fit_kernel_svm}
    multiclass = {"random_forest": fit_forest_multiclass,
                  "boosted": partial(fit_boosted_multiclass, params=multi_boost), "neural": fit_neural}
    for name, fit in binary.items():
        timed_fit(flows, "binary", name, partial(fit, feats=feats), f"{out}/binary/{name}")
    for name, fit in multiclass.items():
        timed_fit(carved if name == "neural" else reduced, "multiclass", name, partial(fit, n_classes=n_classes),
                  f"{out}/multiclass/{name}")
    return spark.read.parquet(*[f"{out}/binary/{n}/times" for n in binary],
                              *[f"{out}/multiclass/{n}/times" for n in multiclass])


def boosted_importances(spark: SparkSession, tables_dir: str, binary_boost: BoostParams = BINARY_BOOST,
                        multi_boost: BoostParams = MULTI_BOOST) -> DataFrame:
    """Mean split gain of every feature in the boosted binary and multiclass models, summing to 1 per model."""
    flows, feats = _prepared(spark, tables_dir)
    reduced = _reduced_multiclass(spark, tables_dir, 0.2, keep_single=True).persist()
    models = {"binary": fit_boosted_binary(flows, feats, binary_boost),
              "multiclass": fit_boosted_multiclass(reduced, _n_outputs(reduced, "class_id"), multi_boost)}
    reduced.unpersist()
    return spark.createDataFrame([(task, f, v) for task, m in models.items()
                                  for f, v in zip(m.features, m.mean_gain_importances())],
                                 "task string, feature string, importance double")


REDUCED_BINARY_BOOST = BoostParams(rounds=250, max_depth=8, learning_rate=0.08, subsample=0.8, colsample=0.8,
                                   seed=42)
REDUCED_MULTI_BOOST = BoostParams(rounds=300, max_depth=10, learning_rate=0.08, subsample=0.8, colsample=0.8,
                                  seed=42)


def train_evaluate_reduced_binary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                  params: BoostParams = REDUCED_BINARY_BOOST) -> DataFrame:
    """reduced_binary re-split 75/25 by class; 250 rounds of logistic boosted trees; reports written."""
    from flowlab.plans.evaluation import write_report_text
    df = read_table(spark, tables_dir, "reduced_binary").withColumn("binary_label", F.col("binary_label").cast("int"))
    df = SP.split_stratified(df, "binary_label", ["row_id"], 0.25).persist()
    model = train_boosted(df.where(F.col("split") == "train"), COMPONENTS, "binary_label", 2, params)
    out = _out(spark, out_dir, "reduced-binary")
    model.save(f"{out}/model")
    scored = model.transform(df).persist()
    test = scored.where(F.col("split") == "test")
    write_report_text(M.classification_report(test, [], "binary_label", "prediction"), f"{out}/report")
    _write(M.binary_counts(scored, ["split"], "binary_label", "prediction"), f"{out}/confusion")
    _write(M.roc_curve(test, [], "binary_label", "score"), f"{out}/roc_curve")
    _write(M.pr_curve(test, [], "binary_label", "score"), f"{out}/pr_curve")
    _write(top_k(importance_table(spark, COMPONENTS, model.importances()), 15), f"{out}/top_importances")
    return binary_report(scored)


def train_evaluate_reduced_multiclass(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                      params: BoostParams = REDUCED_MULTI_BOOST) -> DataFrame:
    """reduced_multiclass re-split 75/25 by class; 300 rounds of softmax boosted trees; reports written."""
    from flowlab.plans.evaluation import write_report_text
    df = _reduced_multiclass(spark, tables_dir, 0.25).persist()
    n_out = _n_outputs(df, "class_id")
    model = train_boosted(df.where(F.col("split") == "train"), COMPONENTS, "class_id", max(n_out, 3), params)
    out = _out(spark, out_dir, "reduced-multiclass")
    model.save(f"{out}/model")
    scored = model.transform(df).persist()
    test = scored.where(F.col("split") == "test")
    write_report_text(M.classification_report(test, [], "class_id", "prediction"), f"{out}/report")
    _multiclass_reports(scored, out, (COMPONENTS, model.importances()), 15, micro=True)
    return multiclass_report(scored)
