"""Jobs that clean and profile raw flow records (table ``flow_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.functions.text import normalize_label
from flowlab.operators import clean as C
from flowlab.operators import labels as L
from flowlab.session import scratch_dir
from flowlab.sources.tables import read_table

FLOWS = "flow_records"


def _flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLOWS)


def _explode_records(agg_row: DataFrame, records: list) -> DataFrame:
    """Turn a one-row aggregate into one row per record (a list of struct columns)."""
    return agg_row.select(F.explode(F.array(*records)).alias("r")).select("r.*")


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per distinct raw label with its normalized text (stripped; null -> 'nan')."""
    df = _flows(spark, tables_dir)
    return (df.groupBy(F.col("label").alias("raw_label")).agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_label", normalize_label(F.col("raw_label")).alias("label"), "rows"))


def drop_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which input columns survive the identifier drop, by position."""
    df = _flows(spark, tables_dir)
    kept = set(C.drop_identifiers(df).columns)
    rows = [(i + 1, c, c in kept) for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, "position int, column_name string, kept boolean")


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure: non-null values before parsing, parsed values, and failures."""
    df = _flows(spark, tables_dir)
    measures = C.measure_columns(df)
    aggs = []
    for i, c in enumerate(measures):
        aggs += [F.count(F.col(c)).alias(f"i{i}"), F.count(C.parsed_measure(df, c)).alias(f"p{i}")]
    row = df.agg(*aggs)
    recs = [F.struct(F.lit(c).alias("column_name"), F.col(f"i{i}").alias("non_null_in"),
                     F.col(f"p{i}").alias("parsed"), (F.col(f"i{i}") - F.col(f"p{i}")).alias("failed"))
            for i, c in enumerate(measures)]
    return _explode_records(row, recs)


def nonfinite_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure: +inf, -inf and NaN values found, and nulls after they became null."""
    df = _flows(spark, tables_dir)
    measures = C.measure_columns(df)
    inf = F.lit(float("inf"))
    aggs = []
    for i, c in enumerate(measures):
        v = C.parsed_measure(df, c)
        aggs += [F.count_if(v == inf).alias(f"a{i}"), F.count_if(v == -inf).alias(f"b{i}"),
                 F.count_if(F.isnan(v)).alias(f"c{i}"),
                 F.count_if(C.finite_or_null(v).isNull()).alias(f"d{i}")]
    row = df.agg(*aggs)
    recs = [F.struct(F.lit(c).alias("column_name"), F.col(f"a{i}").alias("pos_inf"),
                     F.col(f"b{i}").alias("neg_inf"), F.col(f"c{i}").alias("nan"),
                     F.col(f"d{i}").alias("nulls_after"))
            for i, c in enumerate(measures)]
    return _explode_records(row, recs)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, rows with every measure present and finite, rows dropped."""
    flows = C.parsed_flows(_flows(spark, tables_dir))
    return flows.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if("is_clean").alias("rows_kept")) \
        .withColumn("rows_dropped", F.col("rows_in") - F.col("rows_kept"))


def filter_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by each selection: benign, attack, and each single class."""
    df = _flows(spark, tables_dir).select(normalize_label(F.col("label")).alias("label"))
    per = df.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).persist()
    is_benign = L.binary_label("label") == 0
    side = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    sums = per.agg(side(F.when(is_benign, F.col("rows"))).alias("benign"), side(F.when(~is_benign, F.col("rows"))).alias("attack"))
    sides = sums.unpivot([], ["benign", "attack"], "selection", "rows")
    classes = per.select(F.concat(F.lit("class:"), F.col("label")).alias("selection"), "rows")
    return sides.unionByName(classes)


def binary_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct label: the exact and the case-insensitive 0/1 attack label."""
    df = _flows(spark, tables_dir).select(normalize_label(F.col("label")).alias("label"))
    return (df.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
            .select("label", L.binary_label("label").alias("exact_label"),
                    L.binary_label("label", case_sensitive=False).alias("lower_label"), "rows"))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class codes 0..K-1 of the labels of clean rows, in code-point order, with row counts."""
    flows = C.parsed_flows(_flows(spark, tables_dir), null_label=None)
    clean = flows.where("is_clean").where(F.col("label").isNotNull())
    per = clean.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy("label")
    return per.select((F.row_number().over(w) - 1).cast("int").alias("class_id"), "label", "rows")


def _dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = _flows(spark, tables_dir).select(normalize_label(F.col("label"), None).alias("label"))
    return L.class_dictionary(labels)


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per model and predicted code, with the class name the dictionary gives it."""
    scores = read_table(spark, tables_dir, "class_scores")
    per = scores.groupBy("model", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    out = L.decode_labels(per, _dictionary(spark, tables_dir))
    return out.select("model", "prediction", "class_name", "rows")


def select_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column (label aside): true when its type is numeric or every text value parses."""
    df = _flows(spark, tables_dir)
    texts = C.text_columns(df)
    cols = [c for c in df.columns if c != "label"]
    checked = [c for c in cols if c in texts]
    if checked:
        bad = df.agg(*[F.count_if(F.col(c).isNotNull() & C.parsed_measure(df, c).isNull()).alias(c)
                       for c in checked]).first().asDict()
    else:
        bad = {}
    rows = [(i + 1, c, (c not in texts) or bad[c] == 0) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, column_name string, numeric boolean")


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per label and each label's share of all clean rows."""
    clean = C.clean_rows(_flows(spark, tables_dir))
    per = clean.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per.select("label", "rows", (F.col("rows") / total).alias("share"))


def stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns after loading, dropping identifiers, parsing, and removing incomplete rows."""
    df = _flows(spark, tables_dir)
    no_ids = C.drop_identifiers(df)
    flows = C.parsed_flows(df)
    counts = flows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_clean").alias("clean"))
    n_all, n_kept = len(df.columns), len(no_ids.columns)
    recs = [
        F.struct(F.lit(1).alias("step"), F.lit("loaded").alias("stage"), F.col("n").alias("rows"),
                 F.lit(n_all).alias("columns"), F.lit(0).cast("long").alias("rows_removed")),
        F.struct(F.lit(2).alias("step"), F.lit("identifiers_dropped").alias("stage"), F.col("n").alias("rows"),
                 F.lit(n_kept).alias("columns"), F.lit(0).cast("long").alias("rows_removed")),
        F.struct(F.lit(3).alias("step"), F.lit("coerced").alias("stage"), F.col("n").alias("rows"),
                 F.lit(n_kept).alias("columns"), F.lit(0).cast("long").alias("rows_removed")),
        F.struct(F.lit(4).alias("step"), F.lit("complete").alias("stage"), F.col("clean").alias("rows"),
                 F.lit(n_kept).alias("columns"), (F.col("n") - F.col("clean")).alias("rows_removed")),
    ]
    return _explode_records(counts, recs)


def _variances(spark: SparkSession, tables_dir: str, with_means: bool = False) -> DataFrame:
    """Per measure over clean rows: position, feature, sample variance and rows, plus
    the mean when asked (one pass)."""
    df = _flows(spark, tables_dir)
    measures = C.measure_columns(df)
    clean = C.clean_rows(df)
    means = [F.avg(c).alias(f"m{i}") for i, c in enumerate(measures)] if with_means else []
    row = clean.agg(F.count(F.lit(1)).alias("n"), *[F.var_samp(c).alias(f"v{i}") for i, c in enumerate(measures)],
                    *means)
    recs = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                     F.col(f"v{i}").alias("variance"), F.col("n").alias("rows"),
                     (F.col(f"m{i}") if with_means else F.lit(None).cast("double")).alias("mean"))
            for i, c in enumerate(measures)]
    return _explode_records(row, recs)


def feature_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample variance of every unscaled measure over clean rows."""
    return _variances(spark, tables_dir).drop("mean")


def _ranked_variances(spark: SparkSession, tables_dir: str, k: int, with_means: bool = False) -> DataFrame:
    v = _variances(spark, tables_dir, with_means)
    w = Window.orderBy(F.col("variance").desc_nulls_last(), F.col("position"))
    return v.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "variance", "mean") \
        .where(F.col("rank") <= k)


def top_variance_features(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` measures of highest sample variance, ties by column position."""
    return _ranked_variances(spark, tables_dir, k).drop("mean")


def file_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and clean rows per capture file and label."""
    flows = C.parsed_flows(_flows(spark, tables_dir))
    return (flows.groupBy("capture_file", "label")
            .agg(F.count(F.lit(1)).alias("rows_raw"), F.count_if("is_clean").alias("rows_clean"))
            .withColumn("rows_lost", F.col("rows_raw") - F.col("rows_clean")))


def drop_duplicate_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture file: rows, rows left after removing exact repeats, rows removed.

    One aggregation keyed by every column (nulls equal, NaN equal) with map-side
    combining, then a small per-file sum.
    """
    df = _flows(spark, tables_dir)
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (groups.groupBy("capture_file")
            .agg(F.sum("n").alias("rows_in"), F.count(F.lit(1)).alias("rows_distinct"))
            .withColumn("rows_removed", F.col("rows_in") - F.col("rows_distinct")))


def feature_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The measures in table order, written as the manifest saved beside prepared tables."""
    df = _flows(spark, tables_dir)
    measures = C.measure_columns(df)
    out_dir = out_dir or scratch_dir(spark, "feature-manifest")
    manifest = spark.createDataFrame([(i + 1, c) for i, c in enumerate(measures)], "position int, feature string")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/feature_manifest")
    return spark.read.parquet(f"{out_dir}/feature_manifest")


def class_mapping(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The class dictionary (trimmed labels, nulls left out), written as a table."""
    out_dir = out_dir or scratch_dir(spark, "class-mapping")
    _dictionary(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/class_mapping")
    return spark.read.parquet(f"{out_dir}/class_mapping")


def clean_flows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean rows (measures as doubles, trimmed label) and quarantine the rest
    (raw values, trimmed label).

    Returns rows in, clean and bad per capture file, counted from the written
    tables (a cheap column read), so the source is not scanned a third time.
    """
    df = _flows(spark, tables_dir)
    out_dir = out_dir or scratch_dir(spark, "clean-flows")
    measures = C.measure_columns(df)
    flows = C.parsed_flows(df, measures, null_label="nan")
    flows.where("is_clean").drop("is_clean").write.mode("overwrite").parquet(f"{out_dir}/clean")
    others = [c for c in df.columns if c not in measures and c != "label"]
    with_raw = df.select(*df.columns, *[F.col(c).alias(f"raw_{c}") for c in measures])
    flagged = C.parsed_flows(with_raw, measures, keep=others + [f"raw_{c}" for c in measures])
    quarantine = flagged.where(~F.col("is_clean")).select(
        *[F.col(f"raw_{c}").alias(c) if c in measures else F.col(c) for c in df.columns])
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    good = spark.read.parquet(f"{out_dir}/clean").groupBy("capture_file").agg(F.count(F.lit(1)).alias("clean_rows"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").groupBy("capture_file").agg(F.count(F.lit(1)).alias("bad_rows"))
    out = good.join(bad, "capture_file", "full").fillna(0, subset=["clean_rows", "bad_rows"])
    return out.select("capture_file", (F.col("clean_rows") + F.col("bad_rows")).alias("rows_in"),
                      "clean_rows", "bad_rows")


def correlation_matrix(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """Pearson r for every ordered pair of the ``k`` highest-variance measures.

    Two passes: means, then the centred cross-product matrix summed from Arrow
    batches; only the k x k matrix reaches the driver.
    """
    import numpy as np
    from flowlab.operators.features import centered_gram

    ranked = _ranked_variances(spark, tables_dir, k, with_means=True).orderBy("rank").collect()
    top = [r["feature"] for r in ranked]
    means = np.array([r["mean"] for r in ranked], dtype=float)
    clean = C.clean_rows(_flows(spark, tables_dir)).select(*top)
    g = centered_gram(clean, top, means)
    rows = []
    for i, a in enumerate(top):
        for j, b in enumerate(top):
            if g[i, i] > 0 and g[j, j] > 0:
                r = 1.0 if i == j else float(np.clip(g[i, j] / np.sqrt(g[i, i] * g[j, j]), -1.0, 1.0))
            else:
                r = None
            rows.append((a, b, r))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, r double")


# Reference SQL (DuckDB) stating the results of the jobs above, over a view named
# flow_records (class_scores too for the decoder). Tests compare each job with it.

# Columns of flow_records that are not measures.
_NOT_MEASURES = ("capture_file, flow_id, source_ip, destination_ip, source_port, destination_port, "
                 "protocol, timestamp, label")
_IDENTIFIERS = "'flow_id', 'source_ip', 'destination_ip', 'timestamp', 'protocol', 'source_port', 'destination_port'"
# Blanks stripped from labels: space, tab, line feed, carriage return, form feed, vertical tab.
_BLANKS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

# parsed: measures as doubles (text trimmed and read), label trimmed;
# finite: non-finite values null; clean: rows with every measure present, label 'nan' when missing.
_CLEAN_CTE = f"""
WITH parsed AS (
  SELECT capture_file, trim(label, {_BLANKS}) AS label,
         TRY_CAST(trim(CAST(COLUMNS(* EXCLUDE ({_NOT_MEASURES})) AS VARCHAR)) AS DOUBLE)
  FROM flow_records),
finite AS (
  SELECT capture_file, label,
         CASE WHEN isfinite(COLUMNS(* EXCLUDE (capture_file, label))) THEN COLUMNS(* EXCLUDE (capture_file, label)) END
  FROM parsed),
clean AS (
  SELECT capture_file, coalesce(label, 'nan') AS label, COLUMNS(* EXCLUDE (capture_file, label)) FROM finite
  WHERE COLUMNS(* EXCLUDE (capture_file, label)) IS NOT NULL),
measure_order AS (
  SELECT column_name AS feature, CAST(row_number() OVER (ORDER BY column_index) AS INTEGER) AS position
  FROM duckdb_columns() WHERE table_name = 'flow_records'
    AND column_name NOT IN ('capture_file', 'label', {_IDENTIFIERS}))
"""

NORMALIZE_LABELS_SQL = f"""
SELECT raw_label, coalesce(trim(raw_label, {_BLANKS}), 'nan') AS label, count(*) AS rows
FROM (SELECT label AS raw_label FROM flow_records) GROUP BY raw_label
"""

DROP_IDENTIFIERS_SQL = f"""
SELECT CAST(column_index AS INTEGER) AS position, column_name, column_name NOT IN ({_IDENTIFIERS}) AS kept
FROM duckdb_columns() WHERE table_name = 'flow_records'
"""

COERCE_NUMERIC_SQL = f"""
WITH raw AS (SELECT CAST(COLUMNS(* EXCLUDE ({_NOT_MEASURES})) AS VARCHAR) FROM flow_records),
u AS (SELECT * FROM raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(v) AS non_null_in, count(TRY_CAST(trim(v) AS DOUBLE)) AS parsed,
       count(v) - count(TRY_CAST(trim(v) AS DOUBLE)) AS failed
FROM u GROUP BY column_name
"""

NONFINITE_TO_NULL_SQL = f"""
WITH raw AS (SELECT TRY_CAST(trim(CAST(COLUMNS(* EXCLUDE ({_NOT_MEASURES})) AS VARCHAR)) AS DOUBLE) FROM flow_records),
u AS (SELECT * FROM raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name,
       count(*) FILTER (WHERE v = 'inf'::DOUBLE) AS pos_inf,
       count(*) FILTER (WHERE v = '-inf'::DOUBLE) AS neg_inf,
       count(*) FILTER (WHERE isnan(v)) AS nan,
       count(*) FILTER (WHERE v IS NULL OR NOT isfinite(v)) AS nulls_after
FROM u GROUP BY column_name
"""

DROP_INCOMPLETE_SQL = _CLEAN_CTE + """
SELECT (SELECT count(*) FROM flow_records) AS rows_in, (SELECT count(*) FROM clean) AS rows_kept,
       (SELECT count(*) FROM flow_records) - (SELECT count(*) FROM clean) AS rows_dropped
"""

FILTER_BY_CLASS_SQL = f"""
WITH l AS (SELECT coalesce(trim(label, {_BLANKS}), 'nan') AS label FROM flow_records)
SELECT 'benign' AS selection, count(*) FILTER (WHERE label = 'BENIGN') AS rows FROM l
UNION ALL
SELECT 'attack', count(*) FILTER (WHERE label <> 'BENIGN') FROM l
UNION ALL
SELECT 'class:' || label, count(*) FROM l GROUP BY label
"""

BINARY_LABEL_SQL = f"""
SELECT label, CASE WHEN label = 'BENIGN' THEN 0 ELSE 1 END AS exact_label,
       CASE WHEN lower(label) = 'benign' THEN 0 ELSE 1 END AS lower_label, count(*) AS rows
FROM (SELECT coalesce(trim(label, {_BLANKS}), 'nan') AS label FROM flow_records) GROUP BY label
"""

ENCODE_LABELS_SQL = _CLEAN_CTE + """
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_id, label, count(*) AS rows
FROM (SELECT f.label FROM finite f WHERE f.label IS NOT NULL AND COLUMNS(* EXCLUDE (capture_file, label)) IS NOT NULL)
GROUP BY label
"""

# The class dictionary: distinct trimmed labels (nulls left out) numbered in code-point order.
_DICTIONARY_CTE = f"""
WITH dict AS (
  SELECT CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS class_id, class_name
  FROM (SELECT DISTINCT trim(label, {_BLANKS}) AS class_name FROM flow_records WHERE label IS NOT NULL))
"""

CLASS_MAPPING_SQL = _DICTIONARY_CTE + "SELECT class_id, class_name FROM dict"

DECODE_LABELS_SQL = _DICTIONARY_CTE + """
SELECT s.model, s.prediction, d.class_name, s.rows
FROM (SELECT model, prediction, count(*) AS rows FROM class_scores GROUP BY model, prediction) s
LEFT JOIN dict d ON d.class_id = s.prediction
"""

SELECT_NUMERIC_COLUMNS_SQL = """
WITH raw AS (SELECT CAST(COLUMNS(* EXCLUDE (label)) AS VARCHAR) FROM flow_records),
u AS (UNPIVOT raw ON COLUMNS(*) INTO NAME column_name VALUE v),
bad AS (SELECT column_name, count(*) FILTER (WHERE TRY_CAST(trim(v) AS DOUBLE) IS NULL) AS failures
        FROM u GROUP BY column_name),
cols AS (SELECT column_name, column_index, data_type FROM duckdb_columns()
         WHERE table_name = 'flow_records' AND column_name <> 'label')
SELECT CAST(row_number() OVER (ORDER BY column_index) AS INTEGER) AS position, cols.column_name,
       data_type <> 'VARCHAR' OR coalesce(failures, 0) = 0 AS numeric
FROM cols LEFT JOIN bad USING (column_name)
"""

CLASS_COUNTS_SQL = _CLEAN_CTE + """
SELECT label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM clean GROUP BY label
"""

STAGE_AUDIT_SQL = _CLEAN_CTE + f""",
n AS (SELECT count(*) AS c FROM flow_records),
k AS (SELECT count(*) AS c FROM clean),
w AS (SELECT CAST(count(*) AS INTEGER) AS total,
             CAST(count(*) FILTER (WHERE column_name NOT IN ({_IDENTIFIERS})) AS INTEGER) AS kept
      FROM duckdb_columns() WHERE table_name = 'flow_records')
SELECT 1 AS step, 'loaded' AS stage, n.c AS rows, w.total AS columns, CAST(0 AS BIGINT) AS rows_removed FROM n, w
UNION ALL SELECT 2, 'identifiers_dropped', n.c, w.kept, 0 FROM n, w
UNION ALL SELECT 3, 'coerced', n.c, w.kept, 0 FROM n, w
UNION ALL SELECT 4, 'complete', k.c, w.kept, n.c - k.c FROM n, k, w
"""

FEATURE_VARIANCE_SQL = _CLEAN_CTE + """,
v AS (SELECT var_samp(COLUMNS(* EXCLUDE (capture_file, label))) FROM clean),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (variance FOR feature IN (COLUMNS(*))))
SELECT position, feature, variance, (SELECT count(*) FROM clean) AS rows
FROM u JOIN measure_order USING (feature)
"""

TOP_VARIANCE_FEATURES_SQL = _CLEAN_CTE + """,
v AS (SELECT var_samp(COLUMNS(* EXCLUDE (capture_file, label))) FROM clean),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (variance FOR feature IN (COLUMNS(*)))),
r AS (SELECT CAST(row_number() OVER (ORDER BY variance DESC NULLS LAST, position) AS INTEGER) AS rank, feature, variance
      FROM u JOIN measure_order USING (feature))
SELECT rank, feature, variance FROM r WHERE rank <= 15
"""

CORRELATION_MATRIX_SQL = _CLEAN_CTE + """,
v AS (SELECT var_samp(COLUMNS(* EXCLUDE (capture_file, label))) FROM clean),
u AS (SELECT * FROM v UNPIVOT INCLUDE NULLS (variance FOR feature IN (COLUMNS(*)))),
top AS (SELECT feature FROM u JOIN measure_order USING (feature)
        ORDER BY variance DESC NULLS LAST, position LIMIT 15),
cells AS (UNPIVOT (SELECT row_number() OVER () AS rid, COLUMNS(* EXCLUDE (capture_file, label)) FROM clean)
          ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE x),
chosen AS (SELECT rid, feature, x FROM cells WHERE feature IN (SELECT feature FROM top))
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN stddev_samp(a.x) > 0 AND stddev_samp(b.x) > 0 THEN corr(a.x, b.x) END AS r
FROM chosen a JOIN chosen b USING (rid) GROUP BY a.feature, b.feature
"""

FILE_CLASS_COUNTS_SQL = _CLEAN_CTE + f""",
raw AS (SELECT capture_file, coalesce(trim(label, {_BLANKS}), 'nan') AS label, count(*) AS rows_raw
        FROM flow_records GROUP BY ALL),
ok AS (SELECT capture_file, label, count(*) AS rows_clean FROM clean GROUP BY ALL)
SELECT raw.capture_file, raw.label, rows_raw, coalesce(rows_clean, 0) AS rows_clean,
       rows_raw - coalesce(rows_clean, 0) AS rows_lost
FROM raw LEFT JOIN ok USING (capture_file, label)
"""

DROP_DUPLICATE_FLOWS_SQL = """
SELECT capture_file, sum(n)::BIGINT AS rows_in, count(*) AS rows_distinct, (sum(n) - count(*))::BIGINT AS rows_removed
FROM (SELECT *, count(*) AS n FROM flow_records GROUP BY ALL) GROUP BY capture_file
"""

FEATURE_MANIFEST_SQL = _CLEAN_CTE + "SELECT position, feature FROM measure_order"

CLEAN_FLOWS_SQL = _CLEAN_CTE + """,
raw AS (SELECT capture_file, count(*) AS rows_in FROM flow_records GROUP BY capture_file),
ok AS (SELECT capture_file, count(*) AS clean_rows FROM clean GROUP BY capture_file)
SELECT capture_file, rows_in, coalesce(clean_rows, 0) AS clean_rows, rows_in - coalesce(clean_rows, 0) AS bad_rows
FROM raw LEFT JOIN ok USING (capture_file)
"""
