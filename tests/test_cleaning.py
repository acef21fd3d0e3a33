"""Cleaning and profile jobs against their reference SQL; text parsing edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowlab.functions.text import normalize_label, parse_number
from flowlab.plans import cleaning as C
from flowlab.plans import features as FE
from tests.conftest import assert_matches_sql

CASES = [
    (C.normalize_labels, C.NORMALIZE_LABELS_SQL),
    (C.drop_identifiers, C.DROP_IDENTIFIERS_SQL),
    (C.coerce_numeric, C.COERCE_NUMERIC_SQL),
    (C.nonfinite_to_null, C.NONFINITE_TO_NULL_SQL),
    (C.drop_incomplete, C.DROP_INCOMPLETE_SQL),
    (C.filter_by_class, C.FILTER_BY_CLASS_SQL),
    (C.binary_label, C.BINARY_LABEL_SQL),
    (C.encode_labels, C.ENCODE_LABELS_SQL),
    (C.decode_labels, C.DECODE_LABELS_SQL),
    (C.select_numeric_columns, C.SELECT_NUMERIC_COLUMNS_SQL),
    (C.class_counts, C.CLASS_COUNTS_SQL),
    (C.stage_audit, C.STAGE_AUDIT_SQL),
    (C.feature_variance, C.FEATURE_VARIANCE_SQL),
    (C.top_variance_features, C.TOP_VARIANCE_FEATURES_SQL),
    (C.correlation_matrix, C.CORRELATION_MATRIX_SQL),
    (C.file_class_counts, C.FILE_CLASS_COUNTS_SQL),
    (C.drop_duplicate_flows, C.DROP_DUPLICATE_FLOWS_SQL),
    (C.feature_manifest, C.FEATURE_MANIFEST_SQL),
    (C.class_mapping, C.CLASS_MAPPING_SQL),
    (C.clean_flows, C.CLEAN_FLOWS_SQL),
    (FE.standardize_features, FE.STANDARDIZE_FEATURES_SQL),
    (FE.assemble_features, FE.ASSEMBLE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


def test_number_text(spark):
    # Made-up cells in the shapes capture exports use.
    cells = [" 1.5E+06 ", "Infinity", "-inf", "NaN", "#VALUE!", "", None, "1d", "+.5", "7.", "\t3\t", "1e"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"), True)).collect()]
    assert got[0] == 1.5e6 and got[1] == float("inf") and got[2] == float("-inf") and got[3] != got[3]
    assert got[4:8] == [None, None, None, None]
    assert got[8:11] == [0.5, 7.0, 3.0] and got[11] is None


def test_label_text(spark):
    # Made-up labels with padding, tabs, case and a missing value.
    df = spark.createDataFrame([(" BENIGN",), ("BENIGN \t",), ("benign",), (None,), ("Web Attack – XSS ",)],
                               "label string")
    got = [r[0] for r in df.select(normalize_label("label")).collect()]
    assert got == ["BENIGN", "BENIGN", "benign", "nan", "Web Attack – XSS"]
    once = df.select(normalize_label("label").alias("label"))
    assert [r[0] for r in once.select(normalize_label("label")).collect()] == got
