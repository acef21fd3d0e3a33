"""Labels: binary attack label, class dictionary, encoding and decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.operators.joins import sized_broadcast

# The label text of benign (non-attack) traffic.
BENIGN = "BENIGN"


def binary_label(label: Column | str, case_sensitive: bool = True, benign: str = BENIGN) -> Column:
    """0 for benign, 1 for everything else (including a missing label).

    With ``case_sensitive=False`` any casing of the benign text counts as benign.
    """
    col = F.col(label) if isinstance(label, str) else label
    if case_sensitive:
        is_benign = col == F.lit(benign)
    else:
        is_benign = F.lower(col) == F.lit(benign.lower())
    return F.when(is_benign, F.lit(0)).otherwise(F.lit(1)).cast("int")


def class_dictionary(df: DataFrame, label: str = "label", id_col: str = "class_id",
                     name_col: str = "class_name") -> DataFrame:
    """Distinct non-null labels numbered 0..K-1 in ascending code-point order.

    Spark orders strings by their UTF-8 bytes, which is code-point order. The
    window runs over the K distinct labels only.
    """
    names = df.select(F.col(label).alias(name_col)).where(F.col(name_col).isNotNull()).distinct()
    w = F.row_number().over(_ordered(name_col)) - 1
    return names.select(w.cast("int").alias(id_col), name_col)


def _ordered(col: str):
    from pyspark.sql import Window
    return Window.orderBy(F.col(col))


def encode_labels(df: DataFrame, dictionary: DataFrame, label: str = "label", id_col: str = "class_id",
                  name_col: str = "class_name") -> DataFrame:
    """Add ``id_col`` from the dictionary (a broadcast of K rows)."""
    d = sized_broadcast(dictionary.select(F.col(name_col).alias("__name"), id_col))
    return df.join(d, df[label] == d["__name"], "left").drop("__name")


def decode_labels(df: DataFrame, dictionary: DataFrame, code: str = "prediction", out: str = "class_name",
                  id_col: str = "class_id", name_col: str = "class_name") -> DataFrame:
    """Add ``out``: the dictionary name of ``code`` (null for an unknown code)."""
    d = sized_broadcast(dictionary.select(F.col(id_col).alias("__code"), F.col(name_col).alias(out)))
    return df.join(d, df[code] == d["__code"], "left").drop("__code")
