"""Cleaning of raw flow records: identifiers, number parsing, non-finite values.

A raw flow table holds identifier columns, numeric measures (some exported as text)
and a text label. Features are defined by exclusion: every column that is not an
identifier, the label or a bookkeeping column is a measure.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flowlab.functions.text import finite_or_null, normalize_label, parse_number


# Identifier columns dropped before learning: flow id, both addresses, timestamp,
# protocol and both ports, in the snake-case names of flow tables and the header
# spellings of raw capture exports.
IDENTIFIER_COLUMNS = (
    "flow_id", "source_ip", "destination_ip", "timestamp", "protocol",
    "source_port", "destination_port",
    "Flow ID", "Flow_ID", "Source IP", "Destination IP", "Timestamp", "Protocol",
    "Source Port", "Destination Port",
)

LABEL = "label"
# Bookkeeping columns that are neither identifiers nor measures.
SOURCE_COLUMNS = ("capture_file", "line_no")


def identifier_columns(df: DataFrame) -> list[str]:
    present = set(df.columns)
    return [c for c in IDENTIFIER_COLUMNS if c in present]


def drop_identifiers(df: DataFrame) -> DataFrame:
    """Drop the identifier columns that are present; all rows and other columns stay."""
    return df.drop(*identifier_columns(df))


def measure_columns(df: DataFrame, label: str = LABEL, keep: Iterable[str] = SOURCE_COLUMNS) -> list[str]:
    """Measures in table order: every column but identifiers, the label and ``keep``."""
    skip = set(IDENTIFIER_COLUMNS) | {label} | set(keep)
    return [c for c in df.columns if c not in skip]


def text_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}


def parsed_measure(df: DataFrame, name: str) -> Column:
    """Measure ``name`` as a double, text parsed; an unreadable value is null."""
    return parse_number(F.col(name), name in text_columns(df))


def nonfinite_to_null(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Turn +-infinity and NaN into null in each measure."""
    wanted = set(measures)
    return df.select(*[finite_or_null(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def all_present(measures: Sequence[str]) -> Column:
    """True when every measure is non-null (after non-finite values became null)."""
    cond = F.lit(True)
    for c in measures:
        cond = cond & F.col(c).isNotNull()
    return cond


def parsed_flows(
    df: DataFrame,
    measures: Sequence[str] | None = None,
    label: str = LABEL,
    null_label: str | None = "nan",
    keep: Sequence[str] = SOURCE_COLUMNS,
    clean_flag: str = "is_clean",
) -> DataFrame:
    """One narrow projection: ``keep`` columns, the normalized label, finite measures
    and a flag that is true when every measure is present.

    Parsing, the finite check and the flag are stacked projections over column
    references, so no parse expression is repeated inside another; the scan
    reads only the needed columns and all of it runs in generated code.
    """
    measures = list(measures) if measures is not None else measure_columns(df, label)
    keep = [c for c in keep if c in df.columns]
    texts = text_columns(df)
    parsed = df.select(*keep, normalize_label(F.col(label), null_label).alias(label),
                       *[parse_number(F.col(c), c in texts).alias(c) for c in measures])
    finite = parsed.select(*keep, label, *[finite_or_null(c).alias(c) for c in measures])
    return finite.withColumn(clean_flag, all_present(measures))


def clean_rows(df: DataFrame, label: str = LABEL, null_label: str | None = "nan",
               keep: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Clean rows only: measures as finite doubles plus the normalized label.

    Identifiers are dropped, text measures parsed, rows with a missing or
    non-finite measure removed. Repeated rows are kept.
    """
    flows = parsed_flows(df, label=label, null_label=null_label, keep=keep)
    return flows.where("is_clean").drop("is_clean")
