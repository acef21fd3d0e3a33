"""Text handling for labels and measures exported as text.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of labels and number text: space, tab, line
# feed, carriage return, form feed and vertical tab.
BLANKS = " \t\n\r\f\u000b"

# A decimal number with optional sign, fraction and exponent ("1", "-2.5", ".5",
# "1.", "1.5E+06").
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Spellings of the special values, compared in lower case.
POSITIVE_INFINITY = ("inf", "+inf", "infinity", "+infinity")
NEGATIVE_INFINITY = ("-inf", "-infinity")
NOT_A_NUMBER = ("nan", "+nan", "-nan")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove blanks (spaces, tabs, line breaks) from both ends; inner text is kept."""
    return F.btrim(_col(c), F.lit(BLANKS))


def normalize_label(c: Column | str, null_as: str | None = "nan") -> Column:
    """Label as clean text: cast to text and strip surrounding blanks.

    A missing label becomes ``null_as`` (the text ``'nan'`` by default, as a table
    library turning a missing value into text would write it); pass ``None`` to
    keep it missing.
    """
    label = strip_blanks(_col(c).cast("string"))
    return label if null_as is None else F.coalesce(label, F.lit(null_as))


def parse_number(c: Column | str, is_text: bool) -> Column:
    """Parse a measure as a double.

    Numeric columns are cast. Text is stripped and read when it is a decimal
    number or a spelling of infinity or NaN (any case); anything else becomes
    null, never an error.
    """
    col = _col(c)
    if not is_text:
        return col.cast("double")
    text = strip_blanks(col)
    lowered = F.lower(text)
    return (
        F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))
        .when(lowered.isin(*POSITIVE_INFINITY), F.lit(float("inf")))
        .when(lowered.isin(*NEGATIVE_INFINITY), F.lit(float("-inf")))
        .when(lowered.isin(*NOT_A_NUMBER), F.lit(float("nan")))
    )


def finite_or_null(c: Column | str) -> Column:
    """The value when it is finite, else null (for +-infinity and NaN)."""
    col = _col(c)
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)
