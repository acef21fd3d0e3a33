"""Column expressions shared by the operators."""

from flowlab.functions.text import (
    BLANKS,
    normalize_label,
    parse_number,
    strip_blanks,
)
from flowlab.functions.hashing import seeded_hash

__all__ = ["BLANKS", "normalize_label", "parse_number", "strip_blanks", "seeded_hash"]
