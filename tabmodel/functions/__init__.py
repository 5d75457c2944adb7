"""Column expressions and shared distributed building blocks."""

from tabmodel.functions.text import (
    INTEGER_PATTERN,
    MISSING_TOKENS,
    NUMBER_PATTERN,
    SUPPRESSION_MARKER,
    integer_text,
    missing_cell,
    missing_value,
    number_text,
    tokens_to_null,
)

__all__ = [
    "INTEGER_PATTERN",
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "SUPPRESSION_MARKER",
    "integer_text",
    "missing_cell",
    "missing_value",
    "number_text",
    "tokens_to_null",
]
