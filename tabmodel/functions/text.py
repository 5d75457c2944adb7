"""Column expressions for text cells: missing-value tokens, markers, number shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that read as a missing value in survey and health exports.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A")

# The survey's suppression marker: a whole cell holding exactly this text.
SUPPRESSION_MARKER = "(X)"

# Whole-cell shapes for type inference; surrounding white space does not match.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def missing_cell(c: Column, tokens=MISSING_TOKENS) -> Column:
    """True where a text cell is null or one of the missing-value tokens."""
    return c.isNull() | c.isin(*tokens)


def tokens_to_null(c: Column, tokens=MISSING_TOKENS) -> Column:
    """The cell, or null where it is a missing-value token."""
    return F.when(missing_cell(c, tokens), F.lit(None)).otherwise(c)


def integer_text(c: Column) -> Column:
    """True where the text is an optional sign and digits that fit a bigint."""
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def number_text(c: Column) -> Column:
    """True where the text is a plain decimal number, optionally with exponent."""
    return c.rlike(NUMBER_PATTERN) & c.try_cast("double").isNotNull()


def missing_value(c: Column, is_float: bool) -> Column:
    """True where a typed cell is missing: null, or NaN in a float column."""
    return (c.isNull() | F.isnan(c)) if is_float else c.isNull()
