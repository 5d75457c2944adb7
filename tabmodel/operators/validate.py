"""Row checks on tract rows before the roll-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule names, in the order they are checked.
SUPPRESSED_COUNT = "suppressed_count"
UNTRIMMED_NAME = "untrimmed_name"
QUARANTINE_COLUMNS = ("CensusTract", "released_at", "source_file", "sheet_row")


def strip_blanks(c: Column) -> Column:
    """The text without leading and trailing white space (any Unicode blank)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def failed_rules(df: DataFrame) -> Column:
    """Array of the names of the rules a tract row fails (possibly empty)."""
    suppressed = (F.col("Pop2010") < 0) | (F.col("OHU2010") < 0)
    untrimmed = F.col("State") != strip_blanks(F.col("State"))
    return F.filter(F.array(F.when(suppressed, F.lit(SUPPRESSED_COUNT)),
                            F.when(untrimmed, F.lit(UNTRIMMED_NAME))), lambda r: r.isNotNull())


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantine): one quarantine row per input row and failed rule.

    Case differences are not checked.  A repeated bad row is quarantined as
    often as it occurs.
    """
    checked = df.withColumn("_reasons", failed_rules(df))
    valid = checked.filter(F.size("_reasons") == 0).drop("_reasons")
    quarantine = checked.select(*QUARANTINE_COLUMNS, F.explode("_reasons").alias("reason"))
    return valid, quarantine
