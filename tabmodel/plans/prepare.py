"""Preparation of the modelling table from the three raw sources.

Tracts are pruned of incomplete columns and rolled up to one row per area;
the survey loses its descriptive rows and any column with a missing value or
a suppression marker, and its text columns get inferred types; health rows
are pruned and labelled.  The three are then joined on the area name.
Tracts are read once: the roll-up counts missing cells beside its sums.  The
two small sources cost one profiling aggregate each before their ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmodel.functions.text import MISSING_TOKENS, SUPPRESSION_MARKER, missing_cell
from tabmodel.operators.clean import (
    column_flags,
    drop_descriptive_rows,
    drop_null_columns,
    numeric_columns,
    qcol,
    rename_columns,
    threshold_label,
)
from tabmodel.operators.profile import STRING, _type_checks, _type_name, cast_text_columns
from tabmodel.operators.relational import group_aggregate, merge_tables
from tabmodel.session import scratch_dir, write_table

# Tract columns summed per area (resident and housing-unit counts).
TRACT_SUMS = ("Pop2010", "OHU2010")
# Tract 0/1 flags averaged per area, in output order.
TRACT_MEANS = (
    "Urban", "GroupQuartersFlag", "LILATracts_1And10", "LILATracts_halfAnd10",
    "LILATracts_1And20", "LILATracts_Vehicle", "HUNVFlag", "LowIncomeTracts",
    "LA1and10", "LAhalfand10", "LA1and20", "LATracts_half", "LATracts1",
    "LATracts10", "LATracts20", "LATractsVehicle_20",
)

AREA_KEY = "NAME"
TRACT_AREA = "State"
LABEL_SOURCE = "Obesity"
LABEL = "Obese"
OBESITY_THRESHOLD = 30.0
ROW_ID = "OBJECTID"


def rollup_tracts(tracts: DataFrame, key: str = TRACT_AREA) -> DataFrame:
    """Roll tracts up by area, without the columns that hold a missing cell.

    Grouping is by the area name exactly as stored; rows without one are
    left out.  Counts are summed and flags averaged over rows.  The tracts are
    scanned once: the written roll-up, one row per area, tells which columns
    are complete.
    """
    sums = [c for c in TRACT_SUMS if c in tracts.columns]
    means = [c for c in TRACT_MEANS if c in tracts.columns]
    rolled = group_aggregate(tracts, key, sums, means, missing="_missing")
    areas = write_table(rolled, scratch_dir(tracts.sparkSession, "areas"))
    incomplete = column_flags(areas, {c: F.sum(F.col("_missing")[c]) > 0 for c in [*sums, *means]})
    return areas.select(qcol(key), *[qcol(c) for c in [*sums, *means] if not incomplete[c]])


def area_rollup(tracts: DataFrame) -> DataFrame:
    """The tract roll-up keyed by the shared area column ``NAME``."""
    return rename_columns(rollup_tracts(tracts), {TRACT_AREA: AREA_KEY})


def survey_plan(survey: DataFrame, key: str = AREA_KEY) -> tuple[list[str], dict[str, str]]:
    """Columns the survey keeps and their inferred types, from one aggregate.

    A column goes if any cell is missing (null or a missing-value token) or
    equals the suppression marker.  The key stays text.
    """
    checks: dict[str, Column] = {}
    for name in survey.columns:
        c = qcol(name)
        checks[f"miss:{name}"] = F.bool_or(missing_cell(c, MISSING_TOKENS))
        checks[f"mark:{name}"] = F.bool_or(c == F.lit(SUPPRESSION_MARKER))
        _, present, all_int, all_num = _type_checks(c, MISSING_TOKENS)
        checks[f"type:{name}"] = _type_name(present, all_int, all_num)
    flags = column_flags(survey, checks)
    kept = [n for n in survey.columns if not flags[f"miss:{n}"] and not flags[f"mark:{n}"]]
    types = {n: (STRING if n == key else flags[f"type:{n}"]) for n in kept}
    return kept, types


def clean_survey(survey: DataFrame) -> DataFrame:
    """Survey without descriptive rows, pruned columns, and typed cells."""
    rows = drop_descriptive_rows(survey)
    kept, types = survey_plan(rows)
    return cast_text_columns(rows.select(*[qcol(c) for c in kept]), types)


def clean_health(health: DataFrame) -> DataFrame:
    """Health rows pruned of incomplete columns, with the 0/1 obesity label."""
    cleaned = drop_null_columns(health)
    if LABEL_SOURCE not in cleaned.columns:
        raise ValueError(f"label source column {LABEL_SOURCE!r} was pruned for missing values")
    return threshold_label(cleaned, LABEL_SOURCE, OBESITY_THRESHOLD, LABEL)


def prepare_modelling_table(areas: DataFrame, survey: DataFrame, health: DataFrame) -> DataFrame:
    """Area roll-up, survey and labelled health rows inner-joined on the area name."""
    return merge_tables([areas, clean_survey(survey), clean_health(health)], AREA_KEY)


def prepare_late_label(areas: DataFrame, survey: DataFrame, health: DataFrame) -> DataFrame:
    """Variant: health joined unpruned; the label added after the join (missing gives 0)."""
    joined = merge_tables([areas, clean_survey(survey), health], AREA_KEY)
    return threshold_label(joined, LABEL_SOURCE, OBESITY_THRESHOLD, LABEL)


def merge_sources(tracts: DataFrame, survey: DataFrame, health: DataFrame) -> DataFrame:
    """Roll-up, survey (descriptive rows removed, otherwise raw) and raw health, joined."""
    return merge_tables([area_rollup(tracts), drop_descriptive_rows(survey), health], AREA_KEY)


def row_key(df: DataFrame) -> Column:
    """The row key ``NAME || ':' || OBJECTID`` that orders splits and breaks ties."""
    return F.concat(qcol(AREA_KEY), F.lit(":"), qcol(ROW_ID).cast("string"))


def model_features(table: DataFrame, keep_label_source: bool = False) -> list[str]:
    """Numeric feature columns: all numeric columns except the label (and its source)."""
    exclude = [LABEL] + ([] if keep_label_source else [LABEL_SOURCE])
    return numeric_columns(table, exclude)


def feature_table(table: DataFrame, key: str = AREA_KEY, label: str = LABEL,
                  exclude: tuple[str, ...] = (LABEL_SOURCE,)) -> DataFrame:
    """key, then numeric features except label and ``exclude``, then ``label``."""
    feats = numeric_columns(table, [label, *exclude])
    return table.select(qcol(key), *[qcol(c) for c in feats], qcol(label).alias("label"))
