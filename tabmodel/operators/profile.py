"""Column profiles and type inference for text tables.

Each profile is one aggregate over the table, turned into one row per column
with ``inline`` so it stays a Spark DataFrame; only the schema decisions of a
cleaning plan read the single aggregate row on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmodel.functions.text import (
    MISSING_TOKENS,
    SUPPRESSION_MARKER,
    integer_text,
    missing_cell,
    missing_value,
    number_text,
    tokens_to_null,
)
from tabmodel.operators.clean import column_flags, is_float_type, qcol

BIGINT, DOUBLE, STRING = "bigint", "double", "string"


def _type_checks(c: Column, tokens: Sequence[str]) -> tuple[Column, Column, Column, Column]:
    miss = missing_cell(c, tokens)
    return (
        F.count_if(miss),
        F.bool_or(~miss),
        F.bool_and(miss | integer_text(c)),
        F.bool_and(miss | number_text(c)),
    )


def _type_name(present: Column, all_int: Column, all_num: Column) -> Column:
    return (
        F.when(F.coalesce(present, F.lit(False)) & F.coalesce(all_int, F.lit(False)), F.lit(BIGINT))
        .when(F.coalesce(present, F.lit(False)) & F.coalesce(all_num, F.lit(False)), F.lit(DOUBLE))
        .otherwise(F.lit(STRING))
    )


def infer_text_types(df: DataFrame, columns: Sequence[str] | None = None, tokens: Sequence[str] = MISSING_TOKENS) -> dict[str, str]:
    """Infer 'bigint', 'double' or 'string' for text columns in one job.

    A column whose non-missing cells are all integers is bigint, else all
    numbers double, else string; a column with no non-missing cell is string.
    """
    columns = list(columns if columns is not None else
                   [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
    checks = {}
    for name in columns:
        _, present, all_int, all_num = _type_checks(qcol(name), tokens)
        checks[name] = _type_name(present, all_int, all_num)
    if not checks:
        return {}
    return {k: str(v) for k, v in column_flags(df, checks).items()}


def cast_text_columns(df: DataFrame, types: dict[str, str], tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Map missing-value tokens to null and cast each listed column to its type."""
    out = []
    for name in df.columns:
        c = qcol(name)
        if name in types:
            cell = tokens_to_null(c, tokens)
            out.append((cell if types[name] == STRING else cell.cast(types[name])).alias(name))
        else:
            out.append(c)
    return df.select(*out)


def type_profile(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """One row per text column: column_name, position, missing, inferred_type."""
    fields = [(i, f.name) for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType)]
    aggs = []
    for i, name in fields:
        missing, present, all_int, all_num = _type_checks(qcol(name), tokens)
        aggs += [missing.alias(f"m{i}"), present.alias(f"p{i}"), all_int.alias(f"i{i}"), all_num.alias(f"n{i}")]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(i).cast("int").alias("position"),
            F.col(f"m{i}").cast("bigint").alias("missing"),
            _type_name(F.col(f"p{i}"), F.col(f"i{i}"), F.col(f"n{i}")).alias("inferred_type"),
        )
        for i, name in fields
    ]
    return row.select(F.inline(F.array(*structs)))


def quality_profile(df: DataFrame, table_name: str, markers: Sequence[str] = (SUPPRESSION_MARKER,)) -> DataFrame:
    """One row per column: null and marker counts and whether cleaning keeps it.

    Nulls include NaN in float columns; markers are whole string cells equal
    to one of ``markers``.  Text tokens such as 'N/A' are neither.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        c = qcol(f.name)
        aggs.append(F.count_if(missing_value(c, is_float_type(f.dataType))).alias(f"z{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isin(*markers)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(i).cast("int").alias("position"),
            F.col("rows").cast("bigint").alias("row_count"),
            F.col(f"z{i}").cast("bigint").alias("null_count"),
            F.col(f"x{i}").cast("bigint").alias("marker_count"),
            ((F.col(f"z{i}") == 0) & (F.col(f"x{i}") == 0)).alias("kept"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return row.select(F.inline(F.array(*structs)))
