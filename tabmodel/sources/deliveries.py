"""Delivered files held as rows of bytes: tract workbooks, survey and health CSV exports."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmodel.plans.prepare import TRACT_AREA, TRACT_MEANS, TRACT_SUMS
from tabmodel.session import ship_package
from tabmodel.sources import xlsx
from tabmodel.sources.csv import parse_csv_files, type_text_table

WORKBOOK = "tracts"
# Columns that a delivered tract workbook must have, in any order.
WORKBOOK_SCHEMA = T.StructType(
    [T.StructField("CensusTract", T.LongType()), T.StructField(TRACT_AREA, T.StringType()),
     T.StructField("County", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in (*TRACT_SUMS, *TRACT_MEANS)]
    + [T.StructField("PovertyRate", T.DoubleType())])
LOG_SCHEMA = "file_id bigint, file_name string, kind string, loaded boolean, n_rows bigint, n_columns int"


def _csv_size(content: bytes) -> tuple[int, int]:
    """(data rows, header columns); a line break inside quotes starts no row."""
    csv.field_size_limit(sys.maxsize)
    lines = csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline=""))
    header = next(lines, [])
    return sum(1 for cells in lines if cells), len(header)


def _size(kind: str, content: bytes) -> tuple[bool, int, int | None]:
    """(loaded, rows, columns) of one file; a workbook with any fault is rejected whole."""
    if kind != WORKBOOK:
        return True, *_csv_size(content)
    try:
        return True, xlsx.check_workbook(content, WORKBOOK_SCHEMA), len(xlsx.decode_first_sheet(content)[0])
    except Exception:
        return False, 0, None


def read_deliveries(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Tracts, survey (as text) and health outcomes from the delivered files; faulty workbooks are left out whole."""
    books = files.filter(F.col("kind") == WORKBOOK).select(F.col("file_id").cast("string").alias("path"), "content")
    decoded = xlsx.decode_workbooks(books, WORKBOOK_SCHEMA)
    tracts = xlsx.type_cells(decoded.filter(F.col(xlsx.ERROR).isNull()), WORKBOOK_SCHEMA)
    survey, health = (parse_csv_files(files.filter(F.col("kind") == kind), "file_id").drop("file_id") for kind in ("survey", "health"))
    return tracts, survey, type_text_table(health)


def load_log(files: DataFrame) -> DataFrame:
    """file_id, file_name, kind, loaded, n_rows, n_columns of every delivered file."""
    ship_package(files.sparkSession)

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_size(kind, bytes(content)) for kind, content in zip(batch["kind"], batch["content"])]
            log = batch[["file_id", "file_name", "kind"]].copy()
            log["loaded"] = [f[0] for f in found]
            log["n_rows"] = [f[1] for f in found]
            log["n_columns"] = pd.array([f[2] for f in found], dtype="Int32")
            yield log

    return files.select("file_id", "file_name", "kind", "content").mapInPandas(sizes, LOG_SCHEMA)
