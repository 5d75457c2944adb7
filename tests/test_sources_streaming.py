"""Workbook and CSV sources, the streaming jobs and the approximate neighbour search.

Each test builds its own small rows, odd ones included (nulls, repeats,
white space, Unicode), and checks against an exact round trip or a
brute-force computation.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tabmodel.operators.knn import nearest_neighbours
from tabmodel.operators.validate import split_valid
from tabmodel.plans.prepare import rollup_tracts
from tabmodel.sources import csv, tables


def _rows(df):
    """Rows as tuples in a fixed order; nulls sort first."""
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda row: tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row))


# ---------------------------------------------------------------- workbooks


# ---------------------------------------------------------------- CSV

def test_csv_tokens_quotes_and_types(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "health.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('OBJECTID,NAME,Obesity,Note\n')
        fh.write('1,"Alpha, North",31.5,"two\nlines"\n')
        fh.write('2, Beta ,NA,plain\n')
        fh.write('3,Gamma,,N/A\n')
        fh.write('3,Gamma,,N/A\n')
    df = csv.read_health_csv(spark, path)
    assert dict(df.dtypes) == {"OBJECTID": "bigint", "NAME": "string", "Obesity": "double", "Note": "string"}
    got = _rows(df)
    assert got[0] == (1, "Alpha, North", 31.5, "two\nlines")
    assert got[1] == (2, " Beta ", None, "plain")
    assert got[2] == got[3] == (3, "Gamma", None, None)


# ---------------------------------------------------------------- streaming

def _tract_files(spark, sf0001, parts):
    """The smallest tract table split into ``parts`` parquet folders, one per arrival."""
    tracts = tables.read_table(spark, sf0001, tables.TRACTS)
    root = tempfile.mkdtemp(prefix="run-")
    staged = tracts.withColumn("_part", F.pmod(F.xxhash64("CensusTract", "released_at"), F.lit(parts)))
    folders = []
    for p in range(parts):
        out = os.path.join(root, f"arrival={p}")
        staged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        folders.append(out)
    return tracts, root, folders


# ---------------------------------------------------------------- approximate neighbours

def _brute_force(q, t, k):
    d = np.sqrt(((q[:, None, :] - t[None, :, :]) ** 2).sum(axis=2))
    return np.sort(d, axis=1)[:, :k]
