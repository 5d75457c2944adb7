"""Delivered files: each workbook loaded once, columns matched over the years, the study built from files."""

from __future__ import annotations

import csv as plain_csv
import io
import sys

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabmodel.plans import jobs
from tabmodel.sources import deliveries, tables


def test_survey_history_matches_files_read_one_by_one(spark, sf001):
    plain_csv.field_size_limit(sys.maxsize)
    expected = []
    for r in tables.read_table(spark, sf001, tables.SURVEY_RELEASES).collect():
        for row in plain_csv.DictReader(io.StringIO(bytes(r.content).decode("utf-8-sig"), newline="")):
            if row["GEO_ID"] != "Geography":
                expected.append((r.year, row["GEO_ID"], row["NAME"], row["C01_006M"] or None, row.get("C07_051E") or None, row.get("NOTE") or None))
    found = jobs.survey_history(spark, sf001)
    assert found.dtypes[3] == ("C01_006E", "bigint") and found.dtypes[5] == ("C02_012E", "double")
    plain = [(r.year, r.GEO_ID, r.NAME, r.C01_006M, r.C07_051E, r.NOTE) for r in found.collect()]
    assert sorted(plain) == sorted((*e[:4], float(e[4]) if e[4] else None, e[5]) for e in expected)


def test_modelling_table_from_delivered_files(spark, sf001):
    tracts, survey, health = deliveries.read_deliveries(tables.read_table(spark, sf001, tables.SOURCE_FILES))
    loaded = {r.kind: r.n for r in jobs.source_file_load_log(spark, sf001).groupBy("kind").agg(F.sum("n_rows").alias("n")).collect()}
    assert {"tracts": tracts.count(), "survey": survey.count(), "health": health.count()} == loaded
    prepared = jobs.prepare_from_source_files(spark, sf001)
    names = [{r.NAME for r in df.select("NAME").distinct().collect()} for df in (survey, health)]
    names.append({r.State for r in tracts.select("State").distinct().collect()})
    assert {r.NAME for r in prepared.collect()} == set.intersection(*names) and prepared.count() > 0
    assert {"Obese", "C02_012E", "Pop2010"} <= set(prepared.columns)
