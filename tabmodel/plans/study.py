"""The study context: one modelling table, split and folds shared by all jobs.

Each derived table is written once under the output folder and read back,
which cuts its lineage (a lost executor recomputes from the written files,
not from the raw sources) and lets every later query of the same session
reuse it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmodel.operators.clean import drop_null_columns, qcol
from tabmodel.operators.split import holdout_split, stratified_folds
from tabmodel.plans.prepare import (
    AREA_KEY,
    LABEL,
    ROW_ID,
    area_rollup,
    model_features,
    prepare_late_label,
    prepare_modelling_table,
    row_key,
)
from tabmodel.session import input_state, output_dir, write_table
from tabmodel.sources.tables import HEALTH, SURVEY, TRACTS, study_tables

TEST_SIZE = 0.2
SPLIT_SEED = 42
KEY = "rk"

# Stands between the key that repeated rows share and a row's number among them.
_COPY = "\x1f"

_written: dict[tuple[str, str, str], str] = {}


def _numbered(table: DataFrame) -> DataFrame:
    """Add ``rk``: the row key, with a number behind it for the second and later rows that share it."""
    shared = row_key(table)
    copy = F.row_number().over(Window.partitionBy(shared).orderBy(F.xxhash64(*[qcol(c) for c in table.columns])))
    return table.withColumn(KEY, F.when(copy == 1, shared).otherwise(F.concat(shared, F.lit(_COPY), copy.cast("string"))))


class Study:
    """Tables of one study run over the raw tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, variant: str = "main"):
        self.spark = spark
        self.folder = folder
        self.variant = variant
        state = input_state(spark, [f"{folder}/{t}.parquet" for t in (TRACTS, SURVEY, HEALTH)])
        tag = hashlib.sha1(f"{folder}|{variant}|{state}".encode()).hexdigest()[:12]
        self.out = output_dir(spark, f"study-{tag}")

    def _cached(self, name: str, build) -> DataFrame:
        slot = (self.spark.sparkContext.applicationId, self.out, name)
        if slot not in _written:
            path = f"{self.out}/{name}"
            write_table(build(), path)
            _written[slot] = path
        return self.spark.read.parquet(_written[slot])

    def raw(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return study_tables(self.spark, self.folder)

    def rollup(self) -> DataFrame:
        """The area roll-up, which all variants of the study share."""
        if self.variant != "main":
            return Study(self.spark, self.folder).rollup()
        return self._cached("area_rollup", lambda: area_rollup(self.raw()[0]))

    def table(self) -> DataFrame:
        """The modelling table, with the row key ``rk``."""
        def build():
            prep = prepare_modelling_table if self.variant == "main" else prepare_late_label
            _, survey, health = self.raw()
            return _numbered(prep(self.rollup(), survey, health))
        return self._cached("modelling_table", build)

    def modelling_rows(self) -> DataFrame:
        """The modelling table as prepared, without the row key."""
        return self.table().drop(KEY)

    def features(self, keep_label_source: bool = False, drop_incomplete: bool = False) -> list[str]:
        t = self.modelling_rows()
        if drop_incomplete:
            t = drop_null_columns(t.select(*[qcol(c) for c in model_features(t, keep_label_source)]))
            return t.columns
        return model_features(t, keep_label_source)

    def split(self) -> DataFrame:
        """rk, NAME, OBJECTID, Obese, is_test for every modelling row."""
        def build():
            rows = self.table().select(KEY, AREA_KEY, ROW_ID, LABEL)
            return holdout_split(rows, F.substring_index(KEY, _COPY, 1), TEST_SIZE, SPLIT_SEED)
        return self._cached("holdout_split", build)

    def folds(self, k: int) -> DataFrame:
        """rk, NAME, OBJECTID, Obese, fold for every modelling row."""
        def build():
            rows = self.table().select(KEY, AREA_KEY, ROW_ID, LABEL)
            return stratified_folds(rows, F.col(KEY), LABEL, k)
        return self._cached(f"folds_{k}", build)

    def with_split(self) -> DataFrame:
        """Modelling rows with is_test."""
        return self.table().join(self.split().select(KEY, "is_test"), KEY)

    def with_folds(self, k: int) -> DataFrame:
        """Modelling rows with fold."""
        return self.table().join(self.folds(k).select(KEY, "fold"), KEY)
