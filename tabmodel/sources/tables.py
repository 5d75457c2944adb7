"""Parquet tables of the study, read by name from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRACTS = "food_access_tracts"
SURVEY = "area_survey"
HEALTH = "health_outcomes"
SURVEY_COLUMNS = "survey_columns"
SOURCE_FILES = "source_files"
SURVEY_RELEASES = "survey_releases"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def study_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw inputs: tracts, survey and health outcomes."""
    return (read_table(spark, folder, TRACTS), read_table(spark, folder, SURVEY),
            read_table(spark, folder, HEALTH))


def table_glob(folder: str, name: str) -> str:
    """A path pattern a streaming file source can watch for table ``name``.

    A table stored as a folder of files is watched as that folder; a table
    stored as one file is matched by a pattern naming exactly that file.
    """
    path = os.path.join(folder, f"{name}.parquet")
    if os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"
