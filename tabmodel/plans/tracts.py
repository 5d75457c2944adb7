"""Tract tables kept over time: the current revision of every tract.

The current table is a sequence of versions ``v000001``, ``v000002`` ...
under one folder.  A merge reads the newest committed version (one whose
write finished with ``_SUCCESS``), keeps the latest revision per tract of
it and the batch, and writes the next version; a merge that stops midway
leaves no committed version behind, so readers never see half a table.
Merging keeps the greatest ``released_at`` per tract, which is idempotent
and order-free: replaying a batch changes nothing, and an older revision
never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabmodel.operators.relational import latest_revision
from tabmodel.session import list_children, path_exists

TRACT_KEY = "CensusTract"
REVISION = "released_at"


def _versions(spark: SparkSession, folder: str) -> list[str]:
    names = sorted(n for n in list_children(spark, folder) if n.startswith("v") and n[1:].isdigit())
    return [n for n in names if path_exists(spark, f"{folder}/{n}/_SUCCESS")]


def current_tracts(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest committed version of the current-tracts table, or None."""
    done = _versions(spark, folder)
    return spark.read.parquet(f"{folder}/{done[-1]}") if done else None


def upsert_tracts(spark: SparkSession, folder: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the current-tracts table in ``folder``; return the new version."""
    current = current_tracts(spark, folder)
    merged_input = batch if current is None else current.unionByName(batch.select(*current.columns))
    merged = latest_revision(merged_input, TRACT_KEY, REVISION)
    taken = [int(n[1:]) for n in list_children(spark, folder) if n.startswith("v") and n[1:].isdigit()]
    target = f"{folder}/v{(max(taken) + 1 if taken else 1):06d}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
