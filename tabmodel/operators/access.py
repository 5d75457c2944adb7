"""People, not tracts, who live where food is hard to reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Flags of low-income tracts with low access, and what their residents are counted as.
ACCESS_FLAGS = {
    "LILATracts_1And10": "residents_1_and_10", "LILATracts_halfAnd10": "residents_half_and_10",
    "LILATracts_1And20": "residents_1_and_20", "LILATracts_Vehicle": "residents_vehicle",
}
# Tract columns that the count needs.
COLUMNS = ("State", "County", "Pop2010", *ACCESS_FLAGS)


def residents_by_level(tracts: DataFrame) -> DataFrame:
    """Residents of flagged tracts per county, per area and overall, told apart by ``level``.

    Tracts with a suppressed (negative) count are counted but add no residents.
    The counties are summed first, and the higher levels from them.
    """
    known = F.when(F.col("Pop2010") >= 0, F.col("Pop2010")).otherwise(0)
    sums = {"n_tracts": F.lit(1), "n_suppressed": (F.col("Pop2010") < 0).cast("int"), "residents": known}
    sums |= {name: F.when(F.col(flag) == 1, known).otherwise(0) for flag, name in ACCESS_FLAGS.items()}
    counties = tracts.groupBy("State", "County").agg(*[F.sum(value).cast("bigint").alias(name) for name, value in sums.items()])
    levels = counties.groupingSets([("State", "County"), ("State",), ()], "State", "County").agg(
        F.grouping_id().alias("_level"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sums])
    level = F.when(F.col("_level") == 0, "county").when(F.col("_level") == 1, "area").otherwise("all")
    return levels.select(level.alias("level"), "State", "County", *sums,
                         F.when(F.col("residents") > 0, F.col("residents_1_and_10") / F.col("residents")).alias("share_1_and_10"))
