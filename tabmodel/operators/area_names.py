"""One common spelling for area names that differ in case, outer white space or accent encoding."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def common_spelling(names: pd.Series) -> pd.Series:
    """Names without outer white space, in lower case and composed Unicode form (NFC)."""
    return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n.strip().lower()))


def crosswalk(sources: dict[str, DataFrame]) -> DataFrame:
    """source, name, n_rows, common_name, n_sources for every distinct ``name`` of each source.

    Names are counted before they are spelled anew, so Python sees each
    distinct name once.  Rows without a name are left out.
    """
    counted = reduce(DataFrame.unionByName, [
        rows.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("source", F.lit(source)) for source, rows in sources.items()])
    spelled = counted.withColumn("common_name", common_spelling("name"))
    same = Window.partitionBy("common_name")
    return spelled.select("source", "name", "n_rows", "common_name",
                          F.size(F.collect_set("source").over(same)).alias("n_sources"))
