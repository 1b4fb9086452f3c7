"""Small DataFrames built from literal values, such as one row per topic partition."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Embed a few rows as a literal in the query plan. Unlike ``createDataFrame``, this starts no Python workers."""
    rows = list(rows)
    rows_literal = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    # The limit drops no rows; it only gives the optimizer the row count.
    return spark.range(0, 1, 1, 1).select(F.inline(rows_literal)).limit(len(rows))
