"""DataFrame helpers shared by the corpus operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` so other columns are pruned and cannot collide with internal ones."""
    return docs_df.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def drop_null_ids(docs_df: DataFrame) -> DataFrame:
    return docs_df.filter("doc_id IS NOT NULL")


def wrap_rows_in_struct(docs_df: DataFrame) -> DataFrame:
    """Drop null ids and nest each row in a ``row`` struct alongside ``doc_id`` to avoid name collisions in joins."""
    return drop_null_ids(docs_df).select(
        F.col("doc_id").cast("bigint"), F.expr("struct(*) AS row")
    )


def shared(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
