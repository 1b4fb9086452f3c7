from collections.abc import Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.corpus import DOCUMENT_SCHEMA
from viewtally.session import temporary_settings

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = """
    row count label draw score predicted text_hash keep n_lines n_dropped kept_text position fingerprint component_id
    node item_id length piece start offset ids shard rank group part key host path rule verdict lang_pred a.b `c`
""".split()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame from tuples, using the document schema by default.

    Extra columns are appended to test for column name collisions.
    """

    def create_df(rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        for name in CONFLICTING_COLUMNS:
            if name not in arrow_schema.names:
                arrow_table = arrow_table.append_column(
                    name, pa.array(["extra"] * len(rows), pa.string())
                )
        return spark.createDataFrame(arrow_table).coalesce(2)

    return create_df


@pytest.fixture
def small_batches(spark):
    """Split rows into many partitions and Arrow batches so that groups span their boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with temporary_settings(spark, settings):
        yield
