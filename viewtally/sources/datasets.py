"""Readers for the named queries' input tables and for streaming Parquet directories."""

from pyspark.sql import DataFrame, SparkSession

from viewtally import schemas
from viewtally.sources.warehouse import LAYOUTS, Warehouse

INPUT_TABLES = {
    "view_topic": schemas.TOPIC_RECORD_SCHEMA,
    "late_topic": schemas.TOPIC_RECORD_SCHEMA,
    "view_feed": schemas.DECODED_RECORD_SCHEMA,
    "consumer_offsets": schemas.OFFSET_COMMIT_SCHEMA,
    "raw_files": schemas.RAW_FILE_SCHEMA,
    "page_view": schemas.VIEW_SCHEMA,
    "postcode_view_count": schemas.COUNT_SCHEMA,
    "count_updates": schemas.COUNT_UPDATE_SCHEMA,
}

MICRO_BATCH_BYTES_PER_CORE = 64 * 2**20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the warehouse at ``data_dir`` if it exists there, otherwise from ``<name>.parquet``."""
    schema = INPUT_TABLES[name]
    warehouse = Warehouse(spark, data_dir)
    if name in LAYOUTS and warehouse[name].exists():
        return warehouse[name].read().select(*schemas.parse_column_types(schema))
    if name == "consumer_offsets" and warehouse.has_consumer_offsets():
        return warehouse.consumer_offsets().select(*schemas.parse_column_types(schema))
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in place with no ordering guarantee. Use ``Replay`` for an ordered stream."""
    # The file stream source accepts a single file only as a glob pattern, hence the braces.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", INPUT_TABLES[name])


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files oldest first, capping the micro-batch size so a backlog does not overload the cluster."""
    max_bytes = MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )
