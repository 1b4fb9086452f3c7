import os
from collections.abc import Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic import dataframe as classic

from tests.made_up import to_arrow_table, generate_edge_case_tables, write_tables
from viewtally.operators import scaling
from viewtally.plans.workspace import Workspace
from viewtally.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "viewtally tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            # No result may depend on the zone, so the tests use one that is not even a whole hour from UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark):
    """Makes a DataFrame from tuples and a schema."""

    def make(rows: Sequence[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(to_arrow_table(rows, schema))

    return make


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Take the paths meant for lookups that are too large to broadcast, and for keys that are hot."""
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scaling, "HOT_KEY_ROWS", 5)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def losses(spark, monkeypatch) -> list[str]:
    """Drops all cached blocks and shuffle outputs after every write and checkpoint, and notes each time."""
    context, noted = spark.sparkContext._jsc, []

    def then_lose_everything(step):
        def run(*arguments, **options):
            result = step(*arguments, **options)
            services = context.sc().env()
            for rdd_id in context.getPersistentRDDs():
                services.blockManager().master().removeRdd(rdd_id, True)
            services.mapOutputTracker().removeOutputsOnExecutor(services.executorId())
            noted.append(step.__name__)
            return result

        return run

    monkeypatch.setattr(
        classic.DataFrame,
        "checkpoint",
        then_lose_everything(classic.DataFrame.checkpoint),
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", then_lose_everything(DataFrameWriter.parquet)
    )
    return noted
