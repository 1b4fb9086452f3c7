"""Tests that queries do not depend on data stored only on executors."""

import pytest

from tests.compare import assert_matches_sql
from viewtally.plans.index import discover_queries, get_reference_sql

QUERIES_WITH_CACHE_OR_CHECKPOINT = [
    "archive_repair",
    "count_changelog",
    "distinct_view_counts_stream",
    "postcode_catchments",
    "postcode_count_job",
    "raw_sink_job",
    "user_sessions_stream",
]


@pytest.mark.parametrize("name", QUERIES_WITH_CACHE_OR_CHECKPOINT)
def test_query_matches_reference_sql_after_executor_data_loss(
    spark, odd_dir, losses, name
):
    query = discover_queries()[name]
    assert_matches_sql(query(spark, odd_dir), get_reference_sql(query), odd_dir)
    assert losses
