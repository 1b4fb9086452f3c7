"""Compare each named query with its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_matches_sql, get_query_plan
from viewtally.plans.index import discover_queries, get_reference_sql

QUERIES = discover_queries()
WITH_SQL = sorted(name for name, query in QUERIES.items() if get_reference_sql(query))
CASES = [
    (data_fixture, name)
    for data_fixture in ("sample_dir", "odd_dir")
    for name in WITH_SQL
]
CASES += [("empty_dir", name) for name in sorted(QUERIES)]
QUERIES_WITH_LOOKUPS = [
    "backfill_corrections",
    "consumer_lag",
    "count_changelog",
    "final_counts_stream",
    "lateness_classes",
    "page_transitions",
    "postcode_catchments",
    "postcode_count_job",
    "postcode_spelling_variants",
    "redelivered_messages",
    "strict_ingest_check",
    "user_sessions_stream",
]
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
MAX_CONCURRENT_QUERIES = 4


def check(spark: SparkSession, name: str, data_dir: str) -> None:
    """Check a query's plan and result. Queries without SQL have their own tests and run here only on empty tables."""
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_query_plan(result_df))
    if sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected cases concurrently, since a query on small tables uses only one core."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            (data_fixture, name): pool.submit(
                check, spark.newSession(), name, request.getfixturevalue(data_fixture)
            )
            for data_fixture, name in selected_cases
        }


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(outcomes, case):
    outcomes[case].result()


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_when_lookups_are_too_large_to_broadcast(
    spark, odd_dir, nothing_is_small, name
):
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    ("name", "in_scan"),
    [
        (
            "minute_view_totals",
            "ReadSchema: struct<postcode:string,event_time:timestamp>",
        ),
        (
            "offset_gaps",
            "ReadSchema: struct<partition_id:bigint,msg_offset:bigint,arrival_time:timestamp>",
        ),
        ("archive_range_scan", "GreaterThanOrEqual(event_time,"),
        ("backfill_corrections", "GreaterThanOrEqual(event_time,"),
        ("backfill_corrections", "GreaterThanOrEqual(window_start,"),
        ("unarchived_late_views", "GreaterThanOrEqual(event_time,"),
        ("arrival_delay_profile", "LessThanOrEqual(event_ms,"),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(spark, odd_dir, name, in_scan):
    assert in_scan in get_query_plan(QUERIES[name](spark, odd_dir))


def test_raw_compaction_groups_shuffles_file_text_once(spark, odd_dir):
    exchanges = re.findall(
        r"Exchange\nInput.*",
        get_query_plan(QUERIES["raw_compaction_groups"](spark, odd_dir)),
    )
    assert sum("file_text" in exchange for exchange in exchanges) == 1


def test_docs_list_every_query_with_its_docstring():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in docs_text
    ] == []
