"""Query and reporting commands."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from viewtally.cli.options import (
    ARGUMENT_OPTION,
    LATE_TOPIC_OPTION,
    SOURCE_OPTIONS,
    WAREHOUSE_OPTION,
    CommandGroup,
    parse_run_arguments,
    option,
    open_topic_from_args,
)
from viewtally.jobs.snapshot import snapshot_topics
from viewtally.plans.index import discover_queries
from viewtally.sources.warehouse import Warehouse

OUTPUT = option(
    "--output",
    help="new folder for the result as Parquet (default: show the first rows)",
)

commands = CommandGroup()


def _deliver(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


@commands.add(
    option(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
    option(
        "--data-dir",
        required=True,
        help="a warehouse, or a folder with the input tables as NAME.parquet",
    ),
    ARGUMENT_OPTION,
    OUTPUT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    query_func = discover_queries()[args.name]
    _deliver(
        query_func(spark, args.data_dir, **parse_run_arguments(query_func, args)), args
    )


@commands.add(
    option("statement", help="for example: SELECT count(*) FROM page_view"),
    WAREHOUSE_OPTION,
    OUTPUT,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the warehouse tables."""
    for name, table in Warehouse(spark, args.warehouse).tables().items():
        table.read().createOrReplaceTempView(name)
    _deliver(spark.sql(args.statement), args)


@commands.add(
    *SOURCE_OPTIONS,
    LATE_TOPIC_OPTION,
    option("--data-dir", required=True, help="folder for the input tables"),
)
def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the view and late-view topics into input tables for the named queries."""
    records_df, late_records_df = (
        open_topic_from_args(spark, args, args.source, name).read()
        for name in (args.topic, args.late_topic)
    )
    snapshot_topics(records_df, late_records_df, args.data_dir)


@commands.add(WAREHOUSE_OPTION)
def status(spark: SparkSession, args: Namespace) -> None:
    """Show each table's date range and folder count without reading any rows."""
    for name, table in Warehouse(spark, args.warehouse).tables().items():
        days = table.days() if table.layout.day else []
        date_summary = (
            f" on {len(days)} days from {days[0]} to {days[-1]}" if days else ""
        )
        print(f"{name}: {len(table.folders())} folders{date_summary}")
