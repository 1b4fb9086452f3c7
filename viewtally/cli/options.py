"""Command registration helpers and shared CLI options."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from viewtally.functions.times import SECOND_MS
from viewtally.operators.event_time import DEFAULT_POLICY
from viewtally.sources.catalog import CatalogTable
from viewtally.sources.raw_archive import FILE_PREFIX
from viewtally.sources.topics import LATE_TOPIC, VIEW_TOPIC, Topic, open_topic

Option = Callable[[ArgumentParser], object]
Command = Callable[[SparkSession, Namespace], None]


class CommandGroup:
    """A group of commands. A function's name and docstring become its command's name and help."""

    def __init__(self):
        self._declared: list[tuple[Command, Sequence[Option]]] = []

    def add(self, *options: Option) -> Callable[[Command], Command]:
        def register(command: Command) -> Command:
            self._declared.append((command, options))
            return command

        return register

    def add_to(self, subparsers) -> None:
        for command, options in self._declared:
            parser = subparsers.add_parser(
                command.__name__.replace("_", "-"),
                help=command.__doc__,
                description=command.__doc__,
            )
            parser.set_defaults(run=command)
            for add_option in options:
                add_option(parser)


def option(*names: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(*names, **kwargs)


def mutually_exclusive(*options: Option, required: bool = False) -> Option:
    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=required)
        for add_option in options:
            add_option(group)

    return add_group


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def seconds(text: str) -> int:
    """Convert a command-line duration in seconds to the milliseconds used by the library."""
    return int(text) * SECOND_MS


def duration_option(flag: str, policy_field: str, description: str) -> Option:
    default_ms = getattr(DEFAULT_POLICY, policy_field)
    help_text = f"{description} (default: {default_ms // SECOND_MS})"
    return option(
        flag,
        dest=policy_field,
        type=seconds,
        default=default_ms,
        metavar="SECONDS",
        help=help_text,
    )


def day(flag: str, description: str) -> Option:
    return option(
        flag,
        required=True,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help=description,
    )


def open_topic_from_args(
    spark: SparkSession, args: Namespace, address: str, topic_name: str
) -> Topic:
    return open_topic(
        spark, address, topic_name, dict(args.client_setting), args.max_records
    )


def get_mirror_table(
    spark: SparkSession, args: Namespace, table_name: str
) -> CatalogTable | None:
    return CatalogTable(spark, args.catalog, table_name) if args.catalog else None


def parse_run_arguments(func: Callable, args: Namespace) -> dict:
    """Parse each ``--argument`` value using the type annotation of the matching parameter of ``func``."""
    parsers_by_type = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
    }
    parameters = inspect.signature(func).parameters.values()
    parsers_by_name = {
        param.name: parsers_by_type[param.annotation]
        for param in parameters
        if param.annotation in parsers_by_type
    }
    if unknown_names := [
        name for name, _ in args.argument if name not in parsers_by_name
    ]:
        raise SystemExit(
            f"{func.__name__} has no argument {unknown_names[0]}; it takes {', '.join(parsers_by_name) or 'none'}"
        )
    return {name: parsers_by_name[name](text) for name, text in args.argument}


ARGUMENT_OPTION = option(
    "--argument",
    type=setting,
    action="append",
    default=[],
    metavar="NAME=VALUE",
    help="set a parameter",
)
ADDRESS_HELP = "kafka://host:port, or a folder with one subfolder per topic"
WAREHOUSE_OPTION = option("--warehouse", required=True, help="path of the tables")
RAW_PATH_OPTION = option(
    "--raw-path", required=True, help="root of the raw JSON-lines files"
)
FILE_PREFIX_OPTION = option(
    "--file-prefix",
    default=FILE_PREFIX,
    help="how raw files begin (default: %(default)s)",
)
CLIENT_SETTING_OPTION = option(
    "--client-setting",
    type=setting,
    action="append",
    default=[],
    metavar="NAME=VALUE",
    help="for Kafka",
)
TOPIC_OPTION = option(
    "--topic", default=VIEW_TOPIC, help="the topic of views (default: %(default)s)"
)
SOURCE_OPTIONS = (
    option("--source", required=True, help=ADDRESS_HELP),
    TOPIC_OPTION,
    CLIENT_SETTING_OPTION,
)
LATE_TOPIC_OPTION = option(
    "--late-topic",
    default=LATE_TOPIC,
    help="the topic of too-late views (default: %(default)s)",
)
WINDOW_OPTION = duration_option("--window", "window_length_ms", "length of a window")
DAY_RANGE_OPTIONS = (
    day("--first-day", "first UTC day"),
    day("--last-day", "last UTC day, included"),
)
CATALOG_PATH_OPTION = option(
    "--catalog-path",
    help="folder of the catalog, unless the session defines it already",
)
MIRROR_CATALOG_OPTION = option(
    "--catalog", help="name of an Iceberg catalog that gets the job's table too"
)
