"""Page-view analytics on Spark: one command for each job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from viewtally.cli import maintenance, reports, streams
from viewtally.session import build_session
from viewtally.sources.catalog import build_file_system_catalog_config


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(prog="viewtally", description=__doc__)
    parser.set_defaults(catalog=None, catalog_path=None, max_records=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (streams, maintenance, reports):
        module.commands.add_to(subparsers)
    args = parser.parse_args(argv)
    if args.catalog_path and not args.catalog:
        parser.error("--catalog-path needs --catalog")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewtally").setLevel(logging.INFO)
    catalog_config = (
        build_file_system_catalog_config(args.catalog, args.catalog_path)
        if args.catalog_path
        else {}
    )
    args.run(build_session(f"viewtally {args.command}", catalog_config), args)
