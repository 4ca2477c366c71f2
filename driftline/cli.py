"""Command-line interface: ``python -m driftline <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from driftline.jobs import discover_jobs
from driftline.plans.monitoring import audit_tables
from driftline.plans.tables import import_database
from driftline.session import build_session
from driftline.sources.store import Store
from driftline.sources.table import MissingTableError


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run":
        try:
            inspect.signature(discover_jobs()[args.job]).bind(
                spark, args.data, **dict(args.parameters)
            )
        except TypeError as error:
            parser.error(f"{args.job}: {error}")
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        _run_command(spark or build_session(), args)
    except MissingTableError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    match args.command:
        case "setup":
            Store(spark, args.store).setup()
        case "check":
            audit_tables(spark, args.data, args.production).show(truncate=False)
        case "import":
            import_database(spark, args.url, args.store, **dict(args.parameters)).show(
                truncate=False
            )
        case "run":
            result_df = discover_jobs()[args.job](
                spark, args.data, **dict(args.parameters)
            )
            if args.output:
                result_df.write.parquet(args.output)
            else:
                result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "driftline",
        description="Market-data ingestion and trend research on Spark.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    setup_parser = subparsers.add_parser(
        "setup", help="create a store's tables where they are absent"
    )
    setup_parser.add_argument("store")

    check_parser = subparsers.add_parser(
        "check", help="count the rule violations in the instrument and bar tables"
    )
    check_parser.add_argument("data", help="a store or a folder of Parquet tables")
    check_parser.add_argument(
        "--production", action="store_true", help="fail if a table is missing"
    )

    import_parser = subparsers.add_parser(
        "import", help="copy the instruments and bars of a database into a store"
    )
    import_parser.add_argument("url", help="JDBC URL")
    import_parser.add_argument("store")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data", help="a store or a folder of Parquet tables")
    run_parser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )

    for subparser in (import_parser, run_parser):
        subparser.add_argument(
            "parameters",
            nargs="*",
            type=_parse_parameter,
            metavar="name=value",
            help="JSON or plain text",
        )
    return parser


def _parse_parameter(assignment: str) -> tuple[str, object]:
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
