"""Command-line interface for running a review or generating a built-in report."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from driftgate.checkbook import STANDARD_BOOK
from driftgate.columns import TARGET_KEY
from driftgate.operators.alerts import DEFAULT_THRESHOLD
from driftgate.plans.review import run_qa
from driftgate.queries.index import discover_reports
from driftgate.session import build_session
from driftgate.sources.base import Source
from driftgate.sources.check_folder import read_checks
from driftgate.sources.named import CatalogSource, FolderSource
from driftgate.sources.registry import read_targets
from driftgate.sources.stacked import StackedSource

_MAX_DISPLAY_ROWS = 100


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="driftgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="check all pending targets and update the registry"
    )
    run.set_defaults(action=_run_checks_command)
    run.add_argument("--registry", required=True, help="the registry's CSV file")
    run.add_argument("--output", required=True, help="the folder for the reports")
    source_group = run.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--stacked", metavar="FOLDER", help="tables that stack all releases"
    )
    _add_warehouse_options(run, source_group)
    run.add_argument("--checks", metavar="FOLDER", help="further checks as SQL files")
    run.add_argument(
        "--check-name",
        metavar="FILE=CHECK",
        type=lambda text: text.split("=", 1),
        action="append",
        default=[],
        help="run the files of this name as another check, such as counts.sql=volume",
    )
    run.add_argument(
        "--threshold", type=float, default=DEFAULT_THRESHOLD, help="in percent"
    )
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(microsecond=0),
        help="names the run; repeat it to resume a stopped one (default: now)",
    )
    run.add_argument(
        "--retry-failed",
        action="store_true",
        help="keep targets with a failed check pending",
    )
    run.add_argument(
        "--reuse-baselines",
        action="store_true",
        help="take baselines as earlier runs found them",
    )

    report = subparsers.add_parser("report", help="produce one report")
    report.set_defaults(action=_run_report_command)
    report.add_argument(
        "name",
        choices=discover_reports(),
        metavar="NAME",
        help="see the command 'list'",
    )
    source_group = report.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "stacked", metavar="FOLDER", nargs="?", help="stacked tables"
    )
    _add_warehouse_options(report, source_group)
    report.add_argument(
        "--registry", help="the registry's CSV file, for --folders and --catalog"
    )
    report.add_argument(
        "--output", help="a new folder to write Parquet to, instead of printing"
    )

    subparsers.add_parser("list", help="name and describe the reports").set_defaults(
        action=_list_reports
    )
    return parser


def _add_warehouse_options(parser: argparse.ArgumentParser, source_group) -> None:
    source_group.add_argument(
        "--folders", metavar="ROOT", help="<ROOT>/<db>/<schema>/<TABLE>_<suffix>"
    )
    source_group.add_argument(
        "--catalog", metavar="NAMESPACE", help="such as '{db}.{schema}'"
    )
    parser.add_argument(
        "--format", default="parquet", help="the file format under --folders"
    )


def _source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.stacked:
        return StackedSource(spark, options.stacked)
    if not options.registry:
        raise SystemExit("--folders and --catalog need --registry")
    registry = read_targets(spark, options.registry)
    if options.folders:
        return FolderSource(spark, registry, options.folders, options.format)
    return CatalogSource(spark, registry, options.catalog)


def _run_checks_command(options: argparse.Namespace) -> None:
    spark = SparkSession.getActiveSession() or build_session()
    checkbook = STANDARD_BOOK
    if options.checks:
        checkbook = read_checks(spark, options.checks, names=dict(options.check_name))
    reports = run_qa(
        options.registry,
        _source(spark, options),
        options.output,
        options.run_time,
        book=checkbook,
        threshold=options.threshold,
        retry_failed=options.retry_failed,
        reuse_baselines=options.reuse_baselines,
    )
    summary_df = reports.summary.read().drop("review_table", "latest_table")
    summary_df.orderBy(*TARGET_KEY).show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_report_command(options: argparse.Namespace) -> None:
    spark = SparkSession.getActiveSession() or build_session()
    report_df = discover_reports()[options.name](spark, _source(spark, options))
    if options.output:
        report_df.write.parquet(options.output)
    else:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _list_reports(options: argparse.Namespace) -> None:
    for name, report in discover_reports().items():
        print(f"{name:<28}{report.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("driftgate").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.action(options)
