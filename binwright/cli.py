"""Command-line interface for ``python -m binwright`` and ``spark-submit``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from binwright import defaults
from binwright.jobs import (
    analysis,
    ingest,
    modelling,
    planning,
    quality,
    recommendations,
    reporting,
    streams,
    trends,
)
from binwright.jobs.folders import sharing_history
from binwright.models.boosting import ModelSettings
from binwright.operators.reports import to_export_schema, compact
from binwright.operators.targets import ReportOptions
from binwright.plans.staging import stage_small
from binwright.session import build_session, configure_shuffle_partitions
from binwright.sources import filesystem, readers, tables

_REPORT_SECTIONS = {
    "Coverage": "summary.*",
    "Priority bins": "inline(priority_bins)",
    "Recommendations": "inline(recommendations)",
    "Most reliable seeds": "inline(top_seeds)",
    "Next best action": "next_best_action.*",
}


def get_job_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all public job functions that accept a ``data_dir``, keyed by name."""
    return {
        name: job
        for module in (
            ingest,
            quality,
            analysis,
            recommendations,
            planning,
            trends,
            modelling,
            reporting,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in get_job_registry().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("binwright").setLevel(
        logging.WARNING if getattr(arguments, "quiet", False) else logging.INFO
    )
    try:
        arguments.action(build_session(), arguments)
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        SparkRuntimeException,
    ) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="binwright", description="Coverage analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", help="run jobs on a folder of input tables, sharing the clean history"
    )
    run_parser.set_defaults(action=_run)
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "output_dir",
        help="gets the jobs' own outputs, and their results under results/",
    )
    run_parser.add_argument(
        "jobs", nargs="+", choices=get_job_registry(), metavar="job"
    )
    run_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        help="stop at this UTC day, whose delivery is complete",
    )
    run_parser.add_argument(
        "--cutoff",
        type=_instant,
        default=modelling.TRIAL_CUTOFF,
        help="the start of a refresh's trial",
    )

    report_parser = subparsers.add_parser(
        "report", help="turn one table of runs into a JSON report"
    )
    report_parser.set_defaults(action=_report)
    report_parser.add_argument(
        "runs", help="a CSV, JSON or Parquet file, folder or glob pattern"
    )
    report_parser.add_argument("output", help="the JSON file to write")
    report_parser.add_argument(
        "--format", help="the format of the runs, if their path has no suffix"
    )
    report_parser.add_argument(
        "--compact",
        action="store_true",
        help="write the short report instead of the full one",
    )
    report_parser.add_argument(
        "--dashboard", metavar="FILE", help="also write the short report here"
    )
    report_parser.add_argument(
        "--bins",
        nargs="*",
        help="bins to advise on; with no names, the least covered ones",
    )
    report_parser.add_argument(
        "--threshold",
        type=float,
        default=defaults.LOW_COVERAGE_THRESHOLD,
        help="coverage below this is low",
    )
    report_parser.add_argument(
        "--top-seeds",
        type=int,
        default=defaults.SEEDS_PER_BIN,
        help="seeds to rank per bin",
    )
    report_parser.add_argument(
        "--max-bins",
        type=int,
        default=defaults.RANKING_LENGTH,
        help="most bins to show",
    )
    report_parser.add_argument(
        "--max-seeds",
        type=int,
        default=defaults.SEEDS_PER_BIN,
        help="most seeds to show per bin",
    )
    report_parser.add_argument(
        "--quiet", action="store_true", help="print no digest of the report"
    )

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders of a stored table's earlier versions"
    )
    superseded_parser.set_defaults(action=_superseded)
    superseded_parser.add_argument("table")

    for subparser in (run_parser, report_parser):
        subparser.add_argument(
            "--trees",
            type=int,
            default=ModelSettings().trees,
            help="trees per trained model",
        )
        subparser.add_argument(
            "--model",
            metavar="FOLDER",
            help="recommend with a saved model instead of training one",
        )
        subparser.add_argument(
            "--ranking-length",
            type=int,
            help="bins and seeds to rank (default: 10, or all shown)",
        )
    return parser


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    configure_shuffle_partitions(
        spark, filesystem.total_bytes(spark, filesystem.escape_glob(arguments.data_dir))
    )
    job_options = {
        "output_dir": arguments.output_dir,
        "settings": ModelSettings(arguments.trees),
        "model_dir": arguments.model,
        "ranking_length": arguments.ranking_length or defaults.RANKING_LENGTH,
        "through": arguments.through,
        "cutoff": arguments.cutoff,
    }
    with sharing_history():
        for name in arguments.jobs:
            job = get_job_registry()[name]
            job_kwargs = {
                option: job_options[option]
                for option in inspect.signature(job).parameters
                if option in job_options
            }
            print(
                tables.publish(
                    job(spark, arguments.data_dir, **job_kwargs),
                    f"{arguments.output_dir}/results/{name}",
                )
            )


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    configure_shuffle_partitions(spark, filesystem.total_bytes(spark, arguments.runs))
    options = ReportOptions(
        arguments.bins,
        arguments.top_seeds,
        arguments.threshold,
        arguments.max_bins,
        arguments.max_seeds,
    )
    ranking_length = arguments.ranking_length or max(
        arguments.max_bins, defaults.RANKING_LENGTH
    )
    reporter = reporting.Reporter.with_model(
        spark, arguments.model, ModelSettings(arguments.trees), ranking_length
    )
    report_df, _ = reporter.answer(
        readers.read_runs(spark, arguments.runs, arguments.format),
        options.as_requests(spark),
    )
    full_df = stage_small(report_df)
    compact_df = compact(full_df).drop("request_id")
    tables.write_json_report(
        (
            compact_df
            if arguments.compact
            else to_export_schema(full_df).drop("request_id")
        ),
        arguments.output,
    )
    if arguments.dashboard:
        tables.write_json_report(compact_df, arguments.dashboard)
    if not arguments.quiet:
        for title, section_expr in _REPORT_SECTIONS.items():
            print(title)
            compact_df.selectExpr(section_expr).show(truncate=60)


def _superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in tables.superseded(spark, arguments.table):
        print(folder)
