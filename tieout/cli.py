"""Command-line interface. Each job is a subcommand, with its keyword arguments as options."""

import argparse
import datetime as dt
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.catalog import discover_jobs
from tieout.profiles import Profiles
from tieout.session import build_session
from tieout.sinks.versioned import read_table
from tieout.sources.tables import Tables

_OPTION_HELP = {
    "input_dir": "folder of workbooks, with a subfolder <employer_id>/<yyyy-MM>/ per scope",
    "profiles": "JSON file of changes to the benefit codes, tier codes and overrides",
    "pattern": "path pattern of the workbooks to read in place of the table inbox_workbooks",
    "name_patterns": 'JSON object of file name patterns by kind, like {"payroll": "pay*.xlsx"}',
    "output_dir": "folder for the job's files and tables",
    "ledger_dir": "folder of the ledger table",
    "run_date": "posting date of the journals",
    "month_label": "period to print in place of the bill month",
    "file_format": "parquet, csv or xlsx",
    "files_per_batch": "most files to take in at a time",
}
_LOCATION_OPTIONS = ("output_dir", "ledger_dir")
_PARSERS = {dt.date: dt.date.fromisoformat, Profiles: Profiles.read, dict: json.loads}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, optionally save its result, and print a preview or row count."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    save_path = options.pop("save")
    show_limit = options.pop("show")
    result_df = _run(build_session(options.pop("master")), **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = result_df.sparkSession.read.parquet(save_path)
    if show_limit:
        result_df.show(show_limit, truncate=False)
    else:
        print(f"{result_df.count()} rows")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus `read` for job output tables."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--show", metavar="N", type=int, help="print N rows, which may hold SSNs"
    )

    parser = argparse.ArgumentParser(
        "tieout", description="Reconcile benefit invoices on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    read_parser = subparsers.add_parser(
        "read", parents=[common], help=inspect.getdoc(read_table)
    )
    read_parser.add_argument("path", help="folder of the table")
    read_parser.set_defaults(job=read_table)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(
                name, parents=[common], help=summary, description=doc
            ),
            job,
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, source_parameter, *parameters = inspect.signature(job).parameters.values()
    parser.set_defaults(job=job)
    parser.add_argument(source_parameter.name, help="folder of the input tables")
    if source_parameter.name == "data":
        repeatable = {"action": "append", "default": []}
        parser.add_argument(
            "--employer", type=int, help="read only this employer", **repeatable
        )
        parser.add_argument(
            "--month", type=_parse_month, help="read only this yyyy-MM", **repeatable
        )
    for parameter in parameters:
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        default = dt.date.today() if parameter.name == "run_date" else parameter.default
        help_text = _OPTION_HELP.get(parameter.name, "see above")
        type_kwargs = {"type": _PARSERS.get(arg_type, arg_type)}
        is_required = parameter.name in _LOCATION_OPTIONS or default is parameter.empty
        show_default = not (is_required or default is None or arg_type is Profiles)
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=default,
            required=is_required,
            help=f"{help_text} (default: {default})" if show_default else help_text,
            **(
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else type_kwargs
            ),
        )


def _run(spark: SparkSession, job: Callable[..., DataFrame], **options) -> DataFrame:
    if "data" in options:
        tables = Tables(spark, options["data"])
        options["data"] = tables.only(options.pop("employer"), options.pop("month"))
    return job(spark, **options)


def _parse_month(text: str) -> dt.date:
    return dt.date.fromisoformat(f"{text}-01")
