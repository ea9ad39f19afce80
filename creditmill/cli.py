"""The `creditmill` CLI. Arguments and help text are generated from function signatures and docstrings."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from creditmill import commands
from creditmill.catalog import public_functions, get_reports
from creditmill.errors import JobError
from creditmill.session import build_session
from creditmill.sources.csv_export import write_export

# `add_argument` options for each parameter type. Unlisted types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    list[str]: {"nargs": "+"},
    list[str] | None: {"nargs": "+"},
}

# Errors caused by invalid paths, arguments or data only need their message. All others show a traceback.
_USER_FACING_ERRORS = (AnalysisException, FileNotFoundError, JobError, ValueError)


def _add_command(subparsers, name: str, function: Callable) -> None:
    """Register a function as a subcommand. Required parameters become positional arguments, the rest options."""
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    signature = inspect.signature(function)
    _, *parameters = signature.parameters.values()
    for parameter in parameters:
        argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **argparse_kwargs)
        else:
            option = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **argparse_kwargs,
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--rows",
            type=int,
            default=40,
            help="how many rows to print (default: %(default)s)",
        )
        parser.add_argument(
            "--output",
            help="write all rows to this new folder instead of printing some",
        )
        parser.add_argument(
            "--output-format",
            choices=("parquet", "orc", "json", "csv"),
            default="parquet",
        )
    parser.set_defaults(
        function=function, parameters=[parameter.name for parameter in parameters]
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def build_parser(
    prog: str,
    description: str,
    jobs: Mapping[str, Callable],
    reports: Mapping[str, Callable],
) -> ArgumentParser:
    """Build a parser with one subcommand per job and one nested under `report` per report."""
    parser = ArgumentParser(prog=prog, description=description)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in jobs.items():
        _add_command(subparsers, name.replace("_", "-"), function)
    report_parser = subparsers.add_parser(
        "report", help="Run a metric, profile, audit or model over a data folder."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in reports.items():
        _add_command(report_subparsers, name, function)
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments, defaulting to `sys.argv`. Print usage and exit on invalid arguments or `--help`."""
    description = "Loan-portfolio jobs and reports on Apache Spark."
    return build_parser(
        "creditmill", description, public_functions(commands), get_reports()
    ).parse_args(argv)


def run_command(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command on the given session, then show or write its result, if any."""
    result_df = args.function(
        spark, **{name: getattr(args, name) for name in args.parameters}
    )
    if result_df is None:
        return
    if not args.output:
        result_df.show(args.rows, truncate=False)
    elif args.output_format == "csv":
        write_export(result_df, args.output)
    else:
        result_df.write.save(args.output, format=args.output_format)


def run_with_spark_session(args: Namespace) -> None:
    """Start a Spark session and run a parsed command. User-facing errors exit with a message and no traceback."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(
        f"creditmill {args.function.__name__}", dict(args.conf)
    ) as spark:
        try:
            run_command(spark, args)
        except _USER_FACING_ERRORS as error:
            raise SystemExit(f"creditmill: {error}") from error


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    run_with_spark_session(parse_arguments(argv))
