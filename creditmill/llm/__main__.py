"""CLI entry point for the text operators."""

from creditmill.catalog import public_functions
from creditmill.cli import build_parser, run_with_spark_session
from creditmill.llm import commands, queries

PARSER = build_parser(
    "python -m creditmill.llm",
    "Preparing training text on Apache Spark.",
    public_functions(commands),
    public_functions(queries),
)

if __name__ == "__main__":
    run_with_spark_session(PARSER.parse_args())
