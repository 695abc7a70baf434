"""Command-line interface. Each command runs one job in a workspace and prints the first rows of its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from modelframes.cli import modeling, monitoring, registry, scoring
from modelframes.session import build_session
from modelframes.workspace import Workspace


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "modelframes",
        description="The life cycle of tabular classifiers as Spark jobs.",
    )
    parser.add_argument(
        "--workspace",
        required=True,
        help="shared folder for runs, models, the registry and logs",
    )
    parser.add_argument(
        "--tables",
        help="folder of existing platform tables, which the workspace continues",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many rows of the result to print"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (modeling, registry, scoring, monitoring):
        module.commands.add_to(subparsers)
    return parser


def run(argv: Sequence[str] | None = None) -> DataFrame:
    """Run one command and return its result."""
    args = build_parser().parse_args(argv)
    result = args.job(Workspace(build_session(), args.workspace, args.tables), args)
    if args.show:
        result.show(args.show, truncate=False)
    return result


def main() -> None:
    run()
