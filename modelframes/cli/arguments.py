"""Command registration and shared CLI options."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from modelframes.functions.dialects import PLAIN, QUOTED
from modelframes.operators.monitoring import METRICS, DegradationRule, LookBack
from modelframes.operators.registry import PRODUCTION, STAGES, STAGING
from modelframes.sources.tables import FEATURE_HEADERS
from modelframes.sources.uploads import Address, Uploads
from modelframes.workspace import Workspace

Job = Callable[[Workspace, Namespace], DataFrame]
Option = Callable[[ArgumentParser], Any]


class CommandRegistry:
    """Registers jobs as subcommands, using the function name as the command and the docstring as its help text."""

    def __init__(self) -> None:
        self._jobs: dict[Job, tuple[Option, ...]] = {}

    def taking(self, *options: Option) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._jobs[job] = options
            return job

        return register

    def add_to(self, subparsers: Any) -> None:
        for job, options in self._jobs.items():
            parser = subparsers.add_parser(
                job.__name__.replace("_", "-"),
                help=job.__doc__,
                description=job.__doc__,
                formatter_class=ArgumentDefaultsHelpFormatter,
            )
            parser.set_defaults(job=job)
            for add_option in options:
                add_option(parser)


def option(name: str, description: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def version_or_stage(text: str) -> int | str:
    return text if text in STAGES else int(text)


def key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


MODEL_NAME = option("--model-name", "the registered model", required=True)
MODEL_FILTER = option("--model-name", "only this model")
CONFIDENCE = option(
    "--confidence",
    "confidence level of the significance test",
    type=float,
    default=0.95,
)
INTERVAL = option(
    "--interval", "keep running and look for new files this often, e.g. '1 minute'"
)
FEATURE_NAMES = option(
    "--features",
    "the model's features as NAME or NAME=HEADER, if not the flower measurements",
    nargs="+",
)
CSV_FILES = (
    option("--input", "a CSV file or a folder of them", required=True),
    option(
        "--quoted",
        "fields in double quotes may hold commas, quotes and line breaks",
        action="store_true",
    ),
)
CSV_INPUT = (*CSV_FILES, FEATURE_NAMES)
MODEL_SELECTOR_OPTIONS = (
    option("--model-name", "the registered model"),
    option("--model-version", "its version; overrides the stage", type=int),
    option(
        "--stage",
        "use the highest version in this stage; else Production",
        choices=STAGES,
    ),
    option("--run-id", "use this run's model, whatever the registry says"),
)
COMPARISON_OPTIONS = (
    option(
        "--champion",
        "a version number or a stage",
        type=version_or_stage,
        default=PRODUCTION,
    ),
    option(
        "--challenger",
        "a version number or a stage",
        type=version_or_stage,
        default=STAGING,
    ),
    CONFIDENCE,
    option("--promote", "act on a recommendation to promote", action="store_true"),
)
AS_OF = option("--as-of", "end of the look-back; else now", type=moment)
DAYS = option("--days", "length of the look-back", type=int, default=30)
LOOKBACK_OPTIONS = (
    MODEL_FILTER,
    option("--model-version", "only this version"),
    AS_OF,
    DAYS,
)
DEGRADATION_RULE = (
    option("--metric", "the watched metric", choices=METRICS, default="accuracy"),
    option(
        "--threshold", "the largest drop that is tolerated", type=float, default=0.05
    ),
    option("--window-size", "batches averaged at each end", type=int, default=5),
)


def parse_feature_headers(args: Namespace) -> dict[str, str]:
    if not args.features:
        return FEATURE_HEADERS
    return dict(
        key_and_value(text) if "=" in text else (text, text) for text in args.features
    )


def model_selector_from_args(args: Namespace) -> Address:
    """Build a ``Address`` from whichever model selector options the command defines."""
    return Address(**{name: getattr(args, name, None) for name in vars(Address())})


def load_uploads(workspace: Workspace, args: Namespace) -> Uploads:
    labels = getattr(args, "labels", None)
    dialect = QUOTED if args.quoted else PLAIN
    return Uploads.from_folder(
        workspace.spark, args.input, model_selector_from_args(args), labels, dialect
    )


def lookback_from_args(args: Namespace) -> LookBack:
    as_of = args.as_of or datetime.now(timezone.utc)
    return LookBack(
        as_of, args.days, args.model_name, getattr(args, "model_version", None)
    )


def degradation_rule_from_args(args: Namespace) -> DegradationRule:
    return DegradationRule(args.metric, args.threshold, args.window_size)
