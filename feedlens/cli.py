"""Command-line interface: ``feedlens JOB DATA_DIR [--option VALUE ...]``.

Every job is a subcommand, and every keyword argument of a job is an option.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from feedlens.catalog import JOBS, Job
from feedlens.operators.units import ArmPair
from feedlens.session import build_session

_REQUIRED_DATES = ("start", "end", "training_end")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print or save its result."""
    args = vars(build_parser().parse_args(argv))
    name = args.pop("job")
    data_dir = args.pop("data_dir")
    save_path = args.pop("save_to")
    num_rows = args.pop("show")
    result = JOBS[name](build_session(f"feedlens {name}"), data_dir, **args)
    if save_path is None:
        result.show(num_rows, truncate=False)
    else:
        result.write.parquet(save_path)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="feedlens", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("`", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    _spark, _data_dir, *options = inspect.signature(job).parameters.values()
    for option in options:
        origin = typing.get_origin(option.annotation)
        type_args = typing.get_args(option.annotation)
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_get_type_parser(
                type_args[0] if origin is Sequence else option.annotation
            ),
            nargs="+" if origin is Sequence else None,
            choices=type_args if origin is typing.Literal else None,
            **_get_default_kwargs(option),
        )
    parser.add_argument("--save-to", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=20, help="or print this many rows of it"
    )


def _get_default_kwargs(option: inspect.Parameter) -> dict[str, object]:
    """Return the argparse kwargs that set an option's default or make it required.

    Scheduled runs must not fall back to hard-coded dates or a temporary output directory.
    """
    if option.name == "as_of":
        now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
        default = now if option.annotation is datetime else now.date()
        return {"default": default, "help": "in UTC; default: now"}
    if option.name == "output_dir":
        return {
            "required": True,
            "help": "where to publish, and where a stream keeps its progress",
        }
    if option.name in _REQUIRED_DATES:
        return {"required": True, "help": "YYYY-MM-DD"}
    return {"default": option.default, "help": f"default: {option.default}"}


def _get_type_parser(kind: type) -> Callable[[str], object]:
    parsers = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        ArmPair: pair,
    }
    return parsers.get(kind, str)


def pair(text: str) -> ArmPair:
    """Parse ``CONTROL,TREATMENT``."""
    control, treatment = text.split(",")
    return int(control), int(treatment)
