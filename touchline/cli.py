"""Command-line interface: ``python -m touchline <job> ...``. Arguments are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable
from pathlib import Path

from touchline.catalog import JOBS
from touchline.errors import InputError
from touchline.page_classes import PageClasses
from touchline.session import build_session


def classes_file(path: str) -> PageClasses:
    try:
        return PageClasses.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    arg_type = int if parameter.annotation is int else str
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=arg_type)
    elif parameter.annotation is bool:
        subparser.add_argument(option, action="store_true")
    elif parameter.annotation == list[int] | None:
        subparser.add_argument(option, type=int, nargs="*")
    elif parameter.annotation is PageClasses:
        subparser.add_argument(
            option,
            type=classes_file,
            default=parameter.default,
            help="JSON file of class names",
        )
    else:
        subparser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser(jobs: dict[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Fantasy-football league analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print otherwise",
        )
    return parser


def main(argv: list[str] | None = None, jobs: dict[str, Callable] = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except InputError as error:
        raise SystemExit(f"touchline: {error}") from error
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
