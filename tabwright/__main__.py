"""Run any job from the command line: ``python -m tabwright <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tabwright.plans import (
    cleaning,
    delivery_scoring,
    exploration,
    ingest,
    networks,
    prediction,
    preparation,
    ranking,
    training,
    workflow,
)
from tabwright.runtime.session import get_session
from tabwright.sources.csv_files import write_table
from tabwright.streaming import admission, monitoring, scoring

_JOB_MODULES = (
    workflow,
    ingest,
    exploration,
    cleaning,
    preparation,
    training,
    networks,
    prediction,
    delivery_scoring,
    ranking,
    admission,
    scoring,
    monitoring,
)


def _strength(text: str) -> str | float:
    try:
        return float(text)
    except ValueError:
        return text


# Maps a parameter's type annotation to its argparse settings. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Strength": {"type": _strength},
    "Sequence[str]": {"nargs": "+"},
    "list[str] | None": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``spark`` and ``data_dir`` and return a DataFrame."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabwright", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the job's input")
        subparser.add_argument(
            "--result-csv",
            help="write the whole result to this new folder instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    job = discover_jobs(modules)[options.pop("job")]
    result_csv = options.pop("result_csv")
    result = job(get_session(), **options)
    if result_csv:
        write_table(result, result_csv)
    else:
        result.show(truncate=40)


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith("_")
    )


if __name__ == "__main__":
    main()
