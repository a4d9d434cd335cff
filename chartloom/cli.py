"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from chartloom.errors import ChartloomError
from chartloom.jobs import JOBS, JOB_MODULES
from chartloom.session import build_session
from chartloom.sources.storage import prepare_output_folder, write_table

# Option parsers keyed by the parameter's type annotation. All other types are parsed as JSON.
_OPTION_PARSERS: dict[str, Callable[[str], Any]] = {
    "str": str,
    "str | None": str,
    "date": date.fromisoformat,
    "date | None": date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="chartloom", description="Patient-record jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    describe = subparsers.add_parser(
        "describe", help="say what a job does and which options it takes"
    )
    describe.add_argument("job", choices=JOBS, metavar="JOB")
    describe.set_defaults(command=_describe)

    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="the folder that holds the input")
    run.add_argument(
        "--output",
        help="the folder for what the job writes, and for its result as Parquet",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    run.add_argument("--master", help="the Spark master, unless spark-submit names it")
    run.set_defaults(command=_run)

    parsed = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("chartloom").setLevel(logging.INFO)
    try:
        parsed.command(parsed)
    except ChartloomError as error:
        print(f"chartloom: {error}", file=sys.stderr)
        return 1
    return 0


def _list(_: argparse.Namespace) -> None:
    for module in JOB_MODULES:
        print(module.__name__.rpartition(".")[2])
        for name in module.__all__:
            print(f"  {name}: {inspect.getdoc(JOBS[name]).splitlines()[0]}")


def _describe(parsed: argparse.Namespace) -> None:
    print(inspect.getdoc(JOBS[parsed.job]))
    for name, parameter in _get_job_options(parsed.job).items():
        print(
            f"  --set {name}=<{parameter.annotation}>  (default: {' '.join(str(parameter.default).split())})"
        )


def _run(parsed: argparse.Namespace) -> None:
    job = JOBS[parsed.job]
    options = dict(_parse_option(parsed.job, setting) for setting in parsed.set)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = parsed.output
    spark = build_session(parsed.master)
    result_df = job(spark, parsed.data, **options)
    if parsed.output:
        result_df = write_table(
            result_df,
            f"{prepare_output_folder(spark, parsed.data, parsed.output)}/result",
        )
    result_df.show(parsed.show, truncate=False)


def _get_job_options(job: str) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(JOBS[job]).parameters
    return {
        name: p
        for name, p in parameters.items()
        if name not in ("spark", "data_dir", "output_dir")
    }


def _parse_option(job: str, setting: str) -> tuple[str, Any]:
    name, _, raw_value = setting.partition("=")
    options = _get_job_options(job)
    if name not in options:
        raise ChartloomError(
            f"{job} has no option {name!r}; it takes {', '.join(options) or 'none'}."
        )
    try:
        return name, _OPTION_PARSERS.get(options[name].annotation, json.loads)(
            raw_value
        )
    except ValueError as error:
        raise ChartloomError(
            f"{raw_value!r} is not a valid {options[name].annotation} for {name}."
        ) from error
