"""Command-line interface for running any query or job in `ringlift.plans` on a data directory."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from ringlift.plans import (
    call_counts,
    deployment,
    evaluation,
    features,
    feeds,
    intake,
    modelling,
    preparation,
    profiling,
    scoring,
    studies,
)
from ringlift.session import build_session
from ringlift.sources.releases import latest_release_number, latest_release, publish

PLAN_MODULES = (
    intake,
    scoring,
    deployment,
    profiling,
    call_counts,
    preparation,
    modelling,
    evaluation,
    features,
    studies,
    feeds,
)

# Optional job parameters exposed as command-line flags.
OPTIONS = {
    "files": {
        "help": "text file, folder or pattern to read instead of the table of lines"
    },
    "models_dir": {"help": "output folder of the job that saved the models"},
    "interval": {
        "help": "keep running and look for new rows this often, such as '1 minute'"
    },
    "features": {"nargs": "+", "help": "the columns to model"},
    "capacity": {
        "type": float,
        "help": "the share of clients that can be called, such as 0.1",
    },
    "threshold": {"type": float, "help": "the score at which the answer turns to yes"},
    "seed": {"type": int, "help": "seed of the random order"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = PLAN_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` whose required parameters are exactly `spark` and `data_dir`."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def build_parser(
    modules: Sequence[ModuleType], known_options: Mapping[str, dict]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="ringlift", description="Run a Spark job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument("output_dir", help="folder to publish the results in")
        for option in (
            option
            for option in known_options
            if option in inspect.signature(job).parameters
        ):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **known_options[option],
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = PLAN_MODULES,
    known_options: Mapping[str, dict] = OPTIONS,
) -> None:
    """Run a job and print its output path. If it takes no `output_dir`, publish its result under the job's name."""
    options = vars(build_parser(modules, known_options).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = build_session(f"ringlift {job.__name__}")
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, output_dir=output_dir, **options)
    else:
        publish(spark, output_dir, **{job.__name__: job(spark, **options)})
    print(
        output_dir
        if latest_release_number(spark, output_dir) is None
        else latest_release(spark, output_dir).path
    )
