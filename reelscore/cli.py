"""Command-line interface: `python -m reelscore list` and `python -m reelscore run JOB ...`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reelscore.queries import (
    distributions,
    effects,
    estimates,
    evaluation,
    features,
    ingest,
    patterns,
    profile,
    recommendations,
    splits,
    streams,
    study,
    upkeep,
)
from reelscore.session import build_session
from reelscore.sources.store import TableStore

JOB_MODULES = (
    ingest,
    features,
    profile,
    distributions,
    estimates,
    splits,
    effects,
    evaluation,
    study,
    recommendations,
    patterns,
    upkeep,
    streams,
)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_default_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_options(
    job: Callable[..., DataFrame], raw_options: Sequence[str]
) -> dict[str, object]:
    """Parse `NAME=VALUE` strings into keyword arguments, cast to the types of the job defaults."""
    defaults, options = _get_default_options(job), {}
    for raw_option in raw_options:
        name, separator, value = raw_option.partition("=")
        if not separator:
            raise ValueError(f"expected NAME=VALUE, got {raw_option!r}")
        if name not in defaults:
            raise ValueError(f"{job.__name__} has no option {name}")
        if isinstance(defaults[name], tuple):
            options[name] = [type(defaults[name][0])(item) for item in value.split(",")]
        else:
            options[name] = (
                value if defaults[name] is None else type(defaults[name])(value)
            )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelscore", description="Analyse movie ratings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and their options")
    run_parser = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run_parser.add_argument("job", choices=available_jobs(), metavar="JOB")
    run_parser.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="options of the job"
    )
    run_parser.add_argument("--data", default=".", help="folder of the input tables")
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="publish the result under the job's name"
    )
    run_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run_parser.add_argument("--master", help="Spark master, unless run by spark-submit")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}({', '.join(_get_default_options(job))})")
            print(f"    {inspect.getdoc(job).splitlines()[0]}")
        return

    try:
        options = _parse_options(jobs[args.job], args.options)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data, **options)
    if args.save:
        result = TableStore(spark, args.save).publish(args.job, result, args.format)
    result.show(truncate=60)
