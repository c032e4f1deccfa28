"""CLI entry point: ``python -m starcast JOB FOLDER... [options]``. Run without arguments to list the jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starcast import plans, streaming
from starcast.session import build_session

PARAMETER_HELP = {
    "data_dir": "folder of the input tables",
    "rating_dir": "folder of rating files",
    "movie_dir": "folder of movie files",
    "archive_dir": "folder of zipped exports",
    "model_dir": "folder of a saved model",
    "rules_dir": "folder of saved association rules",
    "results_dir": "folder of a saved study",
    "output_dir": "folder for the job's tables (default: a new one under spark.checkpoint.dir)",
    "files_per_batch": "most input files in one micro-batch (default: bounded by size)",
    "member_folder": "folder of the two members inside each archive (default: %(default)s)",
    "lam": "penalty that shrinks effects towards zero (default: %(default)s)",
}

Jobs = dict[str, Callable[..., DataFrame]]


def all_jobs() -> Jobs:
    """Return all jobs exported by the ``plans`` and ``streaming`` modules, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(
        prog="starcast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the whole result there as Parquet",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, help=PARAMETER_HELP.get(parameter.name)
                )
            else:
                help_text = PARAMETER_HELP.get(parameter.name, "default: %(default)s")
                arg_type = (
                    typing.get_args(parameter.annotation) or [parameter.annotation]
                )[0]
                option = "--" + parameter.name.replace("_", "-")
                nargs = (
                    "+" if typing.get_origin(parameter.annotation) is Sequence else None
                )
                kwargs = (
                    {"action": argparse.BooleanOptionalAction}
                    if arg_type is bool
                    else {"type": arg_type, "nargs": nargs}
                )
                subparser.add_argument(
                    option, default=parameter.default, help=help_text, **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job from ``jobs`` (the rating jobs by default) and print the first rows of its result."""
    parser = build_parser(jobs or all_jobs())
    args = vars(parser.parse_args(argv))
    if "job" not in args:
        parser.print_help()
        return
    job = args.pop("job")
    num_rows = args.pop("show")
    result_dir = args.pop("save_result")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, **args)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    result_df.show(num_rows, truncate=60)


if __name__ == "__main__":
    main()
