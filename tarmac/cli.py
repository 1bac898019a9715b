"""Command-line interface: `tarmac JOB SOURCE [options]`, with job parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import (
    archives,
    audits,
    delays,
    descents,
    extracts,
    features,
    fits,
    full_run,
    samples,
    scores,
    streams,
    summaries,
    user_functions,
    views,
    workflows,
)
from tarmac.sources.folders import write_parquet

_MODULES = (
    full_run,
    workflows,
    summaries,
    extracts,
    archives,
    views,
    audits,
    delays,
    user_functions,
    fits,
    descents,
    scores,
    features,
    samples,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, source, ...) -> DataFrame` functions of `modules` by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tarmac", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "source", help="a folder of Parquet tables or of text files"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="store the returned rows as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a single job. The cluster and its configuration come from `spark-submit`."""
    options = vars(build_parser(modules).parse_args(argv))
    name, save, show, spark_ui = (
        options.pop(key) for key in ("job", "save", "show", "spark_ui")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tarmac").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tarmac {name}").config(
        "spark.ui.enabled", spark_ui
    )
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()

    result_df = discover_jobs(modules)[name](spark, **options)
    if save:
        result_df = write_parquet(result_df, save)
    result_df.show(show, truncate=60)


def _is_job(signature: inspect.Signature) -> bool:
    has_job_parameters = list(signature.parameters)[:2] == ["spark", "source"]
    return has_job_parameters and signature.return_annotation is DataFrame


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, skipping unsupported types such as callables."""
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    default_kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **default_kwargs
        )
    elif isinstance(default, (str, int, float)):
        parser.add_argument(flag, type=type(default), **default_kwargs)
    elif isinstance(default, tuple):
        parser.add_argument(flag, type=type(default[0]), nargs="*", **default_kwargs)
    elif parameter.annotation in (str | None, int | None):
        parser.add_argument(flag, type=get_args(parameter.annotation)[0])
    elif parameter.annotation == Sequence[str] | None:
        parser.add_argument(flag, nargs="+")
