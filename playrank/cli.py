"""Command-line interface: ``python -m playrank JOB --input FOLDER [--output FOLDER]``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from playrank.jobs import JOBS, Job
from playrank.runtime import log, timed
from playrank.session import build_session
from playrank.sources import scratch
from playrank.sources.tables import Folder


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job in its own Spark session and clean up its scratch tables."""
    args = parse_arguments(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        run_job(spark, args)
    finally:
        scratch.release_all(spark)
        spark.stop()


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, write its result if requested, and show the first rows."""
    with timed("the whole run"):
        result = args.run(spark, args.input, **args.options)
        if args.result:
            result = Folder(spark, args.result).write(f"{args.job}_result", result)
        result.show(args.rows, truncate=60)


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS
) -> argparse.Namespace:
    """Parse the command line. In the result, ``run`` is the job and ``options`` holds its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="playrank",
        description="Build, tune and judge music recommenders on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    args = parser.parse_args(argv)
    try:
        args.options = _resolve_options(args.run, args.set)
    except ValueError as error:
        parser.error(str(error))
    if args.output:
        args.options["output_dir"] = args.output
    return args


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "NAME=VALUE",
    }
    defaults = (
        ", ".join(
            f"{name}={value}" for name, value in _get_default_options(job).items()
        )
        or "none"
    )
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the folder with the input tables",
    )
    if "output_dir" in inspect.signature(job).parameters:
        parser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="the folder for the job's tables",
        )
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="also store the returned rows there, as JOB_result",
    )
    parser.add_argument(
        "--set",
        help=f"change a parameter, or a field as in a.b=1; now: {defaults}",
        **key_value_kwargs,
    )
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many of the returned rows to show"
    )
    parser.set_defaults(output=None, run=job)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _get_default_options(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.name not in ("spark", "data_dir", "output_dir")
    }


def _resolve_options(
    job: Job, overrides: Sequence[tuple[str, str]]
) -> dict[str, object]:
    options = _get_default_options(job)
    for path, text in overrides:
        name, _, field = path.partition(".")
        fields = (
            vars(options[name]) if dataclasses.is_dataclass(options.get(name)) else {}
        )
        if field in fields:
            options[name] = dataclasses.replace(
                options[name], **{field: _parse_option_value(text, like=fields[field])}
            )
        elif path in options and not fields:
            options[name] = _parse_option_value(text, like=options[name])
        else:
            raise ValueError(f"{job.__name__} has no parameter {path}")
    return options


def _parse_option_value(text: str, like: object) -> object:
    """Parse ``text`` according to the type of ``like``. Lists and mappings are parsed as JSON."""
    if like is None:
        return text
    if isinstance(like, datetime):
        return datetime.fromisoformat(text)
    return type(like)(text) if isinstance(like, str | int | float) else json.loads(text)
