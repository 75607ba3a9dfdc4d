"""Command-line interface with one subcommand per job and an option for each keyword-only argument."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Iterator, Sequence
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

from tonemill.catalog import Job, discover_jobs
from tonemill.inputs import Locations
from tonemill.session import start_session
from tonemill.storage import scratch_scope, write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    with start_session(f"tonemill {args.job}") as spark:
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job and write its result to ``<output>/result``, or show it if no output folder is given."""
    job = discover_jobs()[args.job]
    source = Locations(
        args.input,
        files=dict(args.file),
        lexicons=dict(args.lexicon),
        model=args.model,
        vowels=args.vowels,
        alphabet=args.alphabet,
    )
    job_kwargs = {
        option.name: _resolve_option_value(option, args)
        for option in _get_job_options(job)
    }
    if "output" in inspect.signature(job).parameters:
        job_kwargs["output"] = args.output
    with scratch_scope(spark):
        result_df = job(spark, source, **job_kwargs)
        if args.output:
            write_table(result_df, f"{args.output}/result")
        else:
            result_df.show(truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "tonemill", description="Opinion mining for review texts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_location_arguments(subparser)
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.default):
                for field in dataclasses.fields(option.default):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def _add_location_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("locations and language")
    named_path_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_named_path,
        "metavar": "NAME=PATH",
    }
    group.add_argument(
        "--input", help="folder that holds each input table as NAME.parquet"
    )
    group.add_argument(
        "--file",
        help="another place for one table, Parquet or raw",
        **named_path_kwargs,
    )
    group.add_argument(
        "--lexicon", help="a tab-separated lexicon file", **named_path_kwargs
    )
    group.add_argument("--model", help="a saved model bundle to score with")
    group.add_argument(
        "--output", help="folder for the result and the job's other files"
    )
    group.add_argument(
        "--vowels", default=Locations.vowels, help="default: %(default)s"
    )
    group.add_argument(
        "--alphabet", default=Locations.alphabet, help="default: %(default)s"
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    if get_origin(annotation) is Literal:
        type_kwargs = {"choices": get_args(annotation)}
    else:
        type_kwargs = {"type": (get_args(annotation) or [annotation])[0]}
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag, default=default, help="default: %(default)r", **type_kwargs
    )


def _get_job_options(job: Job) -> Iterator[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return (option for option in parameters if option.kind is option.KEYWORD_ONLY)


def _resolve_option_value(option: inspect.Parameter, args: argparse.Namespace) -> Any:
    if not dataclasses.is_dataclass(option.default):
        return getattr(args, option.name)
    field_names = [field.name for field in dataclasses.fields(option.default)]
    return dataclasses.replace(
        option.default, **{name: getattr(args, name) for name in field_names}
    )


def _parse_named_path(argument: str) -> tuple[str, str]:
    name, _, path = argument.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {argument!r}")
    return name, path
