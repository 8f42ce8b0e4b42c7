"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelscore.jobs import Job, all_jobs, all_stream_jobs
from reelscore.plans.ingest.movie_files import load_movie_files
from reelscore.session import build_session
from reelscore.sources.inputs import DataDir, Inputs, Source, read_tables
from reelscore.sources.schemas import TABLES
from reelscore.sources.tables import Warehouse
from reelscore.streaming.job import MAX_BATCH_BYTES

FLAGS = {"data_dir": "--input", "out_dir": "--output"}
_SOURCE_USAGE = {
    "metavar": ("TABLE FORMAT LOCATION", "OPTION=VALUE"),
    "help": "read one table from elsewhere, through any Spark data source; may be repeated",
}


def follow(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str,
    job: str,
    inboxes: Sequence[str],
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run a streaming job until all files in its inboxes are processed, or indefinitely at a trigger interval."""
    if job not in all_stream_jobs():
        raise ValueError(
            f"unknown streaming job {job!r}; choose from {', '.join(sorted(all_stream_jobs()))}"
        )
    job_cls = all_stream_jobs()[job]
    stream_job = job_cls(
        Warehouse(spark, out_dir), *read_tables(spark, data_dir, *job_cls.static_inputs)
    )
    stream_job.follow(
        *inboxes, interval=interval, max_batch_bytes=max_batch_bytes
    ).awaitTermination()
    return stream_job.result()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="reelscore", description="Movie and soundtrack jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    commands = {**all_jobs(), "load_movie_files": load_movie_files, "follow": follow}
    for name, command in sorted(commands.items()):
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_command_options(
            subparsers.add_parser(name, help=summary, description=description), command
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    num_rows = args.pop("show")
    save_to = args.pop("save_to", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelscore").setLevel(logging.INFO)

    spark = build_session(f"reelscore {command.__name__}")
    try:
        if "data_dir" in args:
            sources = dict(map(_parse_source, args.pop("sources")))
            args["data_dir"] = Inputs(
                args["data_dir"], sources, save_to or args.get("out_dir")
            )
        result_df = command(spark, **args)
    except ValueError as error:
        parser.exit(2, f"{parser.prog} {command.__name__}: {error}\n")
    if save_to:
        result_df = (
            Warehouse(spark, save_to).snapshot(command.__name__).write(result_df)
        )
    if num_rows:
        result_df.show(num_rows, truncate=40)


def _add_command_options(parser: argparse.ArgumentParser, command: Job) -> None:
    parameters = inspect.signature(command).parameters
    for name, parameter in parameters.items():
        kwargs = _argparse_kwargs_for_type(parameter.annotation)
        if kwargs is None:
            continue
        flag = FLAGS.get(name, f"--{name.replace('_', '-')}")
        if name == "data_dir":
            parser.add_argument(
                flag,
                dest=name,
                help="a folder of <table>.parquet, or the output of earlier jobs",
            )
            parser.add_argument(
                "--source",
                dest="sources",
                nargs="+",
                action="append",
                default=[],
                **_SOURCE_USAGE,
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, dest=name, required=True, **kwargs)
        else:
            parser.add_argument(
                flag,
                dest=name,
                default=parameter.default,
                help="default: %(default)s",
                **kwargs,
            )
    if "out_dir" not in parameters:
        help_text = "read the tables that earlier jobs wrote to this folder, and save the result there"
        parser.add_argument(
            "--output", dest="save_to", metavar="OUT_DIR", help=help_text
        )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print; default: %(default)s",
    )
    parser.set_defaults(command=command)


def _parse_source(words: Sequence[str]) -> tuple[str, Source]:
    if (
        len(words) < 3
        or words[0] not in TABLES
        or not all("=" in option for option in words[3:])
    ):
        raise ValueError(
            f"--source takes one of {', '.join(TABLES)}, a format, a location and OPTION=VALUE pairs"
        )
    table, fmt, location, *options = words
    return table, Source(
        location or None, fmt, dict(option.split("=", 1) for option in options)
    )


def _argparse_kwargs_for_type(annotation: object) -> dict[str, object] | None:
    """Return the ``add_argument`` kwargs for a type annotation, or None if the type cannot be parsed from a string."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation == Sequence[str]:
        return {"nargs": "+"}
    accepted_types = (annotation, *typing.get_args(annotation))
    return next(
        (
            {"type": arg_type}
            for arg_type in (int, float, str)
            if arg_type in accepted_types
        ),
        None,
    )
