"""Command-line interface: ``regiscale <job> --input-dir <folder> [options]``.

Each job in ``regiscale.jobs`` is a subcommand. Its parameters become the options, and its docstring the help text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from regiscale import jobs
from regiscale.session import build_session
from regiscale.sources.database import Database
from regiscale.streaming.runner import Pace


def load_database_config(path: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords off the command line."""
    try:
        return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def parse_pace(text: str) -> Pace:
    return Pace(**json.loads(text))


def parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "OutputDir": {
        "metavar": "FOLDER",
        "help": "where versions are written; without it, the run is a trial",
    },
    "Sequence[str]": {"nargs": "+", "metavar": "NAME"},
    "Mapping[str, Any]": {"type": json.loads, "metavar": "JSON"},
    "Pace": {"type": parse_pace, "metavar": "JSON"},
    "Database": {"type": load_database_config, "metavar": "FILE"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="regiscale", description="Regional statistics at every level, with Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name in jobs.__all__:
        job = getattr(jobs, job_name)
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if parameter.name == "input_dir":
                _add_input_arguments(
                    subparser, allow_database=parameter.annotation == "InputDir"
                )
            else:
                _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="write the returned rows here instead of showing some",
        )
        subparser.add_argument(
            "--conf",
            type=parse_key_value,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    result_dir = options.pop("result")
    spark_conf = dict(options.pop("conf") or ())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("regiscale").setLevel(logging.INFO)
    result_df = getattr(jobs, job_name)(
        build_session(f"regiscale {job_name}", spark_conf), **options
    )
    if result_dir is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(result_dir)


def _add_input_arguments(parser: argparse.ArgumentParser, allow_database: bool) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--input-dir",
        nargs="+",
        metavar="FOLDER",
        help="each table comes from the first that has it",
    )
    if allow_database:
        input_group.add_argument(
            "--input-database",
            dest="input_dir",
            help="JDBC settings",
            **_ARGPARSE_OPTIONS_BY_TYPE["Database"],
        )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        base_kwargs = {"required": True}
    else:
        base_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    type_kwargs = _ARGPARSE_OPTIONS_BY_TYPE[
        parameter.annotation.removesuffix(" | None")
    ]
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **{**base_kwargs, **type_kwargs}
    )
