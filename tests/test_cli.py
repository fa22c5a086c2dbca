"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from regiscale import cli, jobs
from regiscale.sources.database import Database
from regiscale.streaming.runner import Pace
from tests.example import ExampleBuilder


def parse(*arguments: str) -> dict:
    return vars(cli.build_parser().parse_args(arguments))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for arguments in [["--help"], *([job, "--help"] for job in jobs.__all__)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(arguments)
    assert capsys.readouterr().out.count("usage:") == len(jobs.__all__) + 1


def test_options_are_parsed_to_job_parameter_types(tmp_path):
    assert (
        parse("build_all_levels", "--input-dir", "a", "b", "--mini").items()
        >= {"mini": True}.items()
    )
    stream_args = parse(
        "stream_refresh_bursts",
        "--input-dir",
        "a",
        "--late-hours",
        "5",
        "--pace",
        '{"interval": "1 hour"}',
    )
    assert (
        stream_args["late_hours"],
        stream_args["gap_minutes"],
        stream_args["pace"],
    ) == (5, 30, Pace(interval="1 hour"))
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps({"url": "jdbc:derby:memory:x"}))
    assert parse("reconcile_levels", "--input-database", str(config_path))[
        "input_dir"
    ] == Database("jdbc:derby:memory:x")


@pytest.mark.parametrize(
    "arguments",
    [["reconcile_levels"], ["delete_slice", "--input-dir", "a"], ["nothing"]],
)
def test_rejects_incomplete_or_unknown_commands(arguments):
    with pytest.raises(SystemExit, match="2"):
        parse(*arguments)


def test_job_runs_and_writes_result(spark, tmp_path):
    input_dir = ExampleBuilder().write(tmp_path / "in")
    output_args = [
        "--output-dir",
        str(tmp_path),
        "--version",
        "v7",
        "--result",
        str(tmp_path / "result"),
    ]
    cli.main(
        [
            "delete_slice",
            "--input-dir",
            input_dir,
            "--var-name",
            "pop",
            "--year",
            "2020",
            *output_args,
        ]
    )
    assert pq.read_table(tmp_path / "result").num_rows == 10
    assert (tmp_path / "v7/run/complete.json").exists()
