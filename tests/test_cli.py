"""Tests for the CLI and the session helpers."""

import json
from types import SimpleNamespace

import pytest

from tests.builders import make_sale_row, write_tables
from tillwatch import cli, session
from tillwatch.sources.stored_table import read_published


@pytest.fixture
def source(spark, tmp_path):
    return write_tables(
        tmp_path / "tables", online_daily=[make_sale_row("20201005", amount=4321)]
    )


def test_runs_job_and_shows_output_table(source, tmp_path, capsys):
    options = ["--month", "202010", "--output-dir", str(tmp_path)]
    cli.main(["monthly-sales-report", "--tables", source, *options])
    capsys.readouterr()
    cli.main(["show", "--path", f"{tmp_path}/monthly_sales_report"])
    assert "4321" in capsys.readouterr().out


def test_saves_report(spark, source, tmp_path):
    options = ["--month", "202010", "--min-days", "26", "--save-to", f"{tmp_path}/gaps"]
    cli.main(["sales-gaps", "--tables", source, *options])
    assert read_published(spark, f"{tmp_path}/gaps").first().silent_days == 26


@pytest.mark.parametrize("month", [[], ["--month", "202013"]])
def test_rejects_missing_or_invalid_month(month, capsys):
    path_options = ["--tables", "t", "--model-dir", "m", "--output-dir", "o"]
    with pytest.raises(SystemExit):
        cli.main(["monthly-scoring-job", *path_options, *month])
    assert "--month" in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize("command", [[], *([name] for name in cli.COMMANDS)], ids=str)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert capsys.readouterr().out.startswith("usage: tillwatch")


def test_run_folders_are_unique_and_under_shared_folder(spark):
    first, second = (session.new_run_folder(spark, "job") for _ in range(2))
    assert first != second and first.startswith(session.get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
