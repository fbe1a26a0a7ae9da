"""Tests for the command-line interface."""

import json

import pyarrow.csv
import pytest

from binwright import cli, session
from binwright.sources import tables


def test_shuffle_partitions_scale_for_large_input_unless_already_set(spark):
    new_session = spark.newSession()
    partition_counts = []
    for input_bytes in (1000, 2**40, 2**41):
        session.configure_shuffle_partitions(new_session, input_bytes)
        partition_counts.append(
            new_session.conf.get(session.INITIAL_PARTITIONS_SETTING, None)
        )
    assert partition_counts == [None, "32768", "32768"]


@pytest.mark.parametrize(
    ("name", "complaint"),
    [
        ("narrow.csv", "lack required columns"),
        ("absent.csv", "does not exist"),
        ("a.txt", "format"),
    ],
)
def test_cli_reports_error_for_invalid_input(spark, tmp_path, capsys, name, complaint):
    (tmp_path / "narrow.csv").write_text("Seed,Hits\nS,1\n")
    assert (
        cli.main(["report", str(tmp_path / name), str(tmp_path / "report.json")]) == 1
    )
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "report.json").exists()


def test_cli_lists_all_jobs(capsys):
    assert cli.main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.get_job_registry()
    )
