"""Tests for the command-line interface."""

from datetime import date

import pytest

from chartloom import cli
from chartloom.jobs import JOBS
from chartloom.plans import billing
from tests.support.compare import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_shows_all_jobs_and_describe_shows_options(capsys):
    assert cli.main(["list"]) == 0
    listing = capsys.readouterr().out
    assert all(f"  {job}: " in listing for job in JOBS)
    assert cli.main(["describe", "medication_search"]) == 0
    assert "--set pattern=<str>" in capsys.readouterr().out


def test_run_applies_options_and_writes_result(spark, odd, output):
    assert (
        cli.main(
            [
                "run",
                "claim_balances",
                "--data",
                odd,
                "--output",
                output,
                "--set",
                "day=2030-01-01",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/result"),
        billing.claim_balances(spark, odd, date(2030, 1, 1)),
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["--set", "week=1"], "no option 'week'"),
        (["--set", "day=soon"], "not a valid date"),
        ([], "does not exist"),
    ],
)
def test_invalid_arguments_print_error_and_exit_nonzero(
    capsys, tmp_path, arguments, message
):
    assert (
        cli.main(
            ["run", "claim_balances", "--data", str(tmp_path / "absent"), *arguments]
        )
        == 1
    )
    assert message in capsys.readouterr().err
