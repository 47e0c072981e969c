"""Tests for the command-line interface."""

import pytest

from creditloom import cli
from creditloom.sources.storage import read_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_scoring_applies_threshold_option(spark, small_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "score_applications",
                small_dir,
                "--output",
                str(tmp_path),
                "--threshold",
                "0.4",
            ]
        )
        == 0
    )
    assert "risk_class" in capsys.readouterr().out
    decisions_pdf = read_table(spark, f"{tmp_path}/decisions").toPandas()
    assert list(decisions_pdf.decision == "Approved") == list(decisions_pdf.pd < 0.4)


def test_save_option_writes_report(spark, small_dir, tmp_path):
    assert (
        cli.main(
            [
                "top_categories",
                small_dir,
                "--top",
                "2",
                "--save",
                str(tmp_path),
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert read_table(spark, str(tmp_path)).count() == 8


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--bundle", "/absent"], "no model bundle"),
        (["--threshold", "0.9"], "between 0.05"),
    ],
)
def test_invalid_input_exits_with_error_message(small_dir, capsys, options, message):
    assert cli.main(["score_applications", small_dir, *options]) == 2
    assert message in capsys.readouterr().err


def test_parses_list_and_optional_numeric_arguments(spark, small_dir, tmp_path):
    options = [
        "--columns",
        "term",
        "pub_rec",
        "--min-loans",
        "50",
        "--save",
        str(tmp_path),
    ]
    assert cli.main(["default_rate_by_any_column", small_dir, *options]) == 0
    assert {row.feature for row in read_table(spark, str(tmp_path)).collect()} == {
        "term",
        "pub_rec",
    }
    stream_args = cli._build_parser(cli.discover_jobs()).parse_args(
        ["stream_score_applications", "here", "--every-seconds", "2.5"]
    )
    assert stream_args.every_seconds == 2.5
