"""Test the command-line interface."""

import re
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from feedlens import cli
from feedlens.catalog import JOBS
from tests.builders import at

WEEK_ARGS = "--start 2023-03-02 --end 2023-03-08"
DIRECTORY_ARGS = "in --output-dir out"


def parse_command(command: str):
    return cli.build_parser().parse_args(command.split())


def test_date_options_default_to_today_or_are_required():
    before = datetime.now(UTC).date()
    assert (
        before
        <= parse_command(f"feed_daily_report {DIRECTORY_ARGS}").as_of
        <= datetime.now(UTC).date()
    )
    with pytest.raises(SystemExit, match="2"):
        parse_command(f"ab_test_scorecard {DIRECTORY_ARGS}")


def test_publishing_job_requires_output_dir():
    with pytest.raises(SystemExit, match="2"):
        parse_command("stream_alerts in")


def test_options_are_parsed_using_job_parameter_types():
    options = parse_command(
        f"linearized_likes_test {DIRECTORY_ARGS} {WEEK_ARGS} --pairs 4,0 1,3 --alpha 0.01"
    )
    assert (options.start, options.alpha) == (date(2023, 3, 2), 0.01)
    assert options.pairs == [(4, 0), (1, 3)]
    options = parse_command(
        "alert_context in --as-of 2023-03-01T10:15 --metrics ctr likes"
    )
    assert (options.as_of, options.metrics) == (at("03-01 10:15"), ["ctr", "likes"])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_main_runs_job_writes_output_and_prints_result(
    spark, odd_dir, out, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        ["feed_daily_report", odd_dir, "--output-dir", out, "--as-of", "2023-03-04"]
    )
    assert "News feed on 2023-03-03" in capsys.readouterr().out
    assert spark.read.parquet(f"{out}/feed_report/summary").first().report_date == date(
        2023, 3, 4
    )

    options = [*WEEK_ARGS.split(), "--buckets", "1", "--save-to", f"{out}/saved"]
    cli.main(["hash_bucket_ctr", odd_dir, *options])
    assert spark.read.parquet(f"{out}/saved").count() == 2


def test_readme_job_list_matches_catalog():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    section = readme.partition("\n## Jobs")[2].partition("\n## ")[0]
    assert sorted(re.findall(r"^\| `(\w+)`", section, re.MULTILINE)) == sorted(JOBS)
