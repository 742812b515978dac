"""Tests for the command-line interface."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from presslake import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser(cli.discover_jobs())
    for argv in (["--help"], *([name, "--help"] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(argv)
        assert "usage: presslake" in capsys.readouterr().out


def test_docs_list_every_job():
    jobs_doc = (
        Path(__file__).parents[1].joinpath("docs/jobs.md").read_text(encoding="utf-8")
    )
    assert set(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == set(
        cli.discover_jobs()
    )


def test_options_are_parsed_as_job_parameter_types():
    parser = cli.build_parser(cli.discover_jobs())
    args = parser.parse_args(
        "top_articles_of_week in --as-of 2024-02-03 --limit 4".split()
    )
    assert (args.data_dir, args.as_of, args.limit) == ("in", datetime(2024, 2, 3), 4)
    assert parser.parse_args("search_with_operators in --tags a b".split()).tags == [
        "a",
        "b",
    ]


def test_result_is_printed_or_saved(spark, sample_dir, tmp_path, capsys):
    cli.main(["category_summary", sample_dir])
    assert "technology" in capsys.readouterr().out
    cli.main(
        [
            "most_viewed_articles",
            sample_dir,
            "--limit",
            "4",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 4
