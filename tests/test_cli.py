"""Tests for running jobs by name from the CLI."""

import pytest

from vitalgrid.catalog import get_batch_jobs, get_streaming_jobs
from vitalgrid.cli import build_parser, main


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_batch_jobs() | get_streaming_jobs())


def test_job_that_writes_outputs_requires_output_path():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["opioid_county_month_panel", "--data", "somewhere"])


def test_passes_options_to_job_and_writes_csv(spark, awkward, tmp_path):
    rule_args = ["--rules", '[["age < 5", "young"]]', "--default", "older"]
    main(
        [
            "custom_recode_crosstab",
            "--data",
            awkward,
            "--out",
            f"{tmp_path}/a.csv",
            *rule_args,
        ]
    )
    main(["export_csv", f"{tmp_path}/a.csv", f"{tmp_path}/one.csv"])
    header = (tmp_path / "one.csv").read_text(encoding="utf-8-sig").splitlines()[0]
    assert header == "fips,year,month,opioid_death,young,older"


def test_writes_result_as_parquet(spark, awkward, tmp_path):
    main(
        [
            "top_counties_by_rate",
            "--data",
            awkward,
            "--out",
            f"{tmp_path}/top",
            "--top",
            "1",
        ]
    )
    assert {
        row.position for row in spark.read.parquet(f"{tmp_path}/top").collect()
    } == {1}
