"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tests.building import make_county_rows, line, write_tables, make_death_line_rows
from vitalgrid.catalog import get_batch_jobs
from vitalgrid.plans.panels.county_month import OPIOID_RATES, build_panel
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Locations

JOBS = get_batch_jobs()

# Jobs that use one intermediate result twice, and rely on Spark to compute it once.
BRANCHING_JOBS = [
    "age_adjusted_rates",
    "drug_class_combinations",
    "empirical_bayes_county_rates",
    "field_coding_drift",
    "field_value_frequencies",
    "leading_causes_by_age",
    "provisional_counts_as_of",
    "standardized_mortality_ratios",
    "state_national_rollup",
]


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().toString()
    # Subqueries still print their initial AQE plan below the final one, so strip it.
    return re.sub(
        r"^(.*)\+- == Initial Plan ==\n(?:\1 .*\n)*", "", plan, flags=re.MULTILINE
    )


def count_line_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet \[[^\]]*\bline#", plan))


def test_panel_scans_lines_once_and_aggregates_before_shuffle(spark, sample):
    plan = get_final_plan(build_panel(Study(spark, sample), OPIOID_RATES))
    assert count_line_scans(plan) == 1
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    between_count_and_scan = re.search(r"partial_count.*?FileScan", plan, re.DOTALL)[0]
    assert "Exchange" not in between_count_and_scan


@pytest.mark.parametrize("name", BRANCHING_JOBS)
def test_branching_jobs_scan_lines_once(spark, sample, name):
    plan = get_final_plan(JOBS[name](spark, sample))
    assert count_line_scans(plan) == 1
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_review_sample_applies_window_group_limit_before_shuffle(spark, sample):
    plan = get_final_plan(JOBS["stratified_review_sample"](spark, sample))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_year_filter_is_pushed_down_to_parquet_scan(spark, sample):
    deaths_df = Study(spark, sample).in_years([2018]).opioid_deaths()
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(file_name", get_final_plan(deaths_df)
    )


def test_raw_line_ids_are_computed_only_when_selected_and_for_filtered_years(
    spark, tmp_path
):
    for year in (2005, 2006):
        (tmp_path / f"mort{year}.txt").write_text(line())
    lines_df = (
        Study(spark, Locations(tables={"death_lines": str(tmp_path)}))
        .in_years([2006])
        .lines
    )
    (tmp_path / "mort2005.txt").unlink()
    assert get_final_plan(lines_df.select("line").distinct()).count("FileScan") == 1
    assert [row.line_id for row in lines_df.collect()] == [2006_00001_000000001]


def test_large_output_partition_is_written_by_multiple_tasks(
    spark, set_option, tmp_path
):
    data = write_tables(
        tmp_path / "in", death_lines=make_death_line_rows({2005: [line()]})
    )
    counties_df = spark.createDataFrame(
        make_county_rows(*range(1000, 2000)), ["fips", "county", "state"]
    )
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    JOBS["drug_class_panels"](
        spark, Locations(data, {"counties": counties_df}), f"{tmp_path}/out"
    )
    assert len(list(tmp_path.glob("out/drug_class=opioid/year=2005/part-*"))) > 1
