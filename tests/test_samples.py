"""Test matched controls and the review sample for validity, bias and row-order independence."""

import math
from collections import Counter

import pytest

from tests.awkward import build_edge_case_tables
from tests.building import write_tables
from tests.comparing import query_rows
from vitalgrid.plans.research.samples import matched_controls, stratified_review_sample


def test_controls_are_matched_within_strata_without_replacement(spark, data):
    deaths = query_rows(
        data,
        "SELECT line_id, fips, year, sex_label, age, is_opioid, is_overdose FROM deaths",
    )
    stratum_by_id = {row["line_id"]: tuple(row.values())[1:5] for row in deaths}
    cases = {row["line_id"] for row in deaths if row["is_opioid"]}
    controls = {row["line_id"] for row in deaths if not row["is_overdose"]}
    case_counts, control_counts = (
        Counter(map(stratum_by_id.get, ids)) for ids in (cases, controls)
    )

    rows = matched_controls(spark, data).collect()
    assert sorted(row.line_id for row in rows) == sorted(cases)
    for row in rows:
        stratum = stratum_by_id[row.line_id]
        assert row[1:7] == (*stratum, case_counts[stratum], control_counts[stratum])
        assert (
            row.control_line_id is None or stratum_by_id[row.control_line_id] == stratum
        )
    matched_control_ids = [
        row.control_line_id for row in rows if row.control_line_id is not None
    ]
    assert len(set(matched_control_ids) & controls) == len(matched_control_ids)
    assert (
        Counter(map(stratum_by_id.get, matched_control_ids))
        == case_counts & control_counts
    )


def test_review_sample_has_expected_stratum_sizes_and_is_unbiased(spark, data):
    query = """
        SELECT line_id, state_code, year, is_opioid, sex = 'M' AS is_male,
            percent_rank() OVER (PARTITION BY state_code, year ORDER BY line_id) < 0.5 AS is_early
        FROM overdoses"""
    deaths = {row["line_id"]: row for row in query_rows(data, query)}
    stratum_sizes = Counter((row["state_code"], row["year"]) for row in deaths.values())
    rows = stratified_review_sample(spark, data).collect()
    assert sorted((*row[:3], *row[4:]) for row in rows) == sorted(
        (*stratum, draw + 1, size, size / min(size, 25))
        for stratum, size in stratum_sizes.items()
        for draw in range(min(size, 25))
    )
    assert len({row.line_id for row in rows}) == len(rows)
    assert all(tuple(deaths[row.line_id].values())[1:3] == row[:2] for row in rows)
    tolerance = 2 * math.hypot(*(row.weight for row in rows))
    for flag_col in ("is_opioid", "is_male", "is_early"):
        estimate = sum(row.weight * deaths[row.line_id][flag_col] for row in rows)
        assert (
            abs(estimate - sum(row[flag_col] for row in deaths.values())) <= tolerance
        )


@pytest.mark.parametrize("job", [matched_controls, stratified_review_sample])
def test_sampling_is_independent_of_input_row_order(spark, awkward, tmp_path, job):
    reversed_data = write_tables(
        tmp_path,
        **{name: rows[::-1] for name, rows in build_edge_case_tables().items()}
    )
    assert set(job(spark, reversed_data).collect()) == set(
        job(spark, awkward).collect()
    )


def test_different_seeds_produce_different_samples(spark, awkward):
    first, second = (
        set(stratified_review_sample(spark, awkward, seed=s).collect()) for s in (1, 2)
    )
    assert first != second and len(first) == len(second)
