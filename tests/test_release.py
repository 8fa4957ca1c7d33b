"""Test that small counts are suppressed in a release and cannot be inferred from it."""

from itertools import combinations, product

import numpy as np
import pytest

from tests.comparing import query_rows, read_csv_parts
from vitalgrid.plans.release.complementary import (
    select_suppressed_cells,
    complementary_suppression,
    with_margins,
)
from vitalgrid.plans.release.small_counts import (
    publish_release,
    suppressed_release_table,
)


def is_small_cell(table: np.ndarray) -> np.ndarray:
    return (table >= 1) & (table <= 9)


def find_alternative_tables(counts: np.ndarray) -> np.ndarray:
    """Return a mask of changed cells and margins for each +/-1 perturbation with the same zeros."""
    deltas = np.array(list(product((-1, 0, 1), repeat=counts.size))).reshape(
        -1, *counts.shape
    )
    same_zeros = (np.sign(counts + deltas) == np.sign(counts)).all(axis=(1, 2))
    return np.array([with_margins(delta) != 0 for delta in deltas[same_zeros]])


def is_disclosure_safe(
    table: np.ndarray, suppressed: np.ndarray, alternatives: np.ndarray
) -> bool:
    """Return whether each small cell differs in some alternative with the same published cells."""
    indistinguishable = alternatives[~(alternatives & ~suppressed).any(axis=(1, 2))]
    return indistinguishable.any(axis=0)[is_small_cell(table)].all()


def min_secondary_suppressions(table: np.ndarray, alternatives: np.ndarray) -> int:
    candidates = np.flatnonzero(table > 9)
    for size in range(len(candidates) + 1):
        for secondary_cells in combinations(candidates, size):
            suppressed = is_small_cell(table)
            suppressed.flat[list(secondary_cells)] = True
            if is_disclosure_safe(table, suppressed, alternatives):
                return size
    raise AssertionError("hiding every cell is always safe")


def test_suppression_is_safe_and_near_brute_force_minimum():
    rng = np.random.default_rng(5)
    num_secondary = min_secondary = 0
    for _ in range(150):
        counts = rng.choice([0, 0, 1, 1, 4, 12, 15, 20, 30], size=(3, 3))
        table = with_margins(counts)
        alternatives = find_alternative_tables(counts)
        suppressed = select_suppressed_cells(table)
        assert (
            is_disclosure_safe(table, suppressed, alternatives)
            and not suppressed[table == 0].any()
        )
        num_secondary += (suppressed & ~is_small_cell(table)).sum()
        min_secondary += min_secondary_suppressions(table, alternatives)
    assert num_secondary <= 1.05 * min_secondary


def test_2x2_block_of_ones_requires_secondary_suppression():
    table = with_margins(np.array([[1, 1, 20], [1, 1, 30]]))
    assert select_suppressed_cells(table)[:2, :3].all()


def test_release_is_complete_and_small_counts_cannot_be_inferred(spark, data):
    query = """
        SELECT state_code, year, coalesce(fips, -1) AS fips, coalesce(month, 0) AS month,
            sum(deaths)::BIGINT AS n
        FROM monthly GROUP BY state_code, year, CUBE (fips, month) ORDER BY ALL"""
    expected = query_rows(data, query)
    keys = ["state_code", "year", "fips", "month"]
    pdf = complementary_suppression(spark, data).orderBy(keys).toArrow().to_pandas()
    assert pdf[keys].to_numpy().tolist() == [list(row.values())[:4] for row in expected]
    pdf["true_deaths"] = [row["n"] for row in expected]
    assert pdf.deaths.equals(pdf.true_deaths.where(~pdf.suppressed))
    assert pdf.suppressed[is_small_cell(pdf.true_deaths)].all()

    for _, table in pdf[pdf.suppressed].groupby(["state_code", "year"]):
        margin_masks = [
            table[key] == value
            for key in ("fips", "month")
            for value in table[key].unique()
        ]
        equations = np.array(margin_masks, dtype=float)
        is_determined = np.isclose(np.diag(np.linalg.pinv(equations) @ equations), 1)
        assert not (is_determined & is_small_cell(table.true_deaths)).any()


def test_suppressed_values_are_written_as_empty_csv_fields(spark, awkward, tmp_path):
    rows = sorted(suppressed_release_table(spark, awkward, str(tmp_path)).collect())
    csv_lines = (
        read_csv_parts(tmp_path / "release.csv").decode("utf-8-sig").splitlines()
    )
    assert csv_lines[0] == "fips,year,suppressed,opioid_death,female,male,na,rate"
    assert any(row.suppressed for row in rows)
    for row, csv_line in zip(rows, csv_lines[1:], strict=True):
        assert [field == "" for field in csv_line.split(",")] == [
            value is None for value in row
        ]


def test_publish_release_rejects_unsuppressed_small_counts(spark, tmp_path):
    release_df = spark.sql("VALUES (1, NULL, 9), (2, 10, 0) AS t(key, a, b)")
    with pytest.raises(ValueError, match="from 1 to 9"):
        publish_release(release_df, ["key"], ["a", "b"], str(tmp_path))
    assert not any(tmp_path.iterdir())
