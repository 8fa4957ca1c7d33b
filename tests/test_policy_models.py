"""Test the panel regression and synthetic controls against dense NumPy reference computations."""

from io import BytesIO

import numpy as np
import pandas as pd
import pytest

from tests.awkward import build_edge_case_tables
from tests.building import write_tables
from tests.comparing import query_rows, read_csv_parts
from vitalgrid.plans.research.fixed_effects import REGRESSORS, county_panel_regression
from vitalgrid.plans.research.synthetic_controls import (
    fit_simplex_ridge,
    state_synthetic_controls,
)

LAGGED_CELLS = """
    WITH cells AS (
        SELECT fips, state_code, t, poptot, deaths, coalesce(benzo, 0) AS benzo
        FROM monthly
        LEFT JOIN (
            SELECT fips, year, month, count(*) AS benzo FROM deaths WHERE is_benzo GROUP BY ALL
        ) USING (fips, year, month)
        WHERE poptot > 0
    )
    SELECT
        now.fips, now.state_code, now.t, now.poptot, 1e5 * now.deaths / now.poptot AS outcome,
        1e5 * past.deaths / past.poptot AS own_opioid, 1e5 * past.benzo / past.poptot AS own_benzo,
        1e5 * sum(other.deaths) / sum(other.poptot) AS neighbor_opioid
    FROM cells now
    JOIN cells past ON past.fips = now.fips AND past.t = now.t - 1
    JOIN neighbors ON neighbors.fips = now.fips
    JOIN cells other ON other.fips = neighbor AND other.t = past.t
    GROUP BY ALL"""


def assert_optimal(weights, donors, target):
    """Assert the KKT conditions on the simplex: all active donors share the minimum gradient."""
    gradient = donors @ (weights @ donors - target) + weights
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert gradient[weights > 0].max() - gradient.min() < 1e-7 * (
        1 + np.abs(gradient).max()
    )


def test_panel_regression_matches_fit_with_county_and_month_dummies(spark, data):
    cells = pd.DataFrame(query_rows(data, LAGGED_CELLS))
    sqrt_weights = np.sqrt(cells[["poptot"]].to_numpy())
    dummies = sqrt_weights * pd.get_dummies(cells[["fips", "t"]].astype(str)).to_numpy()
    values = sqrt_weights * cells[[*REGRESSORS, "outcome"]].to_numpy()
    design, outcome = np.hsplit(
        values - dummies @ np.linalg.lstsq(dummies, values)[0], [3]
    )
    xtx_inv = np.linalg.inv(design.T @ design)
    coefficients = xtx_inv @ design.T @ outcome
    residuals = outcome - design @ coefficients
    scores = pd.DataFrame(design * residuals).groupby(cells.state_code).sum().to_numpy()
    std_errors = (
        np.sqrt(np.diag(xtx_inv @ scores.T @ scores @ xtx_inv))
        if len(scores) > 2
        else [None] * 3
    )

    rows = county_panel_regression(spark, data).collect()
    assert [row[:3] for row in rows] == [
        (term, len(cells), len(scores)) for term in REGRESSORS
    ]
    assert [row.coefficient for row in rows] == pytest.approx(coefficients.ravel())
    assert [row.standard_error for row in rows] == pytest.approx(std_errors)


def test_constant_regressor_yields_null_estimates(spark, tmp_path):
    tables = build_edge_case_tables()
    tables["cause_lists"] = [
        entry for entry in tables["cause_lists"] if entry[0] != "benzo"
    ]
    for row in county_panel_regression(
        spark, write_tables(tmp_path, **tables)
    ).collect():
        assert row.cells > 0 and row.coefficient is row.standard_error is None


@pytest.mark.parametrize(
    ("donors", "months", "scale"), [(1, 5, 1), (60, 12, 0.1), (300, 40, 50)]
)
def test_simplex_ridge_weights_are_optimal(donors, months, scale):
    target, *donor_series = np.random.default_rng(donors).gamma(
        2, scale, (donors + 1, months)
    )
    donor_pool = np.array(donor_series + donor_series[:1])
    assert_optimal(fit_simplex_ridge(donor_pool, target), donor_pool, target)


def test_synthetic_controls_are_fitted_on_pre_treatment_period(spark, sample, tmp_path):
    query = """
        SELECT state_code, year, month, 1e5 * sum(deaths) / sum(poptot) AS rate
        FROM monthly WHERE poptot > 0 GROUP BY state_code, year, month
        QUALIFY count(*) OVER (PARTITION BY state_code) = 12 * (SELECT count(*) FROM data_years)
        ORDER BY ALL"""
    expected = pd.DataFrame(query_rows(sample, query))
    result_df = state_synthetic_controls(spark, sample, str(tmp_path))
    pdf = result_df.orderBy("state_code", "year", "month").toArrow().to_pandas()
    assert np.allclose(pdf[expected.columns], expected) and pdf.is_after.equals(
        pdf.year >= 2016
    )
    assert np.allclose(pdf.gap, pdf.rate - pdf.synthetic_rate)

    states = pdf.state_code.unique()
    weights_pdf = pd.read_csv(
        BytesIO(read_csv_parts(tmp_path / "weights.csv")), index_col=[0, 1]
    )
    weights = (
        weights_pdf.weight.unstack(fill_value=0)
        .reindex(columns=states, fill_value=0)
        .to_numpy()
    )
    rates = pdf.rate.to_numpy().reshape(len(states), -1)
    assert np.allclose((weights @ rates).ravel(), pdf.synthetic_rate)
    for i, pre_period_rates in enumerate(rates[:, :-36]):
        assert_optimal(
            np.delete(weights[i], i), np.delete(rates[:, :-36], i, 0), pre_period_rates
        )
