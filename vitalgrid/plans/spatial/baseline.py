"""Baseline model of expected deaths in one state's counties, constrained to avoid fitting outbreaks."""

import numpy as np

# The state trend is piecewise linear on the log scale, with knots about this many months apart.
MONTHS_PER_KNOT = 60
TOLERANCE = 1e-6
MAX_ITERATIONS = 10_000

# Priors for the county level (pseudo-count), its yearly drift (SD) and the state trend (precision).
_PRIOR_DEATHS = 0.5
_PRIOR_DRIFT = 0.1
_PRIOR_PRECISION = 0.1


def fit_expected_deaths(
    deaths: np.ndarray, population: np.ndarray, months: np.ndarray, fit_mask: np.ndarray
) -> np.ndarray:
    """Model expected deaths as population x state trend x seasonality x county level and drift.

    Only cells selected by `fit_mask` are used for fitting. A county may drift from its state's trend
    at a constant rate. All arrays except `months` have one row per county and one column per month.
    """
    design = _build_design_matrix(months)
    masked_deaths = deaths * fit_mask
    exposure = population * (masked_deaths.sum() + _PRIOR_DEATHS) / population.sum()
    years = (np.arange(len(months)) - len(months) / 2) / 12
    county_effect = 1
    drifts = np.zeros((len(deaths), 1))
    prev_expected = 0

    def sum_by_county(values: np.ndarray) -> np.ndarray:
        return (values * fit_mask).sum(axis=1, keepdims=True)

    for _ in range(MAX_ITERATIONS):
        trend = _fit_poisson_trend(
            masked_deaths.sum(axis=0),
            (county_effect * exposure * fit_mask).sum(axis=0),
            design,
        )
        county_effect = np.exp(drifts * years)
        baseline_totals = sum_by_county(county_effect * exposure * trend)
        county_effect *= (sum_by_county(deaths) + _PRIOR_DEATHS) / (
            baseline_totals + _PRIOR_DEATHS
        )
        expected = county_effect * exposure * trend
        if np.allclose(expected, prev_expected, rtol=1000 * TOLERANCE):
            return expected
        centered_years = years - sum_by_county(expected * years) / (
            sum_by_county(expected) + _PRIOR_DEATHS
        )
        gradient = (
            sum_by_county((deaths - expected) * centered_years)
            - drifts / _PRIOR_DRIFT**2
        )
        step = gradient / (
            sum_by_county(expected * centered_years**2) + 1 / _PRIOR_DRIFT**2
        )
        drifts = drifts + np.clip(step, -_PRIOR_DRIFT, _PRIOR_DRIFT)
        prev_expected = expected
    raise RuntimeError(
        f"the expected deaths have not settled after {MAX_ITERATIONS} passes"
    )


def find_outlier_period(
    totals: np.ndarray, population: np.ndarray, months: np.ndarray
) -> np.ndarray:
    """Return a mask of the 12- or 24-month period, if any, whose excess most distorts the state trend.

    A statewide outbreak can bias the trend enough to go undetected unless it is excluded from the
    initial fit.
    """
    design = _build_design_matrix(months)
    exposure = population * (totals.sum() + 1) / population.sum()
    saturated_loglik = totals * np.log(np.maximum(totals, 1)) - totals

    def score_exclusion(period: np.ndarray) -> float:
        expected = exposure * _fit_poisson_trend(
            totals * ~period, exposure * ~period, design
        )
        is_excess = period & (totals > expected)
        return (
            np.where(
                is_excess, saturated_loglik, totals * np.log(expected) - expected
            ).sum()
            - period.sum()
        )

    month_idx = np.arange(len(months))
    candidate_periods = [
        (start <= month_idx) & (month_idx < start + length)
        for length in (12, 24)
        if 3 * length <= len(months)
        for start in range(len(months) - length + 1)
    ]
    return max([month_idx < 0, *candidate_periods], key=score_exclusion)


def _build_design_matrix(months: np.ndarray) -> np.ndarray:
    """Build the trend and seasonality columns.

    The trend skips missing years so that a single distant year cannot flatten it.
    """
    knots = np.linspace(
        0, len(months), max(round(len(months) / MONTHS_PER_KNOT), 1) + 1
    )
    trend_basis = [
        np.interp(np.arange(len(months)), knots, one_hot)
        for one_hot in np.eye(len(knots))
    ]
    return np.column_stack(
        [*trend_basis, np.sin(months * np.pi / 6), np.cos(months * np.pi / 6)]
    )


def _fit_poisson_trend(
    totals: np.ndarray, exposure: np.ndarray, design: np.ndarray
) -> np.ndarray:
    """Fit a ridge-penalized Poisson regression by Newton's method with step halving."""

    def penalized_loglik(coefs: np.ndarray) -> float:
        log_rates = design @ coefs
        return (
            totals @ log_rates
            - exposure @ np.exp(log_rates)
            - _PRIOR_PRECISION * coefs @ coefs / 2
        )

    coefs, step = np.zeros(design.shape[1]), np.inf
    while np.abs(step).max() > TOLERANCE:
        means = exposure * np.exp(design @ coefs)
        information = design.T * means @ design + _PRIOR_PRECISION * np.eye(len(coefs))
        step = np.linalg.solve(
            information, design.T @ (totals - means) - _PRIOR_PRECISION * coefs
        )
        step /= max(np.abs(step).max(), 1)
        while (
            penalized_loglik(coefs + step) <= penalized_loglik(coefs)
            and np.abs(step).max() > TOLERANCE
        ):
            step /= 2
        coefs += step
    return np.exp(design @ coefs)
