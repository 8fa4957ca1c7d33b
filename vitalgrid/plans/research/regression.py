"""Poisson regression of opioid deaths on sex, race group, age and calendar year."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vitalgrid.functions.columns import create_literal_df, sums
from vitalgrid.functions.recodes import AGE_BANDS, RACE_GROUPS
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data

# The reference group is white women aged 35 to 44.
REFERENCE_LEVELS = {"white", "age_35-44"}

MAX_ITERATIONS = 100
TOLERANCE = 1e-9

# Above this condition number, at least one coefficient is unidentifiable or diverging.
_MAX_CONDITION_NUMBER = 1e12

_ESTIMATES_SCHEMA = (
    "term string, deaths bigint, rate_ratio double, standard_error double"
)


def rate_ratio_regression(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the opioid death rate ratio of each covariate, adjusted for the others.

    County is not a covariate, so Spark can aggregate the strata to 110 cells per year without
    changing the likelihood, and only those are collected for the fit. All estimates are null if
    there is no unique finite solution.
    """
    study = Study(spark, data)
    grouped_strata = study.strata_deaths().groupBy("year", "sex", "race_group", "age")
    cells_pdf = grouped_strata.agg(*sums("deaths", "persons")).toArrow().to_pandas()
    cells_pdf = cells_pdf.sort_values(["year", "sex", "race_group", "age"])

    # An indicator with zero deaths has no finite coefficient, so drop it along with its cells.
    indicators = _build_design_matrix(cells_pdf)
    deaths = indicators.mul(cells_pdf["deaths"], axis=0).sum()
    row_mask = ~indicators.loc[:, deaths == 0].any(axis=1)
    base_terms = pd.DataFrame(
        {"intercept": 1, "year": cells_pdf["year"] - max(study.years, default=0)}
    )
    design = base_terms.join(indicators.loc[:, deaths > 0])[row_mask]

    observed, persons = (
        cells_pdf.loc[row_mask, name].to_numpy(float) for name in ("deaths", "persons")
    )
    estimates = fit_poisson(design.to_numpy(float), observed, persons)
    estimates = estimates or [(None, None)] * len(design.columns)
    rows = [
        (term, int(deaths.get(term, cells_pdf["deaths"].sum())), *estimate)
        for term, estimate in zip(design.columns, estimates, strict=True)
    ]
    return create_literal_df(spark, rows, _ESTIMATES_SCHEMA)


def fit_poisson(
    design: np.ndarray, deaths: np.ndarray, persons: np.ndarray
) -> list[tuple[float, float]] | None:
    """Fit a Poisson regression by Newton's method.

    Returns a (rate ratio, standard error) pair per design column, or None if the fit is degenerate
    or does not converge.
    """
    if not deaths.any() or not design.any(axis=0).all():
        return None

    def log_likelihood(coefficients: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return deaths @ (design @ coefficients) - persons @ np.exp(
                design @ coefficients
            )

    # Initialize with a weighted least squares fit to the log rates.
    weights = np.sqrt(deaths + 0.1)
    log_rates = np.log((deaths + 0.1) / persons)
    coefficients = np.linalg.lstsq(design * weights[:, None], log_rates * weights)[0]
    for _ in range(MAX_ITERATIONS):
        fitted = persons * np.exp(design @ coefficients)
        information = design.T @ (design * fitted[:, None])
        scales = np.sqrt(np.diag(information))
        if (
            np.linalg.cond(information / np.outer(scales, scales))
            > _MAX_CONDITION_NUMBER
        ):
            return None
        step = np.linalg.solve(information, design.T @ (deaths - fitted))
        if np.abs(design @ step).max() < TOLERANCE:
            std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
            return list(
                zip(
                    np.exp(coefficients + step).tolist(),
                    std_errors.tolist(),
                    strict=True,
                )
            )
        current_loglik = log_likelihood(coefficients)
        while (
            np.abs(design @ step).max() > 0.01
            and log_likelihood(coefficients + step) < current_loglik
        ):
            step /= 2
        coefficients += step
    return None


def _build_design_matrix(cells_pdf: pd.DataFrame) -> pd.DataFrame:
    columns = {
        "male": cells_pdf["sex"] == "M",
        **{group: cells_pdf["race_group"] == group for group in RACE_GROUPS},
        **{
            band: cells_pdf["age"] == code
            for code, band in enumerate(AGE_BANDS, start=1)
        },
    }
    return pd.DataFrame(columns).drop(columns=list(REFERENCE_LEVELS))
