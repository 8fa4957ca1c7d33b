"""Weighted two-way fixed effects regression on the county-month panel.

County and month effects are absorbed exactly, in two passes over the counties. County effects are
removed by demeaning, which reduces the month effects to a linear system with one unknown per
year-month.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.causes import BENZO, OPIOID, OVERDOSE
from vitalgrid.functions.columns import create_literal_df, named, sums
from vitalgrid.functions.keys import (
    COUNTY_MONTH_KEYS,
    COUNTY_YEAR_KEYS,
    month_number,
    state_code,
)
from vitalgrid.functions.rates import snap_to_zero, per_100k
from vitalgrid.operators.geography import build_month_spine
from vitalgrid.operators.panel import assemble_panel
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize

REGRESSORS = ("own_opioid", "own_benzo", "neighbor_opioid")
MIN_CLUSTERS = 3

# Relative variation below this threshold is treated as floating-point error.
_VARIATION_TOLERANCE = 1e-12
_RESULT_SCHEMA = "term string, cells bigint, states bigint, coefficient double, standard_error double"


def county_panel_regression(spark: SparkSession, data: Data) -> DataFrame:
    """Regress each county's monthly opioid death rate on rates lagged by one month.

    The regressors are the county's opioid and benzodiazepine rates and its neighbors' pooled opioid
    rate. Observations are weighted by population, and standard errors are clustered by state.
    Estimates are null if the regressors are collinear after absorbing the fixed effects.
    """
    series_df = materialize(_build_county_series(Study(spark, data)))
    count_exprs = F.expr("coalesce(sum(size(months)), 0)"), F.count_distinct(
        "state_code"
    )
    num_obs, num_states = series_df.agg(*count_exprs).first()
    coefficients = std_errors = [None] * len(REGRESSORS)
    if num_obs:
        months = (
            series_df.select(F.explode("months"))
            .distinct()
            .orderBy("col")
            .toArrow()["col"]
        )
        effects, norms = _estimate_month_effects(series_df, months.to_numpy())
        compute_products = partial(
            _compute_demeaned_products, months.to_numpy(), effects
        )
        products_df = materialize(
            series_df.mapInPandas(
                compute_products, "state_code long, sums array<double>"
            )
        )
        gram = np.reshape(products_df.agg(_sum_elementwise(16)).first()[0], (4, 4))
        scaled_gram = gram[:3, :3] / np.outer(norms[:3], norms[:3])
        if np.linalg.eigvalsh(scaled_gram)[0] > _VARIATION_TOLERANCE:
            xtwx_inv = np.linalg.inv(gram[:3, :3])
            coefficients = (xtwx_inv @ gram[:3, 3]).tolist()
            if num_states >= MIN_CLUSTERS:
                std_errors = _compute_clustered_standard_errors(
                    products_df, xtwx_inv, coefficients
                )
    estimates = zip(REGRESSORS, coefficients, std_errors, strict=True)
    rows = [(term, num_obs, num_states, *estimate) for term, *estimate in estimates]
    snapped_cols = {
        name: snap_to_zero(F.col(name)) for name in ("coefficient", "standard_error")
    }
    return create_literal_df(spark, rows, _RESULT_SCHEMA).withColumns(snapped_cols)


def _build_county_series(study: Study) -> DataFrame:
    """Return one row per county with arrays of usable months, weights, and regressor/outcome values."""
    drug_counts = (
        F.count_if(study.codebook[drug].matches()).alias(drug)
        for drug in (OPIOID, BENZO)
    )
    counts_df = study.deaths(OVERDOSE).groupBy(COUNTY_MONTH_KEYS).agg(*drug_counts)
    populated_df = (
        study.populated_county_years()
        .where("poptot > 0")
        .select(*COUNTY_YEAR_KEYS, "poptot")
    )
    month = month_number(F.col("year"), F.col("month"))
    panel_df = materialize(
        assemble_panel(build_month_spine(populated_df), counts_df).withColumn(
            "month", month
        )
    )
    neighbor_rates_df = (
        panel_df.withColumnRenamed("fips", "neighbor")
        .join(study.neighbors, "neighbor")
        .groupBy("fips", "month")
        .agg(*sums(OPIOID, "poptot"))
        .select("fips", "month", per_100k(OPIOID, "poptot").alias("around"))
    )
    rate = per_100k(OPIOID, "poptot")
    regressors = F.when(
        F.isnotnull("around"), F.array(rate, per_100k(BENZO, "poptot"), "around")
    )
    lag_window = Window.partitionBy("fips").orderBy("month").rangeBetween(-1, -1)
    values = F.concat(F.first(regressors).over(lag_window), F.array(rate))
    lagged_df = panel_df.join(neighbor_rates_df, ["fips", "month"], "left").withColumn(
        "values", values
    )
    series = F.sort_array(F.collect_list(F.struct("month", "poptot", "values"))).alias(
        "series"
    )
    series_df = lagged_df.where(F.isnotnull("values")).groupBy("fips").agg(series)
    array_fields = {
        "months": "series.month",
        "weights": "series.poptot",
        "rates": "series.values",
    }
    return series_df.select(
        state_code(), *named(**{k: F.col(v) for k, v in array_fields.items()})
    )


def _estimate_month_effects(
    series_df: DataFrame, months: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each variable's month fixed effects and its weighted L2 norm."""
    num_months = len(months)

    def accumulate_normal_equations(
        frames: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        """Sum, per month, the cross products with months and variables, the weights and the squares."""
        totals = np.zeros((num_months, num_months + 9))
        for _, month_idx, weights, values in _iter_county_arrays(months, frames):
            totals[np.ix_(month_idx, month_idx)] += (
                np.diag(weights) - np.outer(weights, weights) / weights.sum()
            )
            extra_cols = np.column_stack(
                [_demean(values, weights), np.ones(len(month_idx)), values**2]
            )
            totals[month_idx, num_months:] += weights[:, None] * extra_cols
        yield pd.DataFrame(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums_df = series_df.mapInPandas(
        accumulate_normal_equations, "cell long, total double"
    )
    entries = partial_sums_df.groupBy("cell").agg(*sums("total")).toArrow()
    totals = np.bincount(
        entries["cell"], entries["total"], num_months * (num_months + 9)
    ).reshape(num_months, -1)
    gram, rhs, weights, squares = np.split(
        totals, [num_months, num_months + 4, num_months + 5], axis=1
    )
    scale = weights**-0.5
    eigvals, eigvecs = np.linalg.eigh(scale * gram * scale.T)
    eigvecs = eigvecs[:, eigvals > _VARIATION_TOLERANCE]
    eigvals = eigvals[eigvals > _VARIATION_TOLERANCE]
    norms = np.sqrt(squares.sum(axis=0))
    return scale * (eigvecs / eigvals @ eigvecs.T @ (scale * rhs)), np.where(
        norms > 0, norms, 1
    )


def _compute_demeaned_products(
    months: np.ndarray, effects: np.ndarray, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield each county's 4 x 4 weighted cross products, net of county and month fixed effects."""
    for frame in frames:
        rows = []
        for state, month_idx, weights, values in _iter_county_arrays(months, [frame]):
            demeaned = _demean(values - effects[month_idx], weights)
            rows.append((state, (demeaned.T * weights @ demeaned).ravel()))
        yield pd.DataFrame(rows)


def _compute_clustered_standard_errors(
    products_df: DataFrame, xtwx_inv: np.ndarray, coefficients: list[float]
) -> list[float]:
    """Return state-clustered standard errors: the root sum of squares of each state's influence."""
    state_sums_df = products_df.groupBy("state_code").agg(
        _sum_elementwise(16).alias("sums")
    )
    influences = (
        sum(F.col("sums")[i] * float(factor) for i, factor in enumerate(factors))
        for factors in np.kron(xtwx_inv, [*np.negative(coefficients), 1])
    )
    return list(
        state_sums_df.agg(*(F.sqrt(F.sum(col * col)) for col in influences)).first()
    )


def _iter_county_arrays(
    months: np.ndarray, frames: Iterator[pd.DataFrame]
) -> Iterator[tuple]:
    for frame in frames:
        for state, county_months, weights, rates in frame.itertuples(index=False):
            yield state, np.searchsorted(months, county_months), weights.astype(
                float
            ), np.stack(rates)


def _demean(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return values - np.average(values, axis=0, weights=weights)


def _sum_elementwise(length: int) -> Column:
    return F.array(*(F.sum(F.col("sums")[i]) for i in range(length)))
