"""Synthetic controls: estimate each state's counterfactual death rate from the other states."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array, named, sums
from vitalgrid.functions.keys import (
    COUNTY_YEAR_KEYS,
    MONTHS,
    STATE_YEAR_KEYS,
    make_yearmonth,
    state_code,
)
from vitalgrid.functions.rates import PER_100K
from vitalgrid.operators.joins import ensure_min_partitions
from vitalgrid.operators.panel import count_by_month, sum_by_month
from vitalgrid.plans.study import Study
from vitalgrid.sources.stored import write_panel_csv
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize, resolve_output_folder

WEIGHTS_FILE = "weights.csv"

# Every state is a donor for every other, so all monthly rates are collected and sent to each task.
MAX_STATE_MONTHS = 2_000_000

_FITS_SCHEMA = "state_code long, rates array<double>, synthetic array<double>, weights array<double>"


def state_synthetic_controls(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    start: int | None = None,
) -> DataFrame:
    """Return each state's observed and synthetic control opioid death rates by month.

    Donor weights are fitted on the months before `start`, a yearmonth that defaults to January of
    the third-latest data year. They are non-negative, sum to 1 and are written as CSV. A ridge
    penalty makes the solution unique. Only states with a population in every data year are
    included. The result is empty if fewer than two states qualify or no month precedes `start`.
    """
    study = Study(spark, data)
    months = [make_yearmonth(year, month) for year in study.years for month in MONTHS]
    start = start or min(months[-3 * len(MONTHS) :], default=0)
    is_pre_period = np.array(months) < start
    series_df = materialize(_build_state_series(study))
    num_states = series_df.count()
    if num_states * len(months) > MAX_STATE_MONTHS:
        raise ValueError(
            f"{num_states} states over {len(months)} months are too many to compare"
        )
    if num_states < 2 or not is_pre_period.any():
        series_df = series_df.limit(0)
    donors = sorted(series_df.collect())
    codes = np.array([code for code, _ in donors])
    rates = np.array([series for _, series in donors])

    def fit_state(code: int, target_rates: np.ndarray) -> tuple:
        weights = np.zeros(len(codes))
        is_donor = codes != code
        weights[is_donor] = fit_simplex_ridge(
            rates[is_donor][:, is_pre_period], target_rates[is_pre_period]
        )
        return code, target_rates, weights @ rates, weights

    def fit_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pd.DataFrame(map(fit_state, frame["state_code"], frame["rates"]))
            for frame in frames
        )

    fits_df = materialize(
        ensure_min_partitions(series_df).mapInPandas(fit_partition, _FITS_SCHEMA)
    )
    weight_by_donor = F.map_from_arrays(
        literal_array(codes.tolist(), "long"), "weights"
    )
    weights_df = fits_df.select(
        "state_code", F.explode(weight_by_donor).alias("donor", "weight")
    )
    sorted_weights_df = weights_df.where("weight > 0").orderBy("state_code", "donor")
    write_panel_csv(
        sorted_weights_df, f"{resolve_output_folder(spark, out_dir)}/{WEIGHTS_FILE}"
    )

    with_months_df = fits_df.withColumn("yearmonth", literal_array(months, "int"))
    monthly_df = with_months_df.select(
        "state_code", F.inline(F.arrays_zip("yearmonth", "rates", "synthetic"))
    )
    return monthly_df.select(
        "state_code",
        *named(
            year=F.expr("int(yearmonth div 100)"),
            month=monthly_df.yearmonth % 100,
            is_after=monthly_df.yearmonth >= start,
            rate=monthly_df.rates,
            synthetic_rate=monthly_df.synthetic,
            gap=monthly_df.rates - monthly_df.synthetic,
        ),
    )


def fit_simplex_ridge(donors: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the weights w >= 0 with sum 1 that minimize |w @ donors - target|^2 + |w|^2.

    Uses Wolfe's method: add the donor with the smallest gradient to the active set, step toward the
    optimum over that set, and remove any donor whose weight reaches 0 during the step.
    """
    diffs = donors - target
    gram = diffs @ diffs.T + np.eye(len(diffs))
    weights = np.eye(len(diffs))[gram.diagonal().argmin()]
    best_loss = np.inf
    while (
        loss := weights @ (gradient := gram @ weights)
    ) < best_loss and gradient.min() < loss:
        best_loss, is_active = loss, weights > 0
        is_active[gradient.argmin()] = True
        while True:
            candidate = np.zeros(len(diffs))
            candidate[is_active] = np.linalg.solve(
                gram[np.ix_(is_active, is_active)], np.ones(is_active.sum())
            )
            candidate /= candidate.sum()
            if not len(blocking := np.flatnonzero(candidate < 0)):
                break
            step_sizes = weights[blocking] / (weights[blocking] - candidate[blocking])
            weights = weights + step_sizes.min() * (candidate - weights)
            is_active[blocking[step_sizes.argmin()]] = False
        weights = candidate
    return weights


def _build_state_series(study: Study) -> DataFrame:
    """Return a chronological array of monthly rates for each state with a population in every year."""
    populated_df = (
        study.populated_county_years().where("poptot > 0").select("*", state_code())
    )
    county_years_df = count_by_month(
        study.opioid_deaths(), populated_df, COUNTY_YEAR_KEYS
    )
    state_years_df = county_years_df.groupBy(STATE_YEAR_KEYS).agg(
        sum_by_month().alias("by_month"), *sums("poptot")
    )
    rates = F.transform(
        "by_month", lambda deaths: deaths * float(PER_100K) / F.col("poptot")
    )
    years = F.sort_array(F.collect_list(F.struct("year", rates.alias("rates")))).alias(
        "years"
    )
    complete_df = (
        state_years_df.groupBy("state_code")
        .agg(years)
        .where(F.size("years") == len(study.years))
    )
    return complete_df.select("state_code", F.flatten("years.rates").alias("rates"))
