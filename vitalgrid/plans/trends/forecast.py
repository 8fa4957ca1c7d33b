"""One-year-ahead forecast of monthly opioid deaths by county."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array, create_literal_df, named, sums
from vitalgrid.functions.keys import COUNTY_MONTH_KEYS, COUNTY_YEAR_KEYS, state_code
from vitalgrid.operators.panel import (
    count_by_month,
    explode_months,
    sum_by_month,
    yearly_total,
)
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize

# Exponential decay: the weight of each year relative to the following year.
DISCOUNT_FACTOR = 0.6

# Cap the lag to avoid overflow. Older years have negligible weight.
_MAX_HISTORY_YEARS = 100

# Prior standard deviations of annual growth: national around zero, state around the national rate.
NATIONAL_GROWTH_DEVIATION = 0.15
STATE_GROWTH_DEVIATION = 0.06

# Pseudocounts that shrink county rates toward the state rate and monthly shares toward uniform.
COUNTY_PRIOR_DEATHS = 3
MONTH_PRIOR_DEATHS = 100

_FORECAST_SCHEMA = (
    "fips bigint, year int, month int, actual bigint, naive bigint, forecast double"
)


def monthly_death_forecast(spark: SparkSession, data: Data) -> DataFrame:
    """Forecast the latest data year from earlier years, alongside actuals and a naive baseline.

    The baseline is the same month of the previous data year. Trends are extrapolated by only one
    year, even across a gap in the data.
    """
    study = Study(spark, data)
    if len(study.years) < 2:
        return create_literal_df(spark, [], _FORECAST_SCHEMA)
    previous_year, target_year = study.years[-2:]
    spine = study.populated_county_years().select(
        state_code(), *COUNTY_YEAR_KEYS, "population"
    )
    yearly_df = materialize(
        count_by_month(study.opioid_deaths(), spine, COUNTY_YEAR_KEYS)
    )

    year = F.col("year")
    lag_years = F.least(previous_year - year, F.lit(_MAX_HISTORY_YEARS))
    history_df = yearly_df.filter(year < target_year).withColumns(
        {
            "deaths": yearly_total(),
            "t": -1 - lag_years,
            "weight": DISCOUNT_FACTOR**lag_years,
        }
    )
    baseline_df = yearly_df.filter(year == previous_year).selectExpr(
        "fips", "by_month AS naive"
    )
    month = F.col("month")
    forecast = F.col("level") * F.element_at(_month_shares(history_df), month)
    counties_df = yearly_df.filter(year == target_year).join(baseline_df, "fips")
    return explode_months(
        counties_df.join(_estimate_yearly_levels(history_df), "fips")
    ).select(
        *COUNTY_MONTH_KEYS,
        *named(
            actual=F.col("deaths"),
            naive=F.element_at("naive", month),
            forecast=F.round(forecast, 6),
        ),
    )


def _month_shares(history_df: DataFrame) -> Column:
    """Return an array of each month's smoothed share of national annual deaths."""
    totals = history_df.agg(sum_by_month()).first()[0]
    smoothed_totals = [(total or 0) + MONTH_PRIOR_DEATHS for total in totals]
    return literal_array(
        [total / sum(smoothed_totals) for total in smoothed_totals], "double"
    )


def _estimate_yearly_levels(history_df: DataFrame) -> DataFrame:
    """Estimate each county's expected deaths in year t = 0.

    Recent deaths are extrapolated at the state's growth rate and shrunk toward the count implied by
    the county's share of state population. Counties with no population data get the average size.
    """
    national_df = history_df.groupBy("t", "weight").agg(*sums("deaths"))
    national_growth = (
        national_df.agg(_estimate_growth_rate(0.0, NATIONAL_GROWTH_DEVIATION))
        .first()
        .growth
        or 0.0
    )
    states_df = history_df.groupBy("state_code", "t", "weight").agg(*sums("deaths"))
    growth_df = states_df.groupBy("state_code").agg(
        _estimate_growth_rate(national_growth, STATE_GROWTH_DEVIATION)
    )
    counties_df = (
        history_df.join(growth_df, "state_code")
        .groupBy("state_code", "fips")
        .agg(
            F.expr("sum(weight * deaths) AS recent_deaths"),
            F.expr("sum(weight * exp(growth * t)) AS recent_years"),
            F.expr("max_by(population, if(population > 0, year, NULL)) AS residents"),
        )
    )
    state_window = Window.partitionBy("state_code")
    relative_size = F.coalesce(
        F.col("residents") / F.avg("residents").over(state_window), F.lit(1.0)
    )
    expected_deaths = relative_size * F.avg("recent_deaths").over(state_window)
    relative_risk = (F.col("recent_deaths") + COUNTY_PRIOR_DEATHS) / (
        expected_deaths + COUNTY_PRIOR_DEATHS
    )
    return counties_df.select(
        "fips", (expected_deaths * relative_risk / F.col("recent_years")).alias("level")
    )


def _estimate_growth_rate(prior_mean: float, prior_stddev: float) -> Column:
    """Return the weighted slope of log deaths on t, shrunk toward `prior_mean` for low counts."""
    w = "weight * (deaths + 0.5D)"
    y = "ln(deaths + 0.5D)"
    sum_squares_sql = f"sum({w} * t * t) - pow(sum({w} * t), 2) / sum({w})"
    sum_products_sql = f"sum({w} * t * {y}) - sum({w} * t) * sum({w} * {y}) / sum({w})"
    prior_precision = prior_stddev**-2
    slope = (F.expr(sum_products_sql) + prior_precision * prior_mean) / (
        F.expr(sum_squares_sql) + prior_precision
    )
    return slope.alias("growth")
