"""County-level opioid death rates. A county-year is covered if it has a positive population."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.columns import named, sums
from vitalgrid.functions.keys import COUNTY_YEAR_KEYS, state_code
from vitalgrid.functions.rates import (
    PER_100K,
    MIN_RELIABLE_DEATHS,
    fraction_sort_key,
    per_100k,
    poisson_limits,
)
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.operators.joins import with_yearly_totals
from vitalgrid.operators.panel import assemble_panel
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data


def county_year_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute county-year opioid deaths per 100,000, with a 95% CI and a reliability flag."""
    deaths = F.col("deaths")
    lower, upper = poisson_limits(deaths)
    scale = PER_100K / F.col("population")
    uncertainty_columns = named(
        rate_low=scale * lower,
        rate_high=scale * upper,
        unreliable=deaths < MIN_RELIABLE_DEATHS,
    )
    rates = Study(spark, data).yearly_rates()
    return rates.select(
        *COUNTY_YEAR_KEYS,
        deaths,
        F.col("poptot").alias("population"),
        "rate",
        *uncertainty_columns,
    )


def top_counties_by_rate(
    spark: SparkSession, data: Data, top: int = 5, years: int = 5, min_deaths: int = 10
) -> DataFrame:
    """Return each state's `top` counties by opioid death rate, pooled over the latest `years`.

    Counties with fewer than `min_deaths` deaths in that period are excluded.
    """
    study = Study(spark, data)
    pooled = (
        study.in_years(study.years[-years:])
        .covered_rates()
        .groupBy(state_code(), "fips", "county")
        .agg(*sums("deaths"), F.sum("population").alias("person_years"))
        .filter(F.col("deaths") >= min_deaths)
    )
    rank_window = Window.partitionBy("state_code").orderBy(
        fraction_sort_key("deaths", "person_years").desc(), F.desc("deaths"), "fips"
    )
    return pooled.select(
        "state_code",
        F.row_number().over(rank_window).alias("position"),
        "fips",
        "county",
        "deaths",
        "person_years",
        per_100k("deaths", "person_years").alias("rate"),
    ).filter(F.col("position") <= top)


def fill_population_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Compute yearly county rates, imputing missing or zero populations from surrounding years."""
    study = Study(spark, data)
    counts = count_deaths(study.opioid_deaths(), COUNTY_YEAR_KEYS)
    panel = assemble_panel(study.filled_population(), counts, keys=COUNTY_YEAR_KEYS)
    return panel.withColumn("filled_rate", per_100k("deaths", "population"))


def empirical_bayes_county_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Shrink county rates toward the year's overall rate, with more shrinkage for smaller counties.

    Uses Marshall's estimator: the between-county variance is the observed variance minus the
    expected sampling variance.
    """
    overall_rate = "sum(deaths) / sum(population)"
    observed_variance = f"sum(deaths * risk) / sum(population) - pow({overall_rate}, 2)"
    sampling_variance = f"{overall_rate} / avg(population)"
    risks = (
        Study(spark, data)
        .covered_rates()
        .selectExpr("*", "deaths / population AS risk")
    )
    weighted = with_yearly_totals(
        risks,
        overall=F.expr(overall_rate),
        spread=F.expr(f"{observed_variance} - {sampling_variance}"),
    ).selectExpr(
        "*", "if(spread > 0, spread / (spread + overall / population), 0) AS weight"
    )
    return weighted.selectExpr(
        *COUNTY_YEAR_KEYS,
        "deaths",
        "rate AS raw_rate",
        "weight",
        f"{PER_100K} * (overall + weight * (risk - overall)) AS smoothed_rate",
    )
