"""Opioid mortality aggregated by state, nation and county size class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.causes import BENZO, OPIOID
from vitalgrid.functions.columns import literal_array, named, sums
from vitalgrid.functions.keys import (
    COUNTY_MONTH_KEYS,
    COUNTY_YEAR_KEYS,
    MONTHS,
    STATE_YEAR_KEYS,
    state_code,
)
from vitalgrid.functions.rates import per_100k
from vitalgrid.functions.recodes import recode
from vitalgrid.operators.joins import cross_join_values
from vitalgrid.operators.ordering import approx_percentiles, with_running_totals
from vitalgrid.operators.panel import assemble_panel
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize

ALL_STATES = -1
ALL_MONTHS = 0

SIZE_CLASSES = (
    ("population IS NULL", "unknown"),
    ("population < 10000", "small"),
    ("population < 50000", "medium"),
    ("population < 250000", "large"),
)

# Years of life lost before age 75 for age bands 1 to 9, measured from each band's midpoint.
YEARS_OF_LIFE_LOST = (74.5, 72, 65, 55, 45, 35, 25, 15, 5)


def state_national_rollup(spark: SparkSession, data: Data) -> DataFrame:
    """Roll up deaths and opioid rates by state and month, with national (-1) and annual (0) totals.

    Counts include all counties. Rates include only counties with a positive population, in both
    the numerator and the denominator.
    """
    study = Study(spark, data)
    count_exprs = {
        "all_deaths": F.count("*"),
        "overdose_deaths": F.count_if(study.codebook.is_overdose()),
        "opioid_deaths": F.count_if(study.codebook.is_overdose(OPIOID)),
        "benzo_deaths": F.count_if(study.codebook.is_overdose(BENZO)),
    }
    area_key = F.explode(F.array(state_code(), F.lit(ALL_STATES))).alias("state_code")
    county_areas = study.populated_county_years().select(
        *COUNTY_YEAR_KEYS, "population", area_key
    )
    totals = (
        study.deaths()
        .groupBy(COUNTY_MONTH_KEYS)
        .agg(*named(**count_exprs))
        .join(county_areas, COUNTY_YEAR_KEYS)
        .withColumn("month", F.explode(F.array("month", F.lit(ALL_MONTHS))))
        .groupBy(*STATE_YEAR_KEYS, "month")
        .agg(
            *sums(*count_exprs),
            F.expr("sum(opioid_deaths) FILTER (WHERE population > 0) AS covered"),
        )
    )
    area_populations = county_areas.groupBy(STATE_YEAR_KEYS).agg(*sums("population"))
    spine = cross_join_values(area_populations, "month", [ALL_MONTHS, *MONTHS])
    return assemble_panel(spine, totals, keys=[*STATE_YEAR_KEYS, "month"]).select(
        *STATE_YEAR_KEYS,
        "month",
        *count_exprs,
        "population",
        per_100k("covered", "population").alias("rate"),
    )


def county_size_class_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute yearly opioid death rates for small, medium, large and metropolitan counties."""
    size_class = recode(SIZE_CLASSES, default="metro").alias("size_class")
    class_totals = (
        Study(spark, data)
        .yearly_rates()
        .groupBy("year", size_class)
        .agg(
            F.count("*").alias("counties"),
            F.expr("count_if(deaths > 0) AS counties_with_deaths"),
            *sums("deaths", "population"),
        )
    )
    return class_totals.withColumn("rate", per_100k("deaths", "population"))


def years_of_life_lost(spark: SparkSession, data: Data) -> DataFrame:
    """Compute years of life lost before age 75 to opioids and to all causes, per state and year."""
    study = Study(spark, data)
    premature_deaths = study.deaths().filter(
        F.col("age").between(1, len(YEARS_OF_LIFE_LOST))
    )
    years_lost = premature_deaths.withColumns(
        {
            "lost": F.get(
                literal_array(YEARS_OF_LIFE_LOST, "double"), F.col("age") - 1
            ),
            "is_opioid": study.codebook.is_overdose(OPIOID),
        }
    )
    totals = years_lost.groupBy(state_code(), "year").agg(
        F.count_if("is_opioid").alias("opioid_deaths"),
        F.expr("sum(lost) FILTER (WHERE is_opioid) AS opioid_years_lost"),
        F.sum("lost").alias("all_years_lost"),
    )
    return assemble_panel(study.state_years(), totals, keys=STATE_YEAR_KEYS).withColumn(
        "opioid_share", F.try_divide("opioid_years_lost", "all_years_lost")
    )


def approx_county_rate_quantiles(
    spark: SparkSession, data: Data, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Approximate yearly quantiles of covered counties' rates, for use as map class breaks."""
    rates = Study(spark, data).covered_rates()
    return approx_percentiles(rates, ["year"], "rate", percents, size="counties")


def death_concentration(spark: SparkSession, data: Data) -> DataFrame:
    """Measure the concentration of each year's opioid deaths across covered counties.

    Returns the population-weighted Gini coefficient and the minimum number of counties that
    account for half of the deaths.
    """
    rates = Study(spark, data).covered_rates()
    counties = materialize(rates.select("year", "rate", "deaths", "population"))
    return _compute_gini(counties).join(
        _count_counties_for_half_of_deaths(counties), "year", "left"
    )


def _compute_gini(counties: DataFrame) -> DataFrame:
    """Compute the population-weighted Gini coefficient of county rates per year.

    Ordering by rate fixes the sign of every pairwise difference, so running totals can replace a
    self-join.
    """
    totals_by_rate = counties.groupBy("year", "rate").agg(
        F.count("*").alias("counties"), *sums("deaths", "population")
    )
    cumulative = with_running_totals(
        totals_by_rate, ["year"], "rate", ["deaths", "population"]
    )
    pairwise_diff_sql = (
        "double(deaths) * running_population - double(population) * running_deaths"
    )
    return cumulative.groupBy("year").agg(
        *sums("counties", "deaths"),
        F.expr(
            f"try_divide(sum({pairwise_diff_sql}), double(sum(deaths)) * sum(population)) AS gini"
        ),
    )


def _count_counties_for_half_of_deaths(counties: DataFrame) -> DataFrame:
    """Return the minimum number of counties that account for half of each year's deaths.

    The windows run over distinct death counts, so a year with d deaths has fewer than sqrt(2d) rows.
    """
    histogram = (
        counties.filter("deaths > 0")
        .groupBy("year", "deaths")
        .agg(F.count("*").alias("tied"))
    )
    year_window = Window.partitionBy("year")
    preceding_window = year_window.orderBy(F.desc("deaths")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    death_sum = F.sum(F.col("deaths") * F.col("tied"))
    remaining_to_half = death_sum.over(year_window) / 2 - F.coalesce(
        death_sum.over(preceding_window), F.lit(0)
    )
    return (
        histogram.withColumn("lacking", remaining_to_half)
        .filter("lacking > 0")
        .groupBy("year")
        .agg(F.expr("sum(least(tied, ceil(lacking / deaths))) AS counties_for_half"))
    )
