"""Smoothed monthly risks: a Poisson-gamma model, fitted by empirical Bayes in three steps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.columns import named, sums
from vitalgrid.functions.keys import (
    COUNTY_MONTH_KEYS,
    COUNTY_YEAR_KEYS,
    MONTHS,
    month_number,
)
from vitalgrid.functions.rates import PER_100K, Z_95, gamma_quantile
from vitalgrid.functions.recodes import AGE_BANDS
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.panel import (
    assemble_panel,
    attach_monthly_counts,
    count_per_code,
    explode_months,
    sum_by_month,
    yearly_total,
)
from vitalgrid.operators.population import STRATUM_KEYS, explode_strata
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize

# Bounds on the squared coefficient of variation of true risks around their prior mean. The lower
# bound keeps an update from ignoring its data; the upper keeps the interval approximation valid.
MIN_DISPERSION = 1e-3
MAX_DISPERSION = 1.0


def space_time_risk_model(
    spark: SparkSession, data: Data, months_around: int = 12
) -> DataFrame:
    """Estimate each county's monthly opioid death risk per 100,000, with 95% credible intervals.

    Expected deaths are based on the county's composition by sex, race group and age, and on the
    national level for that month. The relative risk starts at 1 and is updated with the neighbors'
    deaths within `months_around` months, then the county's deaths in the surrounding months, and
    finally its deaths in the month itself. Each update's weight is estimated from the data. Only
    deaths in a populated stratum are used; a county-year without strata is still estimated, from
    its neighbors, adjacent months and the national composition.
    """
    panel_df = materialize(
        _build_observed_and_expected(Study(spark, data), months_around)
    )
    posterior_df = panel_df.selectExpr("*", "1D AS relative_risk", "0D AS doubt")
    posterior_df = _update_posterior(
        posterior_df, "neighbor_deaths", "neighbor_expected"
    ).withColumn("doubt", F.lit(0))
    posterior_df = _update_posterior(
        posterior_df, "adjacent_deaths", "adjacent_expected"
    )
    posterior_df = _update_posterior(posterior_df, "deaths", "expected")

    # Error in the national yearly level is absorbed by the relative risk, so it only sets a floor
    # on the variance. Error in the national monthly level is additive.
    rel_variance = F.expr(
        f"least(greatest(doubt, year_doubt) + month_doubt, {MAX_DISPERSION})"
    )
    risk = PER_100K * F.col("usual_risk") * F.col("relative_risk")
    lower, upper = (
        risk * rel_variance * gamma_quantile(1 / rel_variance, z) for z in (-Z_95, Z_95)
    )
    estimates = named(risk=risk, risk_low=lower, risk_high=upper)
    return posterior_df.select(
        *COUNTY_MONTH_KEYS, "deaths", "persons", "expected", "relative_risk", *estimates
    )


def _update_posterior(
    prior_df: DataFrame, observed_col: str, expected_col: str
) -> DataFrame:
    """Apply a Poisson-gamma update to `relative_risk` and its relative variance, `doubt`."""
    deaths = F.col(observed_col)
    risk = F.col("relative_risk")
    rel_variance = F.col("doubt")
    mean = risk * F.col(expected_col)
    prior_shape = 1 / F.least(
        rel_variance + _estimate_overdispersion(prior_df, deaths, mean),
        F.lit(MAX_DISPERSION),
    )
    return prior_df.withColumns(
        {
            "relative_risk": risk * (prior_shape + deaths) / (prior_shape + mean),
            "doubt": 1 / (prior_shape + deaths),
        }
    )


def _estimate_overdispersion(
    prior_df: DataFrame, deaths: Column, mean: Column
) -> float:
    """Estimate the dispersion of `deaths` around `mean` beyond Poisson noise and prior variance.

    Weighting keeps a few large counties from dominating. The estimate is shrunk according to its
    sampling variance, since noise could otherwise only widen the intervals.
    """
    weight = 1 / (1 + mean) ** 2
    excess_variance, scale, sampling_variance = prior_df.agg(
        F.sum(weight * ((deaths - mean) ** 2 - deaths - F.col("doubt") * mean**2)),
        F.sum(weight * mean**2),
        F.sum(2 * (weight * mean) ** 2),
    ).first()
    if not scale or excess_variance <= 0:
        return MIN_DISPERSION
    return max(
        (excess_variance - sampling_variance / excess_variance) / scale, MIN_DISPERSION
    )


def _build_observed_and_expected(study: Study, months_around: int) -> DataFrame:
    """Return observed and expected deaths for each county-month, its adjacent months and its neighbors."""
    exposure_df = materialize(_build_county_year_exposure(study))
    neighbor_totals_df = (
        study.neighbors.join(
            exposure_df.withColumnRenamed("fips", "neighbor"), "neighbor"
        )
        .groupBy(COUNTY_YEAR_KEYS)
        .agg(*named(around_deaths=sum_by_month(), around_mix=F.sum("mix")))
    )
    monthly_df = explode_months(
        exposure_df.join(neighbor_totals_df, COUNTY_YEAR_KEYS, "left").repartition(
            "fips"
        )
    )
    panel_df = lookup_join(
        monthly_df, _estimate_national_rates(exposure_df), ["year", "month"]
    ).selectExpr(
        *COUNTY_MONTH_KEYS,
        "deaths",
        "persons",
        "mix * level AS expected",
        "coalesce(try_divide(mix, persons), mix_per_person) * level AS usual_risk",
        "month_doubt",
        "year_doubt",
        "coalesce(around_deaths[month - 1], 0) AS neighbor_deaths",
        "coalesce(around_mix * level, 0) AS neighbor_expected",
    )
    county_window = Window.partitionBy("fips").orderBy(
        month_number(F.col("year"), F.col("month"))
    )
    rolling_window = county_window.rangeBetween(-months_around, months_around)
    return panel_df.withColumns(
        {
            "neighbor_deaths": F.sum("neighbor_deaths").over(rolling_window),
            "neighbor_expected": F.sum("neighbor_expected").over(rolling_window),
            "adjacent_deaths": F.sum("deaths").over(rolling_window) - F.col("deaths"),
            "adjacent_expected": F.sum("expected").over(rolling_window)
            - F.col("expected"),
        }
    )


def _estimate_national_rates(exposure_df: DataFrame) -> DataFrame:
    """Estimate national monthly deaths per unit of exposure (`mix`), with relative variances.

    Monthly rates are shrunk toward the yearly rate. A year without any strata falls back to the
    pooled rate of all years, with maximum uncertainty.
    """
    yearly_df = exposure_df.groupBy("year").agg(
        sum_by_month().alias("by_month"), *sums("mix")
    )
    exposure_per_person = exposure_df.agg(
        F.expr("try_divide(sum(mix), sum(persons))")
    ).scalar()
    monthly_df = explode_months(
        yearly_df.withColumn("in_year", F.greatest(yearly_total(), F.lit(0.5)))
    )
    prior_df = monthly_df.selectExpr(
        "*", "in_year / 12 AS expected", "1D AS relative_risk", "0D AS doubt"
    )
    rates_df = _update_posterior(prior_df, "deaths", "expected").selectExpr(
        "year",
        "month",
        "coalesce(try_divide(relative_risk * expected, mix), 1 / 12) AS level",
        "doubt AS month_doubt",
        "1 / in_year AS year_doubt",
    )
    return materialize(rates_df.withColumn("mix_per_person", exposure_per_person))


def _build_county_year_exposure(study: Study) -> DataFrame:
    """Return each county-year's monthly deaths, population and risk-weighted population (`mix`)."""
    demographic_keys = ["sex", "race_group", "age"]
    population_df = materialize(study.population_groups)
    by_month = count_per_code("month", len(MONTHS)).alias("by_month")
    counts_df = (
        study.grouped_opioid_deaths().groupBy(*STRATUM_KEYS, "age").agg(by_month)
    )
    is_populated = f"age <= {len(AGE_BANDS)} AND get(by_age, age - 1) > 0"
    counts_df = materialize(
        counts_df.join(population_df, STRATUM_KEYS).filter(is_populated).drop("by_age")
    )

    strata_df = explode_strata(population_df)
    persons_df = strata_df.groupBy(demographic_keys).agg(*sums("persons"))
    deaths_df = counts_df.groupBy(demographic_keys).agg(
        F.sum(yearly_total()).alias("deaths")
    )
    totals_df = assemble_panel(persons_df, deaths_df, keys=demographic_keys)

    # Safe to broadcast: there are at most 110 demographic groups.
    risks_df = F.broadcast(
        totals_df.selectExpr(*demographic_keys, "(deaths + 0.5D) / persons AS risk")
    )
    exposure_df = (
        strata_df.join(risks_df, demographic_keys)
        .groupBy(COUNTY_YEAR_KEYS)
        .agg(*sums("persons"), F.expr("sum(persons * risk) AS mix"))
    )
    spine_df = assemble_panel(
        study.county_years().select(COUNTY_YEAR_KEYS),
        exposure_df,
        keys=COUNTY_YEAR_KEYS,
    )
    observed_df = counts_df.groupBy(COUNTY_YEAR_KEYS).agg(
        sum_by_month().alias("by_month")
    )
    return attach_monthly_counts(spine_df, observed_df, COUNTY_YEAR_KEYS)
