"""Demographically standardized comparisons. Rates use only deaths in a populated stratum."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OPIOID
from vitalgrid.functions.columns import named, sums
from vitalgrid.functions.keys import COUNTY_YEAR_KEYS, STATE_YEAR_KEYS, state_code
from vitalgrid.functions.rates import PER_100K, per_100k
from vitalgrid.functions.recodes import fill_missing_label, recode_education, recode_sex
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data

# Inclusive range of age bands covering ages 25 to 64.
WORKING_AGE_RANGE = (5, 8)


def age_adjusted_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute age-adjusted state rates, pooling all strata and years as the standard population."""
    strata = Study(spark, data).strata_deaths()
    age_band_totals = strata.groupBy(state_code(), "year", "age").agg(
        *sums("deaths", "persons")
    )
    total_population = strata.agg(F.sum("persons")).scalar()
    standard_population = strata.groupBy("age").agg(F.sum("persons").alias("in_band"))
    weighted = age_band_totals.join(standard_population, "age").withColumn(
        "per_death", PER_100K * (F.col("in_band") / total_population) / F.col("persons")
    )
    state_rates = weighted.groupBy(STATE_YEAR_KEYS).agg(
        *sums("deaths", "persons"),
        F.expr("sum(deaths * per_death) AS adjusted_rate"),
        F.expr("sqrt(sum(deaths * per_death * per_death)) AS standard_error"),
    )
    crude_rate = per_100k("deaths", "persons").alias("crude_rate")
    return state_rates.select(
        *STATE_YEAR_KEYS,
        "deaths",
        "persons",
        crude_rate,
        "adjusted_rate",
        "standard_error",
    )


def standardized_mortality_ratios(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each county's opioid deaths with those expected at national rates by sex and age."""
    strata = Study(spark, data).strata_deaths()
    keys = ["year", "sex", "age"]
    national_rates = strata.groupBy(keys).agg(
        F.expr("sum(deaths) / sum(persons) AS risk")
    )

    # Safe to broadcast: there are at most 22 national rates per year.
    by_county_year = strata.join(F.broadcast(national_rates), keys).groupBy(
        COUNTY_YEAR_KEYS
    )
    totals = by_county_year.agg(
        F.sum("deaths").alias("observed"), F.expr("sum(persons * risk) AS expected")
    )
    return totals.withColumn("ratio", F.try_divide("observed", "expected"))


def race_sex_rate_ratios(spark: SparkSession, data: Data) -> DataFrame:
    """Compute opioid death rates by state, year, sex and race group, and ratios to the white rate."""
    rates = (
        Study(spark, data)
        .strata_deaths()
        .groupBy(state_code(), "year", "sex", "race_group")
        .agg(*sums("deaths", "persons"))
        .withColumn("rate", per_100k("deaths", "persons"))
    )
    state_year_sex_window = Window.partitionBy(*STATE_YEAR_KEYS, "sex")
    white_rate = F.max(F.expr("if(race_group = 'white', rate, NULL)")).over(
        state_year_sex_window
    )
    return rates.withColumn("rate_ratio", F.try_divide("rate", white_rate))


def overdose_share_by_education(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the overdose share of working-age deaths by education, with an age-adjusted ratio.

    Population data is not available by education level, so all-cause deaths are the denominator.
    """
    study = Study(spark, data)
    label_columns = named(
        sex=recode_sex(F.col("sex")),
        education=fill_missing_label(recode_education(F.col("edu89"), F.col("edu03"))),
    )
    count_exprs = {
        "all_deaths": F.count("*"),
        "overdose_deaths": F.count_if(study.codebook.is_overdose()),
        "opioid_deaths": F.count_if(study.codebook.is_overdose(OPIOID)),
    }
    deaths = study.deaths().filter(F.col("age").between(*WORKING_AGE_RANGE))
    age_band_counts = deaths.groupBy("year", "age", *label_columns).agg(
        *named(**count_exprs)
    )
    stratum_window = Window.partitionBy("year", "sex", "age")
    expected_share = F.sum("overdose_deaths").over(stratum_window) / F.sum(
        "all_deaths"
    ).over(stratum_window)
    education_totals = (
        age_band_counts.withColumn(
            "expected_overdoses", F.col("all_deaths") * expected_share
        )
        .groupBy("year", "sex", "education")
        .agg(
            *sums(*count_exprs),
            F.expr("sum(overdose_deaths) / sum(all_deaths) AS overdose_share"),
            *sums("expected_overdoses"),
        )
    )
    ratio = F.try_divide("overdose_deaths", "expected_overdoses")
    return education_totals.withColumn("mortality_ratio", ratio)
