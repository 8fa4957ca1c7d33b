"""County-level time series trends. Each window partition has at most 12 rows per data year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vitalgrid.functions.columns import named
from vitalgrid.functions.keys import COUNTY_MONTH_KEYS, month_number
from vitalgrid.functions.rates import snap_to_zero
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data

MIN_TREND_YEARS = 3


def rolling_twelve_month_deaths(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each county's trailing 12-month opioid deaths and their year-over-year change.

    A sum is null if any of its months falls outside the data years.
    """
    year_window = Window.partitionBy("fips", "year").orderBy("month")
    sums = named(
        year_to_date=F.sum("deaths").over(year_window), last_12=_rolling_death_sum(11)
    )
    return (
        _with_running_deaths(Study(spark, data).monthly_deaths())
        .select(*COUNTY_MONTH_KEYS, "deaths", *sums)
        .withColumn("previous_12", _lag_calendar_months(F.col("last_12"), 12))
        .withColumn(
            "relative_change", F.expr("try_divide(last_12 - previous_12, previous_12)")
        )
    )


def county_spike_alerts(
    spark: SparkSession,
    data: Data,
    baseline_months: int = 24,
    min_deaths: int = 3,
    min_score: float = 3.0,
) -> DataFrame:
    """Return county-months whose opioid deaths are far above the county's trailing baseline.

    The score is the excess in Poisson standard deviations. One death is added to the baseline so
    that counties with no prior deaths can still be scored.
    """
    monthly_counts = _with_running_deaths(Study(spark, data).monthly_deaths())
    baseline = _rolling_death_sum(baseline_months) - F.col("deaths")
    return (
        monthly_counts.select(
            *COUNTY_MONTH_KEYS, "deaths", baseline.alias("baseline_deaths")
        )
        .withColumn("expected", (F.col("baseline_deaths") + 1) / baseline_months)
        .withColumn("score", F.expr("(deaths - expected) / sqrt(expected)"))
        .filter((F.col("deaths") >= min_deaths) & (F.col("score") > min_score))
    )


def county_rate_trends(spark: SparkSession, data: Data) -> DataFrame:
    """Fit a least-squares line to each county's yearly rates and return its slope and R-squared."""
    study = Study(spark, data)
    has_enough_years = F.count("*") >= MIN_TREND_YEARS
    has_variance = F.min("rate") < F.max("rate")
    agg_exprs = named(
        years=F.count("*").cast("int"),
        mean_rate=snap_to_zero(F.avg("rate")),
        slope=F.when(has_enough_years, snap_to_zero(F.regr_slope("rate", "year"))),
        r_squared=F.when(
            has_enough_years & has_variance, snap_to_zero(_r_squared("rate", "year"))
        ),
    )
    trends = study.covered_rates().groupBy("fips").agg(*agg_exprs)
    return study.counties.select("fips").join(trends, "fips", "left").fillna(0, "years")


def _r_squared(y: str, x: str) -> Column:
    return F.try_divide(F.pow(F.regr_sxy(y, x), 2), F.regr_sxx(y, x) * F.regr_syy(y, x))


def _county_month_window() -> WindowSpec:
    return Window.partitionBy("fips").orderBy("year", "month")


def _with_running_deaths(monthly_counts: DataFrame) -> DataFrame:
    cumulative_window = _county_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly_counts.withColumn("running", F.sum("deaths").over(cumulative_window))


def _lag_calendar_months(value: Column, months: int) -> Column:
    """Lag `value` by `months` calendar months, returning null if any month in range is missing."""
    current_month = month_number(F.col("year"), F.col("month"))
    is_contiguous = (
        current_month - F.lag(current_month, months).over(_county_month_window())
        == months
    )
    return F.when(is_contiguous, F.lag(value, months).over(_county_month_window()))


def _rolling_death_sum(preceding_months: int) -> Column:
    """Sum deaths over the current month and `preceding_months`, as a difference of running sums."""
    return F.col("running") - _lag_calendar_months(
        F.col("running") - F.col("deaths"), preceding_months
    )
