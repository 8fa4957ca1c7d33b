"""State-level seasonality and trend breaks. Window partitions hold at most 12 rows per data year."""

from calendar import isleap, mdays

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array, named
from vitalgrid.functions.keys import (
    MONTHS,
    STATE_YEAR_KEYS,
    make_yearmonth,
    month_number,
    state_code,
)
from vitalgrid.functions.rates import ZERO_TOLERANCE, snap_to_zero
from vitalgrid.functions.recodes import recode_month_name
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.operators.joins import cross_join_values
from vitalgrid.operators.panel import assemble_panel, count_by_month, explode_months
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data

# Residuals up to this fraction of the total sum of squares are rounding error from a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-13


def month_name_seasonality(spark: SparkSession, data: Data) -> DataFrame:
    """Compute daily opioid deaths by state and calendar month, relative to the state's average."""
    study = Study(spark, data)
    days_by_month = [
        sum(mdays[month] + (month == 2 and isleap(year)) for year in study.years)
        for month in MONTHS
    ]
    keys = ["state_code", "month"]
    counts_df = count_deaths(study.opioid_deaths(), [state_code(), "month"])
    monthly_df = assemble_panel(
        cross_join_values(study.state_codes, "month", MONTHS), counts_df, keys=keys
    ).select(
        *keys,
        recode_month_name(F.col("month")).alias("month_name"),
        "deaths",
        F.element_at(literal_array(days_by_month, "bigint"), F.col("month")).alias(
            "days"
        ),
    )
    avg_daily_deaths = F.try_divide(
        F.sum("deaths").over(Window.partitionBy("state_code")),
        F.lit(sum(days_by_month)),
    )
    return monthly_df.withColumn(
        "seasonal_index", F.try_divide(F.try_divide("deaths", "days"), avg_daily_deaths)
    )


def state_trend_breaks(
    spark: SparkSession, data: Data, margin_months: int = 12, min_deaths: int = 20
) -> DataFrame:
    """Find the best-fit joinpoint in each state's opioid deaths, with the slopes before and after.

    Every month with at least `margin_months` on both sides is a candidate joinpoint for a
    continuous two-segment linear fit. Ties are broken by the earliest month.
    """
    study = Study(spark, data)
    deaths_df = study.opioid_deaths().select(state_code(), "year", "month")
    series_df = explode_months(
        count_by_month(deaths_df, study.state_years(), STATE_YEAR_KEYS)
    )
    candidates_df = _fit_candidate_joinpoints(series_df).filter(
        f"sum_y >= {min_deaths} AND least(n_after, n - 1 - n_after) >= {margin_months}"
    )
    min_error = F.min("squared_error").over(Window.partitionBy("state_code"))
    fit_columns = named(
        break_yearmonth=make_yearmonth(F.col("year"), F.col("month")),
        slope_before=snap_to_zero(F.col("slope")),
        slope_after=snap_to_zero(F.col("slope") + F.col("bend")),
        squared_error=F.col("squared_error"),
    )
    return (
        candidates_df.withColumn(
            "is_best", F.col("squared_error") <= min_error * (1 + ZERO_TOLERANCE)
        )
        .filter("is_best")
        .groupBy("state_code", F.col("sum_y").cast("long").alias("deaths"))
        .agg(F.min(F.struct(fit_columns)).alias("earliest"))
        .select("state_code", "deaths", "earliest.*")
    )


def _fit_candidate_joinpoints(series_df: DataFrame) -> DataFrame:
    """Fit y = c + slope * t + bend * h by least squares for each month b, with h = max(0, t - b).

    Sums over the hinge term h are derived from sums over the months after b, so all fits take one
    pass. Centered cross-products (tt, hy, etc.) are scaled by n and computed exactly before any
    division.
    """
    state_window = Window.partitionBy("state_code")
    later_months_window = state_window.orderBy(F.desc("t")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    month_index = month_number(F.col("year"), F.col("month"))
    points_df = series_df.withColumns(
        {"t": month_index.cast("decimal(6)"), "y": F.col("deaths").cast("decimal(13)")}
    )
    terms = {"t": "t", "y": "y", "tt": "t * t", "ty": "t * y", "yy": "y * y"}
    sums_df = points_df.select(
        "*",
        F.count("*").over(state_window).alias("n"),
        F.count("*").over(later_months_window).alias("n_after"),
        *(
            F.sum(F.expr(term)).over(state_window).alias(f"sum_{name}")
            for name, term in terms.items()
        ),
        *(
            F.sum(F.expr(term)).over(later_months_window).alias(f"after_{name}")
            for name, term in terms.items()
        ),
    )
    return sums_df.selectExpr(
        "*",
        "after_t - t * n_after AS sum_h",
        "after_tt - t * after_t AS sum_th",
        "double(n * sum_tt - sum_t * sum_t) AS tt",
        "double(n * sum_ty - sum_t * sum_y) AS ty",
        "double(n * sum_yy - sum_y * sum_y) AS yy",
        "double(n * sum_th - sum_t * sum_h) AS th",
        "double(n * (sum_th - t * sum_h) - sum_h * sum_h) AS hh",
        "double(n * (after_ty - t * after_y) - sum_h * sum_y) AS hy",
        "try_divide(ty * hh - hy * th, tt * hh - th * th) AS slope",
        "try_divide(hy * tt - ty * th, tt * hh - th * th) AS bend",
        "yy - slope * ty - bend * hy AS unexplained",
        f"if(unexplained > {_PERFECT_FIT_TOLERANCE} * yy, unexplained / n, 0) AS squared_error",
    )
