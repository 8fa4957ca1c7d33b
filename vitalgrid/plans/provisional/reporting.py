"""Reporting lag, completeness and nowcasts for provisional death counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OPIOID
from vitalgrid.functions.columns import named
from vitalgrid.functions.keys import (
    COUNTY_MONTH_KEYS,
    timestamp_to_month_number,
    state_code,
    month_number_to_yearmonth,
)
from vitalgrid.functions.recodes import recode
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.operators.joins import cross_join_values
from vitalgrid.operators.notices import PRECEDENCE_COLUMNS
from vitalgrid.operators.ordering import approx_percentiles
from vitalgrid.operators.panel import assemble_panel, fill_null_counts
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize

# A month's count is assumed to be complete after this many months.
NOWCAST_MONTHS = 12

_AGREEMENT_RULES = (
    ("provisional_deaths = 0", "final_only"),
    ("final_deaths = 0", "provisional_only"),
    ("provisional_deaths = final_deaths", "equal"),
)


def provisional_counts_as_of(spark: SparkSession, data: Data) -> DataFrame:
    """Return each month's provisional counts as of month end, at lags of 0 to 12 months.

    To avoid replaying the feed for every cutoff, each certificate's history is converted to
    validity intervals in which one notice was current, and identical intervals are aggregated.
    """
    study = Study(spark, data)
    death_month = timestamp_to_month_number("died_at")
    received_month = timestamp_to_month_number("received_at")
    notice_fields = named(
        died=F.when(F.col("reports"), death_month),
        is_opioid=study.codebook.is_overdose(OPIOID),
    )
    monthly_notices = (
        study.described_notices()
        .select(
            "certificate_id",
            *named(
                since=received_month,
                notice=F.struct(*PRECEDENCE_COLUMNS, *notice_fields),
            )
        )
        .groupBy("certificate_id", "since")
        .agg(F.max("notice").alias("notice"))
    )
    history_window = Window.partitionBy("certificate_id").orderBy("since")
    intervals = monthly_notices.select(
        "since",
        *named(
            until=F.lead("since").over(history_window),
            current=F.max("notice").over(history_window),
        )
    )
    interval_counts = count_deaths(
        intervals, ["current.died", "current.is_opioid", "since", "until"]
    )

    lags = range(NOWCAST_MONTHS + 1)
    keys = ["died", "lag_months"]
    counts = (
        cross_join_values(interval_counts, "lag_months", lags)
        .filter(
            "died + lag_months >= since AND (until IS NULL OR died + lag_months < until)"
        )
        .groupBy(keys)
        .agg(
            F.sum("deaths").alias("all_deaths"),
            F.expr("sum(deaths) FILTER (WHERE is_opioid) AS opioid_deaths"),
        )
    )
    cutoffs = cross_join_values(
        study.notices.select(death_month.alias("died")).distinct(), "lag_months", lags
    )
    spine = cutoffs.filter(
        F.col("died") + F.col("lag_months") <= _get_latest_month(study)
    )
    return assemble_panel(spine, counts, keys=keys).select(
        month_number_to_yearmonth(F.col("died")).alias("yearmonth"),
        "lag_months",
        "all_deaths",
        "opioid_deaths",
    )


def provisional_count_nowcast(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate each state's final opioid deaths for the last 12 months, adjusted for reporting lag.

    Each month's count is divided by its completeness: the share of deaths in mature months that
    had been reported at the same lag.
    """
    study = Study(spark, data)
    latest_month = _get_latest_month(study)
    death_month = timestamp_to_month_number("died_at")
    deaths = study.provisional_deaths(
        is_opioid=study.codebook.is_overdose(OPIOID),
        months_ago=latest_month - death_month,
        lag=timestamp_to_month_number("received_at") - death_month,
    )
    counts = materialize(
        count_deaths(deaths.filter("is_opioid"), [state_code(), "months_ago", "lag"])
    )

    month_offsets = range(NOWCAST_MONTHS)
    mature_counts = counts.filter(F.col("months_ago") >= NOWCAST_MONTHS)
    completeness = (
        cross_join_values(mature_counts, "months_ago", month_offsets)
        .groupBy("months_ago")
        .agg(
            F.expr(
                "sum(if(lag <= months_ago, deaths, 0)) / sum(deaths) AS completeness"
            )
        )
    )
    keys = ["state_code", "months_ago"]
    reported_counts = counts.groupBy(keys).agg(F.sum("deaths").alias("reported"))
    spine = cross_join_values(
        study.state_codes.filter(latest_month.isNotNull()), "months_ago", month_offsets
    )
    return (
        assemble_panel(spine, reported_counts, keys=keys)
        .join(completeness, "months_ago", "left")
        .select(
            "state_code",
            month_number_to_yearmonth(latest_month - F.col("months_ago")).alias(
                "yearmonth"
            ),
            "months_ago",
            "reported",
            "completeness",
            F.try_divide("reported", "completeness").alias("estimate"),
        )
    )


def provisional_final_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile county-month opioid counts from the provisional feed with the final yearly files."""
    study = Study(spark, data)
    provisional_counts = materialize(
        study.provisional_deaths(is_opioid=study.codebook.is_overdose(OPIOID))
        .groupBy(COUNTY_MONTH_KEYS)
        .agg(F.count_if("is_opioid").alias("provisional_deaths"))
    ).filter(F.col("year").isin(study.years))
    shared_years = provisional_counts.agg(F.collect_set("year")).first()[0]
    final_counts = count_deaths(
        study.in_years(shared_years).opioid_deaths(), COUNTY_MONTH_KEYS, "final_deaths"
    )
    joined = provisional_counts.filter("provisional_deaths > 0").join(
        final_counts, COUNTY_MONTH_KEYS, "full"
    )
    return fill_null_counts(joined, ["provisional_deaths", "final_deaths"]).withColumns(
        {
            "difference": F.expr("final_deaths - provisional_deaths"),
            "status": recode(_AGREEMENT_RULES, default="differs"),
        }
    )


def approx_reporting_delay_percentiles(
    spark: SparkSession, data: Data, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Approximate percentiles of days from death to current notice, by state and overdose status."""
    study = Study(spark, data)
    deaths = study.provisional_deaths(
        is_overdose=study.codebook.is_overdose(),
        delay_days=F.expr("datediff(date(received_at), date(died_at))"),
    )
    delays = deaths.filter("delay_days >= 0").select("*", state_code())
    keys = ["state_code", "is_overdose"]
    return approx_percentiles(delays, keys, "delay_days", percents, size="certificates")


def _get_latest_month(study: Study) -> Column:
    """Return the feed's latest received month as a literal column, or null if the feed is empty."""
    latest_month = study.notices.agg(
        F.max(timestamp_to_month_number("received_at"))
    ).first()[0]
    return F.lit(latest_month).cast("int")
