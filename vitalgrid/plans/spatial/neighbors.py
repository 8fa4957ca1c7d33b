"""Analyses that compare each county with its adjacent counties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OPIOID, involved_codes
from vitalgrid.functions.keys import (
    COUNTY_YEAR_KEYS,
    month_number,
    month_number_to_yearmonth,
)
from vitalgrid.functions.rates import per_100k
from vitalgrid.operators.joins import with_group_totals, with_yearly_totals
from vitalgrid.operators.panel import assemble_panel, fill_null_counts
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize


def neighbor_pooled_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Pool each county's yearly rate with its neighbors to stabilize small-county rates for mapping."""
    study = Study(spark, data)
    pool_members_df = study.neighbors.unionByName(
        study.counties.selectExpr("fips", "fips AS neighbor")
    )
    member_rates_df = study.yearly_rates().withColumnRenamed("fips", "neighbor")
    pooled_df = (
        pool_members_df.join(member_rates_df, "neighbor")
        .groupBy(COUNTY_YEAR_KEYS)
        .agg(
            F.expr("count_if(neighbor != fips) AS neighbors"),
            F.count("population").alias("pooled_counties"),
            F.expr("sum(if(population IS NULL, 0, deaths)) AS pooled_deaths"),
            F.expr("sum(coalesce(population, 0)) AS pooled_population"),
            F.expr("max(rate) FILTER (WHERE neighbor = fips) AS own_rate"),
        )
    )
    pooled_rate = per_100k("pooled_deaths", "pooled_population").alias("pooled_rate")
    return pooled_df.select(
        *pooled_df.drop("own_rate").columns, pooled_rate, "own_rate"
    )


def spatial_autocorrelation(spark: SparkSession, data: Data) -> DataFrame:
    """Compute Moran's I of county rates per year. Positive values mean neighbors have similar rates."""
    study = Study(spark, data)
    rates_df = materialize(study.covered_rates().select(*COUNTY_YEAR_KEYS, "rate"))
    with_mean_df = with_yearly_totals(rates_df, mean=F.avg("rate"))
    deviations_df = with_mean_df.selectExpr("fips", "year", "rate - mean AS z")
    variance_df = rates_df.groupBy("year").agg(
        F.count("*").alias("counties"),
        F.expr("if(min(rate) < max(rate), var_pop(rate), NULL) AS variance"),
    )
    covariance_df = (
        study.neighbors.filter("fips < neighbor")
        .join(deviations_df, "fips")
        .join(
            deviations_df.toDF("neighbor", "year", "neighbor_z"), ["neighbor", "year"]
        )
        .groupBy("year")
        .agg(F.count("*").alias("pairs"), F.expr("avg(z * neighbor_z) AS covariance"))
    )
    stats_df = (
        study.data_years()
        .join(variance_df, "year", "left")
        .join(covariance_df, "year", "left")
    )
    return fill_null_counts(stats_df, ["counties", "pairs"]).selectExpr(
        "year", "counties", "pairs", "try_divide(covariance, variance) AS morans_i"
    )


def opioid_code_first_arrival(spark: SparkSession, data: Data) -> DataFrame:
    """Find the month of each county's first death per opioid code, and count neighbors with an earlier one."""
    study = Study(spark, data)
    keys = ["icdcode", "fips"]
    month = month_number(F.col("year"), F.col("month"))
    arrivals_df = materialize(
        study.opioid_deaths()
        .withColumn("icdcode", F.explode(involved_codes(study.codebook[OPIOID])))
        .groupBy(keys)
        .agg(F.count("*").alias("deaths"), F.min(month).alias("arrival"))
    )
    neighbor_arrivals_df = arrivals_df.selectExpr(
        "icdcode", "fips AS neighbor", "arrival AS neighbor_arrival"
    )
    earlier_neighbors_df = (
        arrivals_df.join(study.neighbors, "fips")
        .join(neighbor_arrivals_df, ["icdcode", "neighbor"])
        .filter("neighbor_arrival < arrival")
        .groupBy(keys)
        .agg(F.count("*").alias("earlier_neighbors"))
    )
    arrival_lags_df = with_group_totals(
        arrivals_df, ["icdcode"], first_anywhere=F.min("arrival")
    ).select(
        *keys,
        "deaths",
        month_number_to_yearmonth(F.col("arrival")).alias("first_yearmonth"),
        F.expr("arrival - first_anywhere AS months_behind"),
    )
    return assemble_panel(arrival_lags_df, earlier_neighbors_df, keys=keys)
