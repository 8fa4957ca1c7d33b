"""Leading causes of death and co-occurrence of causes on death certificates."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OVERDOSE, mentions
from vitalgrid.functions.columns import create_literal_df, named, sums
from vitalgrid.functions.recodes import AGE_BANDS, recode_age
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize


def leading_causes_by_age(spark: SparkSession, data: Data, top: int = 10) -> DataFrame:
    """Rank the top underlying causes per year and age band, treating all overdoses as one cause."""
    study = Study(spark, data)
    category = F.substring("underlying", 1, 3)
    cause = F.when(study.codebook.is_overdose(), OVERDOSE).otherwise(category)
    deaths = study.deaths().filter(F.col("age").between(1, len(AGE_BANDS)))
    counts = count_deaths(deaths, ["year", "age", cause.alias("cause")])
    totals = counts.groupBy("year", "age").agg(F.sum("deaths").alias("total"))
    rank_window = Window.partitionBy("year", "age").orderBy(F.desc("deaths"), "cause")
    ranked = counts.withColumn("position", F.row_number().over(rank_window))
    top_causes = ranked.filter(F.col("position") <= top)
    return top_causes.join(totals, ["year", "age"]).select(
        "year",
        recode_age(F.col("age")).alias("age"),
        "position",
        "cause",
        "deaths",
        F.expr("deaths / total AS share"),
    )


def cause_pair_lift(spark: SparkSession, data: Data, min_deaths: int = 5) -> DataFrame:
    """Compute lift (observed over expected co-occurrence) for code pairs on overdose certificates.

    Pairs are generated by exploding each certificate's codes (at most 98 fit in the field), which
    avoids a self-join. Deaths are pre-aggregated by code set, so each set is expanded only once.
    """
    codes = mentions(F.col("contributing")).alias("codes")
    profiles = materialize(count_deaths(Study(spark, data).deaths(OVERDOSE), [codes]))
    exploded = profiles.selectExpr("*", "posexplode(codes) AS (index, code_a)")
    code_counts = exploded.groupBy("code_a").agg(F.sum("deaths").alias("deaths_a"))
    pair_counts = (
        exploded.selectExpr(
            "*", "explode(slice(codes, index + 2, size(codes))) AS code_b"
        )
        .groupBy("code_a", "code_b")
        .agg(*sums("deaths"))
        .filter(F.col("deaths") >= min_deaths)
    )
    total_overdoses = profiles.agg(F.sum("deaths")).scalar()
    lift = F.expr("deaths / deaths_a / deaths_b") * total_overdoses
    return (
        pair_counts.join(code_counts, "code_a")
        .join(code_counts.toDF("code_b", "deaths_b"), "code_b")
        .select(
            "code_a", "code_b", "deaths", "deaths_a", "deaths_b", lift.alias("lift")
        )
    )


def frequent_cause_sets(
    spark: SparkSession, data: Data, min_deaths: int = 10, min_percent: int = 1
) -> DataFrame:
    """Mine frequent itemsets of cause codes, of any size, from overdose deaths using FP-Growth."""
    deaths = Study(spark, data).deaths(OVERDOSE)
    transactions = materialize(
        deaths.select(mentions(F.col("contributing")).alias("items"))
    )
    total_overdoses = transactions.count()
    min_count = max(min_deaths, -(-total_overdoses * min_percent // 100))
    if min_count > total_overdoses:
        return create_literal_df(
            spark, [], "codes string, size int, deaths bigint, support double"
        )

    # FPGrowth converts minSupport to a count by rounding up. Subtract 0.5 to get exactly min_count.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / total_overdoses)
    return fp_growth.fit(transactions).freqItemsets.select(
        named(
            codes=F.array_join(F.sort_array("items"), " "),
            size=F.size("items"),
            deaths=F.col("freq"),
            support=F.col("freq") / total_overdoses,
        )
    )
