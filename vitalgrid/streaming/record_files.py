"""Streaming jobs for incoming record files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.causes import BENZO, OPIOID, OVERDOSE
from vitalgrid.functions.fields import FIELDS
from vitalgrid.functions.keys import COUNTY_MONTH_KEYS
from vitalgrid.plans.study import Study
from vitalgrid.sources.stored import read_partitioned_table
from vitalgrid.sources.tables import Data
from vitalgrid.sources.versioned import latest
from vitalgrid.streaming.running import merge_stream_into_table, run_stream


def stream_county_month_counts(
    lines: DataFrame, data: Data, out_dir: str, poll_seconds: int | None = None
) -> DataFrame:
    """Maintain county-month counts of overdose, opioid and benzodiazepine deaths."""
    study = Study(lines.sparkSession, data).with_lines(lines)
    drug_counts = (
        F.count_if(study.codebook[drug].matches()).alias(f"{drug}_death")
        for drug in (OPIOID, BENZO)
    )
    by_county_month = study.deaths(OVERDOSE).groupBy(COUNTY_MONTH_KEYS)
    counts_df = by_county_month.agg(F.count("*").alias("overdose_death"), *drug_counts)
    return merge_stream_into_table(
        counts_df,
        latest(counts_df.drop(*COUNTY_MONTH_KEYS).columns),
        out_dir,
        poll_seconds,
    )


def stream_ingest_with_quarantine(
    lines: DataFrame, data: Data, out_dir: str, poll_seconds: int | None = None
) -> DataFrame:
    """Ingest each record exactly once, decoding valid deaths and quarantining the rest as raw lines.

    Records go to the store=deaths and store=quarantine partitions of the `records` table, each
    subpartitioned by year. Both share one commit log, so a batch commits to them atomically; read
    them through the table root. Returns a summary of stored records per file and outcome.
    """
    spark = lines.sparkSession
    is_accepted = F.col("reason").isNull()
    records_df = (
        Study(spark, data)
        .with_lines(lines)
        .screened_records()
        .select(
            "line_id",
            "file_name",
            *(
                F.when(is_accepted, F.col(name)).alias(name)
                for name in ("fips", *FIELDS)
            ),
            "reason",
            F.when(~is_accepted, F.col("line")).alias("line"),
            F.when(is_accepted, "deaths").otherwise("quarantine").alias("store"),
            "year",
        )
    )
    path = f"{out_dir}/records"
    writer = (
        records_df.writeStream.format("parquet")
        .partitionBy("store", "year")
        .option("path", path)
    )
    run_stream(writer, out_dir, poll_seconds)

    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    return (
        read_partitioned_table(spark, path, records_df.schema.toDDL())
        .groupBy("file_name", outcome)
        .agg(
            F.count("*").alias("records"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )
