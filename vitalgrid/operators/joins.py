"""Skew-resistant joins and row expansions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array, named
from vitalgrid.sources.workspace import materialize

# Broadcast thresholds for a lookup's estimated file size and, failing that, its measured data size.
SMALL_FILE_BYTES = 4 * 2**20
BROADCAST_BYTES = 64 * 2**20

# A key is skewed if it has over 1 / SKEW_BUCKETS of the rows, which also caps the skewed key count.
SKEW_BUCKETS = 4096


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table. `how` is inner, left, left_semi or left_anti.

    A lookup that passes the size check is broadcast to avoid shuffling `rows`. Otherwise, rows are
    counted per join key and skewed keys are salted in proportion to their counts, replicating only
    the lookup rows for those keys. Streaming input cannot be counted, so it is joined unsalted.
    """
    if _fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)
    if rows.isStreaming:
        return rows.join(lookup_df, keys, how)
    skewed_keys_df = F.broadcast(_find_skewed_keys(rows, keys))
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys_df, keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = with_salt(rows, F.spark_partition_id() % num_salts)
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise return it unchanged."""
    return F.broadcast(lookup_df) if _fits_broadcast(lookup_df) else lookup_df


def cross_join_values(
    rows: DataFrame, name: str, values: Sequence, kind: str = "int"
) -> DataFrame:
    """Cross join `rows` with a short list of literal values, such as years or months."""
    return rows.withColumn(name, F.explode(literal_array(values, kind)))


def with_group_totals(
    rows: DataFrame, keys: list[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this need not put a group in one task."""
    totals_df = rows.groupBy(keys).agg(*named(**aggregates))
    return rows.join(totals_df, keys)


def with_yearly_totals(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Like `with_group_totals`, by year. Years have four digits, so broadcasting is always safe."""
    return rows.join(
        F.broadcast(rows.groupBy("year").agg(*named(**aggregates))), "year"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, as highly compressed files may."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def _find_skewed_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with more than 1 / `SKEW_BUCKETS` of the rows, and the salt count for each."""
    key_counts_df = materialize(rows.groupBy(keys).agg(F.count("*").alias("_rows")))
    total_rows = key_counts_df.agg(F.sum("_rows")).first()[0] or 1
    num_salts = F.ceil(F.col("_rows") / total_rows * SKEW_BUCKETS).cast("int")
    return key_counts_df.select(*keys, num_salts.alias("_salts")).filter("_salts > 1")


def _fits_broadcast(lookup_df: DataFrame) -> bool:
    estimated_bytes = (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if estimated_bytes <= SMALL_FILE_BYTES:
        return True
    measured_bytes = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()[0]
    return (measured_bytes or 0) <= BROADCAST_BYTES
