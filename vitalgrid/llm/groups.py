"""Skew-tolerant helpers for finding duplicates and first occurrences by key.

No group is ever collected in a single task. Each task first pre-aggregates to one row per key. The
aggregates are materialized and joined back, and because both sides of that join come directly from
a shuffle, adaptive query execution splits a hot key's partition. The aggregates grow with the
corpus, so they are never broadcast and the query plan is the same at any scale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.sources.workspace import materialize


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once. Scans `df` twice."""
    duplicate_keys_df = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    return df.join(duplicate_keys_df.hint("merge"), key, "left_semi")


def with_min_rank(df: DataFrame, keys: list[str], rank: Column) -> DataFrame:
    """Add `earliest`, the minimum `rank` among rows with the same keys. Scans `df` twice."""
    min_rank_df = materialize(df.groupBy(keys).agg(F.min(rank).alias("earliest")))
    return df.join(min_rank_df.hint("merge"), keys)


def find_later_duplicates(df: DataFrame, keys: list[str], rank: Column) -> DataFrame:
    """Return the rows whose `rank` is greater than the minimum for their keys."""
    return (
        with_min_rank(df, keys, rank).filter(rank > F.col("earliest")).drop("earliest")
    )


def join_edits(wrapped_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Left join edits to their documents, using a shuffle hash join to avoid sorting the texts."""
    return wrapped_df.join(
        materialize(edits_df).hint("shuffle_hash"), "document", "left"
    )
