"""Decode and upsert the provisional feed of death certificate reports, amendments and voids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.operators.records import decode_records
from vitalgrid.operators.screens import label_failures
from vitalgrid.sources.versioned import latest

# A certificate's latest notice is the one with the highest values of these columns, in order.
PRECEDENCE_COLUMNS = ["revision", "notice_id"]


def decode_notices(
    notices_df: DataFrame, states_df: DataFrame, counties_df: DataFrame
) -> DataFrame:
    """Decode each notice, adding fips and a reports flag that marks countable deaths.

    Year and month are derived from died_at; the month in the raw line is used only for validation.
    """
    is_countable = F.expr("kind != 'void' AND died_at IS NOT NULL AND reason IS NULL")
    return label_failures(
        decode_records(notices_df), states_df, counties_df
    ).withColumns(
        {
            "reports": is_countable,
            "year": F.year("died_at"),
            "month": F.month("died_at"),
        }
    )


def get_latest_notices(notices_df: DataFrame) -> DataFrame:
    """Return the latest notice for each certificate, regardless of row order or duplicates.

    Partial aggregation shuffles only one notice per certificate from each task, so heavily amended
    certificates do not cause skew.
    """
    value_cols = [name for name in notices_df.columns if name != "certificate_id"]
    latest_notice = F.max_by(
        F.struct(*value_cols), F.struct(*PRECEDENCE_COLUMNS)
    ).alias("best")
    latest_df = (
        notices_df.groupBy("certificate_id")
        .agg(latest_notice)
        .select("certificate_id", "best.*")
    )
    return latest_df.select(notices_df.columns)


def upsert_notices(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge `updates_df` into `existing_df`, keeping the latest notice for each certificate."""
    return get_latest_notices(existing_df.unionByName(updates_df))


def build_latest_notice_aggregates(columns: Sequence[str]) -> dict[str, str]:
    """Build the aggregate expressions that keep each certificate's latest notice in a stored table."""
    value_cols = (name for name in columns if name != "certificate_id")
    return latest(value_cols, by=f"struct({', '.join(PRECEDENCE_COLUMNS)})")
