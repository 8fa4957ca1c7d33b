"""Join counts onto a spine and conform panels to their published schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.keys import COUNTY_MONTH_KEYS, MONTHS


def fill_null_counts(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Replace nulls in count columns with zeros after an outer join."""
    return df.fillna(0, [f"`{name}`" for name in count_cols])


def assemble_panel(
    spine_df: DataFrame, *count_dfs: DataFrame, keys: list[str] = COUNTY_MONTH_KEYS
) -> DataFrame:
    """Left join each counts DataFrame onto the spine, filling missing counts with zero.

    Counts with no matching spine row are dropped.
    """
    panel_df = spine_df
    for counts_df in count_dfs:
        count_cols = [name for name in counts_df.columns if name not in keys]
        panel_df = fill_null_counts(panel_df.join(counts_df, keys, "left"), count_cols)
    return panel_df


def count_by_month(
    deaths_df: DataFrame, yearly_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Add by_month, an array of twelve monthly death counts, to each row of `yearly_df`.

    Joins and shuffles then process a twelfth as many rows, until `explode_months` is called.
    """
    counts_df = deaths_df.groupBy(keys).agg(
        count_per_code("month", len(MONTHS)).alias("by_month")
    )
    return attach_monthly_counts(yearly_df, counts_df, keys)


def attach_monthly_counts(
    yearly_df: DataFrame, counts_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join by_month from `counts_df` onto `yearly_df`, defaulting to twelve zeros."""
    zeros = F.array_repeat(F.lit(0).cast("long"), len(MONTHS))
    return yearly_df.join(counts_df, keys, "left").withColumn(
        "by_month", F.coalesce("by_month", zeros)
    )


def count_per_code(field: str, num_codes: int) -> Column:
    """Build an aggregate returning an array of row counts for the codes 1 through `num_codes`."""
    count_exprs = (f"count_if({field} = {code})" for code in range(1, num_codes + 1))
    return F.expr(f"array({', '.join(count_exprs)})")


def sum_by_month() -> Column:
    """Build an aggregate that sums by_month arrays element-wise."""
    sum_exprs = (f"sum(by_month[{month - 1}])" for month in MONTHS)
    return F.expr(f"array({', '.join(sum_exprs)})")


def yearly_total() -> Column:
    """Return the sum of a row's by_month array."""
    return F.expr(" + ".join(f"by_month[{month - 1}]" for month in MONTHS))


def explode_months(yearly_df: DataFrame) -> DataFrame:
    """Explode by_month into twelve rows with month and deaths columns."""
    monthly_df = yearly_df.selectExpr(
        "*", "posexplode(by_month) AS (month, deaths)"
    ).drop("by_month")
    return monthly_df.withColumn("month", F.col("month") + 1)


def conform_columns(
    panel_df: DataFrame,
    columns: Sequence[str],
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply `renames`, then select `columns` in the given order."""
    renamed_df = panel_df.withColumnsRenamed(dict(renames or {}))
    return renamed_df.selectExpr(*(f"`{name}`" for name in columns))


def union_panels(*panel_dfs: DataFrame) -> DataFrame:
    """Union panels by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panel_dfs
    )


def sort_panel(panel_df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort numerically by county, year and month, then by `tie_breakers`."""
    return panel_df.orderBy(*COUNTY_MONTH_KEYS, *tie_breakers)
