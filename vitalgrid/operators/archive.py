"""Parse archived county-month CSV files, resolving columns from each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.cells import BYTE_ORDER_MARK, parse_count, split_csv_line
from vitalgrid.functions.columns import literal_array
from vitalgrid.functions.keys import COUNTY_MONTH_KEYS
from vitalgrid.functions.recodes import AGE_BANDS, UNKNOWN_AGE
from vitalgrid.operators.crosstabs import to_column_name
from vitalgrid.operators.joins import lookup_join, ensure_min_partitions

RACE_COUNT_COLUMNS = ["asian", "black", "white"]
SEX_COUNT_COLUMNS = ["female", "male", "na"]
AGE_COUNT_COLUMNS = [to_column_name(band) for band in (*AGE_BANDS, UNKNOWN_AGE)]
COUNT_COLUMNS = [
    "opioid_death",
    *RACE_COUNT_COLUMNS,
    "hispanic",
    *SEX_COUNT_COLUMNS,
    *AGE_COUNT_COLUMNS,
]

MAX_COLUMNS = 16_000

_STRING_COLUMNS = ["county", "state"]


def parse_archive(
    lines_df: DataFrame, count_columns: list[str] = COUNT_COLUMNS
) -> DataFrame:
    """Parse lines by their file's header, adding is_row, fips, county, state, year, month and counts.

    is_row is true for a line after the header with valid quoting, as many cells as the header, and
    a valid fips, year and month. Other lines get null keys and counts. A missing or unparseable
    count is also null. For each of `count_columns`, has_<column> says whether the file has it.
    """
    columns = [*_STRING_COLUMNS, *COUNTY_MONTH_KEYS, *count_columns]
    column_index = {name: index for index, name in enumerate(columns)}
    cells_df = ensure_min_partitions(lines_df).withColumn(
        "cells", split_csv_line(F.col("line"))
    )
    joined_df = lookup_join(
        cells_df, _get_header_positions(lines_df, columns), ["file_name"], "left"
    )

    # Use a one-row generator to block predicate pushdown, which would parse the numbers again.
    numbers = F.explode(F.array(F.transform("positions", _parse_number_at)))
    fips, year, month = (f"numbers[{column_index[name]}]" for name in COUNTY_MONTH_KEYS)
    return joined_df.withColumn("numbers", numbers).selectExpr(
        "*",
        f"""(line_no > 1 AND size(cells) = width
            AND {fips} IS NOT NULL AND {year} <= 9999 AND {month} BETWEEN 1 AND 12
        ) IS TRUE AS is_row""",
        *(
            f"nullif(get(cells, positions[{column_index[name]}]), '') AS {name}"
            for name in _STRING_COLUMNS
        ),
        *(
            f"int(if(is_row, numbers[{column_index[name]}], NULL)) AS {name}"
            for name in ("year", "month")
        ),
        *(
            f"if(is_row, numbers[{column_index[name]}], NULL) AS {name}"
            for name in ("fips", *count_columns)
        ),
        *(
            f"positions[{column_index[name]}] >= 0 AS has_{name}"
            for name in count_columns
        ),
    )


def sum_age_columns() -> Column:
    """Sum a parsed line's values across all age_* columns, including unrecognized ones."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        "age_positions", zero, lambda acc, pos: acc + F.nvl(_parse_number_at(pos), zero)
    )


def parse_archive_rows(
    lines_df: DataFrame, count_columns: list[str] = COUNT_COLUMNS
) -> DataFrame:
    """Return the valid rows of all files as one typed DataFrame."""
    valid_df = parse_archive(lines_df, count_columns).filter("is_row")
    return valid_df.select(
        "file_name",
        "line_no",
        "fips",
        *_STRING_COLUMNS,
        "year",
        "month",
        *count_columns,
    )


def parse_archive_cells(lines_df: DataFrame) -> DataFrame:
    """Return all valid rows with the names and values of their non-empty, non-key cells, in name order."""
    entries = F.transform(
        "others",
        lambda c: F.struct(
            c["name"].alias("name"), F.get("cells", c["at"]).alias("cell")
        ),
    )
    non_empty_entries = F.filter(entries, lambda entry: entry["cell"] != "")
    valid_df = (
        parse_archive(lines_df, [])
        .filter("is_row")
        .withColumn("filled", non_empty_entries)
    )
    return valid_df.selectExpr(
        "file_name",
        "line_no",
        *COUNTY_MONTH_KEYS,
        "filled.name AS column_names",
        "filled.cell AS cells",
    )


def list_extra_columns(lines_df: DataFrame) -> list[str]:
    """Return the sorted, distinct column names of all headers, excluding fips, year and month."""
    names_df = (
        _get_header_positions(lines_df, []).select(F.explode("others.name")).distinct()
    )
    extra_columns = sorted(name for (name,) in names_df.take(MAX_COLUMNS + 1))
    if len(extra_columns) > MAX_COLUMNS:
        raise ValueError(f"the headers name more than {MAX_COLUMNS} different columns")
    return extra_columns


def _parse_number_at(position: Column) -> Column:
    return parse_count(F.get("cells", position))


def _get_header_positions(lines_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each file's column count and 0-based column positions, with -1 for a missing column."""
    header = split_csv_line(F.regexp_replace("line", f"^{BYTE_ORDER_MARK}", ""))
    headers_df = lines_df.filter("line_no = 1").select(
        "file_name", header.alias("names")
    )
    names = F.col("names")
    normalized_names = F.transform(names, _normalize_column_name)
    age_names = F.filter(F.array_distinct(names), lambda name: name.startswith("age_"))
    extra_names = F.sort_array(
        F.array_except(names, literal_array(["", *COUNTY_MONTH_KEYS], "string"))
    )
    extra_entries = F.arrays_zip(extra_names, _find_positions(extra_names, names))
    return headers_df.select(
        "file_name",
        F.array_size(names).alias("width"),
        _find_positions(literal_array(columns, "string"), normalized_names).alias(
            "positions"
        ),
        _find_positions(age_names, names).alias("age_positions"),
        extra_entries.cast("array<struct<name: string, at: int>>").alias("others"),
    )


def _find_positions(target_names: Column, header_names: Column) -> Column:
    return F.transform(
        target_names,
        lambda name: (F.array_position(header_names, name) - 1).cast("int"),
    )


def _normalize_column_name(name: Column) -> Column:
    """Map legacy column names to current ones, e.g. age_1-4 to age_1_4 and age_notstated to age_unk."""
    return (
        F.when(name == "age_notstated", UNKNOWN_AGE)
        .when(name.startswith("age_"), F.translate(name, "-", "_"))
        .otherwise(name)
    )
