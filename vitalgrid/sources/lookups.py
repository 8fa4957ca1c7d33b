"""Manually maintained CSV lookup tables. Columns are matched by name; BOM and CRLF are accepted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from vitalgrid.sources.schemas import SCHEMAS
from vitalgrid.sources.stored import CSV_READ_OPTIONS

_ENDS_IN_OPEN_QUOTE_SQL = (
    """value RLIKE '^(?:(?:"(?:[^"]|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]|"")*+$'"""
)


def read_lookup(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV, returning the typed `schema` columns followed by any extra columns as strings.

    Invalid integers become null. Large files are read in splits unless `multi_line` is set to allow
    quoted values that span lines. Without it, a file with such values raises ValueError.
    """
    if (
        not multi_line
        and not spark.read.text(path).filter(_ENDS_IN_OPEN_QUOTE_SQL).isEmpty()
    ):
        raise ValueError(
            f"{path} has a cell that spans lines; read it as multi-line CSV"
        )
    raw_df = spark.read.csv(path, header=True, multiLine=multi_line, **CSV_READ_OPTIONS)
    expected_schema = StructType.fromDDL(schema)
    missing_columns = [
        name for name in expected_schema.names if name not in raw_df.columns
    ]
    if missing_columns:
        raise ValueError(f"{path} has no column {', '.join(missing_columns)}")
    integer_casts = {
        field.name: F.regexp_replace(field.name, r"\.0*\z", "").try_cast(field.dataType)
        for field in expected_schema
        if isinstance(field.dataType, IntegralType)
    }
    extra_columns = [
        f"`{name}`" for name in raw_df.columns if name not in expected_schema.names
    ]
    return raw_df.withColumns(integer_casts).select(
        *expected_schema.names, *extra_columns
    )


def read_code_set(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a list of ICD-10 codes from the icdcode column."""
    return read_lookup(spark, path, "icdcode string", multi_line).filter(
        "icdcode != ''"
    )


def read_states(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read state names and FIPS codes, with one row per state abbreviation."""
    columns = ["state_abbr", "state_name", "state_fips"]
    states_df = (
        read_lookup(spark, path, SCHEMAS["states"], multi_line).select(columns).dropna()
    )
    return _deduplicate_by_key(states_df, ["state_abbr"], path)


def read_counties(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read the counties that panels must cover, with one row per county."""
    return _deduplicate_by_key(
        read_lookup(spark, path, SCHEMAS["counties"], multi_line), ["fips"], path
    )


def read_population(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read population by county and year, keeping exact duplicates for the lookup audit."""
    population_df = read_lookup(spark, path, SCHEMAS["county_population"], multi_line)
    return _validate_key_conflicts(population_df, ["fips", "year"], path)


def _deduplicate_by_key(df: DataFrame, key_columns: list[str], path: str) -> DataFrame:
    return _validate_key_conflicts(df, key_columns, path).distinct()


def _validate_key_conflicts(
    df: DataFrame, key_columns: list[str], path: str
) -> DataFrame:
    """Drop rows with null keys and raise on key conflicts, which double-count deaths in joins."""
    keyed_df = df.dropna(subset=key_columns)
    conflict = (
        keyed_df.distinct()
        .groupBy(key_columns)
        .count()
        .filter("count > 1")
        .drop("count")
        .first()
    )
    if conflict:
        raise ValueError(f"{path} has differing rows for {conflict.asDict()}")
    return keyed_df
