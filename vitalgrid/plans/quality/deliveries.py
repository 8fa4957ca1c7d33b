"""Data quality checks on the raw input files, to run before any aggregation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OPIOID
from vitalgrid.functions.columns import named, sums
from vitalgrid.functions.fields import (
    FIELDS,
    FULL_LINE_LENGTH,
    MIN_LINE_LENGTH,
    is_blank,
    is_record_file,
    line_digest,
    year_from_filename,
)
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.operators.joins import lookup_join, with_group_totals
from vitalgrid.operators.records import filter_record_lines, slice_fields
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data

SHORT_FIELDS = [name for name in FIELDS if name != "contributing"]
DEMOGRAPHIC_FIELDS = ["edu89", "edu03", "sex", "age", "race", "hispanic"]


def record_file_inventory(spark: SparkSession, data: Data) -> DataFrame:
    """Report whether each file is ingested and count its blank, short, long and non-ASCII lines."""
    file_name, line, length = map(F.col, ("file_name", "line", "length"))
    study = Study(spark, data)
    lines = study.with_empty_files(study.read("death_lines"))
    lines_with_length = lines.withColumn(
        "length", F.when(~is_blank(line), F.length(line))
    )
    metrics = {
        "lines": F.count_if("is_line"),
        "blank_lines": F.count_if(F.col("is_line") & length.isNull()),
        "short_lines": F.count_if(length < MIN_LINE_LENGTH),
        "long_lines": F.count_if(length > FULL_LINE_LENGTH),
        "non_ascii_lines": F.count_if(length != F.octet_length(line)),
        "min_length": F.min(length),
        "max_length": F.max(length),
    }
    is_ingested = is_record_file(file_name)
    file_metadata = named(
        is_record_file=is_ingested,
        year=F.when(is_ingested, year_from_filename(file_name)),
    )
    return (
        lines_with_length.groupBy(file_name)
        .agg(*named(**metrics))
        .select(file_name, *file_metadata, *metrics)
    )


def repeated_line_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report duplicate lines within each year and the extra opioid deaths they contribute."""
    study = Study(spark, data)
    is_counted = F.col("reason").isNull() & study.codebook.is_overdose(OPIOID)
    records = study.screened_records().withColumns(
        {"digest": line_digest(F.col("line")), "counted": is_counted}
    )
    line_groups = records.groupBy("year", "digest", "counted").agg(
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count("*").alias("copies"),
        F.count_distinct("file_name").alias("files"),
    )
    return line_groups.filter("copies > 1").selectExpr(
        "first_line_id",
        "last_line_id",
        "year",
        "copies",
        "files",
        "if(counted, copies - 1, 0) AS extra_opioid_deaths",
    )


def field_value_frequencies(spark: SparkSession, data: Data) -> DataFrame:
    """Count each raw value of each short field per year, for comparison with a codebook."""
    values = _unpivot_fields(
        slice_fields(filter_record_lines(Study(spark, data).lines)), SHORT_FIELDS
    )
    counts = count_deaths(values, ["year", "field", "value"], "records")
    return with_group_totals(
        counts, ["year", "field"], total=F.sum("records")
    ).selectExpr(*counts.columns, "records / total AS share")


def field_coding_drift(spark: SparkSession, data: Data) -> DataFrame:
    """Measure year-over-year drift in each state's distribution of demographic codes.

    Uses total variation distance: 0 for identical distributions, 1 for disjoint ones. A spike
    suggests a new certificate form or a shifted record layout.
    """
    study = Study(spark, data)
    records = slice_fields(filter_record_lines(study.lines))
    known_state_records = lookup_join(
        records, study.states.select("state_abbr"), ["state_abbr"], "left_semi"
    )
    keys = ["state_abbr", "field", "year"]
    counts = count_deaths(
        _unpivot_fields(known_state_records, DEMOGRAPHIC_FIELDS), [*keys, "value"], "n"
    )
    stacked_counts = counts.selectExpr(
        "state_abbr",
        "field",
        "value",
        "stack(2, year, n, 0L, year + 1, 0L, n) AS (year, new, old)",
    )
    paired_counts = stacked_counts.groupBy(*keys, "value").agg(*sums("new", "old"))
    return (
        with_group_totals(
            paired_counts, keys, records=F.sum("new"), previous_records=F.sum("old")
        )
        .filter("records > 0 AND previous_records > 0")
        .groupBy(*keys, "records", "previous_records")
        .agg(
            F.expr(
                "least(sum(abs(new / records - old / previous_records)) / 2, 1) AS distance"
            )
        )
    )


def _unpivot_fields(df: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Unpivot the given fields to one row per record and field, with its name and raw value."""
    pairs = [f"'{name}', {name}" for name in field_names]
    return df.selectExpr(
        "*", f"stack({len(pairs)}, {', '.join(pairs)}) AS (field, value)"
    )
