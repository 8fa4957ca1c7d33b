"""Parse raw fixed-width lines into typed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.causes import CodeList
from vitalgrid.functions.fields import (
    LAYOUT,
    Field,
    is_blank,
    is_record_file,
    year_from_filename,
)

# substring scans a string from the start for every field, but seeks directly to the offset in
# binary data. Both give the same result on ASCII lines, which are detected by their byte length
# being unchanged when decoded as Latin-1.
_ASCII_BYTES_SQL = """
    if(octet_length(decode(binary(line), 'ISO-8859-1')) = octet_length(line), binary(line), NULL)
"""


def filter_record_lines(lines_df: DataFrame) -> DataFrame:
    """Keep non-blank lines from record files and add the year from the file name."""
    file_name = F.col("file_name")
    records_df = lines_df.filter(is_record_file(file_name) & ~is_blank(F.col("line")))
    return records_df.withColumn("year", year_from_filename(file_name))


def slice_fields(lines_df: DataFrame, layout: Sequence[Field] = LAYOUT) -> DataFrame:
    """Add each field as a raw string. Fields past the end of the line are truncated or empty."""
    field_exprs = [
        f"coalesce(string(substring(_ascii, {start}, {length})),"
        f" substring(line, {start}, {length}), '') AS `{name}`"
        for name, start, length, _ in layout
    ]
    return (
        lines_df.withColumn("_ascii", F.expr(_ASCII_BYTES_SQL))
        .selectExpr("*", *field_exprs)
        .drop("_ascii")
    )


def cast_codes(fields_df: DataFrame, layout: Sequence[Field] = LAYOUT) -> DataFrame:
    """Cast numeric fields to integers, or to null unless digits fill the entire field width."""
    cast_exprs = {
        name: F.expr(
            f"if(`{name}` RLIKE '^[0-9]{{{length}}}$', try_cast(`{name}` AS INT), NULL)"
        )
        for name, _, length, is_numeric in layout
        if is_numeric
    }
    return fields_df.withColumns(cast_exprs)


def decode_records(lines_df: DataFrame, layout: Sequence[Field] = LAYOUT) -> DataFrame:
    """Parse the line column into the typed fields of `layout`, without dropping any rows.

    The fields are emitted by a single-row generator to block predicate pushdown, since each
    pushed-down filter would decode the line again.
    """
    decoded_df = cast_codes(slice_fields(lines_df, layout), layout)
    fields_sql = ", ".join(f"`{field.name}`" for field in layout)
    passthrough_cols = (f"`{name}`" for name in lines_df.columns)
    return decoded_df.selectExpr(
        *passthrough_cols, f"inline(array(struct({fields_sql})))"
    )


def select_cohort(lines_df: DataFrame, *code_lists: CodeList) -> DataFrame:
    """Return the decoded records that match every code list.

    The first list is applied to the raw line, so most lines are filtered out before decoding.
    """
    if not code_lists:
        return decode_records(lines_df)
    first_list, *remaining_lists = code_lists
    cohort_df = decode_records(lines_df.filter(first_list.matches_line(F.col("line"))))
    for code_list in remaining_lists:
        cohort_df = cohort_df.filter(code_list.matches())
    return cohort_df
