"""Output readers and writers: year-partitioned tables, yearly CSV panels and the combined CSV."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalgrid.functions.cells import BYTE_ORDER_MARK
from vitalgrid.functions.columns import create_literal_df
from vitalgrid.sources.files import SharedPath

# This name sorts before the part files in a combined CSV directory.
HEADER_FILE = "header.csv"

# Partition by a copy of the year column so that the original stays in the data files.
_YEAR_PARTITION_COLUMN = "panel_year"

# Standard CSV, with doubled quotes and whitespace preserved. Nulls are written as empty fields and
# empty strings as "". The reader can only distinguish them if its nullValue is non-empty.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {"escape": '"', "nullValue": "\0"}


def partition_overwrite_writer(
    rows: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a writer that dynamically overwrites only the partitions present in `rows`."""
    writer = rows.write.partitionBy(*partition_columns)
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def read_partitioned_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned Parquet table in `schema` column order. A missing table reads as empty."""
    if not SharedPath(spark, path).exists():
        return create_literal_df(spark, [], schema)
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, backing up any existing table, and return the new one."""
    with SharedPath(rows.sparkSession, path).replacement() as staged_path:
        rows.write.parquet(str(staged_path))
    return read_partitioned_table(rows.sparkSession, path, rows.schema.toDDL())


def store_by_year(
    rows: DataFrame, path: str, years: Sequence[int] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the year partitions present in `rows` and return the full Parquet table at `path`.

    Partitions listed in `years` are replaced even if `rows` has no data for them. Alternatively,
    `within` specifies parent partition columns above the year.
    """
    table_path = SharedPath(rows.sparkSession, path)
    partitions_to_replace = {f"year={year}" for year in years}.intersection(
        table_path.names()
    )
    previous_files = {
        partition: (table_path / partition).names()
        for partition in partitions_to_replace
    }
    partition_overwrite_writer(rows, *within, "year").parquet(path)
    for partition, files in previous_files.items():
        if (table_path / partition).names() == files:
            (table_path / partition).set_aside()
    return read_partitioned_table(rows.sparkSession, path, rows.schema.toDDL())


def write_yearly_panels(panel_df: DataFrame, directory: str) -> None:
    """Write `panel_df` as year-partitioned CSV with headers, overwriting only the years it has."""
    partitioned_df = (
        panel_df.withColumn(_YEAR_PARTITION_COLUMN, F.col("year"))
        .hint("rebalance", _YEAR_PARTITION_COLUMN)
        .sortWithinPartitions(_YEAR_PARTITION_COLUMN, "fips", "month")
    )
    partition_overwrite_writer(partitioned_df, _YEAR_PARTITION_COLUMN).csv(
        directory, header=True, **CSV_WRITE_OPTIONS
    )


def read_yearly_panels(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Read all years written to `directory` by `write_yearly_panels`.

    A header that does not match `schema` raises an error instead of silently misaligning columns.
    Use the archive jobs to union files with different columns. The writer already splits large
    years into task-sized files, so multi-line mode costs no parallelism.
    """
    reader = spark.read.schema(schema).options(
        header=True, multiLine=True, **CSV_READ_OPTIONS
    )
    return reader.csv(directory, enforceSchema=False, recursiveFileLookup=True)


def write_panel_csv(
    panel_df: DataFrame,
    path: str,
    bom: bool = True,
    header: Sequence[str] | None = None,
) -> None:
    """Write `panel_df` as UTF-8 CSV part files plus a single header file, preserving row order.

    `path` becomes a directory whose files form the full CSV when concatenated in name order. All
    rows are written by executors. Existing output is backed up and replaced only after the write
    completes. `bom` adds a byte order mark for spreadsheets; `header` overrides the column names.
    """
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="\n").writerow(header or panel_df.columns)
    with SharedPath(panel_df.sparkSession, path).replacement() as staged_path:
        panel_df.write.csv(str(staged_path), compression="none", **CSV_WRITE_OPTIONS)
        (staged_path / HEADER_FILE).write_text(
            (BYTE_ORDER_MARK if bom else "") + header_buffer.getvalue()
        )


def read_panel_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read the output of `write_panel_csv`. Part files are splittable unless `multi_line` is set."""
    reader = spark.read.schema(schema).options(multiLine=multi_line, **CSV_READ_OPTIONS)
    return reader.csv(path, pathGlobFilter="part-*")


def export_panel_csv(spark: SparkSession, path: str, output_file: str) -> None:
    """Concatenate `write_panel_csv` output into a new file, for tools that need a single CSV."""
    source_dir = SharedPath(spark, path)
    part_files = sorted(
        (name for name in source_dir.names() if name != HEADER_FILE),
        key=lambda name: (int(name.split("-")[1]), len(name), name),
    )
    SharedPath(spark, output_file).publish_joined(
        [source_dir / name for name in (HEADER_FILE, *part_files)]
    )
