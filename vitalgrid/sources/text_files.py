"""Read directories of text files into DataFrames with one row per line."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array
from vitalgrid.functions.fields import is_record_file, year_from_filename
from vitalgrid.sources.files import SharedPath

# line_id layout: 2010_00002_000000042 is line 42 of the second file of 2010.
FILES_PER_YEAR = 10**5
LINES_PER_FILE = 10**9
UNKNOWN_YEAR = 10**4

GZIP_SUFFIX = ".gz"


def source_file_name() -> Column:
    """Return the name of each row's source file."""
    return _decode_uri(F.col("_metadata.file_name")).alias("file_name")


def source_file_time() -> Column:
    """Return the modification time of each row's source file."""
    return (
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("loaded_at")
    )


def scan_records(
    spark: SparkSession,
    folder: str | list[str],
    pattern: str = "*",
    years: Sequence[int] | None = None,
    earlier_files: Mapping[int, int] | None = None,
    gzipped: bool = False,
) -> DataFrame:
    """Read all lines of the matching files in `folder`, using the death_lines schema.

    Blank lines are kept for the delivery checks to report. If `years` is given, all other files are
    pruned. `line_id` encodes the year, the file number within that year and the line number, so it
    is independent of input splits and other years. Files are numbered in path order, offset by the
    year's count in `earlier_files`. Line numbering takes a second pass, but only if IDs are used.

    With `gzipped`, NAME.gz is treated as NAME. Each gzipped file is read by a single task.
    """
    suffix_glob = f"{{,{GZIP_SUFFIX}}}" if gzipped else ""
    text_df = spark.read.text(folder, pathGlobFilter=pattern + suffix_glob)
    if years is not None:
        text_df = text_df.filter(year_from_filename(source_file_name()).isin(years))
    lines_df, splits_df = _compute_split_offsets(text_df)

    file_name = _decode_uri(F.substring_index("path", "/", -1))
    if gzipped:
        lines_df = lines_df.withColumn("file_name", _strip_gzip_suffix("file_name"))
        file_name = _strip_gzip_suffix(file_name)
    year = (
        F.when(is_record_file(file_name), year_from_filename(file_name))
        .otherwise(UNKNOWN_YEAR)
        .cast("long")
    )
    file_counts = earlier_files or {}
    file_offsets = F.map_from_arrays(
        literal_array(file_counts, "long"), literal_array(file_counts.values(), "long")
    )
    file_no = F.dense_rank().over(Window.partitionBy(year).orderBy("path"))
    numbered_df = splits_df.withColumn(
        "file_no", file_no + F.coalesce(file_offsets[year], F.lit(0))
    )
    is_in_range = (F.col("file_no") < FILES_PER_YEAR) & (
        F.col("last_line_no") < LINES_PER_FILE
    )
    base_id = F.when(
        is_in_range, (year * FILES_PER_YEAR + F.col("file_no")) * LINES_PER_FILE
    ).otherwise(
        F.raise_error(
            F.concat(F.lit("too many files in a year, or lines in a file: "), "path")
        )
    )
    offsets_df = numbered_df.withColumn("shift", base_id + F.col("shift"))
    return _assign_line_numbers(lines_df, offsets_df, "line_id").select(
        "line_id", "file_name", "loaded_at", "line"
    )


def list_files(spark: SparkSession, folder: str, gzipped: bool = False) -> DataFrame:
    """List file_name and loaded_at for the files in `folder` without opening them.

    Spark scans skip empty files, so every file name is also appended with a null loaded_at.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    file_names = pa.array(
        [unquote(uri.rpartition("/")[2]) for uri in files_df.inputFiles()], pa.string()
    )
    names_df = spark.createDataFrame(pa.table({"file_name": file_names}))
    metadata_df = files_df.select(source_file_name(), source_file_time())
    listing_df = metadata_df.unionByName(names_df, allowMissingColumns=True)
    return (
        listing_df.withColumn("file_name", _strip_gzip_suffix("file_name"))
        if gzipped
        else listing_df
    )


def scan_numbered_lines(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> DataFrame:
    """Recursively read all lines of the matching files in `folder`, using the archive_lines schema.

    `file_name` is the path relative to `folder`.
    """
    text_df = spark.read.text(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    depth = SharedPath(spark, folder).depth()
    relative_path = F.regexp_replace(
        "path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    numbered_df = _assign_line_numbers(*_compute_split_offsets(text_df), "line_no")
    return numbered_df.select(
        _decode_uri(relative_path).alias("file_name"), "line_no", "line"
    )


def _compute_split_offsets(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return lines with their task position, and per-split offsets from position to line number.

    Offsets use cumulative line counts over splits, so no file has to pass through a single task.
    """
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        source_file_name(),
        source_file_time(),
        F.col("value").alias("line"),
    )
    splits_df = lines_df.groupBy("path", "split").agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    splits_df = splits_df.withColumn("last_line_no", last_line_no)
    return lines_df, splits_df.withColumn(
        "shift", F.col("last_line_no") - F.col("last_position")
    )


def _assign_line_numbers(
    lines_df: DataFrame, splits_df: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column` as each line's position plus its split's offset.

    Spark already holds the split list in memory to plan the scan, so it is safe to broadcast. This
    is a left join on a unique key, so the optimizer eliminates it when `output_column` is unused.
    """
    offsets_df = F.broadcast(splits_df.select("path", "split", "shift"))
    joined_df = lines_df.join(offsets_df, ["path", "split"], "left")
    return joined_df.withColumn(output_column, F.expr("position + shift"))


def _strip_gzip_suffix(file_name: Column | str) -> Column:
    return F.regexp_replace(file_name, rf"\Q{GZIP_SUFFIX}\E\z", "")


def _decode_uri(uri_text: Column) -> Column:
    """Percent-decode a name from Spark's file URIs, where a plus sign is literal, not a space."""
    decoded = F.url_decode(F.replace(uri_text, F.lit("+"), F.lit("%2B")))
    return F.when(uri_text.contains("%"), decoded).otherwise(uri_text)
