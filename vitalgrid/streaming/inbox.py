"""Streaming file sources that watch landing folders for new files."""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from vitalgrid.sources.files import SharedPath
from vitalgrid.sources.schemas import SCHEMAS
from vitalgrid.sources.text_files import FILES_PER_YEAR, LINES_PER_FILE, scan_records
from vitalgrid.streaming.running import start_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_COUNTS_FILENAME = "_files_per_year.json"


def watch_table(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files with the schema of `table` (death_lines or death_notices)."""
    reader = _build_stream_reader(spark, files_per_batch).schema(SCHEMAS[table])
    return reader.parquet(folder, recursiveFileLookup=True)


def watch_record_files(
    spark: SparkSession,
    folder: str,
    work_dir: str,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Stream fixed-width .txt files as rows with the death_lines schema.

    A streaming query cannot assign line numbers, so new files are first loaded into a staging table
    in `work_dir`. Each year's files are numbered in arrival order. This loads all available files
    or, with `poll_seconds`, keeps loading in the background for the lifetime of the session.
    """
    staging_dir = SharedPath(spark, f"{work_dir}/lines").make_folder()

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = staging_dir / f"{batch_id:012d}"
        staged_batches = staging_dir.names()
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for (path,) in batch_df.collect()
        ]
        if batch_dir.exists() or not paths:
            return
        counts_json = (
            (staging_dir / staged_batches[-1] / _FILE_COUNTS_FILENAME).read_text()
            if staged_batches
            else "[]"
        )
        file_counts = dict(json.loads(counts_json))
        with batch_dir.replacement() as temp_dir:
            scan_records(spark, paths, earlier_files=file_counts).write.parquet(
                str(temp_dir)
            )
            file_counts |= _get_max_file_numbers(spark.read.parquet(str(temp_dir)))
            (temp_dir / _FILE_COUNTS_FILENAME).write_text(
                json.dumps(list(file_counts.items()))
            )

    reader = (
        _build_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    paths_df = reader.load(folder, pathGlobFilter="*.txt").select("path")
    staging_query = start_stream(
        paths_df.writeStream.foreachBatch(stage_batch), work_dir, poll_seconds
    )
    if poll_seconds is None:
        staging_query.awaitTermination()
    return watch_table(spark, "death_lines", str(staging_dir), files_per_batch)


def _get_max_file_numbers(lines: DataFrame) -> dict[int, int]:
    file_id_expr = f"line_id div {LINES_PER_FILE}"
    by_year = lines.groupBy(F.expr(f"{file_id_expr} div {FILES_PER_YEAR}"))
    return dict(
        by_year.agg(F.expr(f"max({file_id_expr} % {FILES_PER_YEAR})")).collect()
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which can drop copied files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
