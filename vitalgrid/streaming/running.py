"""Run checkpointed streaming queries that can be stopped at any time and resumed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitalgrid.session import unless_set
from vitalgrid.sources.versioned import VersionedTable

# State never expires, so store it in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    writer: DataStreamWriter, folder: str, poll_seconds: int | None
) -> StreamingQuery:
    """Start a stream, or resume it from the checkpoint in `folder`."""
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def run_stream(
    writer: DataStreamWriter, out_dir: str, poll_seconds: int | None
) -> None:
    """Process all available input or, with `poll_seconds`, run until stopped."""
    query = start_stream(writer, out_dir, poll_seconds)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    repeated row does not skew one task. Replays are safe because a batch keeps its timestamp.
    """
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    return (
        timestamped_df.groupBy(df.columns).agg(is_new).filter("_is_new").drop("_is_new")
    )


def merge_stream_into_table(
    df: DataFrame, aggregates: Mapping[str, str], out_dir: str, poll_seconds: int | None
) -> DataFrame:
    """Merge each micro-batch of `df` into a table with the same schema and return its contents.

    In update mode, a streaming aggregation emits only the groups that a batch changed, so use
    `latest` to upsert them.
    """
    spark = df.sparkSession
    table = VersionedTable(spark, f"{out_dir}/table", df.schema.toDDL(), aggregates)
    writer = df.writeStream.outputMode("update").foreachBatch(table.merge)
    with unless_set(spark, _ROCKSDB_STATE_STORE_SETTINGS):
        run_stream(writer, out_dir, poll_seconds)
    return table.read()
