"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.session import unless_set
from vitalgrid.sources.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="vitalgrid-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path in the shared folder."""
    return (
        str(out_dir) if out_dir else f"{get_shared_folder(spark)}/output-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read them back.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics. Checkpoints
    inherit size estimates, which multiply with every join in a loop.
    """
    spark = rows.sparkSession
    return _store(rows, spark, SharedPath(spark, get_shared_folder(spark)).scratch())


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `is_done`, materializing each iteration and deleting the previous one."""
    spark = rows.sparkSession
    shared_root = SharedPath(spark, get_shared_folder(spark))
    folder = shared_root.scratch()
    rows = _store(rows, spark, folder)
    while not is_done(rows):
        previous_folder = folder
        folder = shared_root.scratch()
        rows = _store(step(rows), spark, folder)
        previous_folder.discard()
    return rows


def apply_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` in order, materializing each result and deleting the previous one."""
    spark = rows.sparkSession
    shared_root = SharedPath(spark, get_shared_folder(spark))
    folder = None
    for step in steps:
        previous_folder = folder
        folder = shared_root.scratch()
        rows = _store(step(rows), spark, folder)
        if previous_folder is not None:
            previous_folder.discard()
    return rows


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so long-running streams do not accumulate files.

    The rows are read back with `spark` because a micro-batch's own session has adaptive query
    execution disabled.
    """
    with SharedPath(spark, get_shared_folder(spark)).temporary("batch") as folder:
        yield _store(rows, spark, folder)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a result's shuffle files as soon as it is written."""
    return unless_set(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _store(rows: DataFrame, spark: SparkSession, folder: SharedPath) -> DataFrame:
    rows.write.mode("append").parquet(str(folder))
    return spark.read.schema(rows.schema).parquet(str(folder))
