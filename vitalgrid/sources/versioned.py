"""A versioned Parquet table that supports incremental merges and concurrent reads."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.columns import create_literal_df
from vitalgrid.sources.files import OwnFolder, SharedPath

# A layer is compacted only once the total size of newer layers exceeds this multiple of its size.
COMPACTION_RATIO = 2.5


def build_sum_aggregates(columns: Iterable[str]) -> dict[str, str]:
    """Build SQL aggregates that sum each column per key."""
    return {name: f"sum({name})" for name in columns}


def latest(columns: Iterable[str], by: str = "_layer") -> dict[str, str]:
    """Build SQL aggregates that keep the row with the greatest `by` (default: the last merged)."""
    return {name: f"max_by({name}, {by})" for name in columns}


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. `layers` maps folder names to sizes, oldest first."""

    schema: str
    totals: Mapping[str, str]
    number: int = 0
    batch_id: int = -1
    layers: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, root: SharedPath) -> "_Manifest | None":
        names = (root / "manifests").names()
        return (
            cls(**json.loads((root / f"manifests/{names[-1]}").read_text()))
            if names
            else None
        )

    def publish(self, root: SharedPath) -> None:
        """Commit this manifest. Fails if another writer has already committed this version."""
        (root / f"manifests/{self.number:012d}.json").publish_text(
            json.dumps(asdict(self))
        )

    def read(
        self, spark: SparkSession, root: SharedPath, layers: Iterable[str]
    ) -> DataFrame:
        reader = spark.read.schema(self.schema)
        layer_dfs = [reader.parquet(f"{root}/data/{name}") for name in layers]
        if len(layer_dfs) > 1:
            return self.fold(layer_dfs)
        return layer_dfs[0] if layer_dfs else create_literal_df(spark, [], self.schema)

    def fold(self, layer_dfs: list[DataFrame]) -> DataFrame:
        """Aggregate the layers to one row per key. Columns not in `totals` form the key."""
        indexed_dfs = (
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(layer_dfs)
        )
        keys = [name for name in layer_dfs[0].columns if name not in self.totals]
        aggregates = (F.expr(expr).alias(name) for name, expr in self.totals.items())
        union_df = reduce(DataFrame.unionByName, indexed_dfs)
        return union_df.groupBy(keys).agg(*aggregates).select(layer_dfs[0].columns)


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a `VersionedTable`. Safe during concurrent writes."""
    root = SharedPath(spark, path)
    manifest = _Manifest.latest(root)
    if manifest is None:
        raise FileNotFoundError(f"no finished version of a table in {path}")
    return manifest.read(spark, root, manifest.layers)


class VersionedTable:
    """A merge-on-read table that appends one layer per batch, so merge cost scales with batch size.

    `aggregates` maps each non-key column to the SQL aggregate that readers use to merge layers.
    Each aggregate must also be valid over its own partial results. A new layer becomes visible only
    once a versioned manifest references it, so an interrupted merge has no effect. Only one writer
    is supported at a time.

    Layers of similar size are compacted, which keeps the layer count logarithmic. The writer
    deletes superseded layers that it wrote itself, but waits until the next compaction so that
    active readers can finish. Use `list_superseded_folders` to find those left by earlier runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, aggregates: Mapping[str, str]
    ):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._current = _Manifest.latest(self._root) or _Manifest(schema, aggregates)
        self._written: dict[str, OwnFolder] = {}

    def read(self) -> DataFrame:
        return self._current.read(self._spark, self._root, self._current.layers)

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge `changes_df` into the table, evaluating it only once.

        A batch with the same `batch_id` as the last merged one is skipped, making stream replays
        idempotent. The skipped batch is still evaluated because the stream's state depends on it.
        """
        current = self._current
        if batch_id == current.batch_id:
            changes_df.write.format("noop").mode("append").save()
            return
        if batch_id is not None and batch_id < current.batch_id:
            raise ValueError(
                f"{self._root} is ahead of batch {batch_id}; was a checkpoint lost?"
            )
        layers = current.layers | self._write(current.fold([changes_df]))
        if to_compact := _select_layers_to_compact(layers):
            compacted = self._write(current.read(self._spark, self._root, to_compact))
            layers = {
                name: size for name, size in layers.items() if name not in to_compact
            } | compacted
        last_batch_id = current.batch_id if batch_id is None else batch_id
        next_manifest = replace(
            current, number=current.number + 1, batch_id=last_batch_id, layers=layers
        )
        next_manifest.publish(self._root)
        self._current = next_manifest
        if to_compact:
            for name in self._written.keys() - layers.keys() - current.layers.keys():
                self._written.pop(name).discard()

    def _write(self, df: DataFrame) -> dict[str, int]:
        folder = OwnFolder(self._root / "data", "layer")
        self._written[folder.name] = folder
        df.write.mode("append").parquet(str(folder))
        return {folder.name: folder.size()}


def _select_layers_to_compact(layers: dict[str, int]) -> list[str]:
    sizes = list(layers.values())
    for index, size in enumerate(sizes):
        if sum(sizes[index + 1 :]) > COMPACTION_RATIO * size:
            return list(layers)[index:]
    return []


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List data folders the latest manifest does not reference. Call only with no active writer."""
    root = SharedPath(spark, path)
    manifest = _Manifest.latest(root)
    active_layers = manifest.layers if manifest else {}
    return [
        f"{root}/data/{name}"
        for name in (root / "data").names()
        if name not in active_layers
    ]
