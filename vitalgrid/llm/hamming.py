"""Bucket 64-bit fingerprints by selected bits for Hamming distance search.

A search defines several tables, each with a bit mask. Fingerprints that are equal under a table's
mask share a bucket and are compared only within it. Large buckets are hashed into slices, and each
pair of slices is compared in its own cell, which bounds the rows per task without missing any pair.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array
from vitalgrid.operators.joins import broadcast_if_small
from vitalgrid.sources.workspace import materialize

BITS = 64
MAX_RADIUS = 15
SLICE_ROWS = 512

# Approximate cost of shuffling one row, measured in comparisons within a task.
_COMPARISONS_PER_ROW = 100
_BYTE_HISTOGRAM_OFFSETS = 256 * np.arange(8)
_SIGNED_BITS = 2.0 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1
_CELL_KEYS = ["table", "key", "low_slice", "high_slice"]

# Takes the table indices and XORed fingerprints of candidate pairs. Selects the close pairs.
PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Takes a batch and the left and right row indices of its close pairs. Returns the output batch.
PairSummarizer = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


def vote(hashes: np.ndarray, weights: np.ndarray | None = None) -> int:
    """Return the weighted bitwise majority of `hashes` as a signed integer, as stored by Spark.

    Building a histogram per byte first takes an eighth of the work of counting every bit.
    """
    bin_indices = (
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_HISTOGRAM_OFFSETS
    )
    histogram = np.bincount(
        bin_indices.ravel(), None if weights is None else weights.repeat(8), 8 * 256
    )
    bit_scores = histogram.reshape(8, 256) @ _SIGNED_BITS
    return np.packbits(bit_scores > 0, bitorder="little").view("<i8").item()


def to_hex(fingerprint: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def segment_masks(num_segments: int) -> list[int]:
    """Return masks that split the 64 bits into contiguous segments of nearly equal width."""
    bounds = (BITS * i // num_segments for i in range(num_segments + 1))
    return [(1 << high) - (1 << low) for low, high in pairwise(bounds)]


def validate_radius(radius: int) -> None:
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the bit distance must lie between 0 and {MAX_RADIUS}")


def estimate_search_cost(masks: Sequence[int], num_fingerprints: int) -> float:
    """Estimate the cost per fingerprint. Larger datasets favor more tables with wider keys."""
    return sum(
        _COMPARISONS_PER_ROW + num_fingerprints / 2 ** mask.bit_count()
        for mask in masks
    )


def compare_in_buckets(
    rows: DataFrame,
    masks: Sequence[int],
    pair_filter: PairFilter,
    summarize: PairSummarizer,
    schema: str,
) -> DataFrame:
    """Filter the candidate pairs in each bucket and apply `summarize` to the close ones.

    `rows` must be materialized, with one row per distinct `fingerprint`. Pairs are never shuffled.
    """
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    keyed_df = rows.select(
        "*", F.posexplode(literal_array(signed_masks, "long")).alias("table", "key")
    )
    keyed_df = keyed_df.withColumn("key", F.col("key").bitwiseAND(F.col("fingerprint")))
    slice_counts_df = keyed_df.groupBy("table", "key").agg(
        F.ceil(F.count("*") / SLICE_ROWS).alias("slices")
    )
    large_buckets_df = broadcast_if_small(
        materialize(slice_counts_df.filter("slices > 1"))
    )
    sliced_df = keyed_df.join(large_buckets_df, ["table", "key"], "left").fillna(
        {"slices": 1}
    )
    cells_df = sliced_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), slices) AS slice",
        "explode(sequence(0, slices - 1)) AS partner",
    ).selectExpr(
        "* EXCEPT (slices, partner)",
        "least(slice, partner) AS low_slice",
        "greatest(slice, partner) AS high_slice",
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_cells(batches):
            yield summarize(batch, *_find_close_pairs(batch, pair_filter))

    return (
        cells_df.repartition(*_CELL_KEYS)
        .sortWithinPartitions(_CELL_KEYS)
        .mapInArrow(compare_partition, schema)
    )


def _cell_starts(batch: pa.RecordBatch) -> np.ndarray:
    key_changes = [np.diff(batch[name].to_numpy()) != 0 for name in _CELL_KEYS]
    return np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of whole cells, buffering each last cell in case the next batch continues it."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_cell_start = _cell_starts(combined)[-1]
        if last_cell_start:
            yield combined[:last_cell_start]
        pending = [combined[last_cell_start:]]
    yield from pending


def _find_close_pairs(batch: pa.RecordBatch, pair_filter: PairFilter) -> np.ndarray:
    """Return the row indices of close pairs, comparing rows within a cell at increasing offsets."""
    fingerprints, tables, slice_ids = (
        batch[name].to_numpy() for name in ("fingerprint", "table", "slice")
    )
    is_single_slice = batch["low_slice"].to_numpy() == batch["high_slice"].to_numpy()
    bounds = np.append(_cell_starts(batch), len(batch))
    cell_end = np.repeat(bounds[1:], np.diff(bounds))
    active, pairs = np.arange(len(batch)), []
    for offset in count(1):
        active = active[active + offset < cell_end[active]]
        left = active[
            is_single_slice[active] | (slice_ids[active] != slice_ids[active + offset])
        ]
        left = left[
            pair_filter(
                tables[left],
                (fingerprints[left] ^ fingerprints[left + offset]).view("u8"),
            )
        ]
        pairs.append(np.stack([left, left + offset]))
        if not len(active):
            return np.concatenate(pairs, axis=1)
