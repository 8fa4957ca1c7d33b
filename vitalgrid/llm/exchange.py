"""Exchange clustering for class-based bigram models (Kneser and Ney, 1993).

Items are numbered by descending frequency. Each item in turn is reassigned to the class that
maximizes the corpus likelihood. Bigram counts stay in a distributed table; only the class
assignments and the small class-by-class count table are sent between driver and tasks. Counts are
aggregated in blocks of items, so the shuffled row count per task does not grow with the vocabulary.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array
from vitalgrid.llm.batches import run_offsets
from vitalgrid.sources.workspace import materialize

# Each row concatenates the contexts of some items from one block. `sizes` holds their lengths.
CONTEXTS_SCHEMA = (
    "block long, items array<long>, sizes binary, neighbors binary, counts binary"
)
NUM_BLOCKS = 2**11

# Frequently adjacent items would oscillate between classes if always updated simultaneously. After
# each pass, the highest-gain items (this many per class) are therefore refined sequentially.
SEQUENTIAL_ITEMS_PER_CLASS = 8
_TASKS_PER_MERGE = 256
_ENTRIES_PER_BATCH = 2**20
_ENTRIES_PER_STORED_ROW = 2**10
_COLUMNS = ("block", "items", "sizes", "neighbors", "counts")

# Sorted keys and their counts. Key layout, from high to low bits: block, position, neighbor.
Entries = tuple[np.ndarray, np.ndarray]
_POSITION_BITS = 20
_NEIGHBOR_BITS = 32


class Context(NamedTuple):
    """An item's neighbor counts. Neighbor n is encoded as 2n if it follows, 2n + 1 if it precedes."""

    item: int
    neighbors: np.ndarray
    counts: np.ndarray


def count_contexts(
    left_ids: np.ndarray, right_ids: np.ndarray, num_items: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate one task's bigrams into `CONTEXTS_SCHEMA` rows."""
    base_keys = _item_base_keys(np.arange(num_items))
    keys = np.empty(2 * len(left_ids), np.int64)
    np.add(base_keys[left_ids], 2 * right_ids, out=keys[: len(left_ids)])
    np.add(base_keys[right_ids], 2 * left_ids + 1, out=keys[len(left_ids) :])
    keys.sort()
    blocks = np.split(keys, np.searchsorted(keys, base_keys[1:NUM_BLOCKS]))
    return _pack(_runs(block) for block in blocks if len(block))


def merge_contexts(partial_df: DataFrame) -> DataFrame:
    """Merge partial counts into one context per item, in two salted stages to bound block fan-in."""

    def sum_entries(parts: Iterable[Entries]) -> Entries:
        pending = []
        num_entries = 0
        buffer_limit = _ENTRIES_PER_BATCH
        for keys, counts in parts:
            pending.append((keys, counts))
            if (num_entries := num_entries + len(keys)) > buffer_limit:
                pending, num_entries = [_sum_by_key(pending)], 0
                buffer_limit = max(buffer_limit, len(pending[0][0]))
        return _sum_by_key(pending)

    def split_at_item_boundaries(
        keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[Entries]:
        starts = run_offsets(_runs(keys >> _NEIGHBOR_BITS)[1])
        split_points = starts[1:][np.diff(starts // _ENTRIES_PER_STORED_ROW) > 0]
        return zip(
            np.split(keys, split_points), np.split(counts, split_points), strict=True
        )

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for _, rows in groupby(_decode(batches), lambda row: row[0]):
            parts = (
                (np.repeat(_item_base_keys(items), sizes) + neighbors, counts)
                for _, items, sizes, neighbors, counts in rows
            )
            yield from split_at_item_boundaries(*sum_entries(parts))

    def merge_by(df: DataFrame, *keys: str) -> DataFrame:
        sorted_df = df.repartition(*keys).sortWithinPartitions("block")
        return sorted_df.mapInArrow(
            lambda batches: _pack(aggregate_blocks(batches)), CONTEXTS_SCHEMA
        )

    salted_df = partial_df.withColumn(
        "salt", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )
    return materialize(merge_by(merge_by(salted_df, "block", "salt"), "block"))


def cluster(
    contexts_df: DataFrame, num_items: int, num_classes: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's class and the class-to-class bigram counts.

    The most frequent items are assigned first. Each pass then finds every item's best move in
    parallel and applies them all at once. Stops when a pass gains at most `tolerance` nats per token.
    """
    max_sequential = min(num_items, SEQUENTIAL_ITEMS_PER_CLASS * num_classes)

    def refine_sequentially(
        assigned: np.ndarray, item_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        table = _build_class_table(contexts_df, assigned, num_classes)
        has_requested_item = F.arrays_overlap(
            literal_array(item_ids.tolist(), "long"), "items"
        )
        collected = _unpack(
            contexts_df.filter(has_requested_item).toArrow().to_batches()
        )
        contexts = sorted(
            (ctx for ctx in collected if ctx.item in item_ids), key=lambda ctx: ctx.item
        )
        exchange_until_converged(contexts, assigned, table, tolerance * table.sum())
        return assigned, table

    def run_exchange_pass(
        assigned: np.ndarray, table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        moved_items, target_classes = _propose_moves(contexts_df, assigned, table)
        updated = assigned % num_classes
        updated[moved_items] = target_classes
        return refine_sequentially(updated, moved_items[:max_sequential])

    initial = np.where(
        np.arange(num_items) < max_sequential,
        np.arange(num_items) % num_classes,
        num_classes,
    )
    initial = initial.astype(np.min_scalar_type(2 * num_classes + 1))
    best = run_exchange_pass(*refine_sequentially(initial, np.arange(max_sequential)))
    gain = np.inf
    while gain > tolerance * best[1].sum():
        candidate = run_exchange_pass(*best)
        gain = log_likelihood(candidate[1]) - log_likelihood(best[1])
        best = candidate if gain > 0 else best
    assigned, table = best
    return assigned, table[:num_classes, :num_classes]


def log_likelihood(table: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood."""
    return _x_log_x(table).sum() - 2 * _x_log_x(table.sum(axis=1)).sum()


def exchange_until_converged(
    contexts: list[Context], assigned: np.ndarray, table: np.ndarray, min_gain: float
) -> None:
    """Reassign the items sequentially, in place, until a sweep gains at most `min_gain`."""
    sweep_gain = np.inf
    while sweep_gain > min_gain:
        sweep_gain = 0.0
        for ctx in contexts:
            assigned[ctx.item], gain, table[:] = _find_best_move(ctx, assigned, table)
            sweep_gain += gain


def _find_best_move(
    ctx: Context, assigned: np.ndarray, table: np.ndarray
) -> tuple[int, float, np.ndarray]:
    """Return an item's best class, gain and updated table. The last class holds unassigned items."""
    current_class = assigned[ctx.item]
    outgoing, incoming = _count_neighbors_by_class(ctx, assigned, len(table))
    self_loops = ctx.counts[ctx.neighbors == 2 * ctx.item].sum()
    frequency = outgoing.sum()
    outgoing[current_class] -= self_loops
    incoming[current_class] -= self_loops

    def update_counts(counts: np.ndarray, class_id: int, sign: int) -> np.ndarray:
        counts[class_id] += sign * outgoing
        counts[:, class_id] += sign * incoming
        counts[class_id, class_id] += sign * self_loops
        return counts

    without_item = update_counts(table.copy(), current_class, -1)
    within_class = without_item.diagonal()
    gains = (
        _x_log_x_delta(without_item[:, outgoing > 0], outgoing[outgoing > 0]).sum(
            axis=1
        )
        + _x_log_x_delta(without_item[incoming > 0], incoming[incoming > 0, None]).sum(
            axis=0
        )
        + _x_log_x_delta(within_class, outgoing + incoming + self_loops)
        - _x_log_x_delta(within_class, outgoing)
        - _x_log_x_delta(within_class, incoming)
        - 2 * _x_log_x_delta(without_item.sum(axis=1) + incoming, frequency)
    )
    best_class = gains[:-1].argmax()
    return (
        best_class,
        gains[best_class] - gains[current_class],
        update_counts(without_item, best_class, 1),
    )


def _propose_moves(
    contexts_df: DataFrame, assigned: np.ndarray, table: np.ndarray
) -> list[np.ndarray]:
    """Evaluate each move independently. Return items and their new classes, by descending gain."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = (
            (ctx.item, *_find_best_move(ctx, assigned, table)[:2])
            for ctx in _unpack(batches)
        )
        if changes := [move for move in moves if move[1] != assigned[move[0]]]:
            columns = map(pa.array, zip(*changes, strict=True))
            yield pa.record_batch(list(columns), ["item", "target", "gain"])

    moves = contexts_df.mapInArrow(
        propose, "item long, target long, gain double"
    ).toArrow()
    sorted_moves = moves.sort_by([("gain", "descending"), ("item", "ascending")])
    return [sorted_moves[name].to_numpy() for name in ("item", "target")]


def _build_class_table(
    contexts_df: DataFrame, assigned: np.ndarray, num_classes: int
) -> np.ndarray:
    table = np.zeros((num_classes + 1, num_classes + 1))
    count_partition = partial(_build_partial_table, assigned, len(table))
    partial_df = contexts_df.mapInArrow(count_partition, "cell long, n double")
    totals = partial_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return table


def _build_partial_table(
    assigned: np.ndarray, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table = np.zeros((size, size))
    for ctx in _unpack(batches):
        table[assigned[ctx.item]] += _count_neighbors_by_class(ctx, assigned, size)[0]
    cells = np.flatnonzero(table)
    yield pa.record_batch({"cell": cells, "n": table.flat[cells]})


def _count_neighbors_by_class(
    ctx: Context, assigned: np.ndarray, size: int
) -> np.ndarray:
    """Count how often each class follows the item (row 0) and precedes it (row 1)."""
    encoded_classes = 2 * assigned[ctx.neighbors >> 1] + (ctx.neighbors & 1)
    return np.bincount(encoded_classes, ctx.counts, 2 * size).reshape(size, 2).T


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _item_base_keys(items: np.ndarray) -> np.ndarray:
    """Return each item's base key. Blocks are assigned round-robin to spread out frequent items."""
    position, block = np.divmod(items, NUM_BLOCKS)
    return (block << _POSITION_BITS | position) << _NEIGHBOR_BITS


def _runs(sorted_values: np.ndarray) -> Entries:
    """Run-length encode a sorted array into its distinct values and their counts."""
    bounds = np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    )
    return sorted_values[bounds[:-1]], bounds[1:] - bounds[:-1]


def _sum_by_key(parts: list[Entries]) -> Entries:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, run_lengths = _runs(keys[order])
    return keys, np.add.reduceat(counts[order], run_offsets(run_lengths))


def _pack(rows: Iterable[Entries]) -> Iterator[pa.RecordBatch]:
    """Serialize rows, with neighbors as int32 and counts as the smallest dtype that fits the row."""
    records, num_entries = [], 0
    for keys, counts in rows:
        item_keys, sizes = _runs(keys >> _NEIGHBOR_BITS)
        block, position = np.divmod(item_keys, 2**_POSITION_BITS)
        compact_counts = counts.astype(f"<u{np.min_scalar_type(counts.max()).itemsize}")
        arrays = sizes.astype("<i4"), keys.astype("<i4"), compact_counts
        values = (
            block[0],
            position * NUM_BLOCKS + block,
            *(array.tobytes() for array in arrays),
        )
        records.append(dict(zip(_COLUMNS, values, strict=True)))
        if (num_entries := num_entries + len(counts)) > _ENTRIES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(records)
            records, num_entries = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield `CONTEXTS_SCHEMA` rows with the list and binary columns decoded to NumPy arrays."""
    for batch in batches:
        flat_items = batch["items"].flatten().to_numpy()
        offset = 0
        columns = (batch[name].to_pylist() for name in _COLUMNS if name != "items")
        for block, sizes, neighbors, counts in zip(*columns, strict=True):
            sizes = np.frombuffer(sizes, "<i4")
            neighbors = np.frombuffer(neighbors, "<i4")
            compact_counts = np.frombuffer(counts, f"<u{len(counts) // len(neighbors)}")
            items = flat_items[offset : offset + len(sizes)]
            offset = offset + len(sizes)
            yield block, items, sizes, neighbors, compact_counts.astype(np.int64)


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[Context]:
    for _, items, sizes, neighbors, counts in _decode(batches):
        start = 0
        for item, size in zip(items.tolist(), sizes.tolist(), strict=True):
            yield Context(
                item, neighbors[start : start + size], counts[start : start + size]
            )
            start += size
