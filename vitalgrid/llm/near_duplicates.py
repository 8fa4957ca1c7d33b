"""Group near-duplicate documents using SimHash and the pigeonring principle.

Fingerprints are split into segments arranged in a ring. If two fingerprints differ in at most r
bits over m segments, there is a start position from which every chain of l consecutive segments
differs in at most l * r / m bits (Qin and Xiao, "Pigeonring", 2018). The first segments of that
chain form the bucket keys, and the rest prune each bucket's candidate pairs before the full
Hamming distance is computed.
"""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm import batches, hamming
from vitalgrid.llm.documents import unwrap_rows, wrap_rows
from vitalgrid.llm.groups import with_min_rank
from vitalgrid.operators.graphs import connected_components
from vitalgrid.sources.workspace import materialize

_MAX_KEYED_CHAIN_LENGTH = 8


class RingIndex(NamedTuple):
    """Key mask and chain prefix masks for each hash table, plus the bit budget per chain length."""

    keys: list[int]
    chains: list[list[int]]
    budgets: list[int]


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint whose bits are those set in more than half the shingle hashes.

    ASCII letters are lowercased, and repeated shingles count once per occurrence. A text with no
    words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, counts = batches.shingle_hashes(pc.ascii_lower(texts), shingle_words)
        return pa.array(map(hamming.vote, batches.runs(hashes, counts)), pa.int64())

    return batches.map_texts(compute_fingerprints, text, "long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return doc_id, hex fingerprint, component_id and is_first for each row of `docs`.

    Two documents are linked if their fingerprints differ in at most `max_bits` bits. The search is
    exact, so no link is missed. `component_id` is the smallest id in the connected component, and
    `is_first` marks the document with that id.

    Null and empty texts have fingerprint 0, so they form one group. Null ids sort last, so
    `component_id` is null only if every id in the group is null. Duplicate rows get the same
    result. Texts are never truncated, and empty input gives an empty result.
    """
    members_df = with_min_rank(
        _assign_components(docs, shingle_words, max_bits), ["root"], F.col("document")
    )
    return members_df.select(
        "document.doc_id",
        hamming.to_hex("fingerprint").alias("fingerprint"),
        F.col("earliest.doc_id").alias("component_id"),
        (F.col("document") == F.col("earliest")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep the first document of each group, unchanged. Duplicates of its row are dropped too."""
    members_df = _assign_components(docs, shingle_words, max_bits)
    first_docs_df = members_df.groupBy("root").agg(F.min("document").alias("document"))
    distinct_df = wrap_rows(docs).drop("text").dropDuplicates(["document"])
    return unwrap_rows(distinct_df.join(first_docs_df, "document", "left_semi"))


def build_ring_index(
    max_bits: int, n_segments: int, key_chain_length: int
) -> RingIndex:
    """Build the hash tables for a ring of `n_segments`, keyed on chains of `key_chain_length`.

    There is one table per start position and per allocation of the chain's bit budget to distinct
    segments. Segments with no allocated bits are equal in both fingerprints and form the key.
    """
    budgets = [length * max_bits // n_segments for length in range(1, n_segments + 1)]
    allocations = [
        positions
        for positions in combinations(
            range(key_chain_length), budgets[key_chain_length - 1]
        )
        if all(
            bits_used <= budgets[position]
            for bits_used, position in enumerate(positions, 1)
        )
    ]
    masks = hamming.segment_masks(n_segments)
    ring = RingIndex([], [], budgets)
    for start in range(n_segments):
        chain = masks[start:] + masks[:start]
        for positions in allocations:
            ring.keys.append(
                sum(chain[:key_chain_length])
                - sum(chain[position] for position in positions)
            )
            ring.chains.append(list(accumulate(chain)))
    return ring


def choose_ring_index(max_bits: int, n_fingerprints: int) -> RingIndex:
    """Return the index with the lowest estimated search cost. All candidates find the same pairs."""
    hamming.validate_radius(max_bits)
    candidates = (
        build_ring_index(max_bits, n_segments, key_chain_length)
        for n_segments in (max_bits + 1, 2 * max_bits + 1)
        for key_chain_length in range(1, min(n_segments, _MAX_KEYED_CHAIN_LENGTH) + 1)
    )
    return min(
        candidates,
        key=lambda ring: hamming.estimate_search_cost(ring.keys, n_fingerprints),
    )


def find_fingerprint_components(distinct_df: DataFrame, ring: RingIndex) -> DataFrame:
    """Return the component `root` of each `fingerprint` that is connected to a smaller one."""
    candidate_filter = partial(
        _within_budgets, np.array(ring.chains, np.uint64).T, ring.budgets
    )
    edges_df = hamming.compare_in_buckets(
        distinct_df,
        ring.keys,
        candidate_filter,
        _spanning_forest,
        "node long, other long",
    )
    return connected_components(edges_df, []).withColumnRenamed("node", "fingerprint")


def _assign_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's document, fingerprint and root. Only distinct fingerprints are searched."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(wrap_rows(docs).select("document", fingerprint))
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    roots_df = find_fingerprint_components(
        distinct_df, choose_ring_index(max_bits, distinct_df.count())
    )
    joined_df = fingerprints_df.join(roots_df, "fingerprint", "left")
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _within_budgets(
    chains: np.ndarray,
    budgets: Sequence[int],
    tables: np.ndarray,
    differences: np.ndarray,
) -> np.ndarray:
    """Return the indices of candidates that stay within the bit budget at every chain length.

    The last chain covers all 64 bits, so it checks the full Hamming distance.
    """
    candidates = np.arange(len(tables))
    for masks, budget in zip(chains, budgets, strict=True):
        candidates = candidates[
            np.bitwise_count(differences[candidates] & masks[tables[candidates]])
            <= budget
        ]
    return candidates


def _spanning_forest(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce the batch's matching pairs to at most one edge per fingerprint, keeping connectivity."""
    nodes, node_index = np.unique(batch["fingerprint"].to_numpy(), return_inverse=True)
    root = np.arange(len(nodes))
    left = node_index[left]
    right = node_index[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    has_parent = nodes[root] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "other": nodes[root][has_parent]}
    )
