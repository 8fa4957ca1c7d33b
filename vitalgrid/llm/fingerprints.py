"""Weighted SimHash fingerprints and near-duplicate search by Hamming distance.

If the 64 bits are split into b blocks, fingerprints that differ in at most r bits match on at least
b - r blocks. There is one table per choice of b - r blocks, permuted to the front as its sort key
(Manku, Jain and Das Sarma, 2007). Masking out the other blocks gives the same bucket order.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm import batches, hamming
from vitalgrid.llm.documents import text_or_empty
from vitalgrid.sources.workspace import materialize

_MAX_KEY_BLOCKS = 4


def fingerprint(text: Column, shingle_words: int = 2) -> Column:
    """Compute a 64-bit SimHash, so similar texts share most bits. Text with no words hashes to 0.

    Terms are lowercase shingles of `shingle_words` words. Each distinct term adds its weight to the
    bits set in its hash and subtracts it from the others. The weight is the bit length of the term
    frequency, so a fingerprint depends only on its own text.
    """

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        hashes, counts = batches.shingle_hashes(pc.utf8_lower(texts), shingle_words)
        term_counts = (
            np.unique(doc_hashes, return_counts=True)
            for doc_hashes in batches.runs(hashes, counts)
        )
        simhashes = (
            hamming.vote(terms, np.frexp(frequencies)[1])
            for terms, frequencies in term_counts
        )
        return pa.array(simhashes, pa.int64())

    return batches.map_texts(compute_simhashes, text, "long")


def bit_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / hamming.BITS


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = 2, radius: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `n_near`, the count of other rows within `radius` bits.

    Null and empty texts have fingerprint 0. Ids are passed through and may be null or duplicated;
    duplicate rows count toward each other's `n_near`. Other columns are ignored. Texts are never
    truncated, and empty input produces an empty result.
    """
    fingerprints_df = docs.select(
        "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    )
    return with_near_counts(materialize(fingerprints_df), radius)


def with_near_counts(fingerprints_df: DataFrame, radius: int = 3) -> DataFrame:
    """Add `n_near`, the count of other rows within `radius` bits, to a materialized DataFrame."""
    counts_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    )
    near_counts_df = _search_near_pairs(
        counts_df, radius, _count_near_rows, "fingerprint long, rows long"
    )
    totals_df = (
        counts_df.union(near_counts_df)
        .groupBy("fingerprint")
        .agg((F.sum("rows") - 1).alias("n_near"))
    )
    base_df = fingerprints_df.drop("n_near")
    return base_df.join(materialize(totals_df), "fingerprint").select(
        base_df["*"], "n_near"
    )


def find_near_fingerprint_pairs(
    fingerprints_df: DataFrame, radius: int = 3
) -> DataFrame:
    """Return each pair of distinct fingerprints within `radius` bits once, as (low, high, bits)."""
    distinct_df = materialize(fingerprints_df.select("fingerprint").dropna().distinct())
    pairs_df = _search_near_pairs(
        distinct_df, radius, _ordered_pairs, "low long, high long"
    )
    return pairs_df.withColumn("bits", F.expr("bit_count(low ^ high)"))


def choose_table_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return the table key masks with the lowest estimated search cost for this dataset size."""
    hamming.validate_radius(radius)
    candidates = (
        [
            sum(key_blocks)
            for key_blocks in combinations(
                hamming.segment_masks(radius + num_key_blocks), num_key_blocks
            )
        ]
        for num_key_blocks in range(1, _MAX_KEY_BLOCKS + 1)
    )
    return min(
        candidates,
        key=lambda masks: hamming.estimate_search_cost(masks, num_fingerprints),
    )


def _search_near_pairs(
    distinct_df: DataFrame, radius: int, summarize: hamming.PairSummarizer, schema: str
) -> DataFrame:
    masks = choose_table_masks(radius, distinct_df.count())
    pair_filter = partial(_is_first_collision, np.array(masks, np.uint64), radius)
    return hamming.compare_in_buckets(
        distinct_df, masks, pair_filter, summarize, schema
    )


def _is_first_collision(
    masks: np.ndarray, radius: int, tables: np.ndarray, differences: np.ndarray
) -> np.ndarray:
    """Return indices of close pairs, deduplicated by keeping only the first table they collide in."""
    close_indices = np.flatnonzero(np.bitwise_count(differences) <= radius)
    first_table = (differences[close_indices, None] & masks == 0).argmax(axis=1)
    return close_indices[first_table == tables[close_indices]]


def _count_near_rows(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    row_counts = batch["rows"].to_numpy()
    near_counts = np.zeros(len(batch), np.int64)
    np.add.at(near_counts, left, row_counts[right])
    np.add.at(near_counts, right, row_counts[left])
    return pa.record_batch(
        {"fingerprint": batch["fingerprint"], "rows": near_counts}
    ).filter(near_counts > 0)


def _ordered_pairs(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    low, high = np.sort(
        batch["fingerprint"].to_numpy()[np.stack([left, right])], axis=0
    )
    return pa.record_batch({"low": low, "high": high})
