import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
    table,
    words_of,
)
from vitalgrid.llm import hamming
from vitalgrid.llm.fingerprints import (
    choose_table_masks,
    fingerprint_documents,
    find_near_fingerprint_pairs,
)
from vitalgrid.llm.near_duplicates import (
    choose_ring_index,
    drop_near_duplicates,
    group_near_duplicates,
    build_ring_index,
    find_fingerprint_components,
)


def make_shingles(words, size):
    starts = range(max(len(words) - size + 1, bool(words)))
    return [" ".join(words[start : start + size]) for start in starts]


def majority_vote_bits(weights: dict[str, int]) -> int:
    hashes = np.array([xxhash.xxh64_intdigest(term, 42) for term in weights], np.uint64)
    votes = np.array(list(weights.values()), np.int64)
    set_bit_votes = [
        votes[hashes >> np.uint64(bit) & np.uint64(1) == 1].sum() for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * set_bit_votes[bit] > votes.sum())


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(fingerprints, radius):
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if distance(left, right) <= radius and right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def make_near_duplicate_chains():
    """Build chains of documents in which each text differs from the previous one by one word."""
    documents = []
    for chain_id in range(6):
        words = generate_text(250, chain_id).split()
        for step in range(12):
            words[step * 20] = f"Edit{step}"
            documents.append((100 * chain_id + step * 5 % 12, " ".join(words)))
    return documents


@pytest.fixture
def crowd(spark, monkeypatch):
    """Yield fingerprints clustered around two centers, as a list and a DataFrame.

    Slice and batch sizes are reduced so that buckets span multiple slices and Arrow batches.
    """
    monkeypatch.setattr(hamming, "SLICE_ROWS", 16)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(1)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        for _ in range(300)
    )
    fingerprints = sorted(
        {(rng.choice([0, 0x9E3779B97F4A7C15]) ^ mask) - 2**63 for mask in flip_masks}
    )
    yield fingerprints, spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_components_match_brute_force_comparison(spark):
    documents = (
        make_edge_case_documents()
        + make_near_duplicate_chains()
        + [(700, "a b c d e"), (701, "A  b\nc d E")]
    )
    fingerprints = [
        majority_vote_bits(Counter(make_shingles(words_of(lower_ascii(t)), 4)))
        for _, t in documents
    ]
    components = reference_connected_components(fingerprints, 4)
    ids = [doc_id for doc_id, _ in documents]

    def get_min_doc_id(fingerprint):
        member_ids = (
            i
            for i, fp in zip(ids, fingerprints, strict=True)
            if fp in components[fingerprint]
        )
        return min((i for i in member_ids if i is not None), default=None)

    expected = Counter(
        (i, f"{fp:016x}", get_min_doc_id(fp))
        for i, fp in zip(ids, fingerprints, strict=True)
    )
    grouped_df = group_near_duplicates(table(spark, documents))
    assert (
        collect_row_counts(grouped_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
    assert any(distance(fp, other) > 4 for fp in components for other in components[fp])


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(900, 1)
    other_text = generate_text(900, 2)
    docs_df = table(
        spark,
        [(None, text), (7, text + " x"), (8, text), (3, other_text), (3, other_text)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(7, text + " x"), (3, other_text)]
    )


@pytest.mark.parametrize(("segments", "keyed"), [(5, 1), (9, 4)])
def test_components_are_complete_with_skewed_buckets(crowd, segments, keyed):
    fingerprints, fingerprints_df = crowd
    roots_df = find_fingerprint_components(
        fingerprints_df, build_ring_index(4, segments, keyed)
    )
    expected = {
        fp: min(component)
        for fp, component in reference_connected_components(fingerprints, 4).items()
        if fp > min(component)
    }
    assert (
        dict(roots_df.collect()) == expected
        and 50 < len(expected) < len(fingerprints) - 50
    )


@given(st.integers(0, 6), st.sampled_from([10**3, 10**7, 10**9, 10**11]), st.data())
def test_every_pair_within_radius_is_a_candidate_in_some_table(radius, size, data):
    diff_mask = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=radius))
    )
    ring_index = choose_ring_index(radius, size)
    assert any(
        diff_mask & key == 0
        and np.less_equal(
            [(diff_mask & chain).bit_count() for chain in chains], ring_index.budgets
        ).all()
        for key, chains in zip(ring_index.keys, ring_index.chains, strict=True)
    )
    assert any(diff_mask & mask == 0 for mask in choose_table_masks(radius, size))


def test_key_width_scales_with_corpus_size():
    assert min(key.bit_count() for key in choose_ring_index(4, 10**11).keys) >= 35
    assert min(mask.bit_count() for mask in choose_table_masks(3, 10**11)) >= 31


def test_block_tables_find_each_near_pair_exactly_once(crowd):
    fingerprints, fingerprints_df = crowd
    pairs = (
        (low, high, distance(low, high)) for low, high in combinations(fingerprints, 2)
    )
    expected = Counter(pair for pair in pairs if pair[2] <= 4)
    assert (
        collect_row_counts(
            find_near_fingerprint_pairs(fingerprints_df, 4), "low", "high", "bits"
        )
        == expected
    )


def test_weighted_fingerprints_and_neighbor_counts_match_reference(spark):
    documents = [
        (i, t and t.replace("İ", "")) for i, t in make_edge_case_documents()
    ] + make_near_duplicate_chains()
    shingle_counts = [
        Counter(make_shingles(words_of((text or "").lower()), 2))
        for _, text in documents
    ]
    fingerprints = [
        majority_vote_bits({term: n.bit_length() for term, n in counts.items()})
        for counts in shingle_counts
    ]
    expected = Counter(
        (
            doc_id,
            fp - (fp >> 63 << 64),
            sum(distance(fp, other) <= 3 for other in fingerprints) - 1,
        )
        for (doc_id, _), fp in zip(documents, fingerprints, strict=True)
    )
    result_df = fingerprint_documents(table(spark, documents))
    assert collect_row_counts(result_df, "doc_id", "fingerprint", "n_near") == expected


def test_empty_input(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
    assert fingerprint_documents(table(spark, [])).collect() == []
