import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
    table,
)
from vitalgrid.llm import tokens
from vitalgrid.llm.configurations import solve_knapsack, plan_sequences
from vitalgrid.llm.jobs import resolve_tokenizer_path
from vitalgrid.llm.packing import assemble_sequences, pack_documents, pack_pieces


def make_histogram(counts: dict[int, int], capacity: int) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**10)))
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = Counter()
    for lengths, copies in plan_sequences(make_histogram(counts, 40)).items():
        assert 0 < sum(lengths) <= 40 and copies > 0
        for length in lengths:
            assigned_counts[length] += copies
    assert assigned_counts == counts


@given(st.lists(st.integers(0, 50), min_size=1, max_size=30))
def test_knapsack_matches_reference_recurrence(values):
    best = [0]
    for capacity in range(1, len(values) + 1):
        best.append(
            max(
                best[capacity - size] + values[size - 1]
                for size in range(1, capacity + 1)
            )
        )
    assert solve_knapsack(np.array([0.0, *values])).tolist() == best


def test_plan_beats_greedy_packing_on_greedy_worst_case():
    """Best-fit decreasing needs 11,000 sequences for this input."""
    counts = {2059: 6000, 1045: 6000, 1035: 6000, 994: 12000}
    assert sum(plan_sequences(make_histogram(counts, 4096)).values()) == 9000


def test_typical_lengths_pack_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(4.5, 0.9, 20_000).astype(int) % 512 + 1
    plan = plan_sequences(np.bincount(lengths, minlength=513))
    assert sum(plan.values()) <= 1.001 * lengths.sum() / 512


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_tokenizer_matches_uncached_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    caching_tokenizer = tokens.CachingTokenizer(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _, text in make_edge_case_documents(1000) * 2 + [
        (0, "a\x01 \x01 b"),
        (0, "ΟΔΟΣ ΟΔΟΣ. e ́ x y  's'"),
    ]:
        ids, counts = caching_tokenizer.encode(pa.array([text or "", "", text or ""]))
        expected_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == expected_ids * 2 and counts.tolist() == [
            len(expected_ids),
            0,
            len(expected_ids),
        ]


def test_packed_sequences_preserve_all_document_tokens(spark):
    boundary_documents = [
        (1000 + n_words, "a " * n_words) for n_words in (254, 255, 256, 511)
    ]
    documents = (
        make_edge_case_documents()
        + boundary_documents
        + [(n, generate_text(n % 150, n)) for n in range(400)]
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected = Counter()
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 256)):
            piece_ids = ids[start : start + 256]
            expected[doc_id, piece, start, len(piece_ids), piece_ids.tobytes()] += 1

    packed_df = pack_documents(
        table(spark, documents), resolve_tokenizer_path(), capacity=256
    )
    rows = packed_df.collect()
    sequences = defaultdict(list)
    assert Counter((*row[:4], bytes(row.token_ids)) for row in rows) == expected
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence in assemble_sequences(packed_df).collect():
        *offsets, size = accumulate(
            (row.length for row in sequences[sequence.sequence_id]), initial=0
        )
        assert sequence.offsets == offsets and size <= 256
        assert sequence.token_ids == b"".join(
            row.token_ids for row in sequences[sequence.sequence_id]
        )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * sum(row.length for row in rows) / 256


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 50 + 1) AS length"
    )
    baseline_df, repartitioned_df = (
        pack_pieces(df, 50) for df in (pieces_df, pieces_df.repartition(5))
    )
    assert collect_row_counts(baseline_df, "*") == collect_row_counts(
        repartitioned_df, "*"
    )
    with pytest.raises(ValueError, match="no length from 1 to 49"):
        pack_pieces(pieces_df, 49)


def test_empty_input(spark):
    assert pack_documents(table(spark, []), resolve_tokenizer_path()).collect() == []
