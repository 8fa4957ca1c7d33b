"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

Only the length histogram is collected to the driver to plan the sequences. The plan lists the slots
for each length, and the k-th piece (token chunk) of a length takes the k-th slot, so the pieces
only need to be ranked.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array
from vitalgrid.llm.batches import run_offsets
from vitalgrid.llm.configurations import Plan, plan_sequences
from vitalgrid.llm.tokens import tokenize_and_chunk
from vitalgrid.session import unless_set
from vitalgrid.sources.workspace import materialize

# Use small Arrow batches: the tokenizer and its cache leave little worker memory for input texts.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Return the pieces from `tokenize_and_chunk`, each with its sequence_id and offset.

    Every token is placed exactly once. A null or empty text takes up one token, duplicate rows are
    packed once per occurrence, document ids may be null, and other columns are ignored. Texts are
    never truncated, and empty input gives an empty result.
    """
    return pack_pieces(
        tokenize_and_chunk(docs, tokenizer_file, capacity, end_id), capacity
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to rows that have a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are ordered by a hash of
    their row, so the result does not depend on how the input is partitioned.
    """
    wrapped_df = pieces_df.select(
        F.col("length").cast("int"), F.struct("*").alias("row")
    )
    with unless_set(pieces_df.sparkSession, _SMALL_BATCH_CONF):
        hashed_df = materialize(wrapped_df.withColumn("digest", F.xxhash64("row")))
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in hashed_df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    first_rank, first_sequence, offsets = _build_slots(plan_sequences(histogram))

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slots(ranks: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_rank, ranks, side="right") - 1
        sequence_ids = first_sequence[slot] + ranks.to_numpy() - first_rank[slot]
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[slot]], ["sequence_id", "offset"]
        )

    assigned_df = _rank_by_length(hashed_df, histogram).select(
        "row", assign_slots("rank").alias("place")
    )
    passthrough_cols = [
        name for name in pieces_df.columns if name not in ("sequence_id", "offset")
    ]
    return assigned_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "place.*"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token_ids and the doc_ids and offsets of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_by_length(hashed_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign each piece a global zero-based rank, ordered by length, salt (`lane`) and digest.

    To avoid skew, the n pieces of each length are salted into about sqrt(n) buckets, so no window
    partition holds much more than sqrt(n) rows.
    """
    n_buckets = literal_array([isqrt(count) + 1 for count in histogram], "long")[
        F.col("length")
    ]
    n_shorter = literal_array(run_offsets(histogram).tolist(), "long")[F.col("length")]
    salted_df = hashed_df.withColumn("lane", F.pmod("digest", n_buckets))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    sizes_df = salted_df.groupBy("length", "lane").count()
    starts_df = sizes_df.select(
        "length", "lane", (n_shorter + running_count - F.col("count")).alias("start")
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("digest")) - 1
    )
    return salted_df.join(starts_df, ["length", "lane"]).withColumn(
        "rank", F.col("start") + rank_in_bucket
    )


def _build_slots(plan: Plan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first rank, first sequence id and offset of each slot in each configuration."""
    slots, sequence_id = [], 0
    for lengths, copies in sorted(plan.items(), reverse=True):
        for length, offset in zip(lengths, run_offsets(np.array(lengths)), strict=True):
            slots.append((length, sequence_id, offset, copies))
        sequence_id += copies
    _, first_sequence, offsets, copies = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    return run_offsets(copies), first_sequence, offsets
