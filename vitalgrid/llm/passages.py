"""Deduplicate passages by hashing lines or paragraphs.

Texts are split into units, which are normalized and hashed. The earliest occurrence of each digest
is kept and later ones are removed. Whole-line hashes miss passages pasted into the middle of a
line, so shingles of `stretch` words starting at content-defined anchors are also used as units.
A duplicate shingle near the boundary of a removed range is then extended word by word for as long
as its flanks (the words on either side) match an earlier occurrence.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm import batches
from vitalgrid.llm.documents import WORD_PATTERN, unwrap_rows, wrap_rows
from vitalgrid.llm.groups import (
    find_later_duplicates,
    filter_duplicate_keys,
    join_edits,
)
from vitalgrid.sources.workspace import eager_shuffle_cleanup, materialize, materialized

SEPARATORS = {"line": r"\n", "paragraph": r"\n[ \t\v\f\r]*\n"}

# Winnowing window size: every window of this many consecutive words contains a shingle anchor.
ANCHOR_SPACING = 20

# Maximum number of occurrences whose flanks are compared at once, however frequent the shingle is.
OCCURRENCES_PER_SLICE = 2**14

_UNITS_SCHEMA = "array<struct<digest: long, check: long, first: int, beyond: int>>"
_UNCUT_EXTENTS_SCHEMA = "array<struct<digest: long, before: int, after: int>>"
_CANDIDATE_FIELDS = ("first", "digest", "check", "before", "after")
_EDIT_SCHEMA = "text string, spans array<struct<start: long, end: long>>"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_repeated_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 30,
    passage_words: int | None = 50,
) -> DataFrame:
    """Return every row of `docs`, removing units seen in an earlier document or earlier in the text.

    `unit` is "line" or "paragraph". Units are compared by their words after NFKD normalization and
    lowercasing. Adjacent duplicates are removed only if they total at least `min_words` words,
    which preserves common phrases; with 1, every duplicate unit is removed. Any duplicate passage
    of at least `passage_words` words is detected, even within a line, and removed in full. With
    None, only whole units are matched.

    `removed_spans` has the start and end of each removed span in code points of the original text,
    and `n_removed_chars` their total length. Null ids sort last. A null text stays null. Rows with
    the same id and text are not treated as duplicates of each other. Other columns pass through
    unless an output column has the same name. Input texts are never truncated, and empty input
    gives an empty result.
    """
    stretch = passage_words and passage_words - ANCHOR_SPACING + 1
    if stretch is not None and stretch < max(min_words, 2):
        raise ValueError(
            f"passage_words is too small: its stretches would have {stretch} words"
        )
    wrapped_df = wrap_rows(docs)
    extract_units = partial(_extract_units, separator=SEPARATORS[unit], stretch=stretch)
    units_df = wrapped_df.select(
        "document",
        F.inline(batches.map_texts(extract_units, F.col("text"), _UNITS_SCHEMA)),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        with materialized(units_df, docs.sparkSession) as materialized_df:
            occurrences_df = materialize(
                filter_duplicate_keys(materialized_df, "digest")
            )
        duplicates_df = materialize(_find_duplicate_units(occurrences_df).drop("check"))
        if stretch:
            extended_df = _extend_matches(
                wrapped_df,
                _find_extension_candidates(occurrences_df, duplicates_df, stretch),
                stretch,
            )
            duplicates_df = duplicates_df.drop("digest").unionByName(extended_df)
    ranges_df = duplicates_df.groupBy("document").agg(
        F.collect_set(F.array("first", "beyond")).alias("repeats"),
        F.expr("sum(beyond - first) AS words"),
    )

    @F.arrow_udf(_EDIT_SCHEMA)
    def apply_edits(texts: pa.Array, word_ranges: pa.Array) -> pa.Array:
        edits = [
            (
                _remove_word_ranges(text.as_py(), ranges.as_py(), min_words)
                if ranges.is_valid
                else (None, [])
            )
            for text, ranges in zip(texts, word_ranges, strict=True)
        ]
        return pa.array(
            edits, pa.struct([("text", texts.type), ("spans", pa.list_(_SPAN_TYPE))])
        )

    affected_text = F.when(F.isnotnull("repeats"), F.col("text"))
    joined_df = join_edits(
        wrapped_df, ranges_df.filter(F.col("words") >= min_words).drop("words")
    )
    return unwrap_rows(
        joined_df.withColumn("edit", apply_edits(affected_text, "repeats")),
        text=F.coalesce("edit.text", "row.text"),
        n_removed_chars=F.expr(
            "aggregate(edit.spans, 0L, (n, span) -> n + span.end - span.start)"
        ),
        removed_spans=F.col("edit.spans"),
    )


def _find_duplicate_units(units_df: DataFrame) -> DataFrame:
    return find_later_duplicates(
        units_df, ["digest", "check"], F.struct("document", "first")
    )


def _find_extension_candidates(
    occurrences_df: DataFrame, duplicates_df: DataFrame, stretch: int
) -> DataFrame:
    """Return each document's shingles to extend, with the number of words to check on each side.

    A shingle is a candidate if any of its duplicates has unremoved words nearby. All of its
    occurrences are listed, because a duplicate's longest match need not be with the earliest one.
    """
    compute_extents = F.arrow_udf(
        lambda units: _compute_uncut_extents(units, stretch), _UNCUT_EXTENTS_SCHEMA
    )
    unit = F.struct("digest", "first", "beyond")
    extents_df = materialize(
        duplicates_df.groupBy("document")
        .agg(F.collect_set(unit).alias("units"))
        .select(F.inline(compute_extents("units")))
        .groupBy("digest")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter("before > 0 OR after > 0")
    )
    return materialize(
        occurrences_df.join(extents_df.hint("merge"), "digest")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(F.struct(*_CANDIDATE_FIELDS))).alias("places"))
    )


def _extend_matches(
    wrapped_df: DataFrame, candidates_df: DataFrame, stretch: int
) -> DataFrame:
    """Extend each candidate shingle over the adjacent words it shares with an earlier occurrence.

    Sorting the flanks by their words makes common prefixes adjacent, which avoids pairwise
    comparisons. The sorted rows can be sliced anywhere: only prefixes of a slice's first and last
    flank can occur in other slices, and these are grouped across slices with one row per prefix.
    """
    texts_df = wrapped_df.select("document", "text").join(
        candidates_df.hint("shuffle_hash"), "document"
    )
    document_ddl = texts_df.select("document").schema.toNullable().toDDL()
    flank_schema = (
        f"{document_ddl}, first int, digest long, `check` long, side int, words binary"
    )
    flanks_df = texts_df.mapInArrow(
        partial(_extract_flanks, stretch=stretch), flank_schema
    )
    sort_cols = ["digest", "check", "side", "words"]
    match_flanks = partial(_match_flanks, size=OCCURRENCES_PER_SLICE)
    prefix = F.expr(r"substring_index(string(words), '\n', shared)")
    boundary_key = F.struct("digest", "check", "side", prefix.alias("words"))
    with materialized(flanks_df, wrapped_df.sparkSession) as materialized_df:
        matched_df = materialize(
            materialized_df.repartitionByRange(
                *sort_cols, F.xxhash64("document", "first")
            )
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(match_flanks, f"{flank_schema}, shared int")
            .select(
                "document",
                F.when(F.isnotnull("words"), boundary_key).alias("edge"),
                F.expr(f"first + {stretch} + greatest(side * shared, 0) AS beyond"),
                F.expr("first + least(side * shared, 0) AS first"),
            )
        )
    boundary_df = matched_df.filter("edge IS NOT NULL")
    cross_slice_df = find_later_duplicates(
        boundary_df, ["edge"], F.struct("document", "first")
    )
    return matched_df.filter("edge IS NULL").unionByName(cross_slice_df).drop("edge")


def _compute_uncut_extents(units: pa.Array, stretch: int) -> pa.Array:
    """Return the distance to the farthest unremoved word on each side of each duplicate shingle.

    Only words fewer than `ANCHOR_SPACING` positions away are considered.
    """
    digest, start, end = (field.to_numpy() for field in units.flatten().flatten())
    doc_index = batches.run_indices(units.value_lengths().to_numpy())
    sizes = np.zeros(len(units), np.int64)
    np.maximum.at(sizes, doc_index, end + ANCHOR_SPACING)
    doc_offset = batches.run_offsets(sizes)[doc_index]
    deltas = np.zeros(sizes.sum(), np.int32)
    np.add.at(deltas, doc_offset + start, 1)
    np.add.at(deltas, doc_offset + end, -1)
    is_uncut = np.cumsum(deltas, out=deltas) == 0

    before, after = np.zeros((2, len(start)), np.int32)
    for distance in range(1, ANCHOR_SPACING):
        before[is_uncut[doc_offset + np.maximum(start - distance, 0)]] = distance
        after[is_uncut[doc_offset + end + distance - 1]] = distance
    is_shingle = end - start == stretch
    extents = pa.StructArray.from_arrays(
        [digest, before, after], ["digest", "before", "after"]
    )
    counts = np.bincount(doc_index[is_shingle], minlength=len(units))
    return batches.to_list_array(extents.filter(is_shingle), counts)


def _extract_flanks(
    rows: Iterator[pa.RecordBatch], stretch: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row for each non-empty flank of a candidate: side -1 before the shingle, 1 after it.

    The words are normalized, newline-terminated and ordered outwards from the shingle.
    """
    for chunk in batches.iter_chunks(rows):
        words, counts = batches.split_words(chunk["text"])
        encoded = words.dictionary_encode()
        normalized = _normalize_words(encoded.dictionary).cast(pa.binary())
        terminated = pc.binary_join_element_wise(normalized, b"", b"\n")
        doc_index = batches.run_indices(chunk["places"].value_lengths().to_numpy())
        fields = chunk["places"].flatten().flatten()
        columns = {
            name: field.to_numpy()
            for name, field in zip(_CANDIDATE_FIELDS, fields, strict=True)
        }
        start = batches.run_offsets(counts)[doc_index] + columns["first"]
        before = np.minimum(columns.pop("before"), columns["first"])
        after = np.minimum(
            columns.pop("after"), counts[doc_index] - columns["first"] - stretch
        )
        columns = {"document": chunk["document"].take(doc_index)} | columns
        for side, nearest, lengths in (
            (-1, start - 1, before),
            (1, start + stretch, after),
        ):
            word_indices = np.repeat(nearest, lengths) + side * batches.concat_ranges(
                0, lengths
            )
            word_lists = batches.to_list_array(
                terminated.take(encoded.indices.take(word_indices)), lengths
            )
            sides = np.full(len(doc_index), side, np.int32)
            flanks = pa.record_batch(
                columns | {"side": sides, "words": pc.binary_join(word_lists, b"")}
            )
            yield flanks.filter(lengths > 0)


def _match_flanks(
    rows: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for start in range(0, len(batch), size):
            yield _match_slice(batch.slice(start, size))


def _match_slice(flanks: pa.RecordBatch) -> pa.RecordBatch:
    """Return the sorted flanks that share a prefix with an earlier occurrence.

    `shared` is the prefix length in words. Each prefix of the first and last flank also adds a
    boundary row for its earliest occurrence in this slice, which is a duplicate only if another
    slice has an earlier one. Only boundary rows keep their `words`.
    """
    words = pc.split_pattern(flanks["words"], b"\n")
    codes = words.flatten().dictionary_encode().indices.to_numpy()
    lengths = words.value_lengths().to_numpy() - 1
    starts = batches.run_offsets(lengths + 1)
    rank = _dense_ranks(flanks)
    is_run_start = _differs_from_previous(
        [flanks[name].to_numpy() for name in ("digest", "check", "side")]
    )
    shared = np.zeros(len(flanks), np.int32)
    boundaries = set()
    for prefix_len in range(1, lengths.max() + 1):
        is_run_start |= (lengths < prefix_len) | _differs_from_previous(
            [codes[starts + np.minimum(prefix_len - 1, lengths)]]
        )
        run_id = np.cumsum(is_run_start) - 1
        is_duplicate = (
            rank > np.minimum.reduceat(rank, np.flatnonzero(is_run_start))[run_id]
        )
        shared[is_duplicate] = prefix_len
        outer_rows = np.flatnonzero(
            ((run_id == 0) | (run_id == run_id[-1]))
            & ~is_duplicate
            & (lengths >= prefix_len)
        )
        boundaries.update(
            (row, prefix_len) for row in (*outer_rows[:1], *outer_rows[-1:])
        )

    boundary_rows, boundary_lengths = zip(*boundaries, strict=True)
    duplicate_rows = np.flatnonzero(shared)
    rows = np.append(duplicate_rows, boundary_rows)
    boundary_words = flanks["words"].take(
        pa.array(rows, mask=np.arange(len(rows)) < len(duplicate_rows))
    )
    prefix_lengths = pa.array(
        np.append(shared[duplicate_rows], boundary_lengths), pa.int32()
    )
    matched = flanks.drop_columns(["words"]).take(rows)
    return matched.append_column("words", boundary_words).append_column(
        "shared", prefix_lengths
    )


def _dense_ranks(flanks: pa.RecordBatch) -> np.ndarray:
    """Return each row's dense rank, ordered by document and word position."""
    fields = [*flanks["document"].flatten(), flanks["first"]]
    keys = [field.cast(pa.int64()).fill_null(0).to_numpy() for field in fields]
    order = np.lexsort(keys[::-1])
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(_differs_from_previous([key[order] for key in keys]))
    return ranks


def _differs_from_previous(columns: list[np.ndarray]) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    return np.append(
        True, np.any([values[1:] != values[:-1] for values in columns], axis=0)
    )


def _extract_units(texts: pa.Array, separator: str, stretch: int | None) -> pa.Array:
    """Return each text's units as the two halves of a 128-bit digest and a half-open word range."""
    blocks = pc.split_pattern_regex(texts, separator)
    hashes, lengths = batches.word_hashes(blocks.flatten(), _normalize_words)
    word_counts = batches.run_sums(lengths, blocks.value_lengths().to_numpy(), np.int64)
    starts = batches.run_offsets(lengths)[lengths > 0]
    lengths = lengths[lengths > 0]
    if stretch:
        anchors = _select_anchors(hashes, word_counts, stretch)
        insert_at = np.searchsorted(starts, anchors)
        starts = np.insert(starts, insert_at, anchors)
        lengths = np.insert(lengths, insert_at, stretch)
    return _hash_units(hashes, word_counts, starts, lengths)


def _hash_units(
    hashes: np.ndarray, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Hash ranges of `hashes` into a list of units per text. The ranges must be in text order."""
    data = hashes.tobytes()
    slices = map(slice, (8 * starts).tolist(), (8 * (starts + lengths)).tolist())
    digests = np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(data[byte_range]) for byte_range in slices),
        "<i8",
    )
    doc_index = np.searchsorted(np.cumsum(words), starts, side="right")
    local_starts = (starts - batches.run_offsets(words)[doc_index]).astype(np.int32)
    fields = [
        digests[0::2],
        digests[1::2],
        local_starts,
        local_starts + lengths.astype(np.int32),
    ]
    units = pa.StructArray.from_arrays(fields, ["digest", "check", "first", "beyond"])
    return batches.to_list_array(units, np.bincount(doc_index, minlength=len(words)))


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_normalize(words, "NFKD"))


def _select_anchors(hashes: np.ndarray, words: np.ndarray, stretch: int) -> np.ndarray:
    """Select shingle starts by winnowing: take the minimum-hash bigram in each window of a text."""
    n_windows = np.maximum(words - stretch - ANCHOR_SPACING + 2, 0)
    starts = batches.concat_ranges(batches.run_offsets(words), n_windows)
    if not len(starts):
        return starts
    bigram_hashes = hashes[:-1] * np.uint64(3) + hashes[1:]
    anchors = (
        starts
        + sliding_window_view(bigram_hashes, ANCHOR_SPACING).argmin(axis=1)[starts]
    )
    return anchors[np.diff(anchors, prepend=-1) > 0]


def _remove_word_ranges(
    text: str, word_ranges: list[list[int]], min_words: int
) -> tuple[str, list[tuple[int, int]]]:
    """Remove word ranges from a text and return the edited text and removed character spans.

    Each range is removed along with one adjacent whitespace gap: the one with fewer newlines,
    except at the start or end of the text.
    """
    word_spans = [
        (0, 0),
        *(word.span() for word in re.finditer(WORD_PATTERN, text)),
        (len(text), len(text)),
    ]
    spans = []
    for start_word, end_word in _merge_ranges(word_ranges):
        if end_word - start_word >= min_words:
            prev_end = word_spans[start_word][1]
            start = word_spans[start_word + 1][0]
            end = word_spans[end_word][1]
            next_start = word_spans[end_word + 1][0]
            has_more_newlines_after = text.count("\n", end, next_start) > text.count(
                "\n", prev_end, start
            )
            keep_trailing_gap = start_word > 0 and (
                has_more_newlines_after or next_start == len(text)
            )
            spans.append((prev_end, end) if keep_trailing_gap else (start, next_start))
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return "".join(map(text.__getitem__, map(slice, bounds[0::2], bounds[1::2]))), spans


def _merge_ranges(word_ranges: list[list[int]]) -> Iterator[tuple[int, int]]:
    (start, end), *remaining = sorted(word_ranges)
    for next_start, next_end in remaining:
        if next_start > end:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end
