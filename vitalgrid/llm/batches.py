"""Tokenization, hashing and aggregation over Arrow text batches, in chunks of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 * 2**20

# Matches the seed of Spark's xxhash64, so every hash can be reproduced in SQL.
HASH_SEED = 42


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `CHUNK_BYTES` each, to bound working memory.

    Unused Arrow memory is released afterwards, because idle Python workers stay alive while
    JVM-only tasks run.
    """
    chunk_ids = run_offsets(pc.binary_length(texts).to_numpy()) // CHUNK_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    yield from (slice(start, stop) for start, stop in pairwise(bounds))
    pa.default_memory_pool().release_unused()


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks based on the byte size of the `text` column."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply `func` to chunks of `text` in an Arrow UDF, passing nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    counts = word_lists.value_lengths().to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, counts
    return words.filter(is_word), run_sums(is_word, counts, np.int64)


def word_hashes(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] = pc.utf8_lower
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each normalized word and the word count per text."""
    words, counts = split_words(texts)
    encoded = words.dictionary_encode()
    data, offsets = get_string_buffers(normalize(encoded.dictionary))
    return (
        hash_slices(data, offsets[:-1], offsets[1:])[encoded.indices.to_numpy()],
        counts,
    )


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each space-joined shingle of `size` words and the shingle count per text.

    A text with fewer than `size` words yields a single shingle; a text with no words yields none.
    """
    words, counts = split_words(texts)
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    data, offsets = get_string_buffers(pc.binary_join_element_wise(words, empty, space))
    widths = np.minimum(counts, size)
    shingle_counts = np.where(counts > 0, counts - widths + 1, 0)
    starts = concat_ranges(run_offsets(counts), shingle_counts)
    stops = starts + np.repeat(widths, shingle_counts)
    return hash_slices(data, offsets[starts], offsets[stops] - 1), shingle_counts


def get_string_buffers(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the UTF-8 data buffer and the offsets (each string's start, plus the final end)."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    return data.to_pybytes(), np.frombuffer(
        offsets, np.int64, len(strings) + 1, 8 * strings.offset
    )


def hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    slices = map(data.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, slices, repeat(HASH_SEED)), np.uint64
    )


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, i.e. the exclusive prefix sum of `lengths`."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(starts - run_offsets(lengths), lengths)


def runs(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Split `values` into consecutive runs of the given lengths."""
    return np.split(values, np.cumsum(lengths))[:-1]


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each run of `values` along the first axis. An empty run sums to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_offsets(lengths)[non_empty], axis=0, dtype=dtype
    )
    return sums


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run of `values`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
