"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vitalgrid.llm import batches
from vitalgrid.llm.documents import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 48 * 2**20

_WORDS_PER_TEXT = 128
_SEPARATOR = "\x01"
_CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PROBE_TEXT = " It's  two\twords,\r\n12 34 . . café\x0b!\x0c<a b> "


class CachingTokenizer:
    """A tokenizer wrapper that caches token ids per word when words are encoded independently.

    This holds for tokenizers that discard whitespace. Others encode whole texts without caching.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids = self._encode(pa.array([_PROBE_TEXT]))
        word_ids = self._encode(pa.array(_PROBE_TEXT.split()))
        self._is_wordwise = text_ids.flatten() == word_ids.flatten()
        self._separator = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        self._cache = pa.table({"word": pa.array([], pa.utf8()), "ids": text_ids[:0]})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the token count of each text."""
        if not self._is_wordwise:
            ids = self._encode(texts)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(
                np.int64
            )
        words, word_counts = batches.split_words(texts.cast(pa.utf8()))
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        lengths = batches.run_sums(
            ids.value_lengths().to_numpy(), word_counts, np.int64
        )
        return ids.flatten().to_numpy(), lengths

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding any cache misses.

        Nothing is evicted: common words appear early, so a full cache already contains them.
        """
        word_indices = pc.index_in(self._cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(words)) == 0)
        new_entries = pa.table(
            {"word": words.take(misses), "ids": self._encode_words(words.take(misses))}
        )
        ids = pa.concat_tables(
            [self._cache.filter(word_indices.is_valid()), new_entries]
        )["ids"]
        if self._cache.get_total_buffer_size() < CACHE_BYTES:
            self._cache = pa.concat_tables([self._cache, new_entries])
        return ids.combine_chunks().take(np.argsort(np.concatenate([hits, misses])))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in separator-delimited groups, which is twice as fast as one at a time."""
        groups = (
            words[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(words), _WORDS_PER_TEXT)
        )
        texts = [f" {_SEPARATOR} ".join([*group.to_pylist(), ""]) for group in groups]
        ids = self._encode(pa.array(texts)).flatten().to_numpy()
        separator_indices = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(separator_indices) != len(words):
            return self._encode(words)
        return batches.to_list_array(
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Encode one text per call, so the tokenizer starts no threads that compete with other tasks."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [encode([text])[0].ids for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.uint32()))


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of `capacity` ids plus a remainder.

    `tokenizer_path` is a local file in the `tokenizers` format and is broadcast to the executors.
    The result has doc_id, piece (0-based chunk index), start (token offset in the document), length,
    and token_ids as little-endian 32-bit integers. A null or empty text gives one chunk with only
    `end_id`. Document ids pass through, so they may be null or duplicated. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, which preserves the tokenizer's cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.iter_chunks(record_batches):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = CachingTokenizer(
                    broadcast_state.value["definition"]
                )
            ids, token_counts = broadcast_state.value["encoder"].encode(batch["text"])
            terminated_ids = np.insert(ids, np.cumsum(token_counts), end_id)
            yield _build_chunk_batch(
                batch["doc_id"], terminated_ids, token_counts + 1, capacity
            )

    texts_df = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(tokenize_partition, _CHUNKS_SCHEMA)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = batches.run_indices(chunk_counts)
    chunk_indices = batches.concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * capacity, capacity
    )
    token_ids = [
        chunk.tobytes()
        for chunk in batches.runs(ids.astype(TOKEN_ID_DTYPE), chunk_lengths)
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": chunk_lengths,
            "token_ids": pa.array(token_ids, pa.binary()),
        }
    )
