"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Classes are learned by exchange clustering. Words too rare to cluster on their own contexts are
pooled into suffix buckets. Exact counts are kept for all words, however rare, so the vocabulary
grows with the corpus and is stored in a distributed table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import named
from vitalgrid.llm import batches, exchange
from vitalgrid.llm.documents import text_or_empty
from vitalgrid.sources.workspace import materialize

# End-of-text token, which also serves as the start token. Words are never empty, so none collides.
END_TOKEN = ""
SUFFIX_BUCKETS = 512
SUFFIX_BYTES = 3
MIN_CLUSTERED_COUNT = 20

# Limits on the number and size of words shipped to each task. Counts for the remaining words come
# from a join, and those that are clustered individually are identified by their 64-bit hash.
MAX_LOCAL_WORDS = 2**18
MAX_LOCAL_WORD_BYTES = 64

_TOKENS_PER_FLUSH = 3 * 2**20
_LOCAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, counts double, classes double, rare array<string>"
)


class Lexicon(NamedTuple):
    """The most frequent words by descending count, and the mapping from words to clustering items.

    Item ids cover the first `clustered` entries of `words`, then the individually clustered words
    that are not in `words` (`further` holds their sorted hashes), and finally the suffix buckets.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int
    further: np.ndarray

    @property
    def items(self) -> int:
        return self.clustered + len(self.further) + SUFFIX_BUCKETS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's clustering item id and its count (0 if not in `self.words`)."""
        vocab = self.words.cast(words.type)
        rank = pc.index_in(words, vocab).fill_null(len(vocab)).to_numpy()
        item_ids = np.where(
            rank < self.clustered,
            rank,
            self.items - SUFFIX_BUCKETS + _suffix_buckets(words),
        )
        if len(self.further):
            oov_indices = np.flatnonzero(rank == len(vocab))
            hashes = _hash_strings(words.take(oov_indices)).view(np.int64)
            positions = np.searchsorted(self.further[:-1], hashes)
            is_found = self.further[positions] == hashes
            item_ids[oov_indices[is_found]] = self.clustered + positions[is_found]
        return item_ids.astype(np.int32), np.append(self.counts, 0)[rank]


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model. `class_weights` sums smoothed word counts per class."""

    lexicon: Lexicon
    rare_words: DataFrame
    item_classes: np.ndarray
    class_weights: np.ndarray
    transitions: np.ndarray
    tokens: int
    vocabulary: int
    smoothing: float


def train_class_model(
    docs: DataFrame, classes: int = 64, smoothing: float = 0.1, tolerance: float = 0.01
) -> ClassModel:
    """Train a class-based bigram model on all of `docs`, lowercasing ASCII letters.

    Every word seen at least `MIN_CLUSTERED_COUNT` times is clustered individually, regardless of
    corpus size. `smoothing` is added to the count of every word and of one unseen word per suffix
    bucket. Transitions use Witten-Bell interpolation with class frequencies. Clustering stops when
    the gain falls below `tolerance` nats per token.

    Null texts are treated as empty, and duplicate rows are all counted. An empty corpus produces a
    uniform model.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        _count_words, "word string, ending long, count long"
    )
    words = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    n_pooled = F.count_if(F.col("count") < MIN_CLUSTERED_COUNT)
    bucket_stats = (
        words.groupBy("ending").agg(F.sum("count"), F.count("*"), n_pooled).collect()
    )
    buckets, tokens, types, pooled_types = (
        np.array(bucket_stats, np.int64).reshape(-1, 4).T
    )
    lexicon, rare_words = _split_vocabulary(words)

    n_items = lexicon.items
    contexts = texts.mapInArrow(
        partial(_count_contexts, lexicon), exchange.CONTEXTS_SCHEMA
    )
    merged_contexts = exchange.merge_contexts(contexts)
    item_classes, bigrams = exchange.cluster(
        merged_contexts, n_items, classes, tolerance
    )

    item_types = np.ones(n_items)
    item_types[-SUFFIX_BUCKETS:] += np.bincount(buckets, pooled_types, SUFFIX_BUCKETS)
    weights = bigrams.sum(axis=0) + smoothing * np.bincount(
        item_classes, item_types, classes
    )
    n_successors = np.maximum((bigrams > 0).sum(axis=1, keepdims=True), 1)
    interpolated = bigrams + n_successors * weights / weights.sum()
    transitions = interpolated / interpolated.sum(axis=1, keepdims=True)
    sizes = int(tokens.sum()), int(types.sum())
    return ClassModel(
        lexicon, rare_words, item_classes, weights, transitions, *sizes, smoothing
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each row of `docs`.

    `n_tokens` counts the words plus one end token, and `n_known` counts the tokens seen in
    training. `score` is the text's log10 probability, and `base_score` is its unigram baseline.

    A null or empty text contains only the end token. Ids are passed through, so they may be null
    or duplicated. Other columns are ignored. Texts are never truncated, and an empty input
    produces an empty result.
    """
    # Empty classes have weight 0 and are never the target of a transition.
    non_empty = model.class_weights > 0
    steps = np.zeros_like(model.transitions)
    steps[:, non_empty] = np.log10(
        model.transitions[:, non_empty] / model.class_weights[non_empty]
    )
    score_locally = partial(
        _score_locally, model.lexicon, model.item_classes, steps, model.smoothing
    )
    local_scores = batches.map_texts(
        score_locally, text_or_empty(), _LOCAL_SCORES_SCHEMA
    )
    indexed = docs.select(
        "doc_id", *named(local=local_scores, row=F.monotonically_increasing_id())
    )
    scored = materialize(indexed.select("doc_id", "row", "local.*"))

    rare_tokens = scored.select("row", F.explode("rare").alias("word")).join(
        model.rare_words, "word"
    )
    gain = F.log10(1 + F.col("count") / model.smoothing)
    rare_stats = rare_tokens.groupBy("row").agg(
        *named(n_rare=F.count("*"), gain=F.sum(gain))
    )
    log_counts = F.col("counts") + F.col("gain")
    n_tokens = F.col("n_tokens")
    total_weight = model.tokens + model.smoothing * (model.vocabulary + 1)
    score = log_counts + F.col("classes")
    result_cols = named(
        n_known=F.col("n_known") + F.col("n_rare"),
        base_score=log_counts - n_tokens * F.log10(F.lit(total_weight)),
        score=score,
        perplexity=F.pow(10.0, -score / n_tokens),
    )
    joined = scored.join(rare_stats, "row", "left").fillna(0, ["n_rare", "gain"])
    return joined.select("doc_id", "n_tokens", *result_cols)


def _split_vocabulary(words: DataFrame) -> tuple[Lexicon, DataFrame]:
    """Collect the most frequent short words into a `Lexicon` and return the rest as a DataFrame.

    The count threshold is the lowest power of two that selects at most `MAX_LOCAL_WORDS` words.
    """
    is_short = F.octet_length("word") <= MAX_LOCAL_WORD_BYTES
    bit_length = F.length(F.bin("count"))
    histogram = dict(words.filter(is_short).groupBy(bit_length).count().collect())
    n_at_or_above = np.cumsum([histogram.get(bits, 0) for bits in range(64, -1, -1)])[
        ::-1
    ]
    is_local = is_short & (
        bit_length >= int(np.argmax(n_at_or_above <= MAX_LOCAL_WORDS))
    )
    sort_keys = [("count", "descending"), ("word", "ascending")]
    local_vocab = words.filter(is_local).toArrow().sort_by(sort_keys)
    counts = local_vocab["count"].to_numpy()
    rare_words = words.filter(~is_local).select("word", "count")
    overflow_words = rare_words.filter(F.col("count") >= MIN_CLUSTERED_COUNT)
    hashes = np.sort(overflow_words.select(F.xxhash64("word")).toArrow()[0].to_numpy())
    n_clustered = int((counts >= MIN_CLUSTERED_COUNT).sum())
    return (
        Lexicon(local_vocab["word"].combine_chunks(), counts, n_clustered, hashes),
        rare_words,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the token ids that index them, and the token count per text."""
    words, counts = batches.split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    vocab = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN], words.type)])
    token_ids = np.insert(encoded.indices.to_numpy(), np.cumsum(counts), len(vocab) - 1)
    return vocab, token_ids, counts + 1


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = batches.get_string_buffers(strings)
    return batches.hash_slices(data, offsets[:-1], offsets[1:])


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(
        words.cast(pa.large_binary()), -SUFFIX_BYTES
    ).dictionary_encode()
    buckets = _hash_strings(suffixes.dictionary) % np.uint64(SUFFIX_BUCKETS)
    return buckets.astype(np.int64)[suffixes.indices.to_numpy()]


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batches.iter_chunks(rows):
        words, token_ids, _ = _tokenize(chunk["text"])
        columns = {
            "word": words,
            "ending": _suffix_buckets(words),
            "count": np.bincount(token_ids),
        }
        yield pa.record_batch(columns)


def _count_contexts(
    lexicon: Lexicon, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count item bigrams over the concatenated texts.

    The end token is also the start token, so the texts can be treated as one cyclic sequence.
    """

    def count_bigrams(chunks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        item_ids = np.concatenate(chunks)
        return exchange.count_contexts(np.roll(item_ids, 1), item_ids, lexicon.items)

    buffer = []
    for chunk in batches.iter_chunks(rows):
        words, token_ids, _ = _tokenize(chunk["text"])
        buffer.append(lexicon.look_up(words)[0][token_ids])
        if sum(map(len, buffer)) >= _TOKENS_PER_FLUSH:
            yield from count_bigrams(buffer)
            buffer = []
    if buffer:
        yield from count_bigrams(buffer)


def _score_locally(
    lexicon: Lexicon,
    item_classes: np.ndarray,
    steps: np.ndarray,
    smoothing: float,
    texts: pa.Array,
) -> pa.Array:
    """Compute the score terms that need no join. Words in `rare` are initially scored as unseen."""
    words, token_ids, lengths = _tokenize(texts)
    item_ids, counts = lexicon.look_up(words)
    classes = item_classes[item_ids][token_ids]
    in_lexicon = (counts > 0)[token_ids]
    n_known = batches.run_sums(in_lexicon, lengths, np.int64)
    fields = {
        "n_tokens": lengths,
        "n_known": n_known,
        "counts": batches.run_sums(np.log10(counts + smoothing)[token_ids], lengths),
        "classes": batches.run_sums(steps[np.roll(classes, 1), classes], lengths),
        "rare": batches.to_list_array(
            words.take(token_ids[~in_lexicon]), lengths - n_known
        ),
    }
    return pa.record_batch(fields).to_struct_array()
