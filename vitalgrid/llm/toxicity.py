"""Score toxicity with two Kneser-Ney bigram models, trained on toxic and on ordinary texts.

Words are split into a stem and a suffix, so a rare form shares the counts of its stem. Each class
backs off from its bigrams to its continuation counts, and then to the continuation counts shared by
both classes. Class-specific counts are kept only for tokens and bigrams that are strongly associated
with one label. Rare and neutral n-grams fall back to the shared counts, where they are equally
likely under both models, so topic, language and sampling noise do not bias the score.
"""

from collections.abc import Iterator
from functools import reduce
from operator import add
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import named
from vitalgrid.llm import batches
from vitalgrid.llm.documents import text_or_empty
from vitalgrid.llm.groups import find_later_duplicates
from vitalgrid.sources.workspace import materialize

CLASSES = ("ordinary", "toxic")

# N-grams below this fraction of the training tokens are pruned, which bounds the model size.
MIN_PROBABILITY = 1e-6

STEM_LENGTH = 5

_END_TOKEN = 0
_MIN_HASH_FACTORS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_BIGRAM_HASH_FACTOR = 0x2545F4914F6CDD1D
_RIDGE_PENALTY = 0.001
_TOKENS_SCHEMA = (
    "toxic boolean, previous long, word long, new_pair boolean, new_word boolean"
)


class KneserNey(NamedTuple):
    """Parameters of both models, one column per class. The last row is for out-of-vocabulary entries.

    P(word | previous) = pair_shares[previous, word] + backoffs[previous] * word_shares[word]
    """

    words: np.ndarray
    word_shares: np.ndarray
    backoffs: np.ndarray
    pairs: np.ndarray
    pair_shares: np.ndarray


class ToxicityModel(NamedTuple):
    """A calibrated classifier: log odds = intercept + slope * per-token log-likelihood ratio."""

    models: KneserNey
    intercept: float
    slope: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    discount: float = 0.75,
    min_g_statistic: float = 10.83,
    min_ratio: float = 6.0,
) -> ToxicityModel:
    """Fit both language models and calibrate their log-likelihood ratio to a probability.

    `labels` has doc_id and toxic (0 or 1). At most `max_examples` labelled ids per class are sampled
    by hash. An n-gram gets class-specific counts if it is at least `min_ratio` times as frequent in
    one class, and the G statistic of its document frequencies reaches `min_g_statistic`. The
    default threshold corresponds to p = 0.001.

    Labels that are null or match no document are ignored. An id with both labels is toxic.
    Duplicates and near-duplicates count once. If either class has no examples, all scores are equal.
    """
    examples_df, class_counts = _sample_examples(docs, labels, max_examples)
    models = _fit_kneser_ney(
        *_count_ngrams(examples_df, min_g_statistic, min_ratio), discount
    )
    scored_df = examples_df.select("toxic", _log_likelihoods(models).alias("mean"))
    margins_df = scored_df.selectExpr(
        "int(toxic) AS toxic", "mean.toxic - mean.ordinary AS margin"
    )
    sorted_margins = margins_df.toArrow().sort_by("margin")
    return ToxicityModel(
        models, *_calibrate(*map(np.asarray, sorted_margins.columns), class_counts)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, a `score` from 0 to 1 and both per-token log likelihoods for each row of `docs`.

    Tokens are the stems and suffixes of the words, lowercased and stripped of surrounding
    punctuation, plus one end token, so a null or empty text also gets a score. Ids pass through,
    so they may be null or duplicated. Other columns are ignored. Texts are never truncated, and
    empty input gives an empty result.
    """
    scored_df = docs.select("doc_id", _log_likelihoods(model.models).alias("mean"))
    toxic = F.col("mean.toxic")
    ordinary = F.col("mean.ordinary")
    score = 1 / (1 + F.exp(-model.intercept - model.slope * (toxic - ordinary)))
    output_columns = named(
        score=score, toxic_log_likelihood=toxic, ordinary_log_likelihood=ordinary
    )
    return scored_df.select("doc_id", *output_columns)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the sampled texts with their `toxic` flag, and the number of labelled ids per class."""
    valid_labels_df = labels.filter("toxic IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    )
    ordinary_df, toxic_df = (
        doc_labels_df.filter(class_filter)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for class_filter in ("NOT toxic", "toxic")
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    sampled_df = texts_df.join(F.broadcast(ordinary_df.union(toxic_df)), "doc_id")
    return _drop_near_duplicates(sampled_df.select("toxic", "text")), _count_by_class(
        doc_labels_df
    )


def _drop_near_duplicates(examples_df: DataFrame) -> DataFrame:
    """Deduplicate texts that share a MinHash value within a class.

    Otherwise every word of a heavily duplicated text would look typical of its class.
    """

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        hashes_by_text = batches.runs(*batches.shingle_hashes(texts, 5))
        signatures = (
            np.outer(_MIN_HASH_FACTORS, hashes).min(axis=1, initial=2**63)
            for hashes in hashes_by_text
        )
        return pa.array(
            (signature.view(np.int64) for signature in signatures), pa.list_(pa.int64())
        )

    keys = batches.map_texts(compute_min_hashes, F.col("text"), "array<long>")
    keyed_df = materialize(
        examples_df.distinct().withColumns({"keys": keys, "id": F.xxhash64("text")})
    )
    exploded_df = keyed_df.select("toxic", "id", F.explode("keys").alias("key"))
    duplicates_df = find_later_duplicates(exploded_df, ["toxic", "key"], F.col("id"))
    return keyed_df.join(
        F.broadcast(duplicates_df), ["toxic", "id"], "left_anti"
    ).select("toxic", "text")


def _count_by_class(rows: DataFrame) -> np.ndarray:
    return np.array(rows.selectExpr("count_if(NOT toxic)", "count_if(toxic)").first())


def _fit_kneser_ney(
    unigrams: pa.Table,
    bigrams: pa.Table,
    shared_total: int,
    class_totals: list[int],
    discount: float,
) -> KneserNey:
    vocabulary = unigrams["word"].to_numpy()

    def stack_by_class(table: pa.Table, prefix: str) -> np.ndarray:
        return np.stack(
            [table[f"{prefix}_{label}"].to_numpy() for label in CLASSES], axis=1
        )

    def append_oov_row(rows: np.ndarray, value: float) -> np.ndarray:
        return np.vstack([rows, [value, value]])

    shared_probs = unigrams["contexts"].to_numpy()
    shared_probs = np.append(shared_probs, shared_total + 1 - shared_probs.sum()) / (
        shared_total + 1
    )
    is_distinctive = unigrams["is_distinctive"].to_numpy()[:, None]
    discounted_counts = (
        np.maximum(stack_by_class(unigrams, "contexts") - discount, 0) * is_distinctive
    )
    class_probs = append_oov_row(discounted_counts / np.maximum(class_totals, 1), 0)
    unigram_probs = class_probs + (1 - class_probs.sum(axis=0)) * shared_probs[:, None]

    previous = bigrams["previous"].to_numpy()
    word = bigrams["word"].to_numpy()
    context_indices = _lookup_indices(vocabulary, previous)
    discounted_counts = np.maximum(stack_by_class(bigrams, "count") - discount, 0)
    bigram_probs = discounted_counts / np.maximum(
        stack_by_class(unigrams, "count")[context_indices], 1
    )
    backoffs = np.ones_like(unigram_probs)
    np.subtract.at(backoffs, context_indices, bigram_probs)
    bigram_keys = _hash_bigrams(previous, word)
    return KneserNey(
        vocabulary,
        unigram_probs,
        backoffs,
        bigram_keys,
        append_oov_row(bigram_probs, 0),
    )


def _count_ngrams(
    examples_df: DataFrame, min_g_statistic: float, min_ratio: float
) -> tuple[pa.Table, pa.Table, int, list[int]]:
    """Return common unigrams, distinctive bigrams, and unique bigram counts overall and per class."""
    class_filters = dict(zip(CLASSES, (~F.col("toxic"), F.col("toxic")), strict=True))
    count_filters = {
        "count": F.lit(True),
        "pair_texts": F.col("new_pair"),
        "texts": F.col("new_word"),
    }
    count_aggs = {
        f"{n}_{c}": F.count_if(count_filters[n] & class_filters[c])
        for n in count_filters
        for c in class_filters
    }
    tokens_df = examples_df.mapInArrow(_generate_token_batches, _TOKENS_SCHEMA)
    bigrams_df = materialize(
        tokens_df.groupBy("previous", "word").agg(*named(**count_aggs))
    )

    context_aggs = {
        f"contexts_{label}": F.count_if(F.col(f"count_{label}") > 0)
        for label in CLASSES
    }
    sum_aggs = {
        f"{n}_{label}": F.sum(f"{n}_{label}")
        for n in ("count", "texts")
        for label in CLASSES
    }
    unigrams_df = bigrams_df.groupBy("word").agg(
        *named(contexts=F.count("*"), **context_aggs, **sum_aggs)
    )
    token_totals_agg = F.array(
        *(F.coalesce(sum_aggs[f"count_{label}"], F.lit(0)) for label in CLASSES)
    )
    token_totals, shared_total, *class_totals = bigrams_df.agg(
        token_totals_agg, F.count("*"), *context_aggs.values()
    ).first()

    counts = [F.col(f"count_{label}") for label in CLASSES]
    doc_totals = _count_by_class(examples_df).tolist()
    rates = [
        count / max(total, 1) for count, total in zip(counts, token_totals, strict=True)
    ]
    is_common = reduce(add, counts) >= max(2, MIN_PROBABILITY * sum(token_totals))

    def is_distinctive(doc_freq_prefix: str) -> Column:
        meets_min_ratio = F.greatest(*rates) >= min_ratio * F.least(*rates)
        return meets_min_ratio & (
            _g_statistic(doc_freq_prefix, doc_totals) >= min_g_statistic
        )

    unigrams_df = unigrams_df.filter(is_common).withColumn(
        "is_distinctive", is_distinctive("texts")
    )
    bigrams_df = bigrams_df.filter(is_common & is_distinctive("pair_texts"))
    sort_keys = [("word", "ascending"), ("previous", "ascending")]
    return (
        unigrams_df.toArrow().sort_by("word"),
        bigrams_df.toArrow().sort_by(sort_keys),
        shared_total,
        class_totals,
    )


def _g_statistic(doc_freq_prefix: str, doc_totals: list[int]) -> Column:
    """Return the G-test statistic for a difference in an n-gram's document frequency between classes."""

    def x_log_x(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def log_likelihood(doc_freq: Column, total: int) -> Column:
        return x_log_x(doc_freq) + x_log_x(total - doc_freq) - x_log_x(F.lit(total))

    doc_freqs = [F.col(f"{doc_freq_prefix}_{label}") for label in CLASSES]
    return 2 * (
        reduce(add, map(log_likelihood, doc_freqs, doc_totals))
        - log_likelihood(reduce(add, doc_freqs), sum(doc_totals))
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all token hashes and each text's token count. An end token also starts the next text."""
    words, word_counts = batches.split_words(texts)
    dict_encoded = words.dictionary_encode()
    normalized = pc.ascii_trim(pc.utf8_lower(dict_encoded.dictionary), punctuation)
    data, offsets = batches.get_string_buffers(normalized)
    starts, ends = offsets[:-1], offsets[1:]
    stem_ends = (
        starts
        + pc.binary_length(
            pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH)
        ).to_numpy()
    )
    stems = batches.hash_slices(data, starts, stem_ends)
    suffixes = ~batches.hash_slices(data, stem_ends, ends)
    word_indices = dict_encoded.indices.to_numpy()
    tokens_per_word = 1 + (stem_ends < ends)[word_indices]
    hashes = np.stack([stems, suffixes], axis=1).ravel()[
        batches.concat_ranges(2 * word_indices, tokens_per_word)
    ]
    lengths = batches.run_sums(tokens_per_word, word_counts, np.int64)
    return np.insert(hashes.view(np.int64), np.cumsum(lengths), _END_TOKEN), lengths + 1


def _hash_bigrams(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first * _BIGRAM_HASH_FACTOR + second


def _generate_token_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per token, flagging the first occurrence of each word and bigram in its text."""

    def is_first_occurrence(keys: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        first_indices = np.unique(_hash_bigrams(keys, doc_indices), return_index=True)[
            1
        ]
        return np.bincount(first_indices, minlength=len(keys)) > 0

    for batch in batches.iter_chunks(rows):
        tokens, lengths = _hash_tokens(batch["text"])
        previous, doc_indices = np.roll(tokens, 1), batches.run_indices(lengths)
        columns = {
            "toxic": batch["toxic"].take(doc_indices),
            "previous": previous,
            "word": tokens,
        }
        columns["new_pair"] = is_first_occurrence(
            _hash_bigrams(previous, tokens), doc_indices
        )
        yield pa.record_batch(
            columns | {"new_word": is_first_occurrence(tokens, doc_indices)}
        )


def _lookup_indices(vocabulary: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `vocabulary`, or `len(vocabulary)` if it is missing."""
    return pc.index_in(keys, pa.array(vocabulary)).fill_null(len(vocabulary)).to_numpy()


def _log_likelihoods(models: KneserNey) -> Column:
    def compute_mean_log_likelihoods(texts: pa.Array) -> pa.Array:
        tokens, lengths = _hash_tokens(texts)
        word_indices = _lookup_indices(models.words, tokens)
        bigram_indices = _lookup_indices(
            models.pairs, _hash_bigrams(np.roll(tokens, 1), tokens)
        )
        backoff_probs = (
            models.backoffs[np.roll(word_indices, 1)] * models.word_shares[word_indices]
        )
        log_prob_sums = batches.run_sums(
            np.log(models.pair_shares[bigram_indices] + backoff_probs), lengths
        )
        return pa.StructArray.from_arrays(list(log_prob_sums.T / lengths), CLASSES)

    return batches.map_texts(
        compute_mean_log_likelihoods, text_or_empty(), "ordinary double, toxic double"
    )


def _calibrate(
    labels: np.ndarray, margins: np.ndarray, class_counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method, weighting classes to match the full label set."""
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all() or not margins.std():
        return prior_log_odds, 0.0
    weights = (class_counts / class_counts.sum() * len(labels) / np.bincount(labels))[
        labels
    ]
    features = np.stack([np.ones(len(labels)), margins / margins.std()], axis=1)

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + _RIDGE_PENALTY * coefs @ coefs / 2
        )

    coefs, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (weights * (probs - labels)) + _RIDGE_PENALTY * coefs
        )
        while loss(coefs - step) >= loss(coefs) and np.abs(step).max() > 1e-8:
            step /= 2
        coefs -= step
    return float(coefs[0]), float(coefs[1] / margins.std())
