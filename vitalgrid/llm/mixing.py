"""Resample a corpus to target domain weights when domain membership is probabilistic.

A naive Bayes classifier, trained on a labelled table, gives each document its domain posteriors.
Each document then gets a sampling rate, so that the expected token count in each domain,

    sum over documents of rate * tokens * posterior,

is as close to its target as possible. The rates are fitted by accelerated projected gradient
descent. Each step's gradient is the dot product of a document's posterior with one short vector,
so tasks recompute the rates from those vectors, and a step scans the posteriors once without
shuffling them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array
from vitalgrid.llm import batches
from vitalgrid.llm.documents import unwrap_rows, wrap_rows, text_or_empty
from vitalgrid.sources.workspace import materialize

WORD_BUCKETS = 2**16
MAX_DOMAINS = 128
EXAMPLES_PER_DOMAIN = 10_000

# Passages are classified independently, so a half-French text gets a French posterior of about 0.5.
PASSAGE_WORDS = 32

# Fraction of the scarcest domain's capacity used by the largest mixture. Leaves slack for the fit.
_SCARCEST_DOMAIN_SHARE = 0.95
_UNIFORM_HASH_BITS = 32
_LEVELS_PER_BIT = 32
_MEMBERSHIP_SCHEMA = "n_tokens long, posterior array<double>"


class DomainClassifier(NamedTuple):
    """Naive Bayes model: domain log priors and per-domain log likelihoods of word hash buckets."""

    domains: list[str]
    priors: np.ndarray
    likelihoods: np.ndarray


class DescentState(NamedTuple):
    """Gradient descent history, replayed to compute any document's sampling rate."""

    start: float
    max_rate: float
    gradients: Sequence[np.ndarray] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = lookahead = np.full(len(posteriors), self.start)
        for step, gradient in enumerate(self.gradients):
            previous = rates
            rates = np.clip(lookahead - posteriors @ gradient, 0, self.max_rate)
            lookahead = rates + _momentum(step) * (rates - previous)
        return rates


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture with its target and expected token counts per domain."""

    classifier: DomainClassifier
    descent: DescentState
    memberships: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def rates(self, seed: int = 0) -> DataFrame:
        """Return doc_id, n_tokens, posterior by domain, rate and copies for each fitted row."""
        domains = literal_array(self.classifier.domains, "string")
        posterior = F.map_from_arrays(domains, "member.posterior").alias("posterior")
        sampled_df = self._draw(self.memberships, seed)
        return sampled_df.select(
            "document.doc_id", "member.n_tokens", posterior, "rate", "copies"
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row of `docs`, unchanged, once per sampled copy.

        The texts are reclassified to avoid shuffling them in a join with their rates.
        """
        membership = _domain_membership(self.classifier).alias("member")
        sampled_df = self._draw(
            wrap_rows(docs).select("document", "row", membership), seed
        )
        return unwrap_rows(
            sampled_df.select(F.explode(F.array_repeat("row", "copies")).alias("row"))
        )

    def _draw(self, memberships_df: DataFrame, seed: int) -> DataFrame:
        """Add `rate` and `copies`, using stochastic rounding seeded by the document's hash.

        A rate of 1.3 gives one copy, plus a second with probability 0.3.
        """
        descent = self.descent
        n_domains = len(self.classifier.domains)

        @F.arrow_udf("double")
        def compute_rate(membership: pa.Array) -> pa.Array:
            return pa.array(
                descent.rates(_to_matrix(membership.field("posterior"), n_domains))
            )

        uniform = _hash_to_uniform(F.col("document"), F.lit(seed))
        rates_df = memberships_df.withColumn("rate", compute_rate("member"))
        return rates_df.withColumn(
            "copies", F.floor(F.col("rate") + uniform).cast("int")
        )


def fit_mixture(
    docs: DataFrame,
    labels_df: DataFrame,
    weights: Mapping[str, float],
    tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_examples: int = EXAMPLES_PER_DOMAIN,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] that split `tokens` across domains by `weights`.

    `labels_df` has doc_id and domain for a subset of `docs`; a domain may be a source, a language
    or a topic. Tokens are counted as words. `tokens` defaults to the total in `docs`, reduced if
    a domain cannot supply its share. The fit stops when every domain's error is within `tolerance`
    of the total or, for infeasible targets, when the error is provably that close to the optimum.
    Squared errors are scaled by each domain's available tokens. The classifier trains on at most
    `max_examples` labelled ids per domain; posteriors, totals and rates cover all documents.

    Labels with a null id or domain are ignored. Missing weights default to 0, and weights of
    domains with no labelled words are dropped. If no weight remains, every rate is
    min(1, `max_rate`). A text with no words has zero tokens and the prior as its posterior.
    Duplicate rows are each counted and get the same number of copies. Documents with null ids are
    sampled like any other. Other columns are ignored. Texts are never truncated, and empty input
    gives an empty result.
    """
    if min([tokens or 0, *weights.values()]) < 0:
        raise ValueError("weights and tokens must not be negative")
    if min(max_rate, tolerance, max_examples) <= 0:
        raise ValueError("max_rate, tolerance and max_examples must be positive")
    classifier = train_classifier(docs, labels_df, max_examples)
    memberships_df = materialize(
        wrap_rows(docs).select(
            "document", _domain_membership(classifier).alias("member")
        )
    )
    available, _ = _evaluate_descent(
        memberships_df, DescentState(1.0, 1.0), np.zeros(len(classifier.domains))
    )

    shares = np.array([weights.get(name, 0) for name in classifier.domains]) * (
        available > 0
    )
    descent = DescentState(min(1.0, max_rate), max_rate)
    targets = totals = descent.start * available
    if shares.any():
        shares = shares / shares.sum()
        max_tokens = (
            _SCARCEST_DOMAIN_SHARE
            * max_rate
            * (available[shares > 0] / shares[shares > 0]).min()
        )
        targets = shares * (
            min(available.sum(), max_tokens) if tokens is None else tokens
        )
        descent, totals = _run_gradient_descent(
            memberships_df, available, targets, max_rate, tolerance * targets.sum()
        )
    by_domain = (
        dict(zip(classifier.domains, t.tolist(), strict=True))
        for t in (targets, totals)
    )
    return Mixture(classifier, descent, memberships_df, *by_domain)


def train_classifier(
    docs: DataFrame, labels_df: DataFrame, max_examples: int = EXAMPLES_PER_DOMAIN
) -> DomainClassifier:
    """Train multinomial naive Bayes on hashed words, using at most `max_examples` ids per domain.

    The cap keeps the sampled ids small enough to broadcast, so no text is shuffled. The priors are
    reweighted to reflect all labels, not just the sample.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col("domain").cast("string")
    ).dropna()
    matched_df = valid_labels_df.join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    names, sampled_df, sample_weights = _sample_examples(
        materialize(matched_df.distinct()), max_examples
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    examples_df = texts_df.join(F.broadcast(sampled_df), "doc_id")
    partial_counts_df = examples_df.mapInArrow(
        partial(_count_words_by_domain, len(names)), "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )

    counts = np.zeros((len(names), WORD_BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    nonempty = np.flatnonzero(counts.any(axis=1))
    counts, sizes = counts[nonempty], counts[nonempty].sum(axis=1)
    # Smooth in proportion to each domain's size so that unseen words favor no domain.
    likelihoods = np.log(0.99 * counts / sizes[:, None] + 0.01 / WORD_BUCKETS).astype(
        np.float32
    )
    weighted_sizes = sizes * sample_weights[nonempty]
    return DomainClassifier(
        [names[i] for i in nonempty],
        np.log(weighted_sizes / weighted_sizes.sum()),
        likelihoods,
    )


def _sample_examples(
    labels_df: DataFrame, max_per_domain: int
) -> tuple[list[str], DataFrame, np.ndarray]:
    """Sample at most `max_per_domain` ids from each domain.

    Returns the domain names, the sampled ids with their domain index, and each domain's sample
    weight (labelled ids per sampled id).

    Ids are hashed to geometrically distributed levels, and each domain keeps as many of its top
    levels as fit. The cutoffs come from a histogram, so a domain's ids never have to be shuffled
    to a single partition.
    """
    n_levels = _UNIFORM_HASH_BITS * _LEVELS_PER_BIT + 1
    level = F.floor(-_LEVELS_PER_BIT * F.log2(1 - _hash_to_uniform(F.col("doc_id"))))
    histogram = (
        labels_df.groupBy("domain", level).count().take(MAX_DOMAINS * n_levels + 1)
    )
    names = sorted({row.domain for row in histogram})
    if len(names) > MAX_DOMAINS:
        raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")
    tail_counts = np.zeros((len(names), n_levels + 1), np.int64)
    for name, row_level, n_ids in histogram:
        tail_counts[names.index(name), : row_level + 1] += n_ids
    min_levels = (tail_counts <= max_per_domain).argmax(axis=1)
    domain_index = F.array_position(literal_array(names, "string"), F.col("domain")) - 1
    sampled_df = labels_df.filter(
        level >= literal_array(min_levels.tolist(), "long")[domain_index]
    )
    sample_weights = tail_counts[:, 0] / np.maximum(
        tail_counts[np.arange(len(names)), min_levels], 1
    )
    return names, sampled_df.withColumn("domain", domain_index), sample_weights


def _hash_to_uniform(*keys: Column) -> Column:
    """Hash `keys` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(*keys), 64 - _UNIFORM_HASH_BITS)
        / 2.0**_UNIFORM_HASH_BITS
    )


def _hash_word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = batches.word_hashes(texts)
    return (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), counts


def _count_words_by_domain(
    domains: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    histogram = np.zeros(domains * WORD_BUCKETS, np.int64)
    for chunk in batches.iter_chunks(rows):
        buckets, counts = _hash_word_buckets(chunk["text"])
        np.add.at(
            histogram,
            chunk["domain"].to_numpy().repeat(counts) * WORD_BUCKETS + buckets,
            1,
        )
    yield pa.record_batch(
        {"cell": np.flatnonzero(histogram), "count": histogram[histogram > 0]}
    )


def _domain_membership(classifier: DomainClassifier) -> Column:
    """Return each text's token count and the length-weighted mean posterior of its passages."""

    def classify(texts: pa.Array) -> pa.Array:
        buckets, counts = _hash_word_buckets(texts)
        n_passages = -(-counts // PASSAGE_WORDS)
        sizes = (
            counts.repeat(n_passages) + batches.concat_ranges(0, n_passages)
        ) // n_passages.repeat(n_passages)
        scores = np.tile(classifier.priors, (len(sizes), 1))
        for domain, likelihoods in enumerate(classifier.likelihoods):
            scores[:, domain] += batches.run_sums(likelihoods[buckets], sizes)
        probabilities = np.exp(
            scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
        )
        passage_weights = sizes / counts.repeat(n_passages)
        posteriors = batches.run_sums(
            probabilities * passage_weights[:, None], n_passages
        )
        posteriors[counts == 0] = np.exp(classifier.priors)
        posterior_lists = batches.to_list_array(
            posteriors.ravel(), np.full(len(texts), posteriors.shape[1])
        )
        return pa.StructArray.from_arrays(
            [counts, posterior_lists], ["n_tokens", "posterior"]
        )

    return batches.map_texts(classify, F.col("text"), _MEMBERSHIP_SCHEMA)


def _run_gradient_descent(
    memberships_df: DataFrame,
    available: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    max_error: float,
) -> tuple[DescentState, np.ndarray]:
    """Iterate until every domain is within `max_error` tokens of target or the fit is near optimal.

    Small steps do not imply convergence, because fits of similar domain blends start with small
    steps. Instead, each gradient gives a lower bound on the error: the residual along that
    gradient if every rate moved to its more favorable bound.
    """
    scale = np.maximum(available, 1)
    descent = DescentState(min(targets.sum() / available.sum(), max_rate), max_rate)
    totals = lookahead = descent.start * available
    lower_bound = 0.0
    while np.abs(totals - targets).max() > max_error:
        error = np.linalg.norm((totals - targets) / np.sqrt(scale))
        if error - lower_bound <= max_error / np.sqrt(scale.max()):
            break
        gradient = (lookahead - targets) / scale
        descent = descent._replace(gradients=[*descent.gradients, gradient])
        previous, (totals, negative_slope_sum) = totals, _evaluate_descent(
            memberships_df, descent, gradient
        )
        lookahead = totals + _momentum(len(descent.gradients) - 1) * (totals - previous)
        if (residual := max_rate * negative_slope_sum - gradient @ targets) > 0:
            lower_bound = max(lower_bound, residual / np.sqrt(scale @ gradient**2))
    return descent, totals


def _evaluate_descent(
    memberships_df: DataFrame, descent: DescentState, gradient: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the expected tokens per domain and the token-weighted sum of negative slopes."""
    n_domains = len(gradient)

    def compute_partial_sums(
        rows: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            posteriors = _to_matrix(batch["posterior"], n_domains)
            token_counts = batch["n_tokens"].to_numpy()
            totals = (descent.rates(posteriors) * token_counts) @ posteriors
            negative_slope_sum = token_counts @ np.minimum(posteriors @ gradient, 0)
            yield pa.record_batch({"sums": [np.append(totals, negative_slope_sum)]})

    partial_sums_df = memberships_df.select("member.*").mapInArrow(
        compute_partial_sums, "sums array<double>"
    )
    sum_exprs = (
        F.coalesce(F.sum(partial_sums_df.sums[i]), F.lit(0.0))
        for i in range(n_domains + 1)
    )
    *totals, negative_slope_sum = partial_sums_df.agg(*sum_exprs).first()
    return np.array(totals, np.float64), negative_slope_sum


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def _momentum(step: int) -> float:
    return step / (step + 3)
