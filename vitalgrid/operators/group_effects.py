"""Logistic regression with per-group effects for a high-cardinality column, such as county.

Given the feature weights, a group's optimal effect depends only on its own examples. Executors
therefore solve for the effects, and L-BFGS optimizes only the weights. The optimum is the same as
one-hot encoding the groups, but no per-group data is collected to the driver.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array
from vitalgrid.operators.joins import lookup_join
from vitalgrid.sources.workspace import materialize, materialized

# Weights have a row per class and a column per feature, then padding (always zero) and intercept.
_NO_TRAIT, _INTERCEPT = -2, -1

_CHUNK_BYTES = 2**19
_LBFGS_HISTORY_SIZE = 10
_EFFECT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class GroupedModel:
    """A fitted model with `weights` for the features in `vocabulary` and per-group `effects`."""

    vocabulary: pa.Array
    weights: np.ndarray
    group: str
    effects: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `probability` vector column. Features and groups unseen in training are ignored."""
        vocabulary = self.vocabulary
        weights = self.weights

        @F.arrow_udf("array<double>")
        def predict_proba(features: pa.Array, effect: pa.Array) -> pa.Array:
            effect = effect.flatten().to_numpy().reshape(-1, len(weights)).T
            probs = _softmax(
                _compute_logits(weights, _encode_features(features, vocabulary))
                + effect
            )
            offsets = np.arange(len(features) + 1, dtype=np.int32) * len(weights)
            return pa.ListArray.from_arrays(offsets, probs.T.ravel())

        effect = F.coalesce("_effect", literal_array([0.0] * len(weights), "double"))
        probability = array_to_vector(predict_proba(F.array_distinct("traits"), effect))
        joined_df = lookup_join(df, self.effects, [self.group], "left")
        return joined_df.withColumn("probability", probability).drop("_effect")


class _Chunk(NamedTuple):
    """Distinct examples and their counts for a batch of complete groups, contiguous by group."""

    groups: pa.Array
    sizes: np.ndarray
    labels: np.ndarray
    counts: np.ndarray
    codes: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.sizes) - self.sizes, axis=-1)


def fit_grouped_model(
    training_df: DataFrame,
    group: str,
    vocabulary: pa.Array,
    num_classes: int,
    precision: float,
    tolerance: float,
    max_iterations: int,
) -> GroupedModel:
    """Fit a model on traits, label and the integer column `group`. A null group has zero effect.

    Weights and effects have a Gaussian prior with the given `precision`. Each task holds complete
    groups, with duplicate examples aggregated into counts.
    """
    width = training_df.agg(F.max(F.size("traits"))).first()[0]
    shape = num_classes, len(vocabulary) + 2
    iter_chunks = partial(_iter_chunks, width=width)
    solve_effects = partial(
        _solve_group_effects, precision=precision, max_iterations=max_iterations
    )
    l2_penalty = np.r_[np.full(len(vocabulary), precision), 0, 0]

    def serialize_group(table: pa.Table) -> pa.Table:
        codes = _encode_features(table["traits"].combine_chunks(), vocabulary, width)
        fields = (
            np.column_stack([table["label"].to_numpy(), codes.T])
            .astype("<i4")
            .tobytes()
        )
        counts = table["count"].to_numpy().astype("<f8").tobytes()
        return pa.table(
            {"key": table["key"][:1], "fields": [fields], "counts": [counts]}
        )

    def compute_curvature(chunk: _Chunk) -> np.ndarray:
        return _compute_hessian_diagonal(chunk, shape[1], num_classes, precision)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_gradient_and_loss(chunk: _Chunk) -> np.ndarray:
            effects, probs = solve_effects(chunk, weights)
            label_indices = chunk.labels, np.arange(len(chunk.labels))
            log_loss = -np.sum(chunk.counts * np.log(probs[label_indices]))
            probs[label_indices] -= 1
            grad = np.zeros(shape)
            for class_grad, residuals in zip(grad, probs * chunk.counts, strict=True):
                class_grad += sum(
                    np.bincount(codes, residuals, shape[1]) for codes in chunk.codes
                )
                class_grad[_NO_TRAIT], class_grad[_INTERCEPT] = 0, residuals.sum()
            return np.append(grad, log_loss + precision / 2 * np.sum(effects**2))

        sums = _sum_over_chunks(
            serialized_df, iter_chunks, compute_gradient_and_loss, weights.size + 1
        )
        l2_grad = l2_penalty * weights
        return (
            sums[-1] + np.sum(l2_grad * weights) / 2,
            sums[:-1].reshape(shape) + l2_grad,
        )

    def compute_final_effects(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            effects = solve_effects(chunk, fitted_weights)[0].T.tolist()
            yield pa.record_batch({group: chunk.groups, "_effect": effects})

    key = F.col(group).cast("long").alias("key")
    features = F.array_distinct("traits").alias("traits")
    counts_df = training_df.groupBy(key, features, "label").count()
    groups_df = counts_df.groupBy("key").applyInArrow(
        serialize_group, "key long, fields binary, counts binary"
    )
    with materialized(groups_df, training_df.sparkSession) as serialized_df:
        preconditioner = 1 / (
            _sum_over_chunks(serialized_df, iter_chunks, compute_curvature, shape[1])
            + precision
        )
        fitted_weights = _minimize_lbfgs(
            objective, np.zeros(shape), preconditioner, tolerance, max_iterations
        )
        effects_df = serialized_df.mapInArrow(
            compute_final_effects, f"`{group}` long, _effect array<double>"
        )
        return GroupedModel(vocabulary, fitted_weights, group, materialize(effects_df))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> np.ndarray:
    """Run L-BFGS until the relative loss decrease over the history window is below `tolerance`."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], _LBFGS_HISTORY_SIZE + 1)
    loss, grad = objective(weights)
    for _ in range(max_iterations):
        step, alphas = -grad, []
        for weight_delta, grad_delta in reversed(history):
            alphas.append(
                np.sum(weight_delta * step) / np.sum(weight_delta * grad_delta)
            )
            step = step - alphas[-1] * grad_delta
        step = step * preconditioner
        for (weight_delta, grad_delta), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            step = (
                step
                + (
                    alpha
                    - np.sum(grad_delta * step) / np.sum(weight_delta * grad_delta)
                )
                * weight_delta
            )

        while (expected_decrease := -np.sum(grad * step)) > tolerance**2 * loss:
            next_loss, next_grad = objective(weights + step)
            if next_loss <= loss - 1e-4 * expected_decrease:
                break
            step = step / 4
        else:
            return weights
        history.append((step, next_grad - grad))
        weights = weights + step
        loss = next_loss
        grad = next_grad
        losses.append(loss)
        if losses[0] - loss < tolerance * loss:
            return weights
    raise RuntimeError(f"the fit has not converged after {max_iterations} iterations")


def _solve_group_effects(
    chunk: _Chunk, weights: np.ndarray, precision: float, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's optimal effect by Newton's method, and the resulting class probabilities.

    Each step is damped according to how much it could change the curvature, so it never overshoots.
    """
    identity = np.eye(len(weights))
    has_group = chunk.groups.is_valid().to_numpy(False)
    probs = base_probs = _softmax(_compute_logits(weights, chunk.codes))
    observed = chunk.totals(identity.take(chunk.labels, axis=1) * chunk.counts)
    effects = np.zeros(observed.shape)
    for _ in range(max_iterations):
        weighted_probs = probs * chunk.counts
        expected = chunk.totals(weighted_probs)
        grad = (expected - observed + precision * effects) * has_group
        if (np.abs(grad) <= _EFFECT_TOLERANCE * observed.sum(axis=0)).all():
            return effects, probs
        hessian = identity * (expected.T + precision)[:, None]
        hessian -= chunk.totals(weighted_probs[:, None] * probs).T
        step = np.linalg.solve(hessian, grad.T[..., None])[..., 0].T
        step_range = np.maximum(np.ptp(step, axis=0), _EFFECT_TOLERANCE)
        effects -= step * np.log1p(step_range) / step_range
        probs = base_probs * np.repeat(_softmax(effects), chunk.sizes, axis=1)
        probs /= probs.sum(axis=0)
    raise RuntimeError(f"an effect has not converged after {max_iterations} iterations")


def _compute_hessian_diagonal(
    chunk: _Chunk, num_cols: int, num_classes: int, precision: float
) -> np.ndarray:
    """Estimate the Hessian diagonal at uniform class probabilities, profiling out group effects."""
    group_ids = np.repeat(np.arange(len(chunk.sizes)), chunk.sizes)
    curvatures = chunk.counts / num_classes
    codes = np.vstack([chunk.codes, np.full(len(group_ids), num_cols + _INTERCEPT)])
    pair_ids, pair_indices = np.unique(
        (group_ids * num_cols + codes).ravel(), return_inverse=True
    )
    pair_sums = np.bincount(pair_indices, np.tile(curvatures, len(codes)))
    effect_variance = chunk.groups.is_valid().to_numpy(False) / (
        chunk.totals(curvatures) + precision
    )
    return np.bincount(
        pair_ids % num_cols,
        pair_sums - pair_sums**2 * effect_variance[pair_ids // num_cols],
        num_cols,
    )


def _sum_over_chunks(
    serialized_df: DataFrame,
    iter_chunks: Callable,
    map_fn: Callable[[_Chunk], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum `map_fn` over all chunks on the executors and collect only the total to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(map_fn, iter_chunks(batches)), np.zeros(size))
        yield pa.record_batch({"cell": np.arange(size), "value": sums})

    partial_sums_df = serialized_df.mapInArrow(sum_partition, "cell long, value double")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return totals.sort_by("cell")["value"].to_numpy()


def _iter_chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[_Chunk]:
    for batch in batches:
        lengths = pc.binary_length(batch["fields"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(lengths) - lengths) // _CHUNK_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            rows = batch[start:stop]
            sizes = lengths[start:stop] // (4 * (width + 1))
            fields = np.frombuffer(b"".join(rows["fields"].to_pylist()), "<i4")
            fields = fields.reshape(-1, width + 1).T.astype(np.int64, order="C")
            counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<f8")
            yield _Chunk(rows["key"], sizes, fields[0], counts, fields[1:])


def _encode_features(
    features: pa.Array, vocabulary: pa.Array, width: int = 0
) -> np.ndarray:
    """Encode each example as a column of vocabulary indices, padded to at least `width` entries."""
    lengths = features.value_lengths().to_numpy()
    codes = np.full((len(features), lengths.max(initial=width)), len(vocabulary))
    indices = pc.index_in(features.flatten(), vocabulary).fill_null(len(vocabulary))
    codes[np.arange(codes.shape[1]) < lengths[:, None]] = indices.to_numpy()
    return codes.T


def _compute_logits(weights: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return weights.take(codes, axis=1).sum(axis=1) + weights[:, [_INTERCEPT]]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
