"""Scoring groups of counties over runs of months, within what one task holds."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

# A group stops growing once its score has fallen this far below its best.
EARLY_STOP_MARGIN = 5.0


class ScanConfig(NamedTuple):
    """The months of all series, and what a cluster's score and relative risk must reach."""

    months: np.ndarray
    threshold: float
    min_relative_risk: float = 1.0


class Cluster(NamedTuple):
    members: tuple[int, ...]
    first: int
    last: int
    observed: int
    expected: float
    score: float


def find_clusters(
    counties: pd.DataFrame, centers: list[int], whole: list[int], search: ScanConfig
) -> list[Cluster]:
    """The significant clusters around the `centers`, strongest first. They may overlap.

    The counties of `whole`, if any, are tried as one more group.
    `counties` is indexed by fips, and has the arrays deaths, expected, neighbors, nearby and steps.
    """
    row = {fips: number for number, fips in enumerate(counties.index)}
    deaths, expected = (
        np.stack(counties[name].to_list()) for name in ("deaths", "expected")
    )
    pairs = counties["neighbors"].explode().dropna().astype(np.int64)
    edges = np.stack(
        [counties.index.get_indexer(side) for side in (pairs.index, pairs)]
    )
    edges = edges[:, edges[1] >= 0]
    compact, found = {tuple(sorted(whole))} - {()}, []
    for center in centers:
        is_held = np.array([fips in row for fips in counties.at[center, "nearby"]])
        nearby, steps = (
            counties.at[center, name][is_held] for name in ("nearby", "steps")
        )
        compact.update(
            tuple(sorted(nearby[steps <= radius].tolist())) for radius in set(steps)
        )
        rows = [row[fips] for fips in nearby]
        place = np.full(len(row), -1)
        borders = np.zeros((len(rows), len(rows)), bool)
        place[rows] = np.arange(len(rows))
        ends = place[edges]
        borders[*ends[:, (ends >= 0).all(axis=0)]] = True
        for is_member, *run in grow_connected_zones(
            deaths[rows], expected[rows], borders, search
        ):
            found.append(Cluster(tuple(sorted(nearby[is_member].tolist())), *run))
    for members in compact:
        rows = [row[fips] for fips in members]
        runs = find_excess_windows(
            deaths[rows].sum(axis=0), expected[rows].sum(axis=0), search
        )
        found.extend(Cluster(members, *run) for run in runs)
    return sorted(found, key=lambda cluster: (-round(cluster.score, 9), cluster))


def find_excess_windows(
    deaths: np.ndarray, expected: np.ndarray, search: ScanConfig
) -> Iterator[tuple]:
    """A zone's strongest disjoint runs, as first month, last month, observed, expected and score.

    Only months above their expectation are tried as ends: dropping any other raises the score.
    """
    first, last = _runs(np.flatnonzero(deaths > expected), search.months)
    observed = _sum_windows(deaths, first, last)
    usual = _sum_windows(expected, first, last)
    scores = _log_likelihood_ratio(observed, usual, search) - _window_length_penalty(
        first, last
    )
    for at in _select_disjoint_windows(scores, first, last, search.threshold):
        yield *search.months[[first[at], last[at]]], observed[at], usual[at], scores[at]


def grow_connected_zones(
    deaths: np.ndarray, expected: np.ndarray, borders: np.ndarray, search: ScanConfig
) -> Iterator[tuple]:
    """The strongest connected groups with the first county, each as a mask and a run's figures.

    For every run of months at once, a group takes in the bordering county that raises its score
    most. Each costs the log of the ways in which a group can grow. A group's evidence is at most
    that of its members together, so it need only be grown from a member that is worth this cost.
    """
    cost = 1 + np.log(max(borders.sum(axis=1).mean() - 1, 1))
    first, last = _runs(np.arange(len(search.months)), search.months)
    own = _log_likelihood_ratio(
        *(_sum_windows(series[0], first, last) for series in (deaths, expected)), search
    )
    first, last, scores = first[own > cost], last[own > cost], own[own > cost]
    observed = _sum_windows(deaths, first, last).T
    usual = _sum_windows(expected, first, last).T
    groups = np.tile(np.arange(len(deaths)) == 0, (len(first), 1))
    best = groups.copy()
    frontier = np.tile(borders[0], (len(first), 1))
    growing = np.arange(len(first))
    for added in range(1, len(deaths)):
        inside, figures = groups[growing], (observed[growing], usual[growing])
        joined = (each + (each * inside).sum(axis=1, keepdims=True) for each in figures)
        offers = np.where(
            frontier[growing] & ~inside, _log_likelihood_ratio(*joined, search), -np.inf
        )
        newcomer = offers.argmax(axis=1)
        score = offers.max(axis=1) - added * cost
        groups[growing, newcomer] = True
        frontier[growing] |= borders[newcomer]
        improved = growing[score > scores[growing]]
        best[improved], scores[growing] = groups[improved], np.maximum(
            scores[growing], score
        )
        if not len(growing := growing[score > scores[growing] - EARLY_STOP_MARGIN]):
            break
    scores -= _window_length_penalty(first, last)
    for at in _select_disjoint_windows(scores, first, last, search.threshold):
        totals = observed[at] @ best[at], usual[at] @ best[at]
        yield best[at], *search.months[[first[at], last[at]]], *totals, scores[at]


def _runs(ends: np.ndarray, months: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs between two of `ends` that skip no year."""
    first, last = (ends[side] for side in np.triu_indices(len(ends)))
    is_unbroken = months[last] - months[first] == last - first
    return first[is_unbroken], last[is_unbroken]


def _sum_windows(series: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    so_far = np.cumsum(series, axis=-1)
    return so_far[..., last] - so_far[..., first] + series[..., first]


def _log_likelihood_ratio(
    observed: np.ndarray, usual: np.ndarray, search: ScanConfig
) -> np.ndarray:
    """The Poisson log likelihood ratio of an excess, or 0 if the excess is too slight."""
    ratio = np.maximum(observed / usual, 1)
    log_ratio = observed * np.log(ratio) - (observed - usual)
    return np.where(ratio > search.min_relative_risk, log_ratio, 0)


def _window_length_penalty(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return np.log((last - first + 1) * (last - first + 2))


def _select_disjoint_windows(
    scores: np.ndarray, first: np.ndarray, last: np.ndarray, threshold: float
) -> Iterator[int]:
    open_runs = np.flatnonzero(scores >= threshold)
    while len(open_runs):
        yield (best := open_runs[scores[open_runs].argmax()])
        open_runs = open_runs[
            (first[open_runs] > last[best]) | (last[open_runs] < first[best])
        ]
