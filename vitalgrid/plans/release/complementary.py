"""Complementary cell suppression for county-month counts and their marginal totals.

Each state-year is a county-by-month table whose last row and column hold the totals. A suppressed
cell is protected if another integer table, with a different value in that cell, is consistent with
all published values. This holds if and only if the cell lies on a cycle of suppressed cells,
alternating between rows and columns, around which one death can be shifted (Gusfield, "A graph
theoretic approach to statistical data security", 1988). Zeros are always published, so an attacker
is assumed to know that a suppressed 1 cannot be any lower.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vitalgrid.functions.keys import (
    COUNTY_YEAR_KEYS,
    MONTHS,
    STATE_YEAR_KEYS,
    state_code,
)
from vitalgrid.operators.panel import count_by_month
from vitalgrid.plans.release.small_counts import MAX_SUPPRESSED_COUNT, publish_release
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data

ALL_COUNTIES = -1
ALL_MONTHS = 0

_RELEASE_SCHEMA = "state_code bigint, year int, fips bigint, month int, deaths bigint, suppressed boolean"

# Cost of routing a cycle through an already suppressed cell. Any other cell costs about 1.
_REUSE_COST = 1e-6

# The search is greedy, so it is restarted this many times with jittered costs, keeping the best.
MAX_RETRIES = 3


def complementary_suppression(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish county-month opioid deaths with state (fips -1) and annual (month 0) totals.

    Counts from 1 to 9 are suppressed, along with as few complementary cells as a greedy search
    needs to prevent their recovery. The output does not distinguish primary from complementary
    suppressions, as that would help an attacker infer the values. Tables are processed in
    parallel; the range of county codes limits each to 1,001 rows.

    Never publish this together with `suppressed_release_table` or any other table of the same
    deaths. That table discloses county-year totals that are suppressed here to protect small counts.
    """
    study = Study(spark, data)
    spine = study.county_years().select(state_code(), *COUNTY_YEAR_KEYS)
    county_year_counts = count_by_month(study.opioid_deaths(), spine, COUNTY_YEAR_KEYS)
    release = county_year_counts.groupBy(STATE_YEAR_KEYS).applyInPandas(
        _build_release_table, _RELEASE_SCHEMA
    )
    return publish_release(
        release, [*STATE_YEAR_KEYS, "fips", "month"], ["deaths"], out_dir
    )


def _build_release_table(key: tuple, counties: pd.DataFrame) -> pd.DataFrame:
    counties = counties.sort_values("fips")
    table = with_margins(np.stack(counties["by_month"].to_list()))
    suppressed = select_suppressed_cells(table).ravel()
    row_labels = [*counties["fips"], ALL_COUNTIES]
    column_labels = [*MONTHS, ALL_MONTHS]
    return pd.DataFrame(
        {
            "state_code": key[0],
            "year": key[1],
            "fips": np.repeat(row_labels, len(column_labels)),
            "month": np.tile(column_labels, len(row_labels)),
            "deaths": pd.arrays.IntegerArray(table.ravel(), mask=suppressed),
            "suppressed": suppressed,
        }
    )


def with_margins(counts: np.ndarray) -> np.ndarray:
    with_row_totals = np.column_stack([counts, counts.sum(axis=1)])
    return np.vstack([with_row_totals, with_row_totals.sum(axis=0)])


class _CycleEdges(NamedTuple):
    """Per-cell masks or costs of the directed column-to-row and row-to-column edges."""

    into_row: np.ndarray
    out_of_row: np.ndarray


def select_suppressed_cells(table: np.ndarray) -> np.ndarray:
    """Return a mask of primary and irredundant complementary cells for a table with margins."""
    primary = (table > 0) & (table <= MAX_SUPPRESSED_COUNT)
    margin_level = np.zeros(table.shape, dtype=int)
    margin_level[-1, :] += 1
    margin_level[:, -1] += 1

    # The edge direction that increases an inner cell or the grand total decreases a row or column total.
    can_increase = table > 0
    can_decrease = table > 1
    is_subtotal = margin_level == 1
    edges = _CycleEdges(
        np.where(is_subtotal, can_increase, can_decrease),
        np.where(is_subtotal, can_decrease, can_increase),
    )

    # Totals and large counts are the most useful cells to publish, so they cost slightly more.
    base_cost = 1 + 0.01 * margin_level + 0.001 * table / max(table.max(), 1)
    best = _add_complementary_cells(primary, edges, base_cost)
    rng = np.random.default_rng(0)
    for _ in range(MAX_RETRIES if (best & ~primary).sum() > 1 else 0):
        candidate = _add_complementary_cells(
            primary, edges, base_cost + rng.uniform(0, 0.5, table.shape)
        )
        best = min(
            best, candidate, key=lambda mask: (mask.sum(), base_cost[mask].sum())
        )
    return best


def _add_complementary_cells(
    primary: np.ndarray, edges: _CycleEdges, base_cost: np.ndarray
) -> np.ndarray:
    """Greedily suppress the cheapest cycle for each unprotected cell, then prune redundant cells."""
    suppressed = primary.copy()
    while (unprotected := primary & ~_find_cells_on_cycles(suppressed, edges)).any():
        # Prefer cells that share a row or column with an unprotected cell, as they may protect it too.
        discount = 0.1 * unprotected.any(axis=1, keepdims=True) + 0.1 * unprotected.any(
            axis=0
        )
        cost = np.where(suppressed, _REUSE_COST, base_cost - discount)
        edge_costs = _CycleEdges(
            *(np.where(allowed, cost, np.inf) for allowed in edges)
        )
        cell = np.unravel_index((base_cost * unprotected).argmax(), base_cost.shape)
        _, cycle = min(
            _find_min_cost_cycle(cell, edge_costs),
            _find_min_cost_cycle(cell, _CycleEdges(*edge_costs[::-1])),
        )
        suppressed[tuple(zip(*cycle, strict=True))] = True

    for cell in sorted(
        map(tuple, np.argwhere(suppressed & ~primary)),
        key=lambda cell: -base_cost[cell],
    ):
        suppressed[cell] = False
        suppressed[cell] = (primary & ~_find_cells_on_cycles(suppressed, edges)).any()
    return suppressed


def _find_cells_on_cycles(suppressed: np.ndarray, edges: _CycleEdges) -> np.ndarray:
    """Return a mask of the suppressed cells that lie on a cycle.

    A cell is on a cycle if its row links its column with another column, and the other rows
    provide a return path.
    """
    n_columns = suppressed.shape[1]
    off_diagonal = 1 - np.eye(n_columns)
    in_edges, out_edges = ((suppressed & allowed).astype(float) for allowed in edges)
    adjacency = in_edges.T @ out_edges * off_diagonal

    # Removing most rows leaves column reachability unchanged, so they share graph 0. A row that is
    # the only link between two columns gets its own graph, with that row's links removed.
    is_sole_link = (in_edges @ (adjacency == 1) * out_edges).any(axis=1)
    row_adjacency = (
        in_edges[is_sole_link, :, None]
        * out_edges[is_sole_link, None, :]
        * off_diagonal
    )
    graphs = np.concatenate([adjacency[None], adjacency - row_adjacency])
    for _ in range(n_columns.bit_length()):
        graphs = np.minimum(graphs + graphs @ graphs, 1)
    reachability = (graphs * off_diagonal)[np.cumsum(is_sole_link) * is_sole_link]
    cycle_in_edges = in_edges * np.einsum("rb,rba->ra", out_edges, reachability)
    cycle_out_edges = out_edges * np.einsum("ra,rba->rb", in_edges, reachability)
    return cycle_in_edges + cycle_out_edges > 0


def _find_min_cost_cycle(
    cell: tuple[int, int], costs: _CycleEdges
) -> tuple[float, list[tuple[int, int]]]:
    """Return the cost and cells of the shortest path from the cell's column to its row (Bellman-Ford)."""
    row, column = cell
    into_row = costs.into_row.copy()
    into_row[cell] = np.inf
    column_distances = np.full(into_row.shape[1], np.inf)
    column_distances[column] = costs.out_of_row[cell]
    while True:
        entry_costs = column_distances + into_row
        exit_costs = entry_costs.min(axis=1, keepdims=True) + costs.out_of_row
        if (exit_costs >= column_distances).all():
            break
        column_distances = np.minimum(column_distances, exit_costs.min(axis=0))
    total_cost, cycle = entry_costs[row].min(), []
    while np.isfinite(total_cost):
        previous_column = entry_costs[row].argmin()
        cycle.append((row, previous_column))
        if previous_column == column:
            break
        row = exit_costs[:, previous_column].argmin()
        cycle.append((row, previous_column))
    return total_cost, cycle
