"""Merge the per-task histograms of each node and discard thresholds that cannot be the best split."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

from coppice.kernels.arrays import rank_values, run_starts
from coppice.kernels.blocks import Batches, Columns, decode, encode
from coppice.kernels.local_search import TIE_TOLERANCE, TreeParams

CELL_FIELDS = ("predictor", "value", "no_rows", "yes_rows")
SUM_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "payload": pa.binary(),
        "shortlist": pa.list_(pa.struct(dict.fromkeys(CELL_FIELDS, pa.int64()))),
    }
)
CELLS_PER_BATCH = 500_000
# Much larger than the tie tolerance, so rounding error never excludes a threshold from the exact search.
SHORTLIST_TOLERANCE = 1000 * TIE_TOLERANCE


def sum_histograms(batches: Batches, n_categories: int) -> Batches:
    """Aggregate rows of (node, sign, payload, rules) into one row per node. Input must be sorted by node."""
    column_names = ("node", "sign", "payload", "rules")
    rows = (
        row for batch in batches for row in zip(*(batch[name] for name in column_names))
    )
    for node, node_rows in groupby(rows, key=lambda row: row[0].as_py()):
        partials, n_cells = [], 0
        for _, sign, payload, rules in node_rows:
            predictor, value, no_rows, yes_rows = decode([payload])
            partials.append(
                [predictor, value, sign.as_py() * no_rows, sign.as_py() * yes_rows]
            )
            n_cells += len(value)
            if n_cells > CELLS_PER_BATCH:
                partials = list(_sums_per_predictor(partials))
                n_cells = 0
        sums, tree_params = list(_sums_per_predictor(partials)), [
            TreeParams(**params) for params in rules.as_py()
        ]
        candidates = _concat_columns(
            (
                counts
                if counts[0][0] < n_categories
                else _shortlist_splits(counts, tree_params)
            )
            for counts in sums
        )
        shortlist = pa.ListArray.from_arrays(
            [0, len(candidates[0])], pa.StructArray.from_arrays(candidates, CELL_FIELDS)
        )
        yield pa.record_batch(
            [[node], [encode(_concat_columns(sums))], shortlist], schema=SUM_SCHEMA
        )


def _concat_columns(chunks: Iterable[Columns]) -> Columns:
    return list(map(np.concatenate, zip(*chunks)))


def _sums_per_predictor(partials: list[Columns]) -> Iterator[Columns]:
    predictor, value, *counts = _concat_columns(partials)
    order = np.argsort(predictor, kind="stable")
    for rows in np.split(order, run_starts(predictor.take(order))[1:]):
        values, ranks = rank_values(value.take(rows))
        no_rows, yes_rows = (
            np.bincount(ranks, count.take(rows)).astype(np.int64) for count in counts
        )
        if len(nonzero := np.flatnonzero(no_rows + yes_rows)):
            yield [
                np.full(len(nonzero), int(predictor[rows[0]])),
                values[nonzero],
                no_rows[nonzero],
                yes_rows[nonzero],
            ]


def _shortlist_splits(counts: Columns, tree_params: list[TreeParams]) -> Columns:
    """Reduce a numeric predictor's histogram to its last value and those on either side of each tree's best splits.

    Each dropped value is merged into the next retained one, preserving those splits' row counts and thresholds.
    """
    predictor, value, no_rows, yes_rows = counts
    cum_no = np.cumsum(no_rows)
    cum_yes = np.cumsum(yes_rows)
    left = (cum_no[:-1], cum_yes[:-1])
    right = (cum_no[-1] - cum_no[:-1], cum_yes[-1] - cum_yes[:-1])
    min_child_rows = np.minimum(sum(left), sum(right))
    selected = [[len(value) - 1]]
    for params in tree_params:
        if len(
            valid_splits := np.flatnonzero(min_child_rows >= params.min_samples_leaf)
        ):
            cost = (params.cost_of_rows(*left) + params.cost_of_rows(*right))[
                valid_splits
            ]
            best = valid_splits[
                cost
                <= cost.min()
                + SHORTLIST_TOLERANCE
                * (cum_no[-1] * params.no_weight + cum_yes[-1] * params.yes_weight)
            ]
            selected += [best, best + 1]
    selected = np.unique(np.concatenate(selected))
    return [
        predictor[selected],
        value[selected],
        np.diff(cum_no[selected], prepend=0),
        np.diff(cum_yes[selected], prepend=0),
    ]
