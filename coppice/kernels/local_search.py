"""In-memory split search for a node whose rows fit in one task, using the same rules as the distributed search.

Large nodes are split one at a time. Small nodes are grown in batches, with all open nodes of a batch
sharing one sorted histogram. This keeps the working arrays small regardless of the row count.
A tree with a larger ``min_samples_leaf`` reuses the previous tree and regrows only the affected subtrees.

* A *cell* is a histogram bin for one value of one predictor; bins are ordered by predictor, then by value.
* A *key* packs a node's slot into the high bits and a bin index into the low bits.
* A *tally* packs a row count into the high 32 bits and the positive count into the low 32 bits, so both
  are summed in one operation and tallies are ordered by row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from coppice.kernels.arrays import rank_values, run_lengths, run_starts, chunk_slices
from coppice.kernels.forest import Forest

# Splits with impurities within this tolerance are tied; ties go to the first feature and lowest threshold.
TIE_TOLERANCE = 1e-12
# Larger nodes are split individually; the rest are batched until they total ``BATCH_ROWS`` rows.
SMALL_ROWS = 8192
BATCH_ROWS = 32_768
_HALF = 32


def pack_counts(n_rows, yes_rows=0):
    return (n_rows << _HALF) | yes_rows


def unpack_counts(tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tallies >> _HALF, tallies & (2**_HALF - 1)


class TreeParams(NamedTuple):
    """Hyperparameters and class weights for one tree."""

    criterion: str
    max_depth: int | None
    min_samples_split: int
    min_samples_leaf: int
    dropped: list[int]
    no_weight: float
    yes_weight: float

    def weights(self, tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_rows, yes_rows = unpack_counts(tallies)
        return (n_rows - yes_rows) * self.no_weight, yes_rows * self.yes_weight

    def cost(self, tallies: np.ndarray) -> np.ndarray:
        """Return the impurity multiplied by the total sample weight."""
        n_rows, yes_rows = unpack_counts(tallies)
        return self.cost_of_rows(n_rows - yes_rows, yes_rows)

    def cost_of_rows(self, no_rows: np.ndarray, yes_rows: np.ndarray) -> np.ndarray:
        no = no_rows * self.no_weight
        yes = yes_rows * self.yes_weight
        total = no + yes
        if self.criterion == "gini":
            no *= yes
            no /= total
            no *= 2
            return no
        return no * np.log2(total / (no + 1e-200)) + yes * np.log2(
            total / (yes + 1e-200)
        )

    def may_split(self, depth: int | np.ndarray, totals: np.ndarray) -> np.ndarray:
        n_rows, yes_rows = unpack_counts(totals)
        has_min_rows = n_rows >= max(self.min_samples_split, 2 * self.min_samples_leaf)
        return (
            has_min_rows
            & (0 < yes_rows)
            & (yes_rows < n_rows)
            & (self.max_depth is None or depth < self.max_depth)
        )


class Splits(NamedTuple):
    """Split nodes, each with its best bin, its next non-empty bin, and the packed counts of its children.

    A split is guaranteed to remain the best for any larger ``min_samples_leaf`` up to ``wins_up_to``.
    """

    node: np.ndarray
    cell: np.ndarray
    next_cell: np.ndarray
    left: np.ndarray
    right: np.ndarray
    wins_up_to: np.ndarray

    def per_node(self, split_values: np.ndarray) -> np.ndarray:
        """Scatter a whole tree's per-split values into a per-node array, with -1 at the leaves."""
        values = np.full(2 * len(self.node) + 1, -1, dtype=split_values.dtype)
        values[self.node] = split_values
        return values

    def forest(self) -> Forest:
        return Forest(
            *(self.per_node(2 * np.arange(len(self.node)) + side) for side in (1, 2))
        )

    def totals(self, root_total: int) -> np.ndarray:
        return np.append(root_total, np.column_stack([self.left, self.right]))


class BinnedRows:
    """Training rows encoded as bin indices. ``labelled`` holds ``2 * bin + label`` per row and predictor."""

    def __init__(self, columns: list[np.ndarray], n_categories: int) -> None:
        *self.columns, labels = columns
        self.n_rows, self.n_predictors = len(labels), len(self.columns)
        values, counts, codes = [], [], []
        for column in self.columns:
            distinct, ranks = rank_values(column)
            ranks *= 2
            ranks += labels
            counts.append(np.bincount(ranks, minlength=2 * len(distinct)))
            codes.append(ranks.astype(np.min_scalar_type(2 * len(distinct))))
            values.append(distinct)
        lengths = list(map(len, values))
        offsets = 2 * np.cumsum([0, *lengths[:-1]], dtype=np.int32)
        self.labelled = np.empty((self.n_rows, self.n_predictors), dtype=np.int32)
        for chunk in chunk_slices(self.n_rows, SMALL_ROWS):
            self.labelled[chunk] = (
                np.array([col[chunk] for col in codes], dtype=np.int32)
                + offsets[:, None]
            ).T
        self.value = np.concatenate(values)
        self.predictor = np.repeat(np.arange(self.n_predictors), lengths)
        self.n_levels = sum(lengths[:n_categories])
        self.bits = len(self.value).bit_length()
        self.mask = (1 << self.bits) - 1
        no, yes = np.concatenate(counts).reshape(-1, 2).T
        self.tallies = pack_counts(no + yes, yes)
        self.total = pack_counts(self.n_rows, int(np.count_nonzero(labels)))

    @cached_property
    def _times_log(self) -> np.ndarray:
        counts = np.arange(self.n_rows + 1)
        return counts * np.log2(np.maximum(counts, 1))

    def cost(self, rules: TreeParams, tallies: np.ndarray) -> np.ndarray:
        """Compute ``rules.cost``. Unweighted entropy only needs logarithms of row counts, so it uses a lookup table."""
        if rules.criterion == "gini" or not rules.no_weight == rules.yes_weight == 1:
            return rules.cost(tallies)
        n_rows, yes_rows = unpack_counts(tallies)
        cost = self._times_log.take(n_rows)
        cost -= self._times_log.take(n_rows - yes_rows)
        cost -= self._times_log.take(yes_rows)
        return cost

    def count(
        self, encoded_rows: np.ndarray, slots: np.ndarray, n_slots: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a sparse histogram (sorted keys, packed counts) from a subset of the rows of ``self.labelled``."""
        dtype = np.int32 if (n_slots << self.bits) < 2**30 else np.int64
        keys = np.repeat((slots << (self.bits + 1)).astype(dtype), self.n_predictors)
        keys |= encoded_rows.ravel()
        keys.sort()
        yes_cumsum = np.zeros(len(keys) + 1, dtype=dtype)
        np.cumsum(keys & 1, dtype=dtype, out=yes_cumsum[1:])
        keys >>= 1
        bounds = np.append(run_starts(keys), len(keys))
        return keys.take(bounds[:-1]).astype(np.int64), np.diff(
            pack_counts(bounds, yes_cumsum.take(bounds))
        )

    def count_in(self, rows: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return the packed counts of ``rows`` per bin. ``bins`` must be sorted and include every bin they occupy."""
        if len(rows) * self.n_predictors < len(self.value):
            nonempty_bins, bin_tallies = self.count(
                self.labelled.take(rows, axis=0), np.zeros_like(rows), 1
            )
            tallies = np.zeros_like(bins)
            tallies[np.searchsorted(bins, nonempty_bins)] = bin_tallies
            return tallies
        counts = sum(
            np.bincount(
                self.labelled.take(rows[chunk], axis=0).ravel(),
                minlength=2 * len(self.value),
            )
            for chunk in chunk_slices(
                len(rows), max(BATCH_ROWS, len(self.value) // self.n_predictors)
            )
        )
        no, yes = counts.reshape(-1, 2).take(bins, axis=0).T
        return pack_counts(no + yes, yes)


class _Node(NamedTuple):
    """An open node with its row indices, its non-empty bins and their packed counts."""

    number: int
    depth: int
    total: int
    rows: np.ndarray
    cell: np.ndarray
    tallies: np.ndarray


def _make_open_node(
    node_id: int, depth: int, total: int, rows: np.ndarray, dense_tallies: np.ndarray
) -> _Node:
    nonempty_bins = np.flatnonzero(dense_tallies)
    return _Node(
        node_id, depth, total, rows, nonempty_bins, dense_tallies[nonempty_bins]
    )


class LocalSearch:
    """Grows one subtree. Its root is node 0, and the children of the k-th split are 2k+1 and 2k+2.

    Only the smaller child of a split is counted; the larger one is derived by histogram subtraction.
    ``row_nodes`` holds each row's leaf or the parent of that leaf.
    """

    def __init__(self, cells: BinnedRows, rules: TreeParams, depth: int) -> None:
        self.cells = cells
        self.rules = rules
        self.depth = depth
        self.n_splits = 0
        self.splits = Splits(*np.empty((len(Splits._fields), 0), dtype=np.int64))
        self.row_nodes = np.zeros(cells.n_rows, dtype=np.int32)

    def run(self) -> None:
        cells = self.cells
        self._add(
            self._search(
                [
                    _make_open_node(
                        0,
                        self.depth,
                        cells.total,
                        np.arange(cells.n_rows),
                        cells.tallies,
                    )
                ]
            )
        )

    def raise_leaf_size(self, min_samples_leaf: int) -> np.ndarray:
        """Refit with a larger ``min_samples_leaf``. Return, for each old node, a new node containing all its rows."""
        self.rules = self.rules._replace(min_samples_leaf=min_samples_leaf)
        splits = self.splits
        forest = self.splits.forest()
        totals = self.splits.totals(self.cells.total)
        nodes = np.arange(len(totals))
        steps = np.ones_like(totals)
        is_stale = (forest.left >= 0) & (
            splits.per_node(splits.wins_up_to) < min_samples_leaf
        )
        # Ancestors have lower ids, so this is a node's topmost stale ancestor, or the node itself if it has none.
        merged_into = np.minimum(
            nodes, forest.least_above(np.where(is_stale, nodes, np.inf))
        ).astype(np.int64)
        is_retained = merged_into == nodes
        new_ids = (np.cumsum(is_retained, dtype=np.int32) - 1).take(merged_into)
        valid_idx = np.flatnonzero((is_retained & ~is_stale).take(splits.node))
        self.splits = Splits(
            *(
                field.take(valid_idx)
                for field in splits._replace(node=new_ids.take(splits.node))
            )
        )
        self.row_nodes = new_ids.take(self.row_nodes)
        depths = forest.inherit(self.depth * steps, steps, steps)
        reopened = np.flatnonzero(
            is_retained & is_stale & self.rules.may_split(depths, totals)
        )
        reopened = reopened.take(np.argsort(totals.take(reopened)))
        self._add(
            self._search_again(new_ids[reopened], depths[reopened], totals[reopened])
        )
        return new_ids

    def _add(self, new_splits: Iterator[Splits]) -> None:
        all_splits, self.n_splits = [self.splits], len(self.splits.node)
        for splits in new_splits:
            all_splits.append(splits)
            self.n_splits += len(splits.node)
        self.splits = Splits(*map(np.concatenate, zip(*all_splits)))

    def _search_again(
        self, nodes: np.ndarray, depths: np.ndarray, totals: np.ndarray
    ) -> Iterator[Splits]:
        """Rebuild histograms and grow subtrees for the given leaves, which must be sorted by ascending size."""
        cells = self.cells
        sizes = unpack_counts(totals)[0]
        ranks = np.full(
            2 * self.n_splits + 1, len(nodes), dtype=np.min_scalar_type(len(nodes))
        )
        ranks[nodes] = np.arange(len(nodes))
        rows = np.argsort(ranks.take(self.row_nodes), kind="stable")
        starts = np.append(0, np.cumsum(sizes))
        n_small = np.count_nonzero(sizes <= SMALL_ROWS)
        for start, end in pairwise(
            [*run_starts(starts[:n_small] // BATCH_ROWS), n_small]
        ):
            batch = slice(start, end)
            node_rows = rows[starts[start] : starts[end]]
            yield from _NodeBatch(
                self, nodes[batch], depths[batch], totals[batch], node_rows
            ).levels()
        for i in range(n_small, len(nodes)):
            node_rows = rows[starts[i] : starts[i + 1]]
            tallies = cells.count_in(node_rows, np.arange(len(cells.value)))
            yield from self._search(
                [_make_open_node(nodes[i], depths[i], totals[i], node_rows, tallies)]
            )

    def _search(self, stack: list[_Node]) -> Iterator[Splits]:
        cells, batch, batch_rows = self.cells, [], 0
        while stack:
            node, children = stack.pop(), []
            is_open = self.rules.may_split(node.depth, node.total)
            if is_open and len(node.rows) > SMALL_ROWS:
                node_id, slot, total = np.array([[node.number], [0], [node.total]])
                _, split = _best_splits(
                    cells, self.rules, node_id, slot, total, node.cell, node.tallies
                )
                if len(split.node):
                    children += self._children(
                        node, Splits(*(int(field[0]) for field in split))
                    )
                    yield split
            elif is_open:
                batch.append(node)
                batch_rows += len(node.rows)
            stack += children
            if not children:
                self.row_nodes[node.rows] = node.number
            if batch_rows >= BATCH_ROWS or batch and not stack:
                yield from _NodeBatch.of_counted(self, batch).levels()
                batch, batch_rows = [], 0

    def _children(self, node: _Node, split: Splits) -> Iterator[_Node]:
        cells = self.cells
        if not self.rules.may_split(
            node.depth + 1, np.array([split.left, split.right])
        ).any():
            return
        values = cells.columns[cells.predictor[split.cell]].take(node.rows)
        split_value = int(cells.value[split.cell])
        goes_right = (
            values == split_value
            if split.cell < cells.n_levels
            else values > split_value
        )
        rows = (node.rows.compress(~goes_right), node.rows.compress(goes_right))
        smaller_side = split.right < split.left
        smaller_tallies = cells.count_in(rows[smaller_side], node.cell)
        for side, total in enumerate((split.left, split.right)):
            tallies = (
                smaller_tallies
                if side == smaller_side
                else node.tallies - smaller_tallies
            )
            nonempty = np.flatnonzero(tallies > 0)
            node_id = 2 * self.n_splits + 1 + side
            yield _Node(
                node_id,
                node.depth + 1,
                total,
                rows[side],
                node.cell.take(nonempty),
                tallies.take(nonempty),
            )


def _best_splits(
    cells: BinnedRows,
    rules: TreeParams,
    nodes: np.ndarray,
    slots: np.ndarray,
    totals: np.ndarray,
    keys: np.ndarray,
    tallies: np.ndarray,
) -> tuple[np.ndarray, Splits]:
    """Return the indices of the nodes that have a valid split, and the best split for each."""
    starts = np.searchsorted(keys, slots << cells.bits)
    lengths = run_lengths(starts, len(keys))
    bins = keys & cells.mask
    node_totals = np.repeat(totals, lengths)
    predictor = cells.predictor.take(bins)
    # One side of a split is a single bin (categorical) or a cumulative sum (numeric). Each predictor's counts
    # add up to the node total, which gives the offset of earlier nodes and predictors in the global cumulative sum.
    side = np.cumsum(tallies)
    side -= np.repeat((np.cumsum(totals) - totals) * cells.n_predictors, lengths)
    side -= predictor * node_totals
    np.copyto(side, tallies, where=bins < cells.n_levels)
    other_side = node_totals - side
    with np.errstate(all="ignore"):
        cost = cells.cost(rules, side)
        cost += cells.cost(rules, other_side)
    is_invalid = np.minimum(side, other_side) < pack_counts(rules.min_samples_leaf)
    for dropped in rules.dropped:
        is_invalid |= predictor == dropped
    np.putmask(cost, is_invalid, np.inf)

    min_cost = np.minimum.reduceat(cost, starts)
    tolerance = TIE_TOLERANCE * np.add(*rules.weights(totals))
    # While the best split stays valid, the minimum cost rises by at most one tolerance, so only these can tie with it.
    near = np.flatnonzero(cost <= np.repeat(min_cost + 3 * tolerance, lengths))
    tied = near.compress(
        cost.take(near)
        <= (min_cost + tolerance).take(np.searchsorted(starts, near, "right") - 1)
    )
    node_idx = np.flatnonzero(min_cost < np.inf)
    best, first_near = (
        candidates[np.searchsorted(candidates, starts[node_idx])]
        for candidates in (tied, near)
    )
    leaf_size_limit = unpack_counts(np.minimum(side[best], other_side[best]))[0] * (
        best == first_near
    )
    right = np.where(bins[best] < cells.n_levels, side[best], other_side[best])
    next_bin = bins.take(best + 1, mode="clip")
    return node_idx, Splits(
        nodes[node_idx],
        bins[best],
        next_bin,
        totals[node_idx] - right,
        right,
        leaf_size_limit,
    )


class _NodeBatch:
    """Grows the subtrees of a batch of small nodes, level by level. ``rows`` must be grouped in node order.

    The smaller child of a split gets a new slot, and the larger one reuses its parent's.
    """

    def __init__(
        self,
        search: LocalSearch,
        nodes: np.ndarray,
        depths: np.ndarray,
        totals: np.ndarray,
        rows: np.ndarray,
        histogram: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> None:
        self.cells = search.cells
        self.rules = search.rules
        self.n_splits = search.n_splits
        self.row_nodes = search.row_nodes
        self.all_rows = rows
        self.nodes = nodes
        self.depths = depths
        self.totals = totals
        self.n_slots = len(nodes)
        self.slots = np.arange(len(nodes))
        self.slot_nodes = nodes.copy()
        self.labelled = self.cells.labelled.take(rows, axis=0)
        self.rows, self.row_slots = np.arange(len(rows)), np.repeat(
            self.slots, unpack_counts(totals)[0]
        )
        self.keys, self.tallies = histogram or self.cells.count(
            self.labelled, self.row_slots, self.n_slots
        )

    @classmethod
    def of_counted(cls, search: LocalSearch, nodes: list[_Node]) -> _NodeBatch:
        *scalar_fields, rows, node_bins, tallies = zip(*nodes)
        keys = np.concatenate(
            [bins | (slot << search.cells.bits) for slot, bins in enumerate(node_bins)]
        )
        return cls(
            search,
            *np.array(scalar_fields),
            np.concatenate(rows),
            (keys, np.concatenate(tallies)),
        )

    def levels(self) -> Iterator[Splits]:
        cells, rules = self.cells, self.rules
        while len(self.nodes):
            node_idx, splits = _best_splits(
                cells,
                rules,
                self.nodes,
                self.slots,
                self.totals,
                self.keys,
                self.tallies,
            )
            yield splits
            slots = self.slots[node_idx]
            self.slot_nodes[slots] = splits.node
            self.slot_nodes = np.append(self.slot_nodes, splits.node)
            self._open_children(node_idx, splits)
            if len(self.nodes):
                self._move_smaller_children(slots, splits)
                self._forget_leaves()
        self._note_nodes(self.rows, self.row_slots)

    def _note_nodes(self, rows: np.ndarray, slots: np.ndarray) -> None:
        self.row_nodes[self.all_rows.take(rows)] = self.slot_nodes.take(slots)

    def _open_children(self, node_idx: np.ndarray, splits: Splits) -> None:
        """Advance to the splittable children, listing all larger children first to keep the slots sorted."""
        split_idx = np.arange(len(node_idx))
        right_is_smaller = splits.right < splits.left
        left_nodes = 2 * (self.n_splits + split_idx) + 1
        depths = self.depths[node_idx] + 1
        children = np.hstack(
            [
                [
                    left_nodes + ~right_is_smaller,
                    self.slots[node_idx],
                    depths,
                    np.maximum(splits.left, splits.right),
                ],
                [
                    left_nodes + right_is_smaller,
                    self.n_slots + split_idx,
                    depths,
                    np.minimum(splits.left, splits.right),
                ],
            ]
        )
        self.nodes, self.slots, self.depths, self.totals = children.compress(
            self.rules.may_split(*children[2:]), 1
        )
        self.n_splits += len(node_idx)

    def _move_smaller_children(self, slots: np.ndarray, splits: Splits) -> None:
        """Move the smaller children's rows to new slots and subtract their histograms from their parents'.

        Splits whose children are both leaves are skipped.
        """
        cells = self.cells
        is_open = np.zeros(self.n_slots + len(slots), dtype=bool)
        is_open[self.slots] = True
        active_splits = np.flatnonzero(is_open.take(slots) | is_open[self.n_slots :])
        slot_to_split = np.full(self.n_slots, len(slots))
        slot_to_split[slots.take(active_splits)] = active_splits
        row_splits = slot_to_split.take(self.row_slots)
        moved = self._in_smaller_child(row_splits, splits)
        moved_splits = row_splits.take(moved)
        self.row_slots[moved] = self.n_slots + moved_splits
        keys, tallies = cells.count(
            self.labelled.take(self.rows.take(moved), axis=0), moved_splits, len(slots)
        )
        parent_keys = (slots << cells.bits).take(keys >> cells.bits) | (
            keys & cells.mask
        )
        self.tallies[np.searchsorted(self.keys, parent_keys)] -= tallies
        self.keys = np.append(self.keys, keys + (self.n_slots << cells.bits))
        self.tallies = np.append(self.tallies, tallies)
        self.n_slots += len(slots)

    def _in_smaller_child(self, row_splits: np.ndarray, splits: Splits) -> np.ndarray:
        cells = self.cells
        is_cat = splits.cell < self.cells.n_levels
        right_range = 2 * np.array(
            [splits.cell + ~is_cat, np.where(is_cat, splits.cell + 1, len(cells.value))]
        )
        # With unsigned wraparound, a range's complement is also a range. Finished rows use a trailing empty range.
        start, end = np.where(
            splits.right < splits.left, right_range, right_range[::-1]
        )
        start, span = (
            np.append(bound, 0).astype(np.uint32) for bound in (start, end - start)
        )
        predictor = np.append(cells.predictor[splits.cell], 0)
        codes = self.labelled.take(
            self.rows * cells.n_predictors + predictor.take(row_splits)
        )
        return np.flatnonzero(
            codes.view(np.uint32) - start.take(row_splits) < span.take(row_splits)
        )

    def _forget_leaves(self) -> None:
        """Drop the leaves' histogram entries, and their rows once there are enough to justify compaction."""
        in_use = np.zeros(self.n_slots, dtype=bool)
        in_use[self.slots] = True
        active_idx = np.flatnonzero(
            in_use.take(self.keys >> self.cells.bits) & (self.tallies > 0)
        )
        self.keys, self.tallies = self.keys.take(active_idx), self.tallies.take(
            active_idx
        )
        if self.totals.sum() < pack_counts(len(self.rows) * 4 // 5):
            is_open = in_use.take(self.row_slots)
            active_idx = np.flatnonzero(is_open)
            finished_idx = np.flatnonzero(~is_open)
            self._note_nodes(
                self.rows.take(finished_idx), self.row_slots.take(finished_idx)
            )
            self.rows, self.row_slots = self.rows.take(active_idx), self.row_slots.take(
                active_idx
            )
