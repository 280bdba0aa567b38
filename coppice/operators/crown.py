"""Distributed, level-wise splitting of nodes that are too large for a single task, across all trees.

Tasks compute partial counts per node, predictor and value; Spark aggregates them and selects each
node's best split. Every level is materialized to shared storage, so lineage does not grow with depth.
On large data only the smaller child of a split is counted; its sibling is derived by histogram subtraction.
Histograms that fit in a task are shuffled as packed blocks, and only thresholds that can be optimal are ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from coppice.functions.literals import is_in
from coppice.functions.nodes import impurity_cost
from coppice.kernels.blocks import HELD_OUT
from coppice.kernels.histograms import SUM_SCHEMA, sum_histograms
from coppice.kernels.local_search import TreeParams
from coppice.kernels.subtree import NODE_SCHEMA
from coppice.limits import (
    IDLE_ROWS,
    RECOUNT_ROWS,
    ROUTED_NODES,
    WINDOW_ROWS,
    task_count,
)
from coppice.operators.frontier import (
    Frontier,
    CheckpointedBlocks,
    merge_partial_counts,
)
from coppice.operators.relational import aggregate, extend, union_all
from coppice.operators.samples import Samples
from coppice.operators.split_search import find_best_splits, split_candidates
from coppice.sources.scratch import materialize, materialize_with_metrics

# Every block is evaluated against all routes from its origin, so rows are periodically repartitioned by
# their current node: after SHORT_ROUTE levels if many nodes have been added, and always after LONG_ROUTE.
SHORT_ROUTE = 8
LONG_ROUTE = 24
PACKED_CELLS_PER_TASK = 20_000_000

_TREE_COLUMNS = [
    "sample",
    "setting",
    "criterion",
    "max_depth",
    "min_samples_split",
    "min_samples_leaf",
    "dropped",
    "no_weight",
    "yes_weight",
    "root_weight",
    "alphas",
]
_MAY_SPLIT = """no_rows > 0 AND yes_rows > 0 AND no_rows + yes_rows >= min_samples_split
                AND (max_depth IS NULL OR depth < max_depth)"""


@dataclass(frozen=True)
class TopTree:
    """The upper ``levels`` of the trees, and the ``tips`` below them: subtree roots that fit in a single task.

    ``tips_below`` groups the subtree roots by the checkpoint that holds their rows.
    """

    samples: Samples
    levels: Sequence[DataFrame]
    tips: Frontier
    tips_below: Mapping[CheckpointedBlocks, Frontier]
    chosen: Sequence[int] | None = None

    def of_samples(self, chosen: Sequence[int]) -> TopTree:
        return replace(self._where(is_in("sample", chosen)), chosen=chosen)

    def of_settings(self, setting_indices: Sequence[int]) -> TopTree:
        return self._where(is_in("setting", setting_indices))

    def blocks(self) -> DataFrame:
        """Return the row blocks of the subtree roots, with columns ``node``, ``held`` and ``payload``."""
        if not self.levels:
            blocks = self.samples.blocks_per_sample()
            return (
                blocks
                if self.chosen is None
                else blocks.where(is_in("node", self.chosen))
            )
        blocks = union_all(
            source.deliver(roots) for source, roots in self.tips_below.items()
        )
        return blocks.selectExpr(
            "origin AS node", "held_for IS NOT NULL AS held", "payload"
        )

    def _where(self, condition: str) -> TopTree:
        levels = [level.where(condition) for level in self.levels]
        roots_by_checkpoint = {
            source: roots.where(condition) for source, roots in self.tips_below.items()
        }
        return replace(
            self,
            levels=levels,
            tips=self.tips.where(condition),
            tips_below=roots_by_checkpoint,
        )


@dataclass(frozen=True)
class _Level:
    """A level's split decisions, and its ``counts`` if they were materialized for reuse by the next level."""

    splits: DataFrame
    counts: DataFrame | None


def grow_top_tree(samples: Samples, frontier: Frontier, max_rows: int) -> TopTree:
    """Split the roots in ``frontier``, and their descendants, until no node has more than ``max_rows`` rows."""
    if frontier.largest <= max_rows:
        return TopTree(
            samples,
            [],
            replace(frontier, table=extend(frontier.table, node="sample")),
            {},
        )
    rows = CheckpointedBlocks(samples.blocks, samples.n_rows)
    levels: list[DataFrame] = []
    parent_level: _Level | None = None
    roots_by_checkpoint = {rows: [frontier.where(f"size <= {max_rows}")]}
    while frontier.largest > max_rows:
        frontier = frontier.where(f"size > {max_rows}")
        if _routes_exceed_limit(roots_by_checkpoint[rows]) or _most_rows_are_finished(
            rows, frontier
        ):
            # The new checkpoint omits the rows of subtree roots, so a smaller child may no longer be countable.
            (rows, frontier), parent_level = rows.move_to(frontier), None
        if not frontier.is_packed and frontier.most_cells <= WINDOW_ROWS.get(
            frontier.table.sparkSession
        ):
            frontier = replace(frontier, is_packed=True)
            parent_level = None
        if parent_level and parent_level.counts is not None and frontier.is_small:
            terms = _count_by_subtraction(rows, frontier, parent_level, max_rows)
        else:
            terms = extend(rows.count_values(frontier), sign="1")
        parent_level, frontier = _split_level(
            samples, _sum_terms(samples, terms, frontier), frontier, max_rows
        )
        levels.append(_select_decided_nodes(parent_level.splits))
        roots_by_checkpoint.setdefault(rows, []).append(
            frontier.where(f"size <= {max_rows}")
        )
    subtree_roots = [
        Frontier.union(frontiers) for frontiers in roots_by_checkpoint.values()
    ]
    return TopTree(
        samples,
        levels,
        Frontier.union(subtree_roots),
        dict(zip(roots_by_checkpoint, subtree_roots)),
    )


def _split_level(
    samples: Samples, counts: DataFrame, frontier: Frontier, max_rows: int
) -> tuple[_Level, Frontier]:
    """Split each frontier node or make it a leaf. Return the level, and its children as the next frontier."""
    spark = counts.sparkSession
    is_large = frontier.live_rows > RECOUNT_ROWS.get(spark)
    if is_large or frontier.most_cells > WINDOW_ROWS.get(spark):
        counts = materialize(counts)
    partitioned_counts, max_cells = _partition_counts(
        counts, frontier, len(samples.spec.numbers)
    )
    candidates = split_candidates(
        partitioned_counts, samples.spec, max_cells, with_leaf_option=True
    )
    node_params = extend(
        frontier.table, min_samples_leaf=f"IF({_MAY_SPLIT}, min_samples_leaf, NULL)"
    )
    best_splits = find_best_splits(candidates, frontier.for_join(node_params))
    level = best_splits.join(frontier.for_join(frontier.table), ["node", "setting"])
    sizes = [
        f"IF(predictor IS NULL, 0, {side}_no + {side}_yes + held_no + held_yes)"
        for side in ("left", "right")
    ]
    live_rows_expr = " + ".join(f"IF({size} > {max_rows}, {size}, 0)" for size in sizes)
    level, metrics = materialize_with_metrics(
        _with_child_ids(level, frontier.next_id),
        is_small=frontier.is_small,
        count="2 * count(predictor)",
        largest=f"coalesce(max(greatest({', '.join(sizes)})), 0)",
        live_rows=f"coalesce(sum(IF(earlier_alike = 0, {live_rows_expr}, 0)), 0)",
        next_id="max(left_node) + 2",
    )
    next_frontier = Frontier(
        _children(level), most_cells=max_cells, is_packed=frontier.is_packed, **metrics
    )
    return _Level(level, counts.drop("shortlist") if is_large else None), next_frontier


def _count_by_subtraction(
    rows: CheckpointedBlocks, frontier: Frontier, parents: _Level, max_rows: int
) -> DataFrame:
    """Return signed counts for histogram subtraction, counting the smaller child even if it is a subtree root."""
    surplus_expr = "no_rows + yes_rows - 2 * (child_no + child_yes) AS surplus"
    children = _children(
        parents.splits,
        "node AS parent",
        "left_node + int(step = 'L') AS sibling",
        surplus_expr,
    )
    smaller_children = children.where(
        f"(surplus > 0 OR surplus = 0 AND node < sibling) AND size + surplus > {max_rows}"
    )
    terms = (
        smaller_children.selectExpr(
            f"stack(3, parent, sibling, 1, node, sibling, -1, node, node, int(size > {max_rows})) AS (node, goes_to, sign)"
        )
        .where("sign != 0")
        .distinct()
    )
    known_counts = rows.count_values(
        replace(frontier, table=smaller_children)
    ).unionByName(parents.counts)
    return extend(
        known_counts.join(frontier.for_join(terms), "node"), node="goes_to"
    ).drop("goes_to")


def _sum_terms(samples: Samples, terms: DataFrame, frontier: Frontier) -> DataFrame:
    """Sum the signed counts per node. Packed counts also get a ``shortlist`` of candidate split values."""
    if not frontier.is_packed:
        signed_counts = extend(
            terms, no_rows="sign * no_rows", yes_rows="sign * yes_rows"
        )
        return merge_partial_counts(signed_counts).where("no_rows + yes_rows > 0")
    node_params = aggregate(
        frontier.table,
        ["node"],
        f"collect_list(struct({', '.join(TreeParams._fields)})) AS rules",
    )
    n_tasks = task_count(
        terms.sparkSession, frontier.count * frontier.most_cells, PACKED_CELLS_PER_TASK
    )
    partitioned = terms.join(frontier.for_join(node_params), "node").repartition(
        min(n_tasks, frontier.count), "node"
    )
    kernel = partial(sum_histograms, n_categories=len(samples.spec.categories))
    return partitioned.sortWithinPartitions("node").mapInArrow(
        kernel, from_arrow_schema(SUM_SCHEMA)
    )


def _with_child_ids(level: DataFrame, first_id: int) -> DataFrame:
    """Add ``left_node``, a new id shared by trees that split a node identically; the right child is ``left_node + 1``.

    No shuffle follows the id assignment, so a retried task cannot duplicate another task's ids.
    """
    split_window = "OVER (PARTITION BY node ORDER BY predictor, low)"
    ranked = extend(
        level, earlier_alike=f"row_number() {split_window} - rank() {split_window}"
    )
    return extend(
        ranked,
        left_node=f"{first_id} + 2 * (monotonically_increasing_id() - earlier_alike)",
    )


def _partition_counts(
    counts: DataFrame, frontier: Frontier, n_numeric: int
) -> tuple[DataFrame, int]:
    """Return the training value counts with each node's held-out totals, and an upper bound on cells per node.

    Counts are partitioned by node if they fit in one window partition, so the split search needs no further
    shuffle. A node never has more distinct values than its parent, so a measured bound holds for its descendants.
    """
    spark = counts.sparkSession
    max_cells = frontier.most_cells
    window_limit = WINDOW_ROWS.get(spark)
    is_held_out = f"predictor = {HELD_OUT}"
    if frontier.is_packed:
        held_out = f"get(filter(shortlist, cell -> cell.{is_held_out}), 0)"
        totals = (
            f"coalesce({held_out}.{label}_rows, 0) AS held_{label}"
            for label in ("no", "yes")
        )
        cells = counts.selectExpr("node", "shortlist", *totals).selectExpr(
            "* EXCEPT (shortlist)", "inline(shortlist)"
        )
        return cells.where(f"NOT {is_held_out}").repartition("node"), max_cells
    if max_cells > window_limit:
        max_cells = (
            counts.groupBy("node")
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()[0]
        )
    if max_cells > window_limit:
        held_out = counts.where(is_held_out).selectExpr(
            "node", "no_rows AS held_no", "yes_rows AS held_yes"
        )
        counts = counts.join(frontier.for_join(held_out), "node", "left").fillna(
            0, ["held_no", "held_yes"]
        )
    else:
        total_cells = min(
            frontier.count * max_cells, frontier.live_rows * (n_numeric + 1)
        )
        n_tasks = min(task_count(spark, total_cells, window_limit), frontier.count)
        counts = extend(
            counts.repartition(n_tasks, "node"),
            **{
                f"held_{label}": f"sum(IF({is_held_out}, {label}_rows, 0)) OVER (PARTITION BY node ORDER BY predictor, value"
                " ROWS UNBOUNDED PRECEDING)"
                for label in ("no", "yes")
            },
        )
    return counts.where(f"NOT {is_held_out}"), max_cells


def _children(level: DataFrame, *extra: str) -> DataFrame:
    """Return both children of each split, with any ``extra`` columns.

    ``size`` is an upper bound: it assumes that all of the parent's held-out rows reach the child.
    """
    children_expr = """array(
        struct('L' AS step, left_node AS child, left_no AS child_no, left_yes AS child_yes),
        struct('R' AS step, left_node + 1 AS child, right_no AS child_no, right_yes AS child_yes))"""
    return (
        level.where("predictor IS NOT NULL")
        .selectExpr("*", f"inline({children_expr})")
        .selectExpr(
            *_TREE_COLUMNS,
            "child AS node",
            "origin",
            "concat(route, array(struct(predictor, low, high, step = 'R' AS inside))) AS route",
            "concat(node_path, step) AS node_path",
            "depth + 1 AS depth",
            "child_no AS no_rows",
            "child_yes AS yes_rows",
            "no_rows + yes_rows AS parent_rows",
            "child_no + child_yes + held_no + held_yes AS size",
            *extra,
        )
    )


def _select_decided_nodes(level: DataFrame) -> DataFrame:
    weight_no = "no_rows * no_weight"
    weight_yes = "yes_rows * yes_weight"
    return level.selectExpr(
        *(name for name in level.columns if name in NODE_SCHEMA.names),
        "node_path AS anchor",
        f"({impurity_cost(weight_no, weight_yes)} - impurity_after * ({weight_no} + {weight_yes})) / root_weight AS gain",
    )


def _routes_exceed_limit(frontiers: Sequence[Frontier]) -> bool:
    exceeds_node_limit = sum(nodes.count for nodes in frontiers) > ROUTED_NODES.get(
        frontiers[0].table.sparkSession
    )
    return len(frontiers) > (SHORT_ROUTE if exceeds_node_limit else LONG_ROUTE)


def _most_rows_are_finished(rows: CheckpointedBlocks, frontier: Frontier) -> bool:
    """Return whether a level would mostly scan rows whose nodes need no further distributed splits."""
    return rows.n_rows - frontier.live_rows > max(
        frontier.live_rows, IDLE_ROWS.get(frontier.table.sparkSession)
    )
