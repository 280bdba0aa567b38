"""Train many exact classification trees in shared Spark jobs.

Each tree is trained on one sample with one setting. Its large nodes, the *top tree*, are split level
by level using aggregations. Once a node fits in a single task it becomes a *subtree root*: its rows are
shuffled to that task, which grows the whole subtree. Node tables are never collected to the driver, so
a tree can be as large as its data. Subtrees are grown only for the requested trees, so a search can build
the top trees of its candidate final models in the passes already required for cross-validation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from coppice.functions.literals import literal
from coppice.kernels.subtree import MAX_INT64, NODE_SCHEMA, grow_subtrees
from coppice.limits import TASK_ROWS, streaming_task_count
from coppice.operators.crown import TopTree, grow_top_tree
from coppice.operators.frontier import Frontier
from coppice.operators.pruning import prune_distributed_trees
from coppice.operators.relational import extend, union_all
from coppice.operators.samples import Samples
from coppice.operators.split_search import with_tree_settings, with_split_names
from coppice.settings import TreeSettings
from coppice.sources.scratch import materialize
from coppice.spec import DataSpec

# Maximum fraction of a job's training rows per subtree, unless the data is too small to justify another level.
SUBTREE_ROW_FRACTION = 0.5
SMALL_DATA_ROWS = 100_000
# Per-task workload for growing subtrees, measured in rows counted once per tree.
MIN_TASK_WORK = 25_000
TARGET_TASK_WORK = 1_000_000


class TreeGrower:
    """Grow one unpruned tree per setting for each sample with training rows. All top trees are built together.

    ``finish`` returns one row per node: ``sample``, ``setting`` (its index in ``settings``), ``node_path``,
    ``depth``, the split (``feature``, ``category``, ``threshold``), training statistics (``n_rows``,
    ``yes_rows``, ``weight_no``, ``weight_yes``, ``parent_rows``) and held-out counts (``held_no``,
    ``held_yes``). ``prune_alpha`` is the smallest of ``alphas`` at which the node is not split, and
    ``parent_alpha`` the smallest at which it is removed; each is infinite if no such alpha exists.
    """

    def __init__(
        self,
        samples: Samples,
        settings: Sequence[TreeSettings],
        alphas: Sequence[float] = (),
    ) -> None:
        self._settings = settings
        self._alphas = sorted(map(float, alphas))
        roots = extend(
            with_tree_settings(samples.roots, settings, samples.spec),
            root_weight="no_rows * no_weight + yes_rows * yes_weight",
            alphas=f"CAST({literal(self._alphas)} AS array<double>)",
            node_path="'root'",
            depth="0",
            parent_rows=str(MAX_INT64),
        )
        max_subtree_rows = _max_subtree_rows(samples, len(settings))
        self._crown = grow_top_tree(
            samples,
            Frontier.at_roots(samples, roots, samples.count * len(settings)),
            max_subtree_rows,
        )
        self._largest_tip = min(max_subtree_rows, samples.largest)

    def finish(
        self,
        setting_indices: Sequence[int],
        samples: Sequence[int] | None = None,
        stored: bool = False,
    ) -> DataFrame:
        """Return nodes for the given settings and samples (default: all). Recomputed on each read unless ``stored``."""
        top_tree = (
            self._crown if samples is None else self._crown.of_samples(samples)
        ).of_settings(setting_indices)
        nodes = _grow_subtrees(
            top_tree,
            {index: self._settings[index] for index in setting_indices},
            self._largest_tip,
        )
        if top_tree.levels and self._alphas:
            # Pruning materializes the subtrees regardless of ``stored``.
            nodes = prune_distributed_trees(
                top_tree.levels, nodes, self._alphas, top_tree.tips.count
            )
        else:
            if top_tree.levels:
                nodes = nodes.unionByName(
                    union_all(top_tree.levels), allowMissingColumns=True
                )
            nodes = materialize(nodes) if stored else nodes
        return _format_nodes(nodes, top_tree.samples.spec)


def grow_trees(
    samples: Samples, settings: Sequence[TreeSettings], alphas: Sequence[float] = ()
) -> DataFrame:
    """Grow all trees with a ``TreeGrower`` and return their nodes."""
    return TreeGrower(samples, settings, alphas).finish(range(len(settings)))


def _max_subtree_rows(samples: Samples, n_settings: int) -> int:
    """Return the row limit for a subtree. Held-out rows use memory but negligible compute time."""
    train_rows = (samples.total_size - samples.count * samples.most_held) * n_settings
    max_train_rows = max(SMALL_DATA_ROWS, int(train_rows * SUBTREE_ROW_FRACTION))
    return min(
        TASK_ROWS.get(samples.blocks.sparkSession), max_train_rows + samples.most_held
    )


def _grow_subtrees(
    top_tree: TopTree, settings: Mapping[int, TreeSettings], max_subtree_rows: int
) -> DataFrame:
    """Shuffle the rows of each subtree root to a task that grows its subtrees.

    Trees that share a subtree root are spread over several lanes, each with a copy of the rows, but
    only as many as needed to avoid straggler tasks. Trees that differ only in ``min_samples_leaf``
    share most splits, so they are grouped into the same lane.
    """
    setting_groups: dict[TreeSettings, int] = {}
    group_ids = [0] * (max(settings) + 1)
    for index, setting in settings.items():
        group_ids[index] = setting_groups.setdefault(
            replace(setting, min_samples_leaf=1), len(setting_groups)
        )
    samples = top_tree.samples
    rows = top_tree.blocks()
    n_rows = (
        samples.total_size
        if top_tree.chosen is None
        else min(samples.total_size, samples.largest * len(top_tree.chosen))
    )
    spark = rows.sparkSession
    total_work = max(n_rows * len(settings), 1)
    n_tasks = min(
        math.ceil(total_work / MIN_TASK_WORK),
        streaming_task_count(spark, total_work, TARGET_TASK_WORK),
    )
    trees_per_lane = max(
        total_work
        // (2 * spark.sparkContext.defaultParallelism * max(max_subtree_rows, 1)),
        1,
    )
    n_lanes = min(math.ceil(len(settings) / trees_per_lane), len(setting_groups))
    lane_expr = f"{literal(group_ids)}[setting] % {n_lanes}"
    subtree_roots = extend(top_tree.tips.table, lane=lane_expr)
    blocks = extend(rows, lane="0")
    if n_lanes > 1:
        active_lanes = top_tree.tips.table.selectExpr(
            "node", f"{lane_expr} AS lane"
        ).distinct()
        blocks = rows.join(top_tree.tips.for_join(active_lanes), "node")
    # Assign consecutive node IDs to consecutive partitions so that a few large subtrees never share a task.
    task_expr = (
        f"int(pmod(node % 16 * {n_lanes} + lane + hash(node div 16), {n_tasks}))"
    )

    def group_by_task(df: DataFrame) -> GroupedData:
        # Re-alias the columns so Spark does not treat the cogroup as an ambiguous self-join.
        assigned = extend(df.toDF(*df.columns), task=task_expr)
        return assigned.repartitionById(n_tasks, "task").groupBy("task", "node", "lane")

    n_categories = len(samples.spec.categories)
    return (
        group_by_task(blocks)
        .cogroup(group_by_task(subtree_roots))
        .applyInArrow(
            lambda node_blocks, trees: grow_subtrees(node_blocks, trees, n_categories),
            from_arrow_schema(NODE_SCHEMA),
        )
    )


def _format_nodes(nodes: DataFrame, spec: DataSpec) -> DataFrame:
    weight_no = "no_rows * no_weight"
    weight_yes = "yes_rows * yes_weight"
    return with_split_names(nodes, spec).selectExpr(
        "sample",
        "setting",
        "node_path",
        "length(node_path) - length('root') AS depth",
        "feature",
        "category",
        "threshold",
        "no_rows + yes_rows AS n_rows",
        "yes_rows",
        f"{weight_no} AS weight_no",
        # Balanced class weights have rounding error; exact ties between classes must be preserved.
        f"IF(abs({weight_yes} - {weight_no}) <= 1e-15 * {weight_no}, {weight_no}, {weight_yes}) AS weight_yes",
        "parent_rows",
        "held_no",
        "held_yes",
        *(
            f"coalesce({name}, double('inf')) AS {name}"
            for name in ("prune_alpha", "parent_alpha")
        ),
    )
