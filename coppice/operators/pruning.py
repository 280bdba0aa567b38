"""Minimal cost-complexity pruning.

The cost of a subtree is the weighted impurity of its leaves, normalized by the root's weight,
plus ``alpha`` per leaf. The pruned tree is the smallest minimum-cost subtree. Every node gets a
``prune_alpha``, at which it collapses to a leaf, and a ``parent_alpha``, at which it is removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coppice.functions.literals import literal
from coppice.functions.nodes import IS_LEAF, WEIGHT, impurity_cost
from coppice.kernels.forest import ALPHA_MARGIN
from coppice.kernels.stored_trees import (
    BAND_COLUMNS,
    add_prune_alphas,
    compute_top_tree_alphas,
    prune_band,
)
from coppice.limits import TREE_NODES
from coppice.operators.cuts import (
    IS_LEAF_UNDER_ALPHA,
    RETAINED_BY_ALPHA,
    TREE_SIZE_AGGREGATES,
    cut_list,
)
from coppice.operators.relational import (
    aggregate,
    extend,
    with_running_totals,
    union_all,
)
from coppice.operators.structure import (
    PARENT_PATH,
    dispatch_by_tree_size,
    map_trees,
    with_node_paths,
    with_gains,
    collapse_invalid_splits,
)
from coppice.settings import TreeSettings
from coppice.sources.scratch import materialize, materialize_with_metrics

# Alphas below this threshold are floating-point noise from zero-gain splits.
_REPORTED_ALPHA = "IF(prune_alpha < 1e-12, 0D, prune_alpha)"


def with_prune_alphas(nodes: DataFrame, tree: str) -> DataFrame:
    """Return each node of the stored trees with its ``depth`` and exact ``prune_alpha`` and ``parent_alpha``."""
    columns = [tree, "node_id", "feature", "depth", "prune_alpha", "parent_alpha"]
    return dispatch_by_tree_size(
        collapse_invalid_splits(nodes),
        tree,
        lambda trees: _compute_alphas_per_tree(trees, tree).select(*columns),
        lambda trees: _compute_alphas_by_depth_band(trees, tree).select(*columns),
    )


def _compute_alphas_per_tree(nodes: DataFrame, tree: str) -> DataFrame:
    costs = nodes.selectExpr(
        tree,
        "node_id",
        "left_id",
        "right_id",
        "feature",
        "n_rows",
        f"{WEIGHT} AS weight",
        f"{impurity_cost()} AS cost",
    )
    added_schema = "depth int, prune_alpha double, parent_alpha double"
    return map_trees(
        costs, tree, lambda batches: add_prune_alphas(batches, tree), added_schema
    )


def _compute_alphas_by_depth_band(nodes: DataFrame, tree: str) -> DataFrame:
    """Compute alphas for large trees bottom-up, in depth bands shallow enough for each subtree to fit in a task.

    A subtree propagates only the groups of splits that are pruned before its root. If any subtree would
    receive more groups than the per-task limit, its band is processed with running totals instead.
    """
    max_nodes = TREE_NODES.get(nodes.sparkSession)
    band_height = max(max_nodes.bit_length() - 1, 1)
    nodes_with_paths, metrics = materialize_with_metrics(
        with_node_paths(nodes, tree), deepest="max(depth)", n_nodes="count(*)"
    )
    bucket_expr = f"pmod(hash(anchor), {4 * metrics['n_nodes'] // max_nodes + 1})"
    gains = with_gains(nodes_with_paths, tree, depth="depth", is_split=f"NOT {IS_LEAF}")
    gains = materialize(
        extend(gains, band=f"depth div {band_height}", splits="bigint(NULL)")
    )
    bands: list[DataFrame] = []
    for band in reversed(range(metrics["deepest"] // band_height + 1)):
        inputs = [
            gains.where(f"band = {band}"),
            *(child_band.where("splits IS NOT NULL") for child_band in bands[-1:]),
        ]
        anchor_expr = (
            f"left(node_path, length('root') + {band * band_height}) AS anchor"
        )
        subtrees = union_all(
            df.selectExpr(tree, anchor_expr, "node_path", "gain", "splits")
            for df in inputs
        )
        if (
            not subtrees.where("splits > 0")
            .groupBy(tree, "anchor")
            .count()
            .where(f"count > {max_nodes}")
            .isEmpty()
        ):
            for depth in reversed(range(band * band_height, (band + 1) * band_height)):
                bands.append(
                    _alphas_of_level(
                        gains.where(f"depth = {depth}"),
                        bands[-1].where("splits > 0"),
                        tree,
                    )
                )
            continue
        bands.append(
            materialize(
                extend(subtrees, bundle=bucket_expr)
                .groupBy(tree, "bundle")
                .applyInArrow(
                    lambda table: prune_band(table, tree),
                    f"{tree} {dict(nodes.dtypes)[tree]}, {BAND_COLUMNS}",
                )
            )
        )
    local_alphas = union_all(bands).where("splits IS NULL")
    capped = _cap_alphas_by_ancestors(
        local_alphas,
        local_alphas.selectExpr(tree, "node_path", "prune_alpha AS fall_alpha"),
        [tree],
    )
    root_weights = nodes_with_paths.where("depth = 0").selectExpr(
        tree, f"{WEIGHT} AS root_weight"
    )
    joined = nodes_with_paths.join(capped, [tree, "node_path"]).join(root_weights, tree)
    return extend(
        joined,
        prune_alpha="prune_alpha / root_weight",
        parent_alpha="parent_alpha / root_weight",
    )


def _alphas_of_level(nodes: DataFrame, groups: DataFrame, tree: str) -> DataFrame:
    """Apply ``prune_band`` logic to one level: merge child split groups into a node while they raise its mean gain."""
    node_keys = [tree, "node_path"]
    first_sort_key = "double('-inf')"
    entries = union_all(
        [
            nodes.selectExpr(
                *node_keys,
                "gain",
                "bigint(is_split) AS splits",
                f"{first_sort_key} AS turn",
            ),
            groups.selectExpr(
                tree,
                f"{PARENT_PATH} AS node_path",
                "gain",
                "splits",
                "-gain / splits AS turn",
            ),
        ]
    )
    sum_exprs = ("sum(gain) AS gain", "sum(splits) AS splits")
    grouped = aggregate(entries, [*node_keys, "turn"], *sum_exprs)
    cumulative = with_running_totals(
        grouped, node_keys, ["turn"], {"gain": "gain", "splits": "splits"}
    )
    merge_key = f"IF(-turn >= try_divide(gain_before, splits_before), {first_sort_key}, turn) AS turn"
    merged = extend(
        materialize(aggregate(cumulative, [*node_keys, merge_key], *sum_exprs)),
        anchor="node_path",
    )
    alphas = merged.where(f"turn = {first_sort_key}").selectExpr(
        *node_keys,
        "anchor",
        "coalesce(try_divide(gain, splits), 0D) AS prune_alpha",
        "double('inf') AS parent_alpha",
    )
    return alphas.unionByName(merged.drop("turn"), allowMissingColumns=True)


def _cap_alphas_by_ancestors(
    nodes: DataFrame, collapse_alphas: DataFrame, tree: Sequence[str]
) -> DataFrame:
    """Cap each subtree's alphas at the minimum ``fall_alpha`` on the path from the tree root to its ``anchor``."""
    ancestors = nodes.where("node_path = anchor").selectExpr(
        *tree, "anchor", "explode(sequence(length('root'), length(anchor))) AS steps"
    )
    caps = aggregate(
        extend(ancestors, node_path="left(anchor, steps)").join(
            collapse_alphas, [*tree, "node_path"]
        ),
        [*tree, "anchor"],
        "min(fall_alpha) AS cap",
        "min(IF(node_path != anchor, fall_alpha, NULL)) AS parent_cap",
    )
    return extend(
        nodes.join(materialize(caps), [*tree, "anchor"], "left"),
        prune_alpha="least(prune_alpha, cap)",
        parent_alpha="least(parent_alpha, parent_cap)",
    )


def compute_split_alphas(nodes: DataFrame, tree: str) -> DataFrame:
    """Return the smallest alpha at which each split of the stored trees is pruned."""
    splits = with_prune_alphas(nodes, tree).where(f"NOT {IS_LEAF}")
    return splits.selectExpr("node_id", tree, f"{_REPORTED_ALPHA} AS prune_alpha")


def compute_pruned_sizes(
    nodes: DataFrame, tree: str, alphas: Sequence[float]
) -> DataFrame:
    """Compute each stored tree's size at each alpha, and its leaf reduction relative to the smallest alpha."""
    candidates = {
        order: TreeSettings(ccp_alpha=alpha) for order, alpha in enumerate(alphas)
    }
    leaves = (
        with_prune_alphas(nodes, tree)
        .selectExpr("*", f"inline({cut_list(candidates)})")
        .where(f"{RETAINED_BY_ALPHA} AND {IS_LEAF_UNDER_ALPHA}")
    )
    sizes = aggregate(
        leaves, [tree, "candidate_order", "ccp_alpha"], *TREE_SIZE_AGGREGATES
    )
    return extend(
        sizes, leaf_reduction=f"1 - leaves / max(leaves) OVER (PARTITION BY {tree})"
    )


def sample_alpha_paths(nodes: DataFrame, tree: str, most: int = 40) -> DataFrame:
    """Sample up to ``most`` alphas per stored tree: zero plus evenly spaced entries of its pruning path.

    The largest alpha, which prunes the tree to its root, is excluded unless it is the only positive one.
    """
    if most < 2:
        raise ValueError("An alpha sample needs at least two candidates")
    # Leaves supply the zero alpha at the start of every pruning path.
    path = (
        with_prune_alphas(nodes, tree)
        .selectExpr(tree, f"{_REPORTED_ALPHA} AS ccp_alpha")
        .distinct()
    )
    path, metrics = materialize_with_metrics(path, n_alphas="count(*)")
    with_previous = with_running_totals(
        path, [tree], ["ccp_alpha"], {}, metrics["n_alphas"]
    )
    deduplicated = with_previous.where(
        "preceding IS NULL OR ccp_alpha - preceding > 1e-9 * ccp_alpha"
    ).drop("preceding")
    ranked = with_running_totals(
        deduplicated, [tree], ["ccp_alpha"], {"alphas": "1"}, metrics["n_alphas"]
    )
    # Positive alphas are indexed from 0; ``last`` is the index of the largest eligible alpha.
    indexed = extend(
        ranked, place="alphas_before - 1", last="greatest(alphas_total - 3, 0)"
    )
    alpha_window = f"OVER (PARTITION BY {tree} ORDER BY ccp_alpha)"
    n_intervals = most - 2
    is_sampled = f"last <= {n_intervals} OR exists(sequence(0, {n_intervals}), pick -> rint(pick * last / {max(n_intervals, 1)}) = place)"
    sampled = indexed.where(f"ccp_alpha = 0 OR place <= last AND ({is_sampled})")
    return sampled.selectExpr(
        tree, f"row_number() {alpha_window} - 1 AS candidate_order", "ccp_alpha"
    )


def prune_distributed_trees(
    crown: Sequence[DataFrame],
    subtrees: DataFrame,
    alphas: Sequence[float],
    max_top_nodes: int,
) -> DataFrame:
    """Finish pruning trees whose subtrees were grown and pruned in separate tasks.

    Each subtree reports its *surplus* per alpha: its gain minus the complexity penalty for its leaves.
    Surpluses are summed bottom-up through the top tree (``crown``), and a node collapses at the first alpha
    with zero surplus. That alpha then caps those of its descendants. ``max_top_nodes`` bounds the top tree's
    size, including subtree roots; if it exceeds the per-task limit, each level uses one aggregation.
    """
    subtrees = materialize(subtrees)
    compute_alphas = (
        _compute_collapse_alphas_per_tree
        if max_top_nodes <= TREE_NODES.get(subtrees.sparkSession)
        else _compute_collapse_alphas_by_level
    )
    collapse_alphas = compute_alphas(
        crown, subtrees.where("node_path = anchor"), alphas
    )
    nodes = subtrees.unionByName(union_all(crown), allowMissingColumns=True)
    return _cap_alphas_by_ancestors(nodes, collapse_alphas, ["sample", "setting"])


def _compute_collapse_alphas_per_tree(
    crown: Sequence[DataFrame], tips: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    node_keys = ["sample", "setting", "node_path"]
    nodes = (
        union_all(crown)
        .select(*node_keys, "gain")
        .unionByName(tips.select(*node_keys, "surplus"), allowMissingColumns=True)
    )
    return nodes.groupBy("sample", "setting").applyInArrow(
        lambda table: compute_top_tree_alphas(table, alphas),
        "sample bigint, setting int, node_path string, fall_alpha double",
    )


def _compute_collapse_alphas_by_level(
    crown: Sequence[DataFrame], tips: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    node_keys = ["sample", "setting", "node_path"]
    parent_keys = ["sample", "setting", f"{PARENT_PATH} AS node_path"]
    alpha_grid = literal(list(map(float, alphas)))
    subtree_surpluses = materialize(
        tips.selectExpr(
            *node_keys, "posexplode(surplus) AS (place, surplus)"
        ).selectExpr(*parent_keys, f"{alpha_grid}[place] AS alpha", "surplus")
    )
    surpluses: list[DataFrame] = []
    for depth, level in reversed(list(enumerate(crown))):
        split_surpluses = level.selectExpr(
            *node_keys, "gain", f"explode({alpha_grid}) AS alpha"
        ).selectExpr(
            *node_keys, "alpha", f"gain - alpha * {literal(ALPHA_MARGIN)} AS surplus"
        )
        inputs = [
            split_surpluses,
            subtree_surpluses.where(f"length(node_path) = length('root') + {depth}"),
        ]
        inputs += [
            child_level.selectExpr(*parent_keys, "alpha", "surplus")
            for child_level in surpluses[-1:]
        ]
        total = aggregate(
            union_all(inputs),
            [*node_keys, "alpha"],
            "greatest(sum(surplus), 0D) AS surplus",
        )
        surpluses.append(materialize(total))
    return aggregate(
        union_all(surpluses).where("surplus = 0"), node_keys, "min(alpha) AS fall_alpha"
    )
