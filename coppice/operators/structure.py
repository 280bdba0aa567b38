"""Compute the path, depth and decision rule of each node in a stored tree.

Trees are stored as adjacency lists: each row has a ``node_id`` that is unique in the table, and internal
nodes reference their children through ``left_id`` and ``right_id``. Malformed trees are tolerated: a node
with a missing child or an incomplete split condition is treated as a leaf, and its descendants are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coppice.functions.nodes import IS_LEAF, split_condition, impurity_cost
from coppice.kernels.stored_trees import SPLIT_COLUMNS, add_node_paths
from coppice.limits import TREE_NODES
from coppice.operators.relational import (
    aggregate,
    extend,
    first_by,
    salted_join,
    union_all,
)
from coppice.sources.scratch import materialize, materialize_with_metrics

PARENT_PATH = "left(node_path, length(node_path) - 1)"
RULE_SEPARATOR = " AND "
_SIDES = ("left", "right")


def collapse_invalid_splits(nodes: DataFrame) -> DataFrame:
    """Convert nodes with a null child ID or an incomplete split condition to leaves."""
    is_valid_split = """left_id IS NOT NULL AND right_id IS NOT NULL AND feature IS NOT NULL
                  AND (category IS NOT NULL OR threshold IS NOT NULL)"""
    return _keep_splits_where(nodes, is_valid_split)


def _keep_splits_where(nodes: DataFrame, condition: str) -> DataFrame:
    return extend(
        nodes, **{name: f"IF({condition}, {name}, NULL)" for name in SPLIT_COLUMNS}
    )


def _collapse_dangling_splits(
    parents: DataFrame, children: DataFrame, tree_col: str
) -> DataFrame:
    """Convert a parent to a leaf unless both of its children exist in the same tree."""
    child_refs = parents.where(f"NOT {IS_LEAF}").selectExpr(
        tree_col, "node_id AS parent", "explode(array(left_id, right_id)) AS node_id"
    )
    dangling = child_refs.join(children, [tree_col, "node_id"], "left_anti").selectExpr(
        "parent AS node_id", "true AS is_bereft"
    )
    flagged = parents.join(materialize(dangling.distinct()), "node_id", "left")
    return _keep_splits_where(flagged, "is_bereft IS NULL").select(*parents.columns)


def _find_roots(nodes: DataFrame, tree_col: str) -> DataFrame:
    """Return each tree's root. If several nodes have no parent, choose the one with the most rows."""
    children = nodes.where(f"NOT {IS_LEAF}").selectExpr(
        "explode(array(left_id, right_id)) AS node_id"
    )
    return first_by(
        nodes.join(children, "node_id", "left_anti"), [tree_col], ["-n_rows", "node_id"]
    )


def dispatch_by_tree_size(
    nodes: DataFrame,
    tree_col: str,
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform_small`` to trees that fit in one task and ``transform_large`` to any others."""
    oversized = (
        nodes.groupBy(tree_col)
        .count()
        .where(f"count > {TREE_NODES.get(nodes.sparkSession)}")
    )
    if oversized.isEmpty():
        return transform_small(nodes)
    oversized = materialize(oversized)
    small_trees, large_trees = (
        nodes.join(oversized, tree_col, how) for how in ("left_anti", "left_semi")
    )
    return transform_small(small_trees).unionByName(transform_large(large_trees))


def map_trees(
    nodes: DataFrame,
    tree_col: str,
    kernel: Callable,
    added_ddl: str,
    consumed_cols: Sequence[str] = (),
) -> DataFrame:
    """Stream batches of whole trees through an Arrow kernel that appends the columns in ``added_ddl``."""
    schema = StructType(
        [
            *(field for field in nodes.schema if field.name not in consumed_cols),
            *StructType.fromDDL(added_ddl),
        ]
    )
    return (
        nodes.repartition(tree_col)
        .sortWithinPartitions(tree_col)
        .mapInArrow(kernel, schema)
    )


def with_node_paths(
    nodes: DataFrame, tree_col: str, with_rules: bool = False
) -> DataFrame:
    """Add ``node_path`` (``root`` plus L or R per step), ``depth``, ``parent_rows`` and optionally ``rule_text``."""
    nodes = nodes.drop("node_path", "depth", "parent_rows", "rule_text")
    edge_exprs = {"steps_left": "'L'", "steps_right": "'R'"}
    if with_rules:
        edge_exprs |= {
            f"conditions_{side}": f"concat('{RULE_SEPARATOR}', {split_condition(side)})"
            for side in _SIDES
        }
    path_cols = ["steps", "conditions"] if with_rules else ["steps"]
    added_ddl = ", ".join(
        ["parent_rows bigint", *(f"{name} string" for name in path_cols)]
    )
    traversed = dispatch_by_tree_size(
        extend(collapse_invalid_splits(nodes), **edge_exprs),
        tree_col,
        lambda trees: map_trees(
            trees,
            tree_col,
            lambda batches: add_node_paths(batches, tree_col, path_cols),
            added_ddl,
            list(edge_exprs),
        ),
        lambda trees: _traverse_by_pointer_doubling(trees, tree_col, path_cols).drop(
            *edge_exprs
        ),
    )
    rule_exprs = (
        [f"substr(conditions, {len(RULE_SEPARATOR) + 1}) AS rule_text"]
        if with_rules
        else []
    )
    return traversed.selectExpr(
        *nodes.columns,
        "concat('root', steps) AS node_path",
        "length(steps) AS depth",
        "parent_rows",
        *rule_exprs,
    )


def get_top_nodes_with_paths(
    nodes: DataFrame, tree_col: str, max_depth: int
) -> DataFrame:
    """Return nodes down to ``max_depth`` with ``node_path`` and ``depth``, using breadth-first traversal."""
    nodes = collapse_invalid_splits(nodes.drop("node_path", "depth"))
    roots = _find_roots(
        nodes.select(tree_col, "node_id", "left_id", "right_id", "feature", "n_rows"),
        tree_col,
    )
    frontier = materialize(roots.selectExpr(tree_col, "node_id", "'root' AS node_path"))
    levels = []
    has_sibling = f"node_path = 'root' OR count(*) OVER (PARTITION BY {tree_col}, {PARENT_PATH}) = 2"
    for _ in range(max_depth + 2):
        level_nodes = extend(
            nodes.join(frontier, [tree_col, "node_id"]), has_sibling=has_sibling
        )
        levels.append(materialize(level_nodes.where("has_sibling").drop("has_sibling")))
        frontier = (
            levels[-1]
            .where(f"NOT {IS_LEAF}")
            .selectExpr(
                tree_col,
                "stack(2, left_id, node_path || 'L', right_id, node_path || 'R') AS (node_id, node_path)",
            )
        )
    top_nodes = _collapse_dangling_splits(
        union_all(levels[:-1]), union_all(levels[1:]), tree_col
    )
    return extend(top_nodes, depth="length(node_path) - length('root')")


def _traverse_by_pointer_doubling(
    nodes: DataFrame, tree_col: str, path_cols: list[str]
) -> DataFrame:
    """Build paths by linking each node to its ancestor's ancestor, halving the distance to the root per iteration.

    IDs and paths compress so well that, without the merge hints, Spark would broadcast the whole tree every iteration.
    """
    nodes = materialize(_collapse_dangling_splits(nodes, nodes.hint("merge"), tree_col))
    stack_args = ", ".join(
        column
        for side in _SIDES
        for column in (f"{side}_id", *(f"{name}_{side}" for name in path_cols))
    )
    links = nodes.where(f"NOT {IS_LEAF}").selectExpr(
        "node_id AS ancestor",
        "n_rows AS parent_rows",
        f"stack(2, {stack_args}) AS (child, {', '.join(path_cols)})",
    )
    ancestor_exprs = [f"{name} AS upper_{name}" for name in path_cols]
    metrics = {"moved": True}
    while metrics["moved"]:
        ancestor_links = links.selectExpr(
            "child AS ancestor", "ancestor AS next", *ancestor_exprs
        ).hint("merge")
        doubled_links = salted_join(
            links, ancestor_links, "ancestor", "child", "left"
        ).selectExpr(
            "child",
            "parent_rows",
            "coalesce(next, ancestor) AS ancestor",
            "next IS NOT NULL AS moved",
            *(f"concat_ws('', upper_{name}, {name}) AS {name}" for name in path_cols),
        )
        links, metrics = materialize_with_metrics(doubled_links, moved="bool_or(moved)")
    linked_nodes = nodes.join(
        links.withColumnRenamed("child", "node_id").hint("merge"), "node_id", "left"
    ).fillna("", path_cols)
    roots = materialize(
        _find_roots(nodes.hint("merge"), tree_col).selectExpr("node_id AS ancestor")
    )
    reachable_nodes = extend(linked_nodes, ancestor="coalesce(ancestor, node_id)").join(
        roots, "ancestor", "left_semi"
    )
    return reachable_nodes.select(*nodes.columns, "parent_rows", *path_cols)


def with_gains(
    nodes_with_paths: DataFrame, tree_col: str, **extra_exprs: str
) -> DataFrame:
    """Return the ``gain`` (weighted impurity decrease) and the ``extra_exprs`` columns for each ``node_path``."""
    contributions_expr = f"stack(2, node_path, 1, IF(depth > 0, {PARENT_PATH}, NULL), -1) AS (owner, sign)"
    costs = nodes_with_paths.selectExpr(
        tree_col,
        f"{impurity_cost()} AS cost",
        *(f"{sql} AS {name}" for name, sql in extra_exprs.items()),
        contributions_expr,
    )
    return aggregate(
        costs.where("owner IS NOT NULL"),
        [tree_col, "owner AS node_path"],
        "IF(count(*) > 1, max(sign * cost) + sum(IF(sign < 0, -cost, 0)), 0D) AS gain",
        *(f"max(IF(sign > 0, {name}, NULL)) AS {name}" for name in extra_exprs),
    )
