"""Brute-force reference implementations of tree fitting, pruning and metrics: slow, recursive and easy to verify."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from coppice.settings import TreeSettings
from coppice.spec import CALLS, DataSpec


@dataclass(frozen=True)
class Node:
    path: str
    n_rows: int
    yes_rows: int
    weight_no: float
    weight_yes: float
    feature: str | None = None
    category: str | None = None
    threshold: float | None = None
    children: tuple[Node, ...] = ()

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()

    def as_leaf(self) -> Node:
        return Node(
            self.path, self.n_rows, self.yes_rows, self.weight_no, self.weight_yes
        )

    def leaf_for(self, row: dict) -> Node:
        if not self.children:
            return self
        value = row[self.feature]
        return self.children[
            bool(value == self.category if self.category else value > self.threshold)
        ].leaf_for(row)

    def records(self) -> list[dict]:
        fields = ("feature", "category", "threshold", "n_rows", "yes_rows")
        return [
            {
                "node_path": node.path,
                "depth": len(node.path) - 4,
                **{name: getattr(node, name) for name in fields},
            }
            for node in self.walk()
        ]

    def sizes(self) -> dict:
        paths = [node.path for node in self.walk()]
        n_leaves = sum(not node.children for node in self.walk())
        return {
            "depth": max(map(len, paths)) - 4,
            "leaves": n_leaves,
            "nodes": len(paths),
        }


def impurity(criterion: str, weight_no, weight_yes):
    proportions = np.array([weight_no, weight_yes], dtype=float) / (
        weight_no + weight_yes
    )
    if criterion == "gini":
        return 1 - (proportions**2).sum(axis=0)
    return -(proportions * np.log2(np.where(proportions > 0, proportions, 1))).sum(
        axis=0
    )


def _enumerate_splits(
    columns: dict[str, np.ndarray], dropped_cols, spec: DataSpec
) -> tuple[list[tuple], np.ndarray]:
    """Return all candidate splits in feature order, each with a mask of the rows routed to the right child."""
    splits, masks = [], []
    for name in spec.model_columns:
        values = columns[name]
        distinct = [] if name in dropped_cols else sorted(set(values.tolist()))
        if values.dtype == object:
            splits += [(name, level, None) for level in distinct]
            masks += [values == level for level in distinct]
        else:
            splits += [
                (name, None, (low + high) / 2)
                for low, high in zip(distinct, distinct[1:])
            ]
            masks += [values > low for low in distinct[:-1]]
    return splits, np.array(masks)


def grow(rows: pd.DataFrame, settings: TreeSettings, spec: DataSpec = CALLS) -> Node:
    is_yes = (rows["y"] == "yes").to_numpy()
    if settings.class_weight == "balanced":
        class_weight_no, class_weight_yes = (
            len(rows) / (2 * max(size, 1)) for size in ((~is_yes).sum(), is_yes.sum())
        )
    else:
        class_weight_no, class_weight_yes = 1, settings.class_weight or 1

    def weighted_impurity(n_rows, yes_rows):
        weight_no = (n_rows - yes_rows) * class_weight_no
        weight_yes = yes_rows * class_weight_yes
        return (weight_no + weight_yes) * impurity(
            settings.criterion, weight_no, weight_yes
        )

    def build_subtree(columns: dict[str, np.ndarray], path: str) -> Node:
        n_rows = len(columns["y"])
        yes_rows = int(columns["y"].sum())
        leaf = Node(
            path,
            n_rows,
            yes_rows,
            (n_rows - yes_rows) * class_weight_no,
            yes_rows * class_weight_yes,
        )
        if (
            yes_rows in (0, n_rows)
            or n_rows < settings.min_samples_split
            or len(path) - 4 == settings.max_depth
        ):
            return leaf
        splits, masks = _enumerate_splits(columns, settings.dropped, spec)
        right_rows = masks.sum(axis=1)
        right_yes = masks[:, columns["y"]].sum(axis=1)
        valid_indices = np.flatnonzero(
            np.minimum(right_rows, n_rows - right_rows) >= settings.min_samples_leaf
        )
        if not len(valid_indices):
            return leaf
        right_rows = right_rows[valid_indices]
        right_yes = right_yes[valid_indices]
        impurities = weighted_impurity(right_rows, right_yes) + weighted_impurity(
            n_rows - right_rows, yes_rows - right_yes
        )
        impurities /= leaf.weight_no + leaf.weight_yes
        best_index = valid_indices[np.argmax(impurities <= impurities.min() + 1e-12)]
        children = tuple(
            build_subtree(
                {name: values[mask] for name, values in columns.items()},
                path + direction,
            )
            for direction, mask in (("L", ~masks[best_index]), ("R", masks[best_index]))
        )
        return replace(
            leaf,
            **dict(zip(("feature", "category", "threshold"), splits[best_index])),
            children=children,
        )

    tree = build_subtree(
        {**{name: rows[name].to_numpy() for name in spec.predictor_names}, "y": is_yes},
        "root",
    )
    return prune(tree, settings.criterion, settings.ccp_alpha)


def prune(tree: Node, criterion: str, alpha: float) -> Node:
    """Return the smallest subtree that minimizes cost-complexity; ``alpha=0`` disables pruning."""

    def prune_subtree(node: Node) -> tuple[float, Node]:
        weight_fraction = (node.weight_no + node.weight_yes) / (
            tree.weight_no + tree.weight_yes
        )
        leaf_cost = (
            weight_fraction * impurity(criterion, node.weight_no, node.weight_yes)
            + alpha
        )
        if node.children:
            child_costs, children = zip(*map(prune_subtree, node.children))
            if sum(child_costs) < leaf_cost - 1e-15:
                return sum(child_costs), replace(node, children=children)
        return leaf_cost, node.as_leaf()

    return prune_subtree(tree)[1] if alpha else tree


def iter_stored_trees(nodes: list[dict]) -> Iterator[tuple[dict, Node, dict[str, int]]]:
    """Yield the root record, the tree and a path-to-node-ID mapping for each tree in a linked node table."""
    nodes_by_id = {node["node_id"]: node for node in nodes}
    child_ids = {node[column] for node in nodes for column in ("left_id", "right_id")}

    def build_subtree(node: dict, path: str, ids_by_path: dict[str, int]) -> Node:
        ids_by_path[path] = node["node_id"]
        edges = (
            [("L", node["left_id"]), ("R", node["right_id"])] if node["feature"] else []
        )
        children = tuple(
            build_subtree(nodes_by_id[child_id], path + direction, ids_by_path)
            for direction, child_id in edges
        )
        return Node(
            path,
            node["n_rows"],
            0,
            node["weight_no"],
            node["weight_yes"],
            children=children,
        )

    for root in nodes:
        if root["node_id"] not in child_ids:
            ids_by_path: dict[str, int] = {}
            yield root, build_subtree(root, "root", ids_by_path), ids_by_path


def pairwise_auc(scores: np.ndarray, y_true: np.ndarray) -> float | None:
    margins = scores[y_true][:, None] - scores[~y_true]
    return (
        float(((margins > 0) + 0.5 * (margins == 0)).mean()) if margins.size else None
    )


def evaluate_tree(tree: Node, rows: pd.DataFrame) -> dict:
    leaves = [tree.leaf_for(row) for row in rows.to_dict("records")]
    y_true = (rows["y"] == "yes").to_numpy()
    y_pred = np.array(
        [leaf.weight_yes > leaf.weight_no * (1 + 1e-14) for leaf in leaves]
    )
    true_positives = int((y_true & y_pred).sum())
    return {
        "accuracy": float((y_true == y_pred).mean()),
        "error_rate": float((y_true != y_pred).mean()),
        "precision_score": true_positives / max(int(y_pred.sum()), 1),
        "recall_score": true_positives / max(int(y_true.sum()), 1),
        "f1_score": 2 * true_positives / max(int(y_pred.sum() + y_true.sum()), 1),
        "roc_auc": pairwise_auc(
            np.array([leaf.yes_rows / leaf.n_rows for leaf in leaves]), y_true
        ),
    }


def fit_and_evaluate(rows: pd.DataFrame, settings: TreeSettings) -> dict:
    train_df = rows[rows["side"] == "train"]
    test_df = rows[rows["side"] == "test"]
    tree = grow(train_df, settings)
    return {
        **evaluate_tree(tree, test_df),
        "train_accuracy": evaluate_tree(tree, train_df)["accuracy"],
        **tree.sizes(),
    }


def cross_validate(train_df: pd.DataFrame, settings: TreeSettings) -> list[dict]:
    results = []
    for fold in sorted(set(train_df["fold"])):
        fold_train_df, validation_df = (
            train_df[train_df["fold"] != fold],
            train_df[train_df["fold"] == fold],
        )
        tree = grow(fold_train_df, settings)
        results.append(
            {
                "fold": int(fold),
                "fitting_rows": len(fold_train_df),
                "validation_rows": len(validation_df),
                **{
                    name: value
                    for name, value in evaluate_tree(tree, validation_df).items()
                    if name != "error_rate"
                },
                "train_f1": evaluate_tree(tree, fold_train_df)["f1_score"],
                "leaves": tree.sizes()["leaves"],
            }
        )
    return results
