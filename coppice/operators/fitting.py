"""Fit and evaluate many candidate settings while growing as few trees as possible.

A tree with a depth or split limit is a truncation of the unconstrained tree, and a pruned tree is a
subtree of the unpruned one. Candidates that differ only in these ways share one base tree: a grid
of 216 settings needs 6 trees per fold, and 80 pruning candidates need 2. Since held-out rows are
counted at every node during growth, all candidates are scored from the node table alone.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from coppice.functions import rates
from coppice.functions.literals import array_of, is_in, literal
from coppice.functions.nodes import IS_LEAF, PREDICTION
from coppice.operators.cuts import (
    IS_LEAF_UNDER_ALPHA,
    IS_LEAF_UNDER_LIMITS,
    RETAINED_BY_ALPHA,
    RETAINED_BY_LIMITS,
    cut_list,
)
from coppice.operators.growth import TreeGrower
from coppice.operators.metrics import (
    CONFUSION_CELLS,
    area_under_roc,
    confusion_cell_exprs,
    with_rate_metrics,
)
from coppice.operators.relational import extend, union_all
from coppice.operators.samples import Samples
from coppice.settings import TreeSettings

NODE_COLUMNS = (
    "node_path",
    "depth",
    "feature",
    "category",
    "threshold",
    "n_rows",
    "yes_rows",
)
# Node ids in a fitted tree have the format "<model name>:<path>".
LEAF_PATH = "substring_index(leaf_id, ':', -1)"


def group_candidates_by_base_tree(
    candidates: Sequence[TreeSettings],
) -> dict[TreeSettings, dict[int, TreeSettings]]:
    """Map the settings of each base tree to the indexed candidates that can be derived from it."""
    pruned_bases = {
        replace(candidate, ccp_alpha=0.0)
        for candidate in candidates
        if candidate.ccp_alpha
    }
    groups: dict[TreeSettings, dict[int, TreeSettings]] = defaultdict(dict)
    for index, candidate in enumerate(candidates):
        base = replace(candidate, ccp_alpha=0.0)
        # Pruning evaluates whole subtrees, so a pruned candidate needs a base tree with exactly its limits.
        group_key = (
            base
            if base in pruned_bases
            else replace(base, max_depth=None, min_samples_split=2)
        )
        groups[group_key][index] = candidate
    plan: dict[TreeSettings, dict[int, TreeSettings]] = defaultdict(dict)
    for group_key, members in groups.items():
        depths = [member.max_depth for member in members.values()]
        min_split = min(member.min_samples_split for member in members.values())
        base_settings = replace(
            group_key,
            max_depth=None if None in depths else max(depths),
            min_samples_split=min_split,
        )
        plan[base_settings].update(members)
    return dict(plan)


def fit_trees(samples: Samples, candidates: Sequence[TreeSettings]) -> DataFrame:
    """Fit one tree per sample and candidate, and return their nodes indexed by ``candidate_order``.

    Besides ``NODE_COLUMNS`` each node has its ``criterion``, its class weights (``weight_no``,
    ``weight_yes``) and the counts of held-out rows that reach it (``held_no``, ``held_yes``).
    """
    return BaseTrees.grow(samples, candidates).cut(candidates)


@dataclass(frozen=True)
class BaseTrees:
    """The base trees from which each candidate's tree is derived by truncation and pruning.

    Unless their nodes are materialized in ``stored``, only the large nodes are split up front, and the rest
    are grown on demand. Candidates that are not in the ``plan`` are derived from the ``borrowed`` trees.
    """

    growth: TreeGrower
    plan: Mapping[TreeSettings, Mapping[int, TreeSettings]]
    stored: DataFrame | None = None
    samples: Sequence[int] | None = None
    borrowed: BaseTrees | None = None

    @classmethod
    def grow(
        cls, samples: Samples, candidates: Sequence[TreeSettings], stored: bool = False
    ) -> BaseTrees:
        """Grow the base trees. Set ``stored`` to materialize them if ``cut`` will be called more than once."""
        if not candidates:
            raise ValueError("Give at least one candidate")
        plan = group_candidates_by_base_tree(candidates)
        grower = TreeGrower(
            samples,
            list(plan),
            sorted({candidate.ccp_alpha for candidate in candidates} - {0}),
        )
        return cls(
            grower,
            plan,
            grower.finish(range(len(plan)), stored=True) if stored else None,
        )

    def covers(self, candidates: Iterable[TreeSettings]) -> bool:
        return not self._lacking(candidates)

    def extended(
        self, samples: Samples, candidates: Sequence[TreeSettings], stored: bool = False
    ) -> BaseTrees:
        """Return these trees plus any others that the candidates need, grown on the same ``samples``."""
        missing = self._lacking(candidates)
        return (
            replace(self.grow(samples, missing, stored), borrowed=self)
            if missing
            else self
        )

    def of_samples(self, *samples: int) -> BaseTrees:
        return replace(
            self,
            samples=samples,
            borrowed=self.borrowed and self.borrowed.of_samples(*samples),
        )

    def cut(self, candidates: Sequence[TreeSettings]) -> DataFrame:
        """Return the ``fit_trees`` output for a subset of the candidates that the trees were grown for."""
        return union_all(self._cuts(candidates))

    def _lacking(self, candidates: Iterable[TreeSettings]) -> list[TreeSettings]:
        planned = {
            candidate
            for members in self.plan.values()
            for candidate in members.values()
        }
        missing = [candidate for candidate in candidates if candidate not in planned]
        return self.borrowed._lacking(missing) if self.borrowed else missing

    def _cuts(self, candidates: Sequence[TreeSettings]) -> Iterator[DataFrame]:
        groups = [
            {
                index: candidate
                for index, candidate in enumerate(candidates)
                if candidate in members.values()
            }
            for members in self.plan.values()
        ]
        if setting_indices := [index for index, group in enumerate(groups) if group]:
            nodes = self._nodes(setting_indices).selectExpr(
                "*", f"inline({array_of(map(cut_list, groups))}[setting])"
            )
            yield _truncate_and_prune(nodes, list(self.plan))
        if self.borrowed:
            yield from self.borrowed._cuts(candidates)

    def _nodes(self, setting_indices: Sequence[int]) -> DataFrame:
        if self.stored is None:
            return self.growth.finish(setting_indices, self.samples)
        nodes = self.stored.where(is_in("setting", setting_indices))
        return (
            nodes
            if self.samples is None
            else nodes.where(is_in("sample", self.samples))
        )


def _truncate_and_prune(
    candidate_nodes: DataFrame, base_settings: Sequence[TreeSettings]
) -> DataFrame:
    is_leaf = f"{IS_LEAF_UNDER_LIMITS} OR {IS_LEAF_UNDER_ALPHA}"
    nodes = extend(
        candidate_nodes.where(f"{RETAINED_BY_LIMITS} AND {RETAINED_BY_ALPHA}"),
        criterion=f"{literal([setting.criterion for setting in base_settings])}[setting]",
        **{
            name: f"IF({is_leaf}, NULL, {name})"
            for name in ("feature", "category", "threshold")
        },
    )
    return nodes.select(
        "sample",
        "candidate_order",
        *NODE_COLUMNS,
        "criterion",
        "weight_no",
        "weight_yes",
        "held_no",
        "held_yes",
    )


def evaluate_fitted(nodes: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Run ``evaluate_leaves`` on trees from ``fit_trees``, each fitted on at most ``n_rows`` rows."""
    # The unweighted positive rate ranks leaves the same as any class weighting would, and preserves ties.
    leaves = nodes.where(IS_LEAF).selectExpr(
        *keys,
        "depth",
        "yes_rows / n_rows AS score",
        f"{PREDICTION} AS y_pred",
        "n_rows - yes_rows AS train_no",
        "yes_rows AS train_yes",
        "held_no",
        "held_yes",
    )
    # Distinct fractions need increasingly large denominators, so n rows yield O(n^(2/3)) distinct scores.
    return evaluate_leaves(leaves, keys, most_scores=math.ceil(2 * n_rows ** (2 / 3)))


def evaluate_leaves(
    leaves: DataFrame, keys: Sequence[str], most_scores: int | None = None
) -> DataFrame:
    """Compute each tree's held-out metrics, training accuracy and F1, and size, from one row per leaf.

    Each leaf has its ``depth``, ``score`` and ``y_pred``, and the counts of rows that reach it: ``train_no``,
    ``train_yes``, ``held_no`` and ``held_yes``.
    """
    leaf_counts = leaves.selectExpr(
        *keys,
        "score",
        "depth",
        "1 AS leaves",
        "held_no AS no_rows",
        "held_yes AS yes_rows",
        *confusion_cell_exprs("y_pred", "held_no", "held_yes"),
        *confusion_cell_exprs("y_pred", "train_no", "train_yes", "train_"),
    )
    sum_columns = [
        "leaves",
        *CONFUSION_CELLS,
        *(f"train_{cell}" for cell in CONFUSION_CELLS),
    ]
    totals = area_under_roc(
        leaf_counts,
        keys,
        {"depth": "max", **dict.fromkeys(sum_columns, "sum")},
        most_scores,
    )
    train_rows = "(train_tn + train_fp + train_fn + train_tp)"
    train_accuracy = f"try_divide(train_tn + train_tp, {train_rows})"
    return extend(
        with_rate_metrics(totals),
        train_rows=train_rows,
        held_rows="no_rows + yes_rows",
        train_accuracy=train_accuracy,
        accuracy_gap=f"{train_accuracy} - accuracy",
        train_f1=rates.f1("train_tp", "train_fp", "train_fn"),
        nodes="2 * leaves - 1",
    )


def to_linked_trees(nodes: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Convert fitted trees to the linked format used for scoring and explanations, one model name per candidate."""
    named_nodes = extend(
        nodes, model_name=f"{literal(list(model_names))}[candidate_order]"
    )
    node_id = "concat(model_name, ':', node_path)"
    return named_nodes.selectExpr(
        f"{node_id} AS node_id",
        "model_name",
        "criterion",
        f"IF({IS_LEAF}, NULL, concat({node_id}, 'L')) AS left_id",
        f"IF({IS_LEAF}, NULL, concat({node_id}, 'R')) AS right_id",
        "* EXCEPT (model_name, criterion, sample, candidate_order)",
    )
