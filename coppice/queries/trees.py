"""Jobs that fit decision trees on the saved training set. The ``grow_`` jobs return one row per node."""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coppice.functions.literals import literal
from coppice.functions.nodes import PREDICTION, SCORE, WEIGHT, impurity_cost
from coppice.operators.binning import fit_binned_tree
from coppice.operators.encoding import Encoder
from coppice.operators.fitting import (
    LEAF_PATH,
    NODE_COLUMNS,
    to_linked_trees,
    fit_trees,
)
from coppice.operators.relational import union_all
from coppice.operators.root_splits import choose_root_splits, score_root_splits
from coppice.operators.routing import precall_scorer
from coppice.operators.samples import Samples
from coppice.plans.export import publish_tree
from coppice.queries.inputs import load_train_contacts
from coppice.session import run_concurrently
from coppice.settings import (
    BASELINE,
    CLASS_WEIGHTS,
    CRITERIA,
    PRECALL_TUNED,
    PRUNED,
    SEARCH_SPACE,
    TUNED,
    WEIGHTED,
    TreeSettings,
)
from coppice.sources.results import ResultStore
from coppice.sources.saved_trees import load_trees, save_tree
from coppice.sources.scratch import materialize, materialize_result
from coppice.sources.tables import read_table
from coppice.spec import POST_CALL_COLUMNS, PRECALL


def root_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate root split with its resulting impurity under both criteria."""
    return score_root_splits(load_train_contacts(spark, data_dir))


def best_root_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best root split for each combination of criterion, minimum leaf size and class weight."""
    settings, setting_labels = [], []
    for criterion, min_samples_leaf in itertools.product(
        CRITERIA, SEARCH_SPACE["min_samples_leaf"]
    ):
        for weight_order, weight in enumerate(CLASS_WEIGHTS):
            settings.append(
                TreeSettings(
                    criterion=criterion,
                    min_samples_leaf=min_samples_leaf,
                    class_weight=weight,
                )
            )
            setting_labels.append(
                {
                    "criterion": criterion,
                    "min_samples_leaf": min_samples_leaf,
                    "weight_order": weight_order,
                }
            )
    best_df = choose_root_splits(load_train_contacts(spark, data_dir), settings)
    return best_df.selectExpr(
        f"inline(array({literal(setting_labels)}[setting]))", "* EXCEPT (setting)"
    )


def _fit_on_train_contacts(
    spark: SparkSession, data_dir: str, *settings: TreeSettings
) -> DataFrame:
    return fit_trees(Samples.single(load_train_contacts(spark, data_dir)), settings)


def grow_gini_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unconstrained Gini tree using exact splits."""
    return _fit_on_train_contacts(spark, data_dir, BASELINE).select(*NODE_COLUMNS)


def grow_entropy_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unconstrained entropy tree using exact splits and include each node's impurity."""
    nodes_df = _fit_on_train_contacts(
        spark, data_dir, TreeSettings(criterion="entropy")
    )
    return nodes_df.selectExpr(
        *NODE_COLUMNS, f"{impurity_cost()} / {WEIGHT} AS impurity"
    )


def grow_limited_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gini tree with the tuned depth, split size and leaf size limits."""
    return _fit_on_train_contacts(spark, data_dir, TUNED).select(*NODE_COLUMNS)


def grow_weighted_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuned tree with a positive class weight of 3 and include each node's score and prediction."""
    return _fit_on_train_contacts(spark, data_dir, WEIGHTED).selectExpr(
        *NODE_COLUMNS, f"{SCORE} AS score", f"{PREDICTION} AS y_pred"
    )


def grow_pruned_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full entropy tree and apply cost-complexity pruning."""
    return _fit_on_train_contacts(spark, data_dir, PRUNED).select(*NODE_COLUMNS)


def grow_approx_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuned tree with split thresholds restricted to quantile bin edges."""
    return fit_binned_tree(load_train_contacts(spark, data_dir), TUNED).select(
        *NODE_COLUMNS
    )


def grow_branch_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one tuned tree per ``branch_id``. All branches share the same Spark jobs, regardless of skew."""
    nodes_df = fit_trees(
        Samples.per_group(load_train_contacts(spark, data_dir), "branch_id"), [TUNED]
    )
    return nodes_df.selectExpr("sample AS branch_id", *NODE_COLUMNS)


def fit_and_score_prospects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the pre-call tree, save it as ``trees/precall``, and score the prospects with the saved copy."""
    store = ResultStore(spark, output_dir, "precall-model")
    train_df = materialize(load_train_contacts(spark, data_dir).select(*PRECALL.names))
    nodes_df = fit_trees(Samples.single(train_df, PRECALL), [PRECALL_TUNED])
    save_tree(store, to_linked_trees(nodes_df, ["precall"]), "precall")
    encoder_doc = Encoder.fit(train_df, PRECALL).to_document()
    store.write_json(
        "precall", {"configuration": PRECALL_TUNED.configuration(), **encoder_doc}
    )
    saved_encoder = Encoder.from_document(store.read_json("precall"))
    saved_encoder.require_without(*POST_CALL_COLUMNS)
    scorer = precall_scorer(load_trees(store, ["precall"]), saved_encoder.as_spec())
    scored_df = scorer.score(read_table(spark, data_dir, "prospects"), ["prospect_id"])
    return scored_df.selectExpr(
        "prospect_id", f"{LEAF_PATH} AS leaf_path", "score", "y_pred"
    ).distinct()


def study_tree_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the baseline and pruned trees, save each with a Graphviz file and a layout, and return the layouts."""
    store = ResultStore(spark, output_dir, "tree-export")
    model_names = ["baseline", "pruned"]
    nodes_df = materialize_result(
        spark,
        lambda: to_linked_trees(
            _fit_on_train_contacts(spark, data_dir, BASELINE, PRUNED), model_names
        ),
    )
    actions = [
        partial(export_fn, store, nodes_df, name)
        for export_fn in (publish_tree, save_tree)
        for name in model_names
    ]
    return union_all(run_concurrently(spark, *actions)[: len(model_names)]).drop("fill")
