"""Route rows to the leaves of stored trees, each identified by ``model_name``.

A row goes left if its numeric value is at most the threshold or its category differs from the split's,
so null and unseen categories go left. Rows with a null numeric feature are not scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, explode_outer, struct

from coppice.errors import LeakageError
from coppice.functions.literals import array_of, is_in, literal
from coppice.functions.nodes import IS_LEAF, PREDICTION, SCORE
from coppice.functions.validity import (
    encode_predictors,
    numeric_columns_not_null,
    encode_level,
)
from coppice.kernels.stored_trees import find_leaves, get_reachable_nodes
from coppice.limits import BROADCAST_NODES
from coppice.operators.relational import aggregate, extend, union_all
from coppice.operators.structure import with_node_paths, collapse_invalid_splits
from coppice.sources.scratch import materialize
from coppice.spec import POST_CALL_COLUMNS, CALLS, PRECALL, DataSpec

# A task holds one leaf in memory per tree and batch row, so scoring falls back to joins above this many trees.
TREES_PER_TASK = 1000
LEVELS_PER_PASS = 5


class Scorer:
    """Reusable scorer that applies stored trees to DataFrames or streaming micro-batches.

    Trees within the broadcast limit score in one pass without a shuffle; larger ones use one join per level.
    """

    def __init__(self, nodes: DataFrame, spec: DataSpec = CALLS) -> None:
        self.spec = spec
        spark = nodes.sparkSession
        conditions = _to_range_conditions(collapse_invalid_splits(nodes), spec)
        collected = (
            conditions.toArrow()
            if nodes.count() <= BROADCAST_NODES.get(spark)
            else None
        )
        can_broadcast = (
            collected is not None
            and len(collected["model_name"].unique()) <= TREES_PER_TASK
        )
        self._router = (
            _BroadcastRouter(spark, collected)
            if can_broadcast
            else _JoinRouter(nodes, spec)
        )

    def score(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, ``model_name``, ``leaf_id``, ``score`` and ``y_pred`` for each input row and tree."""
        input_cols = [f"input_{index}" for index in range(len(self.spec.predictors))]
        # Keep is_scorable last: each alias after it would double the optimizer's inferred constraints.
        encoded = rows.selectExpr(
            *keep_cols,
            *(
                f"{sql} AS {name}"
                for sql, name in zip(encode_predictors(self.spec), input_cols)
            ),
            f"{numeric_columns_not_null(self.spec)} AS is_scorable",
        )
        prediction_exprs = [
            f"IF(is_scorable, {name}, NULL) AS {name}"
            for name in ("leaf_id", "score", "y_pred")
        ]
        return self._router.route(encoded, input_cols).selectExpr(
            *keep_cols, "model_name", *prediction_exprs
        )


def precall_scorer(nodes: DataFrame, spec: DataSpec = PRECALL) -> Scorer:
    """Build a scorer for prospects who have not been called yet, rejecting trees that use post-call features."""
    require_features_unused(nodes, POST_CALL_COLUMNS)
    return Scorer(nodes, spec)


def require_features_unused(nodes: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``LeakageError`` if any node splits on one of ``columns``."""
    violation = nodes.where(is_in("feature", columns)).select("feature").first()
    if violation:
        raise LeakageError(f"The model must not test {violation.feature}")


def _to_range_conditions(
    nodes: DataFrame, spec: DataSpec, *keep_cols: str
) -> DataFrame:
    """Convert each split to a range condition on the encoded predictor: go right if ``above < value <= at_most``."""
    cases = " ".join(
        f"WHEN feature = '{col.name}' THEN {encode_level(col, 'category')}"
        for col in spec.categories
    )
    upper_bound = f"CASE {cases} WHEN true THEN double('inf') END"
    predictor_index = f"array_position({literal(spec.model_columns)}, feature) - 1"
    error_expr = "raise_error(concat('A tree tests ', feature, ', which the rows to score do not have'))"
    return nodes.selectExpr(
        "model_name",
        "node_id",
        "left_id",
        "right_id",
        "feature",
        "n_rows",
        *keep_cols,
        f"IF({predictor_index} < 0, {error_expr}, {predictor_index}) AS predictor",
        f"IF(category IS NULL, threshold, {upper_bound} - 1) AS above",
        f"{upper_bound} AS at_most",
        f"{SCORE} AS score",
        f"{PREDICTION} AS y_pred",
    )


class _BroadcastRouter:
    """Finds each row's leaves with an Arrow UDF and looks up their predictions with a broadcast join."""

    def __init__(self, spark: SparkSession, conditions: pa.Table) -> None:
        conditions, forest = get_reachable_nodes(conditions, "model_name")
        routing_table = conditions.select(
            ["node_id", "left_id", "right_id", "predictor", "above", "at_most"]
        )
        broadcast_table = spark.sparkContext.broadcast(routing_table)

        @arrow_udf("array<int>")
        def find_leaf_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return find_leaves(batches, broadcast_table.value)

        predictions = conditions.select(
            ["model_name", "node_id", "score", "y_pred"]
        ).rename_columns({"node_id": "leaf_id"})
        predictions = predictions.append_column(
            "leaf_place", pa.array(range(len(conditions)), pa.int32())
        )
        self._leaves = broadcast(
            spark.createDataFrame(predictions.filter(forest.left < 0))
        )
        self._leaf_places = find_leaf_indices

    def route(self, encoded: DataFrame, input_cols: list[str]) -> DataFrame:
        leaf_index = explode_outer(self._leaf_places(struct(*input_cols)))
        return encoded.withColumn("leaf_place", leaf_index).join(
            self._leaves, "leaf_place"
        )


class _JoinRouter:
    """Routes rows through the trees with one join per level.

    Each join uses only that level's nodes. The top levels are broadcast while their cumulative node count is within
    the limit. Deeper nodes are salted in proportion to the number of training rows that reached their parent.
    """

    def __init__(self, nodes: DataFrame, spec: DataSpec) -> None:
        self._tests = materialize(
            _to_range_conditions(
                with_node_paths(nodes, "model_name"), spec, "depth", "parent_rows"
            )
        )
        levels = sorted(
            aggregate(
                self._tests, ["depth"], "count(*) AS width", "max(n_rows) AS n_rows"
            ).collect()
        )
        self._widths = [level.width for level in levels]
        self._most_rows = max(levels[0].n_rows or 0, 1)

    def route(self, encoded: DataFrame, input_cols: list[str]) -> DataFrame:
        spark = encoded.sparkSession
        limit = BROADCAST_NODES.get(spark)
        n_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        n_salts_sql = f"greatest(int(ceil({n_partitions}D * least({{}} / {self._most_rows}, 1))), 1)"
        value = f"get({array_of(input_cols)}, int(predictor))"
        step_exprs = [
            f"IF(left_id IS NULL, node_id, IF({value} > above AND {value} <= at_most, right_id, left_id)) AS node_id",
            f"pmod(hash({', '.join(encoded.columns)}), {n_salts_sql.format('IF(left_id IS NULL, NULL, n_rows)')}) AS salt",
            f"coalesce(outcome, IF({IS_LEAF}, struct(model_name, score, y_pred), NULL)) AS outcome",
        ]
        roots = self._tests.where("depth = 0").selectExpr("node_id", "NULL AS outcome")
        active = encoded.crossJoin(
            broadcast(roots) if self._widths[0] <= limit else roots
        )
        completed = []
        active = extend(active, salt="0")
        for depth, width in enumerate(self._widths):
            level_nodes = self._tests.where(f"depth = {depth}")
            if sum(self._widths[: depth + 1]) <= limit:
                active = active.join(broadcast(level_nodes), "node_id", "left")
            else:
                salt_expr = f"explode(sequence(0, {n_salts_sql.format('IF(depth = 0, 0, parent_rows)')} - 1))"
                salted = extend(level_nodes, salt=salt_expr).hint(
                    "shuffle_hash" if width <= limit else "merge"
                )
                active = active.join(salted, ["node_id", "salt"], "left")
            active = active.selectExpr(*encoded.columns, *step_exprs)
            if (depth + 1) % LEVELS_PER_PASS == 0:
                materialized = materialize(active)
                completed.append(materialized.where("outcome IS NOT NULL"))
                active = materialized.where("outcome IS NULL")
        return union_all([*completed, active]).selectExpr(
            *encoded.columns, "node_id AS leaf_id", "outcome.*"
        )
