"""The frontier of nodes awaiting a split, and the passes that route training rows to them.

Rows are not shuffled at every level. Their blocks are checkpointed at an ``origin``, and each descendant
stores the ``route`` of split conditions from there, which tasks apply on the fly. Overlapping samples, such
as folds, share one origin, so each level reads a block once for all of them.

A ``node`` id identifies a set of rows. All trees of a sample that reach it through the same splits
share the id, so their rows are read once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from coppice.functions.literals import is_in
from coppice.kernels.blocks import (
    COUNT_SCHEMA,
    ROUTED_BLOCK_SCHEMA,
    HISTOGRAM_SCHEMA,
    count_histograms,
    count_values,
    deliver_rows,
)
from coppice.limits import BROADCAST_NODES, ROUTED_NODES, streaming_task_count
from coppice.operators.relational import aggregate, extend, union_all
from coppice.operators.samples import ROWS_PER_PARTITION, Samples
from coppice.sources.scratch import checkpoint, materialize

_BLOCK_SCHEMA = from_arrow_schema(ROUTED_BLOCK_SCHEMA)
_EMPTY_ROUTE = "CAST(array() AS array<struct<predictor: bigint, low: bigint, high: bigint, inside: boolean>>)"


@dataclass(frozen=True)
class Frontier:
    """One row per pending node and tree, with upper bounds that are known without running a Spark job.

    ``count`` bounds the table's rows, ``largest`` the training rows per node, and ``most_cells``
    the distinct (predictor, value) pairs per node. All node ids are below ``next_id``, and the nodes
    that are too large for a task hold at most ``live_rows`` rows in total. If ``is_packed``, a node's counts
    are shuffled as packed blocks rather than as one row per value.
    """

    table: DataFrame
    count: int
    largest: int = 0
    most_cells: int = 0
    next_id: int = 0
    live_rows: int = 0
    is_packed: bool = False

    @classmethod
    def at_roots(cls, samples: Samples, roots: DataFrame, count: int) -> Frontier:
        spec = samples.spec
        max_cells = (
            (samples.most_values or samples.largest) * len(spec.numbers)
            + len(spec.features)
            + 1
        )
        table = extend(roots, route=_EMPTY_ROUTE)
        return cls(
            table,
            count,
            samples.largest,
            max_cells,
            samples.next_id,
            samples.total_size,
        )

    @classmethod
    def union(cls, frontiers: Sequence[Frontier]) -> Frontier:
        return cls(
            union_all(frontier.table for frontier in frontiers),
            sum(frontier.count for frontier in frontiers),
        )

    def where(self, condition: str) -> Frontier:
        return replace(self, table=self.table.where(condition))

    @property
    def is_small(self) -> bool:
        return self.count <= BROADCAST_NODES.get(self.table.sparkSession)

    def for_join(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if the frontier is small. It must have no more rows than the frontier."""
        return broadcast(df) if self.is_small else df


class CheckpointedBlocks:
    """Checkpointed row blocks keyed by their ``origin`` column, holding at most ``n_rows`` rows in total."""

    def __init__(self, blocks: DataFrame, n_rows: int) -> None:
        self._blocks, self.n_rows = blocks, n_rows

    def deliver(self, nodes: Frontier) -> DataFrame:
        """Return blocks of the rows that reach each node, with ``origin`` set to that node."""
        return self._visit(nodes, deliver_rows, _BLOCK_SCHEMA)

    def count_values(self, nodes: Frontier) -> DataFrame:
        """Return each task's class counts per ``node``, ``predictor`` and ``value``; see ``merge_partial_counts``."""
        if nodes.is_packed:
            return self._visit(nodes, count_histograms, HISTOGRAM_SCHEMA)
        return self._visit(nodes, count_values, COUNT_SCHEMA)

    def move_to(self, nodes: Frontier) -> tuple[CheckpointedBlocks, Frontier]:
        """Repartition and checkpoint with these nodes as the new origins, salting each in proportion to its size."""
        sizes = nodes.table.selectExpr("node AS origin", "sample", "size").distinct()
        n_tasks = streaming_task_count(
            sizes.sparkSession, nodes.live_rows, ROWS_PER_PARTITION
        )
        routed_blocks = self.deliver(nodes).join(nodes.for_join(sizes), "origin")
        salt = (
            f"pmod(xxhash64(payload), ceil(4D * {n_tasks} * size / {nodes.live_rows}))"
        )
        partitioned = routed_blocks.repartition(
            n_tasks, "origin", expr(salt)
        ).sortWithinPartitions("origin")
        # Routing each node's rows to the node itself compacts the many small blocks into full ones.
        self_routed = extend(
            partitioned,
            targets=f"array(struct(origin AS node, sample, {_EMPTY_ROUTE} AS route))",
        )
        compacted = CheckpointedBlocks(
            checkpoint(self_routed.mapInArrow(deliver_rows, _BLOCK_SCHEMA)),
            nodes.live_rows,
        )
        return compacted, replace(
            nodes, table=extend(nodes.table, origin="node", route=_EMPTY_ROUTE)
        )

    def _visit(
        self, nodes: Frontier, kernel: Callable, schema: StructType | str
    ) -> DataFrame:
        """Run a kernel on the blocks at the nodes' origins.

        Small sets of target nodes are passed in the task closure; larger ones are joined to the blocks.
        """
        spark = self._blocks.sparkSession
        if nodes.count <= ROUTED_NODES.get(spark) and nodes.is_small:
            by_node = {
                row.node: row
                for row in nodes.table.select(
                    "origin", "node", "sample", "route"
                ).collect()
            }
            targets_by_origin: dict[int, list[dict]] = {}
            for row in by_node.values():
                targets_by_origin.setdefault(row.origin, []).append(
                    row.asDict(recursive=True)
                )
            blocks = self._blocks.where(is_in("origin", targets_by_origin or [None]))
            return blocks.mapInArrow(
                lambda batches: kernel(batches, targets_by_origin), schema
            )
        targets = aggregate(
            nodes.table,
            ["origin"],
            "collect_set(struct(node, sample, route)) AS targets",
        )
        if nodes.is_small:
            return self._blocks.join(broadcast(targets), "origin").mapInArrow(
                kernel, schema
            )
        # One origin may hold much of the data, so add the partition id to the join key to avoid skew.
        return self._sharded.join(
            self._shards.join(targets, "origin"), ["origin", "shard"]
        ).mapInArrow(kernel, schema)

    @property
    def _sharded(self) -> DataFrame:
        return extend(self._blocks, shard="spark_partition_id()")

    @cached_property
    def _shards(self) -> DataFrame:
        return materialize(self._sharded.select("origin", "shard").distinct())


def merge_partial_counts(counts: DataFrame) -> DataFrame:
    """Sum the per-task counts by node, predictor and value."""
    return aggregate(
        counts,
        ["node", "predictor", "value"],
        "sum(no_rows) AS no_rows",
        "sum(yes_rows) AS yes_rows",
    )
