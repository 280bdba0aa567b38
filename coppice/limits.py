"""Size thresholds for choosing between a direct execution plan and one that scales to any input size.

Both plans always give the same result. Each threshold can be set per session, for example
``spark.conf.set("spark.coppice.taskRows", 250_000)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows of a tree node that one task may hold; larger nodes are split by distributed aggregation.
TASK_ROWS = ConfigLimit("spark.coppice.taskRows", 1_500_000)

# Maximum rows in one window partition; larger groups are range-partitioned.
WINDOW_ROWS = ConfigLimit("spark.coppice.windowRows", 1_000_000)

# Target rows per task when merging duplicates by id; larger tables get more tasks.
MERGED_ROWS = ConfigLimit("spark.coppice.mergedRows", 250_000)

# Maximum tree nodes to broadcast; above this, rows are matched to their nodes with shuffle joins.
BROADCAST_NODES = ConfigLimit("spark.coppice.broadcastNodes", 200_000)

# Maximum open nodes for routing rows in place; above this, rows are shuffled by node.
ROUTED_NODES = ConfigLimit("spark.coppice.routedNodes", 4096)

# Maximum nodes of a stored tree that one task may traverse; larger trees are traversed with self-joins.
TREE_NODES = ConfigLimit("spark.coppice.treeNodes", 200_000)

# Maximum rows of finished nodes scanned needlessly per tree level; applies only when they are the majority of rows.
IDLE_ROWS = ConfigLimit("spark.coppice.idleRows", 5_000_000)

# Maximum rows in open nodes for a full recount at the next level. Above this, each level's counts are
# stored and only the smaller child of each split is counted (histogram subtraction).
RECOUNT_ROWS = ConfigLimit("spark.coppice.recountRows", 10_000_000)

MOST_WAVES = 100


def task_count(spark: SparkSession, work: int, per_task: int) -> int:
    """Return the task count for at most ``per_task`` units of work each, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(work / (cores * per_task)), 1)


def streaming_task_count(spark: SparkSession, work: int, per_task: int) -> int:
    """Return a capped ``task_count`` for tasks that stream one bounded group at a time and may exceed ``per_task``."""
    return min(
        task_count(spark, work, per_task),
        MOST_WAVES * spark.sparkContext.defaultParallelism,
    )
