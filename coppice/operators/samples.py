"""Datasets used to train trees.

A *sample* is a set of training rows, optionally with held-out rows. Held-out rows are routed
through the tree during training and counted at every node, but never affect split selection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from coppice.functions.literals import literal
from coppice.functions.validity import encode_predictors
from coppice.kernels.blocks import PACKED_SCHEMA, pack_rows
from coppice.limits import task_count
from coppice.operators.relational import aggregate, extend
from coppice.operators.splitting import TEST_PART
from coppice.settings import FOLDS
from coppice.sources.scratch import checkpoint, materialize_with_metrics
from coppice.sources.tables import create_small_table
from coppice.spec import CALLS, LABEL, DataSpec

# A sample is identified by the part it holds out: a fold, or the test set when fitting on the full training set.
FULL_TRAIN = TEST_PART
PERIODS = 2**31
ROWS_PER_PARTITION = 4_000_000


class _Part(NamedTuple):
    held_for: int
    fitted_from: int
    no_rows: int
    yes_rows: int


@dataclass(frozen=True)
class Samples:
    """A collection of samples backed by ``n_rows`` rows packed into blocks.

    A block belongs to the samples with the same ``origin``: it is held out for sample ``held_for`` and
    is training data for every other sample whose id is at least ``fitted_from``. The ``overlapping``
    samples share one origin; if that field is unset, each sample is its own origin.

    ``roots`` has one row for each of the ``count`` samples with training rows: a ``node`` id below
    ``next_id``, the training class counts ``no_rows`` and ``yes_rows``, and a ``size`` that includes
    held-out rows. ``largest`` and ``total_size`` are the maximum and sum of those sizes. ``most_held``
    is an upper bound on held-out rows per sample, and ``most_values``, if set, on distinct values per
    numeric feature.
    """

    spec: DataSpec
    blocks: DataFrame
    roots: DataFrame
    count: int
    next_id: int
    largest: int
    total_size: int
    n_rows: int
    most_held: int = 0
    most_values: int | None = None
    overlapping: tuple[int, ...] | None = None

    def blocks_per_sample(self) -> DataFrame:
        """Replicate each block for every sample that uses it, returning ``node``, ``held`` and ``payload``."""
        ids_expr = (
            "array(origin)"
            if self.overlapping is None
            else f"CAST({literal(self.overlapping)} AS array<bigint>)"
        )
        replicated = self.blocks.selectExpr("*", f"explode({ids_expr}) AS node")
        return replicated.where("node = held_for OR node >= fitted_from").selectExpr(
            "node", "node <=> held_for AS held", "payload"
        )

    @classmethod
    def single(cls, rows: DataFrame, spec: DataSpec = CALLS) -> Samples:
        """Build a single sample that trains on all rows."""
        return SplitRows(
            rows.selectExpr(*spec.names, "'train' AS side", "0 AS fold"), spec
        ).train_only()

    @classmethod
    def per_group(
        cls, rows: DataFrame, group_col: str, spec: DataSpec = CALLS
    ) -> Samples:
        """Build one sample per value of the integer column ``group_col``. Requires a ``row_id`` column."""
        # Range partitioning co-locates a small group's rows into full blocks while still distributing large groups.
        clustered = rows.select(group_col, "row_id", *spec.names).repartitionByRange(
            group_col, "row_id"
        )
        blocks = _pack_blocks(clustered, group_col, spec)
        roots, metrics = materialize_with_metrics(
            _part_sizes(blocks).selectExpr(
                "part AS sample",
                "part AS origin",
                "monotonically_increasing_id() AS node",
                "no_rows",
                "yes_rows",
                "no_rows + yes_rows AS size",
            ),
            count="count(*)",
            next_id="coalesce(max(node), 0) + 1",
            largest="coalesce(max(size), 0)",
            total_size="coalesce(sum(size), 0)",
        )
        blocks = blocks.selectExpr(
            "part AS origin",
            "bigint(NULL) AS held_for",
            "part AS fitted_from",
            "payload",
        )
        return cls(spec, blocks, roots, n_rows=metrics["total_size"], **metrics)

    @classmethod
    def per_period(
        cls,
        rows: DataFrame,
        event_period: str,
        available_period: str,
        spec: DataSpec = CALLS,
    ) -> Samples:
        """Build one sample per period, training on rows available before it and holding out that period's events.

        ``event_period`` and ``available_period`` are SQL expressions for a period number in ``[0, PERIODS)``.
        A row is never treated as available before its event period. Periods that lack either training or
        held-out rows are skipped.
        """
        blocks = _pack_blocks(
            rows,
            f"bigint({event_period}) * {PERIODS} + greatest({event_period}, {available_period})",
            spec,
        )
        parts = [
            (*divmod(part.part, PERIODS), part)
            for part in _part_sizes(blocks).collect()
        ]
        parts = [
            _Part(period, available_at + 1, part.no_rows, part.yes_rows)
            for period, available_at, part in parts
        ]
        blocks = extend(
            blocks, held_for=f"part div {PERIODS}", fitted_from=f"part % {PERIODS} + 1"
        )
        return _build_overlapping_samples(
            blocks, parts, sorted({part.held_for for part in parts}), spec
        )


class SplitRows:
    """Valid rows with a ``side`` and a ``fold``, packed once and reused for every tree in a study."""

    def __init__(
        self, rows: DataFrame, spec: DataSpec = CALLS, folds: int = FOLDS
    ) -> None:
        self.spark = rows.sparkSession
        self.spec = spec
        self.folds = folds
        part_expr = f"CASE side WHEN 'test' THEN {TEST_PART} WHEN 'train' THEN fold END"
        self._blocks = _pack_blocks(
            rows, f"coalesce({part_expr}, {folds})", spec
        ).where(f"part < {folds}")
        self._parts = _part_sizes(self._blocks).collect()
        self.n_rows = sum(part.no_rows + part.yes_rows for part in self._parts)

    def train_only(self) -> Samples:
        return self._samples([FULL_TRAIN])

    def train_and_test(self) -> Samples:
        """Return one sample of the full training set, with the test set held out."""
        return self._samples([FULL_TRAIN], with_test=True)

    def by_fold(self, with_full_train: bool = False) -> Samples:
        """Return one sample per fold, with that fold held out. Test rows are excluded."""
        return self._samples(
            [*range(self.folds), FULL_TRAIN] if with_full_train else range(self.folds)
        )

    def folds_and_test(self) -> Samples:
        """Return the combined samples of ``by_fold`` and ``train_and_test``."""
        return self._samples([*range(self.folds), FULL_TRAIN], with_test=True)

    def _samples(self, sample_ids: Sequence[int], with_test: bool = False) -> Samples:
        # Test rows get a fitted_from above the highest sample id, so no sample trains on them.
        parts = [
            _Part(part, self.folds if part == TEST_PART else FULL_TRAIN, *class_counts)
            for part, *class_counts in self._parts
            if with_test or part != TEST_PART
        ]
        blocks = (
            self._blocks if with_test else self._blocks.where(f"part != {TEST_PART}")
        )
        blocks = extend(
            blocks,
            held_for="part",
            fitted_from=f"IF(part = {TEST_PART}, {self.folds}L, {FULL_TRAIN}L)",
        )
        return _build_overlapping_samples(blocks, parts, sample_ids, self.spec)


def _build_overlapping_samples(
    blocks: DataFrame, parts: Sequence[_Part], sample_ids: Sequence[int], spec: DataSpec
) -> Samples:
    """Build samples that share one copy of the blocks, skipping any without training rows."""
    roots = []
    for sample in sample_ids:
        if train_parts := [
            part for part in parts if part.held_for != sample >= part.fitted_from
        ]:
            no_rows = sum(part.no_rows for part in train_parts)
            yes_rows = sum(part.yes_rows for part in train_parts)
            size = (
                no_rows
                + yes_rows
                + sum(
                    part.no_rows + part.yes_rows
                    for part in parts
                    if part.held_for == sample
                )
            )
            roots.append(
                {
                    "sample": sample,
                    "node": len(roots),
                    "no_rows": no_rows,
                    "yes_rows": yes_rows,
                    "size": size,
                }
            )
    schema = "sample bigint, node bigint, no_rows bigint, yes_rows bigint, size bigint"
    return Samples(
        spec,
        blocks.selectExpr("0L AS origin", "held_for", "fitted_from", "payload"),
        extend(create_small_table(blocks.sparkSession, roots, schema), origin="0L"),
        count=len(roots),
        next_id=len(roots),
        largest=max((root["size"] for root in roots), default=0),
        total_size=sum(root["size"] for root in roots),
        n_rows=sum(part.no_rows + part.yes_rows for part in parts),
        most_held=max(
            (root["size"] - root["no_rows"] - root["yes_rows"] for root in roots),
            default=0,
        ),
        overlapping=tuple(root["sample"] for root in roots),
    )


def _pack_blocks(rows: DataFrame, part_expr: str, spec: DataSpec) -> DataFrame:
    encoded = rows.selectExpr(
        part_expr, *encode_predictors(spec), f"tinyint({LABEL} = 'yes')"
    )
    blocks = checkpoint(
        encoded.toDF("part", *spec.model_columns, LABEL).mapInArrow(
            pack_rows, PACKED_SCHEMA
        )
    )
    return _merge_small_partitions(blocks)


def _merge_small_partitions(blocks: DataFrame) -> DataFrame:
    """Coalesce small partitions, since each one emits partial counts for every node at every tree level."""
    spark = blocks.sparkSession
    n_partitions = blocks.rdd.getNumPartitions()
    if n_partitions <= spark.sparkContext.defaultParallelism:
        return blocks
    n_tasks = task_count(
        spark,
        blocks.selectExpr("sum(no_rows + yes_rows)").first()[0] or 0,
        ROWS_PER_PARTITION,
    )
    return checkpoint(blocks.coalesce(n_tasks)) if n_tasks < n_partitions else blocks


def _part_sizes(blocks: DataFrame) -> DataFrame:
    return aggregate(
        blocks, ["part"], "sum(no_rows) AS no_rows", "sum(yes_rows) AS yes_rows"
    )
