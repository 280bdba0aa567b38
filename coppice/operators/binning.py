"""Quantile binning to limit the candidate split thresholds per numeric predictor."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from coppice.functions.literals import literal
from coppice.kernels.blocks import bin_numeric_predictors
from coppice.operators.fitting import fit_trees
from coppice.operators.frontier import (
    Frontier,
    CheckpointedBlocks,
    merge_partial_counts,
)
from coppice.operators.relational import extend, with_running_totals
from coppice.operators.samples import Samples
from coppice.settings import TreeSettings
from coppice.sources.scratch import checkpoint
from coppice.spec import CALLS, DataSpec


def fit_binned_tree(
    df: DataFrame, settings: TreeSettings, bins: int = 128, spec: DataSpec = CALLS
) -> DataFrame:
    """Fit one tree on all rows, restricting split thresholds to quantile bin edges.

    Each task shuffles at most ``bins`` counts per node and numeric predictor, regardless of
    cardinality. The tree's limits are enforced exactly, and its counts are exact.
    """
    if bins < 2:
        raise ValueError("Binning needs at least two bins")
    samples = Samples.single(df, spec)
    bin_edges = _compute_bin_edges(samples, bins)
    binned = samples.blocks.mapInArrow(
        lambda batches: bin_numeric_predictors(batches, bin_edges),
        samples.blocks.schema,
    )
    nodes = fit_trees(
        replace(samples, blocks=checkpoint(binned), most_values=bins), [settings]
    )
    when_clauses = " ".join(
        f"WHEN feature = '{spec.model_columns[predictor]}' THEN {literal(edges)}[int(threshold)] + 0.5D"
        for predictor, edges in bin_edges.items()
    )
    return extend(nodes, threshold=f"CASE {when_clauses} END") if bin_edges else nodes


def _compute_bin_edges(samples: Samples, bins: int) -> dict[int, list[int]]:
    """Return the inclusive upper bin edges for each numeric predictor.

    Exact ranks are used instead of a quantile sketch so that results are deterministic.
    """
    root = Frontier.at_roots(samples, samples.roots, samples.count)
    is_numeric = f"predictor >= {len(samples.spec.categories)} AND predictor < {len(samples.spec.predictors)}"
    counts = merge_partial_counts(
        CheckpointedBlocks(samples.blocks, samples.n_rows).count_values(root)
    ).where(is_numeric)
    sum_exprs = {"rank": "no_rows + yes_rows", "values": "1"}
    ranked = with_running_totals(
        counts, ["predictor"], ["value"], sum_exprs, samples.largest
    )
    is_bin_edge = f"rank_before * {bins} div rank_total < (rank_before + no_rows + yes_rows) * {bins} div rank_total"
    edges_df = ranked.where(f"values_total <= {bins} OR {is_bin_edge}").select(
        "predictor", "value"
    )
    bin_edges: dict[int, list[int]] = {}
    for predictor, value in sorted(edges_df.collect()):
        bin_edges.setdefault(predictor, []).append(value)
    return bin_edges
