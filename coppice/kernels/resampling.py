"""Seeded binomial and multinomial sampling, which Spark SQL does not provide."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

REPLICATE_COLUMNS = (
    "model_name string, resample_no int, yes_rows bigint, no_rows bigint, tp bigint, fp bigint, "
    "observed_tp bigint, observed_fp bigint"
)
DRAW_COLUMNS = "resample_no int, times_drawn int"


def _make_rng(*seed_parts: int) -> np.random.Generator:
    return np.random.default_rng(np.array(seed_parts, dtype=np.int64).view(np.uint32))


def _count_draws_below(
    bound: int, class_size: int, n_resamples: int, *seed_parts: int
) -> np.ndarray:
    """Count the draws of each resample that fall in the first ``bound`` rows of a class.

    The class is bisected with seeded binomial draws, so tasks get consistent counts without coordination.
    """
    n_below = np.zeros(n_resamples, np.int64)
    draws = np.full(n_resamples, class_size)
    start = 0
    end = class_size
    while start < bound < end:
        mid = (start + end) // 2
        left_draws = _make_rng(*seed_parts, start, end).binomial(
            draws, (mid - start) / (end - start)
        )
        if bound < mid:
            draws, end = left_draws, mid
        else:
            n_below = n_below + left_draws
            draws = draws - left_draws
            start = mid
    return n_below + draws * (bound == end)


def resample_patterns(patterns: pa.Table, n_resamples: int, seed: int) -> pa.Table:
    """Compute partial counts per bootstrap resample for one block of a run's vote patterns.

    The block covers a contiguous range of each class's rows.
    """
    run_id = patterns["run_id"][0].as_py()
    models = patterns["models"][0].as_py()
    columns = {
        "run_id": np.full(len(models) * n_resamples, run_id),
        "model_name": pa.array(models).take(
            np.repeat(np.arange(len(models)), n_resamples)
        ),
        "resample_no": np.tile(np.arange(n_resamples, dtype=np.int32), len(models)),
    }
    counts = np.zeros((3, 2, len(models), n_resamples), np.int64)
    for label, (size, resampled, observed) in zip((1, 0), counts.swapaxes(0, 1)):
        class_patterns = patterns.filter(
            patterns["y_true"].to_numpy() == label
        ).sort_by("rows_before")
        if len(class_patterns):
            votes, n_rows = (
                np.array(class_patterns["votes"].to_pylist()),
                class_patterns["n_rows"].to_numpy(),
            )
            start, size[:] = (
                class_patterns["rows_before"][0].as_py(),
                class_patterns["rows_total"][0].as_py(),
            )
            draw_start, draw_end = (
                _count_draws_below(bound, size[0, 0], n_resamples, seed, run_id, label)
                for bound in (start, start + n_rows.sum())
            )
            draws = _make_rng(seed, run_id, label, start, -1).multinomial(
                draw_end - draw_start, n_rows / n_rows.sum()
            )
            resampled[:], observed[:] = (draws @ votes).T, (n_rows @ votes)[:, None]
    names = ("yes_rows", "no_rows", "tp", "fp", "observed_tp", "observed_fp")
    return pa.table({**columns, **dict(zip(names, counts.reshape(len(names), -1)))})


def resample_block(
    block: pa.Table, block_size: int, n_resamples: int, seed: int
) -> pa.Table:
    """Sample with replacement from one block of consecutive rows of a class.

    Each resample's draws are split recursively between the two halves of the class by binomial
    sampling. Every block replays the seeded splits on its own path, so the block totals sum to
    exactly the class size without coordination between tasks.
    """
    label, block_no, class_size = (
        block[name][0].as_py() for name in ("target", "block_no", "class_rows")
    )
    draws = np.full(n_resamples, class_size)
    start, end = 0, class_size
    while end - start > block_size:
        mid = start + block_size * max((end - start) // block_size // 2, 1)
        left_draws = _make_rng(seed, label, start, end).binomial(
            draws, (mid - start) / (end - start)
        )
        draws, start, end = (
            (left_draws, start, mid)
            if block_no * block_size < mid
            else (draws - left_draws, mid, end)
        )
    size = end - start
    sampled_idx = _make_rng(seed, label, start, end).integers(size, size=draws.sum())
    draw_counts = np.bincount(
        np.repeat(np.arange(n_resamples) * size, draws) + sampled_idx
    )
    nonzero_idx = np.flatnonzero(draw_counts)
    return pa.table(
        {
            "row_id": block["row_id"].sort().take(nonzero_idx % size),
            "target": np.full(len(nonzero_idx), label, dtype=np.int32),
            "resample_no": (nonzero_idx // size).astype(np.int32),
            "times_drawn": draw_counts[nonzero_idx].astype(np.int32),
        }
    )
