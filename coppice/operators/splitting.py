"""Generate, apply and audit train/test splits and cross-validation folds."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from coppice.errors import DataError, LeakageError
from coppice.functions.literals import is_in, literal, map_values
from coppice.operators.relational import (
    aggregate,
    extend,
    deduplicate_by_key,
    with_running_totals,
)
from coppice.settings import FOLDS, SEED, TEST_SIZE
from coppice.spec import LABEL, TARGET_MAPPING

BUCKET_BITS = 10
# Each row belongs to one part: a fold, identified by its number, or the test set.
TEST_PART = -1


def compute_part_sizes(
    class_sizes: Mapping[str, int], test_size: float, folds: int
) -> dict[str, list[int]]:
    """Return each class's row counts: the test set first, then each fold.

    The test set size is rounded up and allocated to classes proportionally. Remainder training rows are assigned
    to folds round-robin, continuing across classes, so fold sizes differ by at most one per class and in total.
    """
    n_rows = sum(class_sizes.values())
    test_rows = math.ceil(n_rows * Fraction(str(test_size)))
    test_yes = math.floor(
        Fraction(test_rows * class_sizes["yes"], n_rows) + Fraction(1, 2)
    )
    sizes, next_fold = {}, 0
    for label, test_count in (("no", test_rows - test_yes), ("yes", test_yes)):
        base_size, remainder = divmod(class_sizes[label] - test_count, folds)
        sizes[label] = [test_count] + [
            base_size + ((fold - next_fold) % folds < remainder)
            for fold in range(folds)
        ]
        next_fold += remainder
    return sizes


def stratify(
    rows: DataFrame, test_size: float = TEST_SIZE, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign a stratified ``side`` and, for training rows, ``fold``, with exact counts per class.

    Each class is ordered by a seeded hash of the unique ``row_id`` and divided into consecutive parts.
    To avoid a global sort, a histogram of the hashes locates the buckets that contain part boundaries,
    only those buckets are ranked, and each row's hash is then compared with the boundaries. ``rows`` is
    scanned three times; two of those scans read only ``row_id`` and the label.
    """
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, not {test_size}"
        )
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    hashed = extend(rows, draw=f"xxhash64({seed}L, row_id)")
    boundaries = _find_part_boundaries(
        hashed.select("row_id", LABEL, "draw"), test_size, folds
    )
    cases = " ".join(
        f"WHEN {LABEL} = '{label}' AND {before_boundary} THEN {part}"
        for label, predicates in boundaries.items()
        for part, before_boundary in enumerate(predicates, TEST_PART)
    )
    return extend(hashed, part=f"CASE {cases} END").selectExpr(
        *rows.columns,
        f"IF(part = {TEST_PART}, 'test', 'train') AS side",
        f"nullif(part, {TEST_PART}) AS fold",
    )


def _find_part_boundaries(
    hashed: DataFrame, test_size: float, folds: int
) -> dict[str, list[str]]:
    """Return, per class and part, a SQL predicate matching rows that sort before the part's upper boundary."""
    hashed = extend(
        hashed,
        bucket=f"int(shiftright(draw, {64 - BUCKET_BITS})) + {2**(BUCKET_BITS - 1)}",
    )
    histogram = _count_rows_per_bucket(hashed)
    sizes = compute_part_sizes(
        {label: sum(counts) for label, counts in histogram.items()}, test_size, folds
    )
    ends = {label: list(accumulate(part_sizes)) for label, part_sizes in sizes.items()}
    first_ranks = {}
    for label, counts in histogram.items():
        starts = [0, *accumulate(counts)]
        boundary_buckets = {bisect_right(starts, end) - 1 for end in ends[label]}
        first_ranks[label] = map_values(
            "bucket", {bucket: starts[bucket] for bucket in boundary_buckets}
        )
    candidates = extend(
        hashed,
        first_rank=f"IF({LABEL} = 'yes', {first_ranks['yes']}, {first_ranks['no']})",
    ).dropna()
    max_bucket_size = max(map(max, histogram.values()))
    ranked = with_running_totals(
        candidates,
        [LABEL, "bucket"],
        ["draw", "row_id"],
        {"rank": "1"},
        at_most=max_bucket_size,
    )
    boundary_rows = extend(ranked, rank="first_rank + rank_before").where(
        is_in("rank", ends["no"] + ends["yes"])
    )
    predicates = {
        (row[LABEL], row.rank): _before_boundary_expr(row)
        for row in boundary_rows.collect()
    }
    return {
        label: [predicates.get((label, end), "true") for end in part_ends]
        for label, part_ends in ends.items()
    }


def _count_rows_per_bucket(hashed: DataFrame) -> dict[str, list[int]]:
    """Count rows per class and hash bucket."""
    known_label = f"IF({is_in(LABEL, TARGET_MAPPING)}, {LABEL}, NULL)"
    bucket_counts = aggregate(hashed, [known_label, "bucket"], "count(*)").collect()
    if {label for label, _, _ in bucket_counts} != set(TARGET_MAPPING):
        raise DataError(
            "A stratified split needs both labels, no and yes, and no others"
        )
    histogram = {label: [0] * 2**BUCKET_BITS for label in TARGET_MAPPING}
    for label, bucket, n_rows in bucket_counts:
        histogram[label][bucket] = n_rows
    return histogram


def _before_boundary_expr(boundary: Row) -> str:
    """Build a predicate for rows before ``boundary``, comparing ids only if its hash equals the previous row's."""
    if boundary.preceding != boundary.draw:
        return f"draw < {boundary.draw}"
    return f"(draw < {boundary.draw} OR draw = {boundary.draw} AND row_id < {literal(boundary.row_id)})"


def _valid_train_entry_expr(folds: int) -> str:
    return f"side = 'train' AND fold BETWEEN 0 AND {folds - 1}"


def apply_saved_split(
    rows: DataFrame, assignments: DataFrame, folds: int = FOLDS, how: str = "inner"
) -> DataFrame:
    """Add ``side`` and ``fold`` from saved split assignments; ``how="left"`` keeps unassigned rows.

    A row assigned to both train and test is treated as a test row. One assigned to several folds gets the lowest.
    """
    valid_assignments = assignments.where(
        f"side = 'test' OR {_valid_train_entry_expr(folds)}"
    )
    parts = valid_assignments.selectExpr(
        "row_id", f"IF(side = 'test', {TEST_PART}, fold) AS part"
    )
    deduplicated = deduplicate_by_key(parts, "row_id", "min", assignments).selectExpr(
        "row_id",
        f"IF(part = {TEST_PART}, 'test', 'train') AS side",
        f"nullif(part, {TEST_PART}) AS fold",
    )
    return rows.join(deduplicated, "row_id", how)


def audit_split(
    rows: DataFrame, assignments: DataFrame, folds: int = FOLDS
) -> DataFrame:
    """Return a one-row summary counting train/test overlap, invalid assignments and unassigned ``rows``."""
    flags_by_id = aggregate(
        assignments,
        ["row_id"],
        "bool_or(side <=> 'train') AS in_train",
        "bool_or(side <=> 'test') AS in_test",
        "bool_or((side IN ('train', 'test')) IS NOT TRUE) AS bad_side",
        f"""bool_or(side <=> 'train' AND ({_valid_train_entry_expr(folds)}) IS NOT TRUE)
            OR min(IF(side = 'train', fold, NULL)) < max(IF(side = 'train', fold, NULL)) AS bad_fold""",
    )
    counts = flags_by_id.join(
        rows.selectExpr("row_id", "true AS is_known"), "row_id", "full"
    ).selectExpr(
        "count_if(in_train) AS train_ids",
        "count_if(in_test) AS test_ids",
        "count_if(in_train AND in_test) AS overlap_ids",
        "count_if(bad_side) AS bad_side_ids",
        "count_if(bad_fold) AS bad_fold_ids",
        "count_if(is_known IS NULL) AS stray_ids",
        "count_if(is_known AND (in_train OR in_test) IS NOT TRUE) AS unlisted_ids",
    )
    return extend(
        counts,
        is_disjoint="overlap_ids = 0",
        is_complete="unlisted_ids = 0",
        passed="overlap_ids + unlisted_ids = 0",
    )


def require_audit_passed(audit: Mapping[str, object]) -> None:
    """Raise ``LeakageError`` if any flag in the audit record is false."""
    failed_checks = [name for name, value in audit.items() if value is False]
    if failed_checks:
        raise LeakageError(f"The split audit failed on {failed_checks}: {dict(audit)}")
