"""Block encoding of training rows, and the map side of the split search.

A block stores thousands of rows in one binary value: the integer predictors followed by the 0/1 label,
each downcast to the smallest dtype that fits. The rows are read once per tree level and by many trees,
so Spark shuffles and joins blocks rather than individual rows. Blocks routed to nodes are copied once
per tree, so their columns are also bit-packed.

Each block is assigned to an ``origin`` node, which has ``targets``: descendant nodes, each with its
``sample`` and the ``route`` of split conditions a row must satisfy to reach it. All samples share the same
blocks. A block is held out of sample ``held_for`` and is training data for every other sample from
``fitted_from`` onward.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from coppice.kernels.arrays import count_by_group, run_starts
from coppice.kernels.bit_fields import unpack_columns, pack_columns

BLOCK_ROWS = 65_536
BUFFER_BYTES = 32 * 2**20
# Route conditions are evaluated on whole columns until fewer than 1 in SPARSITY_FACTOR rows remain.
SPARSITY_FACTOR = 32

PACKED_SCHEMA = "part bigint, no_rows bigint, yes_rows bigint, payload binary"
COUNT_SCHEMA = (
    "node bigint, predictor bigint, value bigint, no_rows bigint, yes_rows bigint"
)
HISTOGRAM_SCHEMA = "node bigint, payload binary"
ROUTED_BLOCK_SCHEMA = pa.schema(
    {
        "origin": pa.int64(),
        "held_for": pa.int64(),
        "fitted_from": pa.int64(),
        "payload": pa.binary(),
    }
)

# Sentinel predictor index under which a node's held-out rows are counted.
HELD_OUT = -1
# Replaces the column count at the start of a bit-packed block, followed by the layout length and the layout.
_BIT_PACKED_MARKER = bytes(4)

Batches = Iterator[pa.RecordBatch]
Columns = list[np.ndarray]
Targets = dict[int, list[dict]]


def encode(columns: Columns) -> bytes:
    """Serialize columns as a block: the column count, each column's byte width, then the values."""
    header = len(columns).to_bytes(4) + bytes(column.itemsize for column in columns)
    return b"".join([header, *(column.tobytes() for column in columns)])


def decode(payloads: Iterable[pa.BinaryScalar]) -> Columns:
    """Deserialize blocks and concatenate their rows."""
    return [
        np.concatenate(chunks)
        for chunks in zip(*(_decode_block(payload.as_buffer()) for payload in payloads))
    ]


def _decode_block(block: pa.Buffer) -> Iterator[np.ndarray]:
    if block[:4].to_pybytes() != _BIT_PACKED_MARKER:
        return _read_stored_columns(block)
    offset = 8 + int.from_bytes(block[4:8].to_pybytes())
    return unpack_columns(
        list(_read_stored_columns(block[offset:])),
        list(_read_stored_columns(block[8:offset])),
    )


def _read_stored_columns(block: pa.Buffer) -> Iterator[np.ndarray]:
    offset = 4 + int.from_bytes(block[:4].to_pybytes())
    widths = block[4:offset].to_pybytes()
    n_rows = (len(block) - offset) // sum(widths)
    for width in widths:
        yield np.frombuffer(block, f"i{width}", n_rows, offset)
        offset += n_rows * width


def pack_rows(batches: Batches) -> Batches:
    """Pack rows of (part, predictors..., label) into blocks, each with a single ``part`` value."""
    for table in _buffer_batches(batches):
        part_ids, *columns = (_downcast(column.to_numpy()) for column in table.columns)
        order = np.argsort(part_ids, kind="stable")
        rows_by_part = np.split(order, run_starts(part_ids[order])[1:])
        yield pa.RecordBatch.from_pylist(
            [
                {"part": int(part_ids[rows[0]]), **block}
                for rows in rows_by_part
                for block in _blocks(columns, rows)
            ]
        )


def count_values(batches: Batches, shipped: Targets | None = None) -> Batches:
    """Count this task's rows by class: training rows per target node, predictor and value, held-out rows per node.

    A constant is counted as an extra predictor so that every node has a no-op candidate split.
    Rows that reach nodes of several samples by the same route, as at the roots, are counted only once.
    """
    for (
        targets,
        columns,
        rows,
        group_ids,
        holdout_masks,
        train_masks,
    ) in _route_to_targets(batches, shipped):
        keys = 2 * group_ids + columns[-1].take(rows)
        predictors = (
            *(column.take(rows) for column in columns[:-1]),
            np.zeros(len(rows), np.int8),
        )
        values, counts = zip(
            *(
                count_by_group(column, keys, 2 * holdout_masks.shape[1])
                for column in predictors
            )
        )
        predictor = np.append(
            np.repeat(np.arange(len(values)), list(map(len, values))), HELD_OUT
        )
        value = np.append(np.concatenate(values), 0)
        counts = np.concatenate(counts).reshape(-1, holdout_masks.shape[1], 2)
        for target, is_holdout, is_train in zip(targets, holdout_masks, train_masks):
            no_rows, yes_rows = np.vstack(
                [counts[:, is_train].sum(axis=1), counts[-1, is_holdout].sum(axis=0)]
            ).T
            nonzero = np.flatnonzero(no_rows + yes_rows)
            yield pa.RecordBatch.from_pydict(
                {
                    "node": np.full(len(nonzero), target["node"]),
                    "predictor": predictor[nonzero],
                    "value": value[nonzero],
                    "no_rows": no_rows[nonzero],
                    "yes_rows": yes_rows[nonzero],
                }
            )


def count_histograms(batches: Batches, shipped: Targets | None = None) -> Batches:
    """Run ``count_values`` and pack each node's counts into one block, which is much cheaper to shuffle."""
    for counts in filter(len, count_values(batches, shipped)):
        node, *columns = (column.to_numpy() for column in counts.columns)
        yield pa.RecordBatch.from_pydict(
            {"node": node[:1], "payload": [encode(list(map(_downcast, columns)))]}
        )


def deliver_rows(batches: Batches, shipped: Targets | None = None) -> Batches:
    """Route this task's rows to their target nodes and repack them into blocks with those nodes as origins."""
    cached_columns = None
    for (
        targets,
        columns,
        rows,
        group_ids,
        holdout_masks,
        train_masks,
    ) in _route_to_targets(batches, shipped):
        if columns is not cached_columns:
            cached_columns, (words, header) = columns, _pack_with_header(columns)
        for target, *role_masks in zip(targets, holdout_masks, train_masks):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "origin": target["node"],
                        role: target["sample"],
                        "payload": header + encode(block),
                    }
                    for role, has_role in zip(("held_for", "fitted_from"), role_masks)
                    for block in _take_blocks(
                        words, rows.compress(has_role.take(group_ids))
                    )
                ],
                ROUTED_BLOCK_SCHEMA,
            )


def bin_numeric_predictors(
    batches: Batches, bin_edges: dict[int, list[int]]
) -> Batches:
    """Replace the given predictors' values with bin indices, using each bin's inclusive upper edge."""
    for batch in batches:
        payloads = []
        for payload in batch["payload"]:
            columns = decode([payload])
            for predictor, edges in bin_edges.items():
                columns[predictor] = _downcast(
                    np.searchsorted(edges, columns[predictor])
                )
            payloads.append(encode(columns))
        yield batch.set_column(
            batch.schema.get_field_index("payload"),
            "payload",
            pa.array(payloads, pa.binary()),
        )


def _downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(
        np.min_scalar_type(min(column.min(), ~column.max(), -1)), copy=False
    )


def _pack_with_header(columns: Columns) -> tuple[Columns, bytes]:
    words, layout = pack_columns(columns)
    encoded_layout = encode(list(map(_downcast, layout)))
    return words, _BIT_PACKED_MARKER + len(encoded_layout).to_bytes(4) + encoded_layout


def _take_blocks(columns: Columns, rows: np.ndarray) -> Iterator[Columns]:
    for start in range(0, len(rows), BLOCK_ROWS):
        yield [column.take(rows[start : start + BLOCK_ROWS]) for column in columns]


def _blocks(columns: Columns, rows: np.ndarray) -> Iterator[dict]:
    for block in _take_blocks(columns, rows):
        yes_rows = np.count_nonzero(block[-1])
        yield {
            "no_rows": len(block[-1]) - yes_rows,
            "yes_rows": yes_rows,
            "payload": encode(block),
        }


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _route_to_targets(batches: Batches, shipped: Targets | None) -> Iterator[tuple]:
    """Yield (targets, origin columns, matching row indices, group IDs, holdout masks, train masks) per route.

    The masks are indexed by target and group. Targets are looked up by origin in ``shipped`` if it is
    provided, and otherwise read from the blocks' ``targets`` column.
    """
    for blocks in _buffer_batches(batches):
        indices_by_origin = defaultdict(list)
        for i, origin in enumerate(blocks["origin"].to_pylist()):
            indices_by_origin[origin].append(i)
        roles = list(
            zip(blocks["held_for"].to_pylist(), blocks["fitted_from"].to_pylist())
        )
        for origin, block_indices in indices_by_origin.items():
            decoded = [
                list(_decode_block(blocks["payload"][i].as_buffer()))
                for i in block_indices
            ]
            columns, unique_roles = list(map(np.concatenate, zip(*decoded))), list(
                {roles[i] for i in block_indices}
            )
            block_role_ids = _downcast(
                np.array([unique_roles.index(roles[i]) for i in block_indices])
            )
            role_ids = np.repeat(block_role_ids, [len(block[0]) for block in decoded])
            targets = (
                blocks["targets"][block_indices[0]].as_py()
                if shipped is None
                else shipped.get(origin, [])
            )
            for reached, rows in _traverse_routes(
                columns, None, np.ones(len(role_ids), dtype=bool), targets
            ):
                usage = np.array(
                    [
                        [_block_role(target["sample"], *role) for role in unique_roles]
                        for target in reached
                    ]
                )
                usage, group_by_role = np.unique(usage, axis=1, return_inverse=True)
                yield reached, columns, rows, group_by_role.ravel().take(
                    role_ids.take(rows)
                ), usage < 0, usage > 0


def _block_role(sample: int, held_for: int | None, fitted_from: int | None) -> int:
    """Return -1 if the block is held out of the sample, 1 if it is training data, and 0 if it is unused."""
    return (
        -1
        if sample == held_for
        else int(fitted_from is not None and sample >= fitted_from)
    )


def _traverse_routes(
    columns: Columns,
    rows: np.ndarray | None,
    mask: np.ndarray,
    targets: list[dict],
    depth: int = 0,
) -> Iterator[tuple]:
    """Yield each route's targets and the indices of the rows that reach them, evaluating shared conditions once.

    ``mask`` marks the entries of ``rows`` that satisfy all conditions so far. ``rows=None`` means all rows.
    """
    targets_by_condition = defaultdict(list)
    for target in targets:
        targets_by_condition[
            (
                tuple(target["route"][depth].values())
                if depth < len(target["route"])
                else None
            )
        ].append(target)
    if None in targets_by_condition or SPARSITY_FACTOR * np.count_nonzero(mask) < len(
        mask
    ):
        rows = np.flatnonzero(mask) if rows is None else rows.compress(mask)
        mask = np.ones(len(rows), dtype=bool)
    if None in targets_by_condition:
        yield targets_by_condition.pop(None), rows
    for (predictor, low, high, inside), branch_targets in targets_by_condition.items():
        values = columns[predictor] if rows is None else columns[predictor].take(rows)
        in_range = (low <= values) & (values <= high)
        if (branch_mask := mask & (in_range if inside else ~in_range)).any():
            yield from _traverse_routes(
                columns, rows, branch_mask, branch_targets, depth + 1
            )
