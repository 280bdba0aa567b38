"""Test that rows routed to a tree node are bit-packed compactly and losslessly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from coppice.kernels.blocks import ROUTED_BLOCK_SCHEMA, decode, deliver_rows, encode


def deliver(payloads: list[bytes], route: list[dict]) -> pa.ChunkedArray:
    blocks = [
        {"origin": 0, "fitted_from": 0, "payload": payload} for payload in payloads
    ]
    targets = {0: [{"node": 1, "sample": 0, "route": route}]}
    routed_batches = deliver_rows(
        iter([pa.RecordBatch.from_pylist(blocks, ROUTED_BLOCK_SCHEMA)]), targets
    )
    return pa.Table.from_batches(routed_batches)["payload"]


def test_low_cardinality_columns_are_bit_packed():
    columns = list(np.random.default_rng(0).integers(1, 5, (16, 5000), dtype=np.int8))
    payloads = deliver([encode(columns)], [])
    assert np.array_equal(decode(payloads), columns)
    assert sum(map(len, payloads.to_pylist())) < 4.1 * 5000


@pytest.mark.parametrize("dtype", [np.int8, np.int16, np.int32, np.int64])
def test_routing_twice_preserves_extreme_and_constant_values(dtype):
    min_value = np.iinfo(dtype).min
    max_value = np.iinfo(dtype).max
    ranges = [
        (0, 1),
        (min_value, max_value),
        (min_value, min_value),
        (max_value, max_value),
        (min_value, -1),
        (max_value - 5, max_value),
        (-3, 4),
    ]
    ranges += [
        (min_value, min(min_value + span, max_value)) for span in (2**32 - 1, 2**32)
    ]
    rng = np.random.default_rng(1)
    columns = [
        np.append(
            np.array(bounds, dtype), rng.integers(*bounds, 200, dtype, endpoint=True)
        )
        for bounds in ranges
    ]
    first_pass_payloads = deliver([encode(columns)], []).to_pylist()
    actual = decode(
        deliver(
            first_pass_payloads, [{"predictor": 0, "low": 1, "high": 1, "inside": True}]
        )
    )
    assert [column.dtype for column in actual] == [dtype] * len(columns)
    assert [column.tolist() for column in actual] == [
        column[columns[0] == 1].tolist() for column in columns
    ]
