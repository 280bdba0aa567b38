"""Bounded-space online best-fit bin packing (Csirik and Johnson, 2001)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from coppice.llm.kernels.batches import split_batches
from coppice.llm.kernels.token_ids import TextEncoder

ID_BYTES = 4
LOOKAHEAD_BYTES = 2 << 20


class OpenBins:
    """Tracks up to ``max_open`` open bins. Bit f of the ``_spaces`` bitset is set if a bin has f free slots."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self.capacity, self.max_open = capacity, max_open
        self.n_open = self.n_started = 0
        self._spaces = 0
        self._by_space: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the fullest bin it fits, or in a new bin, and return (bin id, offset in the bin)."""
        if fit_mask := self._spaces >> size << size:
            bin_id, free_space = self._take_fullest(fit_mask)
        else:
            if self.n_open == self.max_open and size < self.capacity:
                self._take_fullest(self._spaces)
            bin_id, free_space = self.n_started, self.capacity
            self.n_started += 1
        if remaining := free_space - size:
            self._by_space[remaining].append(bin_id)
            self._spaces |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take_fullest(self, space_mask: int) -> tuple[int, int]:
        free_space = (space_mask & -space_mask).bit_length() - 1
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self.n_open -= 1
        return bin_id, free_space


def pack_partition(
    batches: Iterable[pa.RecordBatch],
    tokenizer: dict,
    capacity: int,
    max_open: int,
    eos_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize, chunk and bin-pack a stream of (doc_id, text, partition_no) rows.

    ``tokenizer`` is a broadcast value containing the ``definition``. The encoder is cached in it so
    that later tasks on the same worker reuse its word cache.
    """
    bins = OpenBins(capacity, max_open)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    stride = capacity * ID_BYTES
    encoder = tokenizer.get("encoder") or tokenizer.setdefault(
        "encoder", TextEncoder(tokenizer["definition"])
    )
    for batch in split_batches(batches, LOOKAHEAD_BYTES):
        documents = [ids + eos_bytes for ids in encoder.encode(batch["text"])]
        chunk_starts = [
            (row, start)
            for row, ids in enumerate(documents)
            for start in range(0, len(ids), stride)
        ]
        chunks = [documents[row][start : start + stride] for row, start in chunk_starts]
        row, start = np.array(chunk_starts, np.int64).reshape(-1, 2).T
        lengths = np.array([len(chunk) // ID_BYTES for chunk in chunks], np.int64)
        placements = np.empty((len(chunks), 2), np.int64)
        for chunk_idx in np.argsort(-lengths, kind="stable"):
            placements[chunk_idx] = bins.place(int(lengths[chunk_idx]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "piece": (start // stride).astype(np.int32),
                "start": start // ID_BYTES,
                "length": lengths,
                "sequence_id": (
                    batch["partition_no"].to_numpy()[row].astype(np.int64) << 36
                )
                + placements[:, 0],
                "offset": placements[:, 1],
                "token_ids": pa.array(chunks, pa.binary()),
            }
        )
