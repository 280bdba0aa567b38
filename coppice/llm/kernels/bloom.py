"""Bloom filters that track document lines seen at least once and at least twice.

Both are blocked Bloom filters: all bits for a line fall in one 64-bit word. The pair can therefore be
stored as a sparse table of (word, once, twice) rows, which Spark can shuffle and merge by word index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from coppice.llm.kernels.batches import split_batches, encode_utf8

BITS_PER_LINE = 4
FILTER_COLUMNS = ["word", "once", "twice"]


def _line_keys(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _compute_probes(
    keys: Iterable[bytes], n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key."""
    hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> 6 * n & 63) for n in range(BITS_PER_LINE)]
    )
    return ((hashes >> 6 * BITS_PER_LINE) % n_words).view(np.int64), masks.view(
        np.int64
    )


def _merged(filters: np.ndarray) -> np.ndarray:
    """Merge to one (word, once, twice) column per word. A ``once`` bit shared by two entries is set in ``twice``."""
    word_idx, once, twice = filters = filters[:, np.argsort(filters[0])]
    group_starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
    rank_in_group = np.arange(len(word_idx)) - np.repeat(
        group_starts, np.diff(group_starts, append=len(word_idx))
    )
    step = 1
    while len(src := np.flatnonzero(rank_in_group % (2 * step) == step)):
        dst = src - step
        twice[dst] |= twice[src] | once[dst] & once[src]
        once[dst] |= once[src]
        step *= 2
    return filters[:, group_starts]


def build_filters(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Build both filters for each batch of texts. Lines are deduplicated within each text."""
    for batch in batches:
        keys = (
            key
            for chunk in split_batches([batch])
            for text in encode_utf8(chunk["text"])
            for key in set(_line_keys(text))
        )
        word_idx, masks = _compute_probes(keys, n_words)
        yield pa.record_batch(
            list(_merged(np.stack([word_idx, masks, np.zeros_like(masks)]))),
            FILTER_COLUMNS,
        )


def merge_filters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a stream of filter rows, which must be sorted by ``word``."""
    carry = np.empty((3, 0), np.int64)
    for batch in batches:
        merged = _merged(
            np.hstack([carry, [batch[name].to_numpy() for name in FILTER_COLUMNS]])
        )
        carry = merged[:, -1:]
        yield pa.record_batch(list(merged[:, :-1]), FILTER_COLUMNS)
    yield pa.record_batch(list(carry), FILTER_COLUMNS)


def find_duplicate_candidates(
    batches: Iterable[pa.RecordBatch],
    seen_twice: np.ndarray,
    n_words: int,
    min_chars: int,
) -> Iterator[pa.RecordBatch]:
    """Emit (document, digest, line_nos, word, bits) for each of a document's line keys found in ``seen_twice``.

    ``n_words`` is the filter's original size, before it was folded to its current length.
    """
    for batch in split_batches(batches):
        lines = [
            (row, line_no, key)
            for row, text in enumerate(encode_utf8(batch["text"]))
            for line_no, key in enumerate(_line_keys(text))
        ]
        word_idx, masks = _compute_probes((key for _, _, key in lines), n_words)
        candidates = defaultdict(list)
        for line_idx in np.flatnonzero(
            seen_twice[word_idx % len(seen_twice)] & masks == masks
        ):
            row, line_no, key = lines[line_idx]
            if len(key.decode(errors="replace")) >= min_chars:
                candidates[row, key].append(line_no)
        word_idx, masks = _compute_probes((key for _, key in candidates), n_words)
        yield pa.record_batch(
            {
                "document": batch["document"].take(
                    pa.array([row for row, _ in candidates], pa.int64())
                ),
                "digest": pa.array(
                    [sha256(key).digest() for _, key in candidates], pa.binary()
                ),
                "line_nos": pa.array(candidates.values(), pa.list_(pa.int32())),
                "word": word_idx,
                "bits": masks,
            }
        )
