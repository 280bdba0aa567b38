"""MinHash LSH band keys for near-duplicate detection (Broder, 1997)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from coppice.llm.kernels.batches import lists_by_row
from coppice.llm.kernels.words import BASE, Words, mix_bits

SHINGLE_WORDS = 3

# Two texts share a band key with about 99% probability at a shingle Jaccard similarity of 0.8, and 1% at 0.3.
BANDS, BAND_HASHES = 16, 6


def compute_band_keys(words: Words) -> pa.ListArray:
    """Return ``BANDS`` keys per text. Identical word sequences, including empty ones, produce identical keys."""
    shingles = words.hashes.copy()
    for shift in range(1, SHINGLE_WORDS):
        shingles = mix_bits(shingles)
        shingles[:-shift] += words.hashes[shift:] * (
            words.text[shift:] == words.text[:-shift]
        )
    n_texts = len(words.per_text)
    text_starts = np.flatnonzero(np.diff(words.text, prepend=-1))
    keys = np.zeros((n_texts, BANDS), np.uint64)
    non_empty = words.text[text_starts]
    for hash_idx, factor in enumerate(
        mix_bits(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64) * BASE) | 1
    ):
        band = hash_idx % BANDS
        keys[non_empty, band] = mix_bits(
            keys[non_empty, band] + np.minimum.reduceat(shingles * factor, text_starts)
        )
    return lists_by_row(
        np.repeat(np.arange(n_texts), BANDS),
        n_texts,
        pa.array(keys.ravel().view(np.int64)),
    )
