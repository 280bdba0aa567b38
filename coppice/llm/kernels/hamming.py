"""SimHash fingerprints and a Hamming-distance self-join using a binary trie."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

SEED = 42
PAIRS_PER_BATCH = 1 << 16

# Matches up to 1 MiB of text, extended to the end of the last word.
_TEXT_CHUNK = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def fingerprints(texts: list[str], shingle_words: int) -> pa.Array:
    return pa.array(
        [_fingerprint(text.encode(), shingle_words) for text in texts], pa.int64()
    )


def _fingerprint(data: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(data.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _shingles(data: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield word shingles one chunk at a time. A non-blank text with fewer than ``size`` words is a single shingle."""
    words, has_shingles = [], False
    for chunk in _TEXT_CHUNK.finditer(data):
        words += chunk[0].split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
            words, has_shingles = words[len(words) - size + 1 :], True
    if words and not has_shingles:
        yield iter([b" ".join(words)])


class BinaryTrie:
    """A path-compressed trie of sorted, distinct 64-bit keys.

    Node ids below ``n_keys`` are leaves. Node ``n_keys + i`` is the branch where keys i and i + 1 diverge.
    For each node, ``prefix`` masks the common prefix of its keys and ``bits`` holds one of those keys.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.n_keys = n_keys = len(keys)
        suffix_masks = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        self.bits = np.concatenate([keys, keys[:-1]])
        self.prefix = ~np.concatenate([np.zeros_like(keys), suffix_masks])
        self.zero, self.one, first_leaf, last_leaf = (
            np.arange(len(self.bits)) for _ in range(4)
        )
        subtree_by_start = np.arange(n_keys)
        subtree_by_end = np.arange(n_keys)
        heights = np.bitwise_count(suffix_masks)
        for height in np.unique(heights):
            split_idx = np.flatnonzero(heights == height)
            node = n_keys + split_idx
            self.zero[node], self.one[node] = (
                subtree_by_end[split_idx],
                subtree_by_start[split_idx + 1],
            )
            first_leaf[node], last_leaf[node] = (
                first_leaf[self.zero[node]],
                last_leaf[self.one[node]],
            )
            subtree_by_start[first_leaf[node]] = subtree_by_end[last_leaf[node]] = node

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of leaves within Hamming distance ``max_distance`` exactly once.

        Node pairs are traversed starting from the two children of each branch. A pair is pruned when
        the prefix bits fixed in both nodes differ in more than ``max_distance`` positions. Batched
        depth-first traversal bounds memory regardless of the number of pairs.
        """
        stack = [(self.zero[self.n_keys :], self.one[self.n_keys :])]
        while stack:
            left, right = stack.pop()
            if len(left) > PAIRS_PER_BATCH:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            left_prefix = self.prefix[left]
            right_prefix = self.prefix[right]
            within_distance = (
                np.bitwise_count(
                    (self.bits[left] ^ self.bits[right]) & left_prefix & right_prefix
                )
                <= max_distance
            )
            shallower = np.where(left_prefix <= right_prefix, left, right)[
                within_distance
            ]
            deeper = (left + right)[within_distance] - shallower
            is_leaf_pair = shallower < self.n_keys
            if is_leaf_pair.any():
                yield shallower[is_leaf_pair], deeper[is_leaf_pair]
                shallower = shallower[~is_leaf_pair]
                deeper = deeper[~is_leaf_pair]
            if len(shallower):
                stack.append(
                    (
                        np.concatenate([self.zero[shallower], self.one[shallower]]),
                        np.tile(deeper, 2),
                    )
                )


def find_spanning_edges(shard: pa.Table, max_distance: int) -> pa.Table:
    """Find connected components of a shard's near-duplicate pairs and link each non-root fingerprint to its root."""
    keys = np.unique(shard["fingerprint"].to_numpy())
    root = np.arange(len(keys))
    for left, right in BinaryTrie(keys.view(np.uint64)).close_pairs(max_distance):
        while (unmerged := root[left] != root[right]).any():
            left = root[left[unmerged]]
            right = root[right[unmerged]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
    is_non_root = root != np.arange(len(keys))
    return pa.table(
        {"fingerprint": keys[is_non_root], "linked_to": keys[root[is_non_root]]}
    )
