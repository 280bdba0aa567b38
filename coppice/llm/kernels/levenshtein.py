"""Fuzzy lookup in a lexicon: each word's Levenshtein automaton is intersected with the lexicon's trie."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from coppice.llm.kernels.batches import concat_ranges

MAX_EDITS = 2
MAX_TERM_LENGTH = 29
STATES_PER_BATCH = 1 << 18


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms get fewer edits to limit false positives."""
    return min(len(term) // 4, MAX_EDITS)


class LexiconTrie:
    """Array-backed trie of terms, stored in breadth-first order so that each node's children are contiguous."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"A term has 1 to {MAX_TERM_LENGTH} characters")
        prefixes = sorted(
            {"", *(term[: n + 1] for term in terms for n in range(len(term)))},
            key=lambda p: (len(p), p),
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self.alphabet, self.symbol = np.unique(
            [ord(prefix[-1:] or " ") for prefix in prefixes], return_inverse=True
        )
        self.n_children = np.bincount(
            np.array([node_ids[p[:-1]] for p in prefixes[1:]], int),
            minlength=len(node_ids),
        )
        self.first_child = np.cumsum(self.n_children) - self.n_children + 1
        self.widest = max(
            np.bincount([len(prefix) for prefix in prefixes]).max(), len(self.alphabet)
        )
        self.term = np.full(len(node_ids), -1)
        self.term_edits = np.array([allowed_edits(term) for term in terms], int)
        # Per node and word length, the maximum edits allowed by any term in the subtree; -1 if no term can match.
        self.budget = np.full(
            (len(node_ids), MAX_TERM_LENGTH + MAX_EDITS + 1), -1, np.int8
        )
        for term_id, term in reversed(list(enumerate(terms))):
            self.term[node_ids[term]], edits = term_id, allowed_edits(term)
            path = [node_ids[term[:n]] for n in range(len(term) + 1)]
            budget_idx = np.ix_(path, range(len(term) - edits, len(term) + edits + 1))
            self.budget[budget_idx] = np.maximum(self.budget[budget_idx], edits)

    def nearest(
        self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest term's index and edit distance for each word, given as a span of ``letters``.

        Ties go to the first term, and the index is -1 if no term matches. An edit is an insertion,
        deletion, substitution or transposition of adjacent characters.
        """
        n_terms = max(len(self.term_edits), 1)
        best = np.full(len(starts), (MAX_EDITS + 1) * n_terms)
        candidate_idx = np.flatnonzero(lengths < self.budget.shape[1])
        batch_size = max(STATES_PER_BATCH // self.widest, 1)
        for batch_idx in np.split(
            candidate_idx, range(batch_size, len(candidate_idx), batch_size)
        ):
            masks = self._position_masks(letters, starts[batch_idx], lengths[batch_idx])
            for word, term, edits in self._intersect(masks, lengths[batch_idx]):
                np.minimum.at(best, batch_idx[word], edits * n_terms + term)
        edits, term = np.divmod(best, n_terms)
        return np.where(edits > MAX_EDITS, -1, term), edits

    def _position_masks(
        self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build a bitmask per word and symbol, with bit i + 1 set if the symbol occurs at position i."""
        word = np.repeat(np.arange(len(starts)), lengths)
        position = concat_ranges(np.zeros_like(starts), lengths)
        codes = letters[starts[word] + position]
        symbol = np.searchsorted(self.alphabet, codes).clip(max=len(self.alphabet) - 1)
        masks = np.zeros((len(starts), len(self.alphabet)), np.uint32)
        bits = ((self.alphabet[symbol] == codes) << position + 1).astype(np.uint32)
        np.add.at(masks.reshape(-1), word * len(self.alphabet) + symbol, bits)
        return masks

    def _intersect(self, masks: np.ndarray, lengths: np.ndarray):
        """Traverse the trie with all automata at once, yielding (word, term, edits) arrays of matches per level.

        A branch is pruned when its automaton has no active state within the edit budget.
        The simulation is bit-parallel (Wu and Manber, 1992): bit i of ``states[e]`` is set if the node's
        prefix is within e edits of the word's first i characters. ``swaps`` tracks pending transpositions.
        """
        word, node = np.arange(len(lengths)), np.zeros(len(lengths), int)
        final = (1 << lengths).astype(np.uint32)
        states = np.array(
            [
                np.full(len(word), (2 << edits) - 1, np.uint32)
                for edits in range(MAX_EDITS + 1)
            ]
        )
        swaps = np.zeros_like(states[1:])
        while len(word):
            fan_out = self.n_children[node]
            node, word = concat_ranges(self.first_child[node], fan_out), np.repeat(
                word, fan_out
            )
            prev_states = np.repeat(states, fan_out, axis=1)
            swaps = np.repeat(swaps, fan_out, axis=1)
            matching = masks[word, self.symbol[node]]
            accepting = final[word]
            budget = self.budget[node, lengths[word]]
            states = prev_states << 1 & matching
            states[1:] |= (
                prev_states[:-1] | prev_states[:-1] << 1 | swaps & matching << 1
            )
            for edits in range(MAX_EDITS):
                states[edits + 1] |= states[edits] << 1
            states &= accepting | accepting - 1
            active = np.flatnonzero((states == 0).sum(axis=0, dtype=np.int8) <= budget)
            swaps = prev_states[:-1].take(active, axis=1) << 2 & matching[active]
            word, node, states = word[active], node[active], states.take(active, axis=1)
            terminal = np.flatnonzero(self.term[node] >= 0)
            term, edits = self.term[node[terminal]], (
                states[:, terminal] & final[word[terminal]] == 0
            ).sum(axis=0)
            accepted = edits <= self.term_edits[term]
            yield word[terminal][accepted], term[accepted], edits[accepted]
