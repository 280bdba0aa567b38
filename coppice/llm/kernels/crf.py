"""A linear-chain conditional random field for word-level language identification (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coppice.llm.kernels.batches import lists_by_row, concat_ranges, records
from coppice.llm.kernels.words import Characters, Words, is_letter

UNDETERMINED = "und"
N_FEATURES = 1 << 18
NGRAMS, AFFIXES = (1, 2, 3), (2, 3, 4)
LANE_WORDS = 64

# Number of word runs concatenated into each training chain, and the probability that a run ends after each word.
RUNS_PER_CHAIN, RUN_END = 3, 0.06
CHAINS_PER_STEP = 64
LEAST_STEPS = 60
LEARNING_RATE = 0.15


def split_words(texts: Sequence[str]) -> Words:
    characters = Characters(texts)
    return Words(characters, characters.map(is_letter, bool))


def forward_backward(
    scores: np.ndarray, chain_ids: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities of each word and the expected transition counts.

    ``scores`` and the marginals have shape (n_labels, n_words). Chains are concatenated, and
    ``chain_ids`` gives the chain that each word belongs to.
    """
    potentials = np.exp(transitions - transitions.max())
    emissions = np.exp(scores - scores.max(axis=0), dtype=float)
    same_chain = np.diff(chain_ids, prepend=-1, append=-1) == 0
    forward = _forward_messages(emissions, same_chain[:-1], potentials.T) * emissions
    backward = _forward_messages(emissions[:, ::-1], same_chain[:0:-1], potentials)[
        :, ::-1
    ]
    source = forward[:, :-1]
    target = (emissions * backward)[:, 1:]
    expected_counts = potentials * (
        source
        * (same_chain[1:-1] / (potentials.T @ source * target).sum(axis=0))
        @ target.T
    )
    marginals = forward * backward
    return marginals / marginals.sum(axis=0), expected_counts


def _forward_messages(
    emissions: np.ndarray, same_chain: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each word from the preceding words in its chain.

    Words are split into fixed-length lanes that are processed in parallel. Each lane then restarts from the
    previous lane's final message until convergence. Influence decays quickly along a chain, so this takes about two passes.
    """
    n_labels, n_words = emissions.shape
    padding = -n_words % LANE_WORDS
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1)
    emissions = emissions.reshape(n_labels, -1, LANE_WORDS).transpose(2, 0, 1).copy()
    same_chain = np.pad(same_chain, (0, padding)).reshape(-1, LANE_WORDS).T
    incoming = np.empty_like(emissions)
    lane_inputs = np.ones_like(emissions[0])
    while True:
        message = lane_inputs
        for step in range(LANE_WORDS):
            incoming[step] = np.where(same_chain[step], message, 1)
            message = potentials @ (incoming[step] * emissions[step])
            message /= message.sum(axis=0)
        prev_inputs = lane_inputs
        lane_inputs = np.roll(message, 1, axis=1)
        if np.allclose(prev_inputs, lane_inputs, rtol=1e-12, atol=0):
            return incoming.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with ``weights`` per language and hashed feature, and ``transitions`` between adjacent words' languages.

    ``lexicon`` holds the sorted hashes of the most frequent words. For each of them, ``listings``
    holds a feature encoding the languages in which it is frequent.
    """

    languages: tuple[str, ...]
    lexicon: np.ndarray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: Sequence[str]) -> pa.StructArray:
        words = split_words(texts)
        unique_idx, vocab_ids = words.vocabulary
        scores = self._scores(*self._features(words, unique_idx)).take(
            vocab_ids, axis=1
        )
        marginals, _ = forward_backward(scores, words.text, self.transitions)
        lang_totals = np.array(
            [np.bincount(words.text, probs, len(texts)) for probs in marginals]
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        is_classifiable = np.array(
            [any(map(str.isalpha, text)) for text in texts], bool
        ) & (self.languages != (UNDETERMINED,))
        word_labels = marginals.argmax(axis=0)
        segment_key = np.where(
            is_classifiable[words.text], words.text * len(lang_codes) + word_labels, -1
        )
        first, last = (
            np.flatnonzero(
                (np.diff(segment_key, **{edge: -1}) != 0) & (segment_key >= 0)
            )
            for edge in ("prepend", "append")
        )
        segments = records(
            start=words.within_text(words.starts, first),
            end=words.within_text(words.ends, last),
            lang=lang_codes.take(word_labels[first]),
        )
        return records(
            lang_pred=lang_codes.take(
                np.where(
                    is_classifiable, lang_totals.argmax(axis=0), len(self.languages)
                )
            ),
            score=is_classifiable
            * (lang_totals.max(axis=0) / np.maximum(words.per_text, 1)).clip(max=1),
            segments=lists_by_row(words.text[first], len(texts), segments),
        )

    def _features(
        self, words: Words, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated features of the words at ``word_idx`` and the feature count per word.

        A word's features are its character n-grams (including both word boundaries), its prefixes
        and suffixes, and its lexicon feature.
        """
        starts = words.starts[word_idx]
        ends = words.ends[word_idx]
        hashes = words.hashes[word_idx].view(np.int64)
        n_positions = ends - starts + 1
        positions = concat_ranges(starts - 1, n_positions)
        limit = np.repeat(ends + 1, n_positions)
        ngrams = np.stack(
            [
                words.hash_spans(positions, np.minimum(positions + size, limit))
                for size in NGRAMS
            ],
            axis=1,
        )
        lexicon_idx = np.searchsorted(self.lexicon, hashes).clip(
            max=len(self.lexicon) - 1
        )
        word_features = np.stack(
            [
                *(
                    words.hash_spans(starts, np.minimum(starts + size, ends)) + 1
                    for size in AFFIXES
                ),
                *(
                    words.hash_spans(np.maximum(ends - size, starts), ends) + 2
                    for size in AFFIXES
                ),
                self.listings[lexicon_idx] * (self.lexicon[lexicon_idx] == hashes),
            ],
            axis=1,
        )
        features = np.insert(
            ngrams.ravel(),
            np.repeat(np.cumsum(n_positions) * len(NGRAMS), word_features.shape[1]),
            word_features.ravel(),
        )
        return (features & N_FEATURES - 1).view(np.int64), n_positions * len(
            NGRAMS
        ) + word_features.shape[1]

    def _scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        offsets = np.cumsum(counts) - counts
        return np.array(
            [
                np.add.reduceat(weights.take(features), offsets)
                for weights in self.weights
            ]
        )

    def train(self, texts: Sequence[str], labels: np.ndarray, epochs: int) -> None:
        """Maximise conditional likelihood with AdaGrad on code-switched chains synthesised from monolingual texts."""
        words = split_words(texts)
        rng = np.random.default_rng(0)
        if not len(words):
            return
        unique_idx, vocab_ids = words.vocabulary
        features, counts = self._features(words, unique_idx)
        offsets = np.cumsum(counts) - counts
        run_starts = np.flatnonzero(
            (np.diff(words.text, prepend=-1) != 0) | (rng.random(len(words)) < RUN_END)
        )
        run_lengths = np.diff(run_starts, append=len(words))
        n_steps = -(-len(run_starts) // (RUNS_PER_CHAIN * CHAINS_PER_STEP))
        sum_sq_grads = np.full_like(self.weights, 0.5), np.full_like(
            self.transitions, 0.5
        )
        for _ in range(max(epochs, LEAST_STEPS // n_steps)):
            for runs in np.array_split(rng.permutation(len(run_starts)), n_steps):
                word_idx = concat_ranges(run_starts[runs], run_lengths[runs])
                chain_ids = np.repeat(
                    np.arange(len(runs)) // RUNS_PER_CHAIN, run_lengths[runs]
                )
                batch_counts = counts[vocab_ids[word_idx]]
                batch_labels = labels[words.text[word_idx]]
                self._step(
                    features[concat_ranges(offsets[vocab_ids[word_idx]], batch_counts)],
                    batch_counts,
                    chain_ids,
                    batch_labels,
                    sum_sq_grads,
                )

    def _step(
        self,
        features: np.ndarray,
        counts: np.ndarray,
        chain_ids: np.ndarray,
        labels: np.ndarray,
        sum_sq_grads: tuple[np.ndarray, np.ndarray],
    ) -> None:
        marginals, expected_counts = forward_backward(
            self._scores(features, counts), chain_ids, self.transitions
        )
        one_hot = np.eye(len(self.languages))[labels]
        active_features = np.flatnonzero(np.bincount(features))
        gradient = np.array(
            [
                np.bincount(features, np.repeat(error, counts))[active_features]
                for error in one_hot.T - marginals
            ]
        )
        sum_sq_grads[0][:, active_features] += gradient**2
        self.weights[:, active_features] += (
            LEARNING_RATE * gradient / np.sqrt(sum_sq_grads[0][:, active_features])
        )
        successors = np.flatnonzero(np.diff(chain_ids, prepend=-1) == 0)
        gradient = one_hot[successors - 1].T @ one_hot[successors] - expected_counts
        sum_sq_grads[1][:] += gradient**2
        self.transitions[:] += 4 * LEARNING_RATE * gradient / np.sqrt(sum_sq_grads[1])
