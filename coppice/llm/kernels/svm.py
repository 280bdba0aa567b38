"""NBSVM: a linear SVM on binary n-gram features scaled by log-count ratios (Wang and Manning, 2012)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coppice.llm.kernels.batches import decode, lists_by_row, split_batches
from coppice.llm.kernels.calibration import Calibration
from coppice.llm.kernels.words import (
    BASE,
    Characters,
    Words,
    distinct,
    is_letter,
    mix_bits,
)

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
TOKEN_NGRAMS, SHAPE_NGRAMS = (1, 2), (2, 4, 6)
SMOOTHING = 20.0
BIAS_FEATURE = 0.3


def _token_class(character: str) -> int:
    return (
        0
        if character.isspace()
        else 1 if is_letter(character) or character.isdigit() else 2
    )


def _character_shape(character: str) -> int:
    return (
        0
        if character.isupper()
        else (
            1
            if is_letter(character)
            else 2 if character.isdigit() else ord(character) + 3
        )
    )


def extract_binary_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays.

    Features are hashed n-grams of tokens (words and runs of symbols) and of token shapes. A shape
    encodes the case of a token's first and last characters, and whether it repeats the previous token.
    """
    characters = Characters(texts)
    tokens = Words(characters, characters.map(_token_class, np.uint8))
    classes = characters.map(_character_shape, np.uint32)
    is_repeat = np.zeros(len(tokens), np.uint64)
    is_repeat[1:] = (tokens.hashes[1:] == tokens.hashes[:-1]) & (
        tokens.text[1:] == tokens.text[:-1]
    )
    shapes = mix_bits(
        classes[tokens.starts].astype(np.uint64) << 24
        | classes[tokens.ends - 1] << 2
        | is_repeat
        | 2
    )
    packed_keys = []
    for values, sizes in ((tokens.hashes, TOKEN_NGRAMS), (shapes, SHAPE_NGRAMS)):
        ngrams = values * BASE
        for size in range(1, max(sizes) + 1):
            if size in sizes:
                text_idx = tokens.text[size - 1 :]
                feature_idx = (ngrams >> 64 - FEATURE_BITS).view(np.int64)
                packed_keys.append(
                    (text_idx << FEATURE_BITS | feature_idx)[
                        text_idx == tokens.text[: len(text_idx)]
                    ]
                )
            ngrams = (ngrams[:-1] + values[size:]) * BASE
    packed_keys = distinct(np.concatenate(packed_keys))
    return packed_keys >> FEATURE_BITS, packed_keys & N_FEATURES - 1


def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the per-class document frequencies for one partition as (feature, n_bad, n_good)."""
    counts = np.zeros((2, N_FEATURES), np.int64)
    for batch in split_batches(batches):
        text_idx, feature_idx = extract_binary_features(decode(batch["text"]))
        np.add.at(
            counts.reshape(-1),
            batch["label"].to_numpy()[text_idx] * N_FEATURES + feature_idx,
            1,
        )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "feature": seen.astype(np.int32),
            "n_bad": counts[0, seen],
            "n_good": counts[1, seen],
        }
    )


def list_features(texts: Sequence[str]) -> pa.ListArray:
    text_idx, feature_idx = extract_binary_features(texts)
    return lists_by_row(text_idx, len(texts), pa.array(feature_idx.astype(np.int32)))


def log_count_ratios(
    n_bad: np.ndarray, n_good: np.ndarray, good_fraction: float
) -> np.ndarray:
    """Compute each feature's naive Bayes log-count ratio, smoothed so that unseen features get zero weight."""
    return np.log(
        (n_good / good_fraction + SMOOTHING) / (n_bad / (1 - good_fraction) + SMOOTHING)
    ).astype(np.float32)


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias by minimising hinge loss on sparse (features, values) rows (Hsieh et al., 2008).

    Uses shrinking: after a full pass, only rows with a non-zero dual variable are updated until they converge.
    """
    weights = np.zeros(N_FEATURES)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + BIAS_FEATURE**2 for _, values in rows]
    rng = np.random.default_rng(0)
    active_set = np.arange(len(rows))
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(active_set):
            features, values = rows[row]
            row_weights = weights.take(features)
            gradient = signs[row] * (row_weights @ values + bias) - 1
            if (
                delta := min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            ):
                duals[row] += delta
                weights.put(features, row_weights + delta * signs[row] * values)
                bias += delta * signs[row] * BIAS_FEATURE**2
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance and len(active_set) == len(rows):
            break
        active_set = (
            np.arange(len(rows)) if max_gradient < tolerance else np.flatnonzero(duals)
        )
    return weights, float(bias)


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier on binary features that are scaled by ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: Calibration

    def score(self, texts: Sequence[str]) -> pa.Array:
        text_idx, feature_idx = extract_binary_features(texts)
        values = self.ratios[feature_idx]
        norms = np.sqrt(np.bincount(text_idx, values * values, len(texts)))
        dot_products = np.bincount(
            text_idx, values * self.weights[feature_idx], len(texts)
        )
        return pa.array(
            self.calibration(dot_products / np.maximum(norms, 1) + self.bias)
        )

    @classmethod
    def fit(
        cls,
        counts: np.ndarray,
        sample: Sequence[np.ndarray],
        labels: np.ndarray,
        cost: float,
    ) -> QualityModel:
        """Train on 80% of the sample's feature lists and calibrate on the held-out 20%.

        ``counts`` includes the sample, so each row is scaled by leave-one-out ratios
        to prevent label leakage through rare features.
        """
        good_fraction = (counts[1].sum() + 1) / (counts.sum() + 2)
        ratios = [
            log_count_ratios(*(counts - one_hot[:, None]).clip(min=0), good_fraction)
            for one_hot in np.eye(2, dtype=int)
        ]
        scaled = (ratios[label][features] for features, label in zip(sample, labels))
        rows = [
            (features, values / max(np.linalg.norm(values), 1))
            for features, values in zip(sample, scaled)
        ]
        holdout = np.arange(len(rows)) % 5 == 4
        weights, bias = dual_coordinate_descent(
            [rows[i] for i in np.flatnonzero(~holdout)], 2 * labels[~holdout] - 1, cost
        )
        margins = np.array(
            [weights[features] @ values + bias for features, values in rows[4::5]]
        )
        calibration = Calibration.fit(margins, labels[holdout])
        return cls(
            log_count_ratios(*counts, good_fraction),
            weights.astype(np.float32),
            bias,
            calibration,
        )
