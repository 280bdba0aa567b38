"""PII detection and redaction: score candidate spans and resolve overlaps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.llm.kernels.batches import decode, split_batches
from coppice.llm.kernels.boosting import BoostedTrees
from coppice.llm.kernels.calibration import Calibration
from coppice.llm.kernels.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_strict_spans,
    span_features,
)

CANDIDATES_PER_BATCH = 5000

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "certain": pa.bool_(),
    }
)
_CANDIDATE = pa.schema(
    {"example_id": pa.int64(), "features": pa.list_(pa.int8()), "personal": pa.bool_()}
)


def label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract candidates from annotated texts, labelling as PII those with an annotation's exact kind and offsets."""
    for batch in split_batches(batches):
        rows = []
        for text, example in zip(
            decode(batch["text"]), batch.select(["example_id", "spans"]).to_pylist()
        ):
            annotated_spans = {
                (span["start"], span["end"], span["kind"])
                for span in example["spans"] or ()
                if span
            }
            rows += (
                {
                    "example_id": example["example_id"],
                    "features": span_features(text, (start, end, kind)),
                    "personal": (start, end, KINDS[kind]) in annotated_spans,
                }
                for start, end, kind in find_candidate_spans(text)
            )
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATE)


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree span classifier with calibrated probabilities and a decision threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_pii: np.ndarray,
        holdout: np.ndarray,
        miss_cost: float,
    ) -> PiiDetector:
        """Train the trees without the ``holdout`` rows, then use those to calibrate and pick lowest-cost thresholds."""
        trees = BoostedTrees.fit(features[~holdout], is_pii[~holdout])
        margins = trees.margins(features[holdout])
        is_pii = is_pii[holdout]
        kinds = features[holdout, 0]
        calibration = Calibration.fit(margins, is_pii)
        thresholds = np.array(
            sorted(
                np.linspace(0.1, 0.9, 17), key=lambda threshold: abs(threshold - 0.5)
            )
        )
        predicted = calibration(margins) >= thresholds[:, None]
        costs = miss_cost * (is_pii & ~predicted) + (predicted & ~is_pii)
        best_idx = [
            costs[:, kinds == kind].sum(axis=1).argmin() for kind in range(len(KINDS))
        ]
        return cls(trees, calibration, thresholds[best_idx])

    def spans(self, texts: Sequence[str]) -> pa.Array:
        return pa.array(self._chosen(texts), pa.list_(_SPAN))

    def redact(self, texts: Sequence[str]) -> pa.Array:
        redacted = []
        for text, spans in zip(texts, self._chosen(texts)):
            parts, cursor = [], 0
            for kind, start, end, *_ in spans:
                if start >= cursor:
                    parts += text[cursor:start], f"[{kind.upper()}]"
                cursor = max(cursor, end)
            redacted.append("".join([*parts, text[cursor:]]))
        return pa.array(redacted, pa.string())

    def _chosen(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the spans to redact in each text, as (kind, start, end, probability, certain) tuples."""
        rows = pc.indices_nonzero(
            pc.match_substring_regex(
                pa.array(texts, pa.large_string()), PREFILTER_PATTERN
            )
        ).to_pylist()
        accepted = {row: [] for row in rows}
        for batch in batched(
            ((row, span) for row in rows for span in find_candidate_spans(texts[row])),
            CANDIDATES_PER_BATCH,
        ):
            features = np.array(
                [span_features(texts[row], span) for row, span in batch]
            )
            probabilities = self.calibration(self.trees.margins(features))
            for idx in np.flatnonzero(probabilities >= self.thresholds[features[:, 0]]):
                row, span = batch[idx]
                accepted[row].append((span, probabilities[idx]))
        return [
            _resolve(text, accepted[row]) if row in accepted else []
            for row, text in enumerate(texts)
        ]


def _resolve(text: str, accepted: list[tuple[Span, float]]) -> list[tuple]:
    """Keep all strict matches, then greedily add non-overlapping accepted candidates by descending probability."""
    ranked = [(span, 1.0, True) for span in find_strict_spans(text)]
    ranked += [
        (*candidate, False)
        for candidate in sorted(accepted, key=lambda item: (-item[1], item[0]))
    ]
    spans, covered = [], bytearray(len(text))
    for (start, end, kind), probability, is_strict in ranked:
        if is_strict or not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            spans.append((start, kind, end, probability, is_strict))
    return [(KINDS[kind], start, *rest) for start, kind, *rest in sorted(spans)]
