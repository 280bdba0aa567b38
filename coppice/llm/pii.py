"""PII detection and redaction using candidate generation and gradient boosting.

Strict patterns match the spans marked ``certain``. High-recall generators then produce many overlapping
candidates: national phone formats, obfuscated addresses, IPv6, account and identity numbers.
Boosted trees score each candidate on its format and context, and a calibrated threshold per kind
selects those to redact.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.llm.frames import per_text
from coppice.llm.kernels.batches import decode
from coppice.llm.kernels.pii_detector import PiiDetector, label_candidates
from coppice.llm.kernels.pii_spans import N_FEATURES
from coppice.llm.kernels.surrogates import generate_annotated_snippet
from coppice.llm.training import bounded_sample

_ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, probability: double, certain: boolean>>"
_PROSE_WORD = re.compile(r"[^\W\d_]{1,30}[.,]?")


def generate_synthetic_annotations(
    docs: DataFrame, n_snippets: int = 10_000, max_bytes: int = 1 << 19
) -> DataFrame:
    """Generate training data for an unannotated corpus, in the format ``fit_detector`` expects.

    Each snippet embeds one synthetic PII value, or one hard negative, in words from a
    sample of at most ``max_bytes`` of the documents.
    """
    sample = bounded_sample(
        docs.select("text", lit(0).alias("label")).dropna(), n_snippets, max_bytes
    ).toArrow()
    words = (
        word
        for text in decode(sample.sort_by("example_id")["text"])
        for word in text.split()
    )
    prose_words = list(filter(_PROSE_WORD.fullmatch, words)) or ["text"]
    schema = to_arrow_schema(StructType.fromDDL(_ANNOTATED_SCHEMA))

    def generate_snippets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    generate_annotated_snippet(n, prose_words)
                    for n in batch["id"].to_pylist()
                ],
                schema,
            )

    return docs.sparkSession.range(n_snippets).mapInArrow(
        generate_snippets, _ANNOTATED_SCHEMA
    )


def fit_detector(
    annotated: DataFrame, miss_cost: float = 2.0, max_candidates: int = 100_000
) -> PiiDetector:
    """Train a detector on a DataFrame of ``text`` and ``spans``, a list of (kind, start, end) in code points.

    Training uses at most ``max_candidates`` candidates, sampled by text hash; a quarter of the texts
    are held out for calibration and threshold selection. ``miss_cost`` is the cost of a false negative
    relative to a false positive.
    """
    examples = annotated.select(xxhash64("text").alias("example_id"), "text", "spans")
    candidates = examples.mapInArrow(
        label_candidates, "example_id bigint, features array<tinyint>, personal boolean"
    )
    sample = candidates.orderBy(*candidates.columns).limit(max_candidates).toArrow()
    if not len(sample):
        raise ValueError("The annotated texts hold no candidate to learn from")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .astype(int)
    )
    return PiiDetector.fit(
        features,
        sample["personal"].to_numpy(),
        sample["example_id"].to_numpy() % 4 == 0,
        miss_cost,
    )


def with_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add a ``spans`` column listing (kind, start, end, probability, certain), sorted by start, then kind.

    Offsets are in code points and ends are exclusive. Spans marked ``certain`` are always kept and may overlap
    if their kinds differ. Other spans never overlap any span: conflicts are resolved by highest probability,
    then earliest position. A null or empty text gets an empty list. There is no shuffle.
    """
    return docs.withColumn("spans", per_text(detector.spans, _SPANS_SCHEMA))


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each span that ``with_pii`` detects with a tag such as ``[EMAIL]``; a null text stays null.

    Overlapping spans are merged and replaced with the first span's tag.
    """
    return docs.withColumn(
        "text", when(col("text").isNotNull(), per_text(detector.redact, "string"))
    )
