"""Word-level language identification with a linear-chain conditional random field.

Each word is scored from its affixes, character n-grams and a lexicon of common words, and learned
transition weights favour the same language for adjacent words. Forward-backward computes per-word
marginal probabilities, which determine a text's primary language and its segments in other languages.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_set,
    length,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from coppice.llm.frames import per_text, with_struct_fields
from coppice.llm.kernels.batches import SLICE_BYTES, decode
from coppice.llm.kernels.crf import N_FEATURES, UNDETERMINED, LanguageModel, split_words
from coppice.llm.training import bounded_sample, document_frequencies
from coppice.sources.scratch import materialize

# A word is common in a language if its relative frequency is at least 1 / COMMON_WORDS, so at most this many qualify.
COMMON_WORDS = 5000

_RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<start: bigint, end: bigint, lang: string>>"


def fit_language(
    docs: DataFrame, max_rows: int = 4000, max_bytes: int = 3 << 20, epochs: int = 2
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns; rows without a language are ignored.

    The model covers every language in the input, at 1 MiB of weights each. The lexicon of common words
    is built from all rows. The weights are fitted on a sample of at most ``max_rows`` texts and
    ``max_bytes``, roughly balanced across languages, plus one text for each language missing from
    the sample. If no row has a language, the model always predicts ``und``.
    """
    labelled_docs = docs.select("text", col("lang").cast("string")).dropna()
    languages, doc_counts = map(
        list,
        zip(
            *sorted(labelled_docs.groupBy("lang").count().collect())
            or [(UNDETERMINED, 0)]
        ),
    )
    examples = labelled_docs.select(
        "text", (array_position(lit(languages), col("lang")) - 1).alias("label")
    )
    weights = np.zeros((len(languages), N_FEATURES), np.float32)
    transitions = np.zeros((len(languages),) * 2)
    model = LanguageModel(
        tuple(languages), *_build_lexicon(examples), weights, transitions
    )
    model.train(*_sample_examples(examples, doc_counts, max_rows, max_bytes), epochs)
    return model


def _sample_examples(
    examples: DataFrame, doc_counts: list[int], max_rows: int, max_bytes: int
) -> tuple[list[str], np.ndarray]:
    """Sample texts and labels. A language missing from the sample fills its quota with a prefix of its longest text."""
    sample = bounded_sample(
        examples, max_rows, max_bytes, lit(doc_counts)[col("label")]
    ).toArrow()
    parts = [sample.sort_by("example_id")]
    if missing_labels := np.setdiff1d(
        np.flatnonzero(doc_counts), sample["label"].to_numpy()
    ).tolist():
        longest = F.max(
            struct(
                length("text"),
                substring("text", 1, -(-max_bytes // len(doc_counts))).alias("text"),
            )
        )
        unsampled = examples.where(col("label").isin(missing_labels))
        parts.append(
            unsampled.groupBy("label")
            .agg(longest["text"].alias("text"))
            .toArrow()
            .sort_by("label")
        )
    return [text for part in parts for text in decode(part["text"])], np.concatenate(
        [part["label"] for part in parts]
    )


def _build_lexicon(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the common words and, for each, a hash of the languages in which it is common."""
    counts = (
        document_frequencies(examples, split_words)
        .groupBy("word", "label")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    counts = materialize(counts.where("n_docs > 1"))
    totals = broadcast(counts.groupBy("label").agg(F.sum("n_docs").alias("total")))
    common_words = counts.join(totals, "label").where(
        col("n_docs") * COMMON_WORDS >= col("total")
    )
    lexicon = (
        common_words.groupBy("word")
        .agg(xxhash64(sort_array(collect_set("label"))))
        .toArrow()
        .sort_by("word")
    )
    word_hashes, language_set_hashes = (column.to_numpy() for column in lexicon.columns)
    return np.append(word_hashes, np.iinfo(np.int64).max), np.append(
        language_set_hashes, 0
    ).view(np.uint64)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns without a shuffle.

    ``lang_pred`` is the language with the largest expected fraction of the text's words, with ties broken
    alphabetically, and ``score`` is that fraction. ``segments`` lists (start, end, lang) in code points
    for each run of words in one language. A null text, or one without letters, gets ``und`` with
    score 0 and no segments.
    """
    return with_struct_fields(
        docs,
        per_text(
            model.label, _RESULT_SCHEMA, 4 * SLICE_BYTES // max(len(model.languages), 4)
        ),
    )
