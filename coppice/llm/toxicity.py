"""Lexicon-based toxicity scoring that tolerates misspellings and distinguishes quotation from abuse.

Each word's Levenshtein automaton is intersected with a trie of the lexicon. Each match gets a context
score from the surrounding words and quotation marks. The lexicon is learned from labelled
documents in any language and can be extended manually.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, struct, tanh

from coppice.llm.frames import SizedFrame, lookup_join, per_text, with_struct_fields
from coppice.llm.kernels.levenshtein import MAX_TERM_LENGTH
from coppice.llm.kernels.mentions import (
    MentionFinder,
    ToxicityModel,
    list_mentions,
    split_words,
)
from coppice.llm.training import (
    bounded_sample,
    duplicate_group_frequencies,
    duplicate_group_words,
    with_duplicate_groups,
)
from coppice.sources.scratch import materialize, materialize_with_metrics

THRESHOLD = 0.3

# Priors: an abusive term's frequency in clean texts relative to other words, and the abusive terms per vocabulary.
CLEAN_RARITY = 0.1
EXPECTED_TERMS = 100
MIN_WEIGHT = 0.1

_MENTIONS_SCHEMA = "array<struct<start: bigint, end: bigint, term: string, edits: int, context: double, abuse: double>>"


def learn_lexicon(examples: DataFrame) -> dict[str, float]:
    """Scan all examples and map each word that indicates toxicity to its probability of being abusive.

    Each group of exact and near duplicates counts as one text, so duplicating a text does not shift
    the threshold for other words. Any word plausibly associated with the label is a candidate. A
    group counts fully only towards its top-ranked candidate. For any other candidate, groups with the
    same top-ranked candidate count once in total. This prevents rare words in a passage shared by
    toxic texts from being misclassified as abusive.
    """
    return _build_lexicon(with_duplicate_groups(examples, split_words))


def _build_lexicon(examples: DataFrame) -> dict[str, float]:
    counts = (
        duplicate_group_frequencies(examples, split_words)
        .groupBy("word")
        .agg(
            expr("sum(n_docs * label) AS toxic"),
            expr("sum(n_docs * (1 - label)) AS clean"),
        )
    )
    counts, totals = materialize_with_metrics(
        counts, n_words="count(*)", toxic="sum(toxic)", clean="sum(clean)"
    )
    if not totals["toxic"] or not totals["clean"]:
        return {}
    toxic_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    toxic_llr = math.log((1 - CLEAN_RARITY * (1 - toxic_rate)) / toxic_rate)
    clean_llr = math.log(CLEAN_RARITY)
    log_prior = math.log(min(EXPECTED_TERMS / totals["n_words"], 0.05))

    def log_odds(toxic_col: str) -> Column:
        return col(toxic_col) * toxic_llr + col("clean") * clean_llr + log_prior

    candidates = counts.where(
        (log_odds("toxic") > math.log(MIN_WEIGHT)) & (col("toxic") > 1)
    )
    candidate = struct(
        (-log_odds("toxic")).alias("rank"), "word", "toxic", "clean"
    ).alias("candidate")
    support = _compute_support(
        examples.where("label = 1"),
        SizedFrame.store(candidates.select("word", candidate), 64),
    )
    support = support.where(
        (col("n_independent") > 1) & (length("term") <= MAX_TERM_LENGTH)
    )
    weight = (
        (1 + tanh(log_odds("n_independent") / 2))
        / 2
        * col("toxic")
        / (col("toxic") + col("clean"))
    )
    terms = support.select("rank", "word", "term", weight.alias("weight")).where(
        col("weight") >= MIN_WEIGHT
    )
    return {row.term: row.weight for row in sorted(terms.collect())}


def _compute_support(examples: DataFrame, candidates: SizedFrame) -> DataFrame:
    """Return each candidate with its ``term`` and support count, ``n_independent``.

    Support is the number of duplicate groups in which the candidate ranks first, plus the number of
    distinct top-ranked candidates in the other groups that contain it.
    """
    word, group_id = col("word"), col("family")
    matches = lookup_join(
        duplicate_group_words(examples, split_words),
        word,
        candidates,
        "candidate",
        spread=group_id,
    )
    matches = materialize(matches.where("candidate IS NOT NULL"))
    top_candidates = SizedFrame.store(
        matches.groupBy(group_id).agg(F.min("candidate")["word"].alias("leader")), 32
    )
    return (
        lookup_join(matches, group_id, top_candidates, "leader", spread=word)
        .groupBy("candidate")
        .agg(
            F.max("spelling").alias("term"),
            expr(
                "count(DISTINCT leader, if(leader = word, family, 0)) AS n_independent"
            ),
        )
        .select("candidate.*", "term", "n_independent")
    )


def fit_toxicity(
    examples: DataFrame,
    terms: Iterable[str] = (),
    max_rows: int = 20_000,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Fit a model from examples (``text``, ``label`` 1 for toxic) and known abusive ``terms``.

    The lexicon is built from all examples. The effects of misspellings and context are fitted on a
    sample of at most ``max_rows`` examples and ``max_bytes`` of text. Both steps count each group of
    exact and near duplicates once. With no examples, the model uses only ``terms`` and its prior rates.
    """
    examples = with_duplicate_groups(examples, split_words)
    model = ToxicityModel.untrained(
        _build_lexicon(examples) | {term.lower(): 1.0 for term in terms}
    )
    representatives = examples.where("stands_for_family").select("text", "label")
    sample = (
        bounded_sample(representatives, max_rows, max_bytes)
        .mapInArrow(
            partial(list_mentions, finder=MentionFinder(model.terms)),
            "example_id bigint, label int, mentions array<struct<word: bigint, term: int, edits: int, context: double>>",
        )
        .toArrow()
        .sort_by("example_id")
    )
    mentions = sample["mentions"].combine_chunks()
    features = {
        field.name: mentions.flatten().field(field.name).to_numpy()
        for field in mentions.type.value_type
    }
    return model.fitted(
        features | {"text": pc.list_parent_indices(mentions).to_numpy()},
        sample["label"].to_numpy(),
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the row is toxic, and the ``mentions`` used to compute it.

    Each mention has ``start`` and ``end`` offsets in code points, the matched ``term``, the edit
    distance ``edits``, a ``context`` score and an ``abuse`` probability. Terms of 4 to 7 characters
    allow one edit and longer terms allow two. Ties go to the term with the strongest evidence. Texts
    without mentions, including null and empty texts, get the base rate, which is at most 0.2.
    No shuffle is required.
    """
    return with_struct_fields(docs, _toxicity_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    return docs.where(_toxicity_column(model)["score"] < threshold)


def _toxicity_column(model: ToxicityModel) -> Column:
    return per_text(
        partial(model.score, MentionFinder(model.terms)),
        f"score double, mentions {_MENTIONS_SCHEMA}",
    )
