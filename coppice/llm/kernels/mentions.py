"""Lexicon term matching, context scoring and a noisy-OR toxicity model."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from coppice.llm.kernels.batches import decode, lists_by_row, records, split_batches
from coppice.llm.kernels.levenshtein import MAX_EDITS, LexiconTrie
from coppice.llm.kernels.words import Characters, Words, is_letter

WINDOW = 5
CACHE_SLOTS = 1 << 20

# Cues for reported speech or discussion of a word, and for direct address (English, German, French, Spanish).
REPORTING_WORDS = """
    said says wrote writes called calling quote quoted quotes reported word words term slur insult means meaning
    sagte schrieb nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra término
"""
SECOND_PERSON_WORDS = "you your yours yourself dich dir dein deine bist tu toi vous votre tú eres usted vosotros"

# Matches text in quotation marks on a single line, and email-style quoted lines.
_QUOTATION = re.compile(
    r""""[^"\n]*"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|‘[^‘’\n]*’|'(?<!\w')[^'\n]*'(?!\w)|\n>[^\n]*"""
)

# Context scores are binned as quoted, reported, plain or direct address, each with a prior probability of abuse.
CONTEXT_BIN_EDGES = (-1.9, -0.5, 0.5)
CONTEXT_PRIOR = (0.04, 0.2, 0.9, 0.97)

# Prior probability of a true match at edit distances 0, 1 and 2, then at 1 and 2 for ambiguous terms.
SPELLING_PRIOR = (0.99, 0.8, 0.6, 0.3, 0.1)
PRIOR_MENTIONS = 10

# A term is ambiguous (``ToxicityModel.crowded``) if at least this many benign words fuzzy-match it.
CROWD = 3
MAX_BACKGROUND_PROB = 0.2


def split_words(texts: Sequence[str]) -> Words:
    """Split texts into alphanumeric runs. A single masking character (*, @ or $) inside a word does not split it."""
    characters = Characters(texts)
    in_word = characters.map(
        lambda character: is_letter(character) or character.isdigit(), bool
    )
    in_word[1:-1] |= (
        characters.map("*@$".__contains__, bool)[1:-1] & in_word[:-2] & in_word[2:]
    )
    return Words(characters, in_word)


class MentionFinder:
    """Finds exact and fuzzy matches of lexicon terms."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.trie = LexiconTrie(terms)
        self.cues = [
            split_words([cues]).hashes
            for cues in (REPORTING_WORDS, SECOND_PERSON_WORDS)
        ]

    @cached_property
    def _cache(self) -> np.ndarray:
        return np.zeros(
            CACHE_SLOTS, [("word", np.uint64), ("term", np.int32), ("edits", np.int32)]
        )

    def find(self, texts: Sequence[str]) -> dict[str, np.ndarray]:
        """Return all mentions in order of occurrence, as a dict of column arrays.

        The columns are ``text``, ``start``, ``end``, ``word`` (hashed), ``term``, ``edits`` and ``context``.
        """
        words = split_words(texts)
        unique_idx, inverse_idx = words.vocabulary
        hashes = words.hashes[unique_idx]
        slots = hashes % CACHE_SLOTS
        entries = self._cache[slots]
        misses = np.flatnonzero(entries["word"] != hashes)
        starts = words.starts[unique_idx[misses]]
        ends = words.ends[unique_idx[misses]]
        entries["word"] = hashes
        entries["term"][misses], entries["edits"][misses] = self.trie.nearest(
            words.letters, starts, ends - starts
        )
        self._cache[slots[misses]] = entries[misses]
        match_idx = np.flatnonzero((entries["term"] >= 0)[inverse_idx])
        return {
            "text": words.text[match_idx],
            "start": words.within_text(words.starts, match_idx),
            "end": words.within_text(words.ends, match_idx),
            "word": words.hashes[match_idx].view(np.int64),
            "term": entries["term"][inverse_idx[match_idx]],
            "edits": entries["edits"][inverse_idx[match_idx]],
            "context": self._context_scores(words, match_idx),
        }

    def _context_scores(self, words: Words, match_idx: np.ndarray) -> np.ndarray:
        """Score contexts: positive for direct address, negative if reported or quoted. Closer cues weigh more."""
        offsets = np.array([offset for offset in range(-WINDOW, WINDOW + 1) if offset])
        window_idx = match_idx[:, None] + offsets
        clipped_idx = window_idx.clip(0, len(words) - 1)
        in_same_text = (clipped_idx == window_idx) & (
            words.text[clipped_idx] == words.text[match_idx, None]
        )
        weights = (1 - (abs(offsets) - 1) / WINDOW) * in_same_text
        reported, addressed = (
            (np.isin(words.hashes[clipped_idx], cues) * weights).max(axis=1)
            for cues in self.cues
        )
        quote_bounds = [
            pos
            for quotation in _QUOTATION.finditer(words.characters.joined)
            for pos in quotation.span()
        ]
        quoted = (
            np.searchsorted(quote_bounds, words.starts[match_idx], side="right") % 2
        )
        return addressed - 1.5 * reported - 3.0 * quoted


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: a text is toxic if any mention is abusive, with a small ``background`` leak probability.

    A mention's abuse probability is the product of its term weight (``weights``), the probability of a
    true match (``spelling_rates``) and a context factor (``context_rates``). ``ordinary`` is an allowlist
    of benign words that resemble a term. Repeats of a word in the same context bin count once per text.
    """

    terms: tuple[str, ...]
    weights: np.ndarray
    crowded: np.ndarray
    ordinary: np.ndarray
    spelling_rates: np.ndarray
    context_rates: np.ndarray
    background: float

    @classmethod
    def untrained(cls, lexicon: dict[str, float]) -> ToxicityModel:
        weights = np.array(list(lexicon.values()), float)
        is_ambiguous = np.zeros(len(lexicon), bool)
        priors = np.array(SPELLING_PRIOR), np.array(CONTEXT_PRIOR)
        return cls(
            tuple(lexicon), weights, is_ambiguous, np.empty(0, np.int64), *priors, 0.01
        )

    def score(self, finder: MentionFinder, texts: Sequence[str]) -> pa.StructArray:
        mentions = finder.find(texts)
        mentions = {
            name: values[~np.isin(mentions["word"], self.ordinary)]
            for name, values in mentions.items()
        }
        spelling = self._spelling_kinds(mentions)
        context = np.digitize(mentions["context"], CONTEXT_BIN_EDGES)
        abuse_prob = (
            self.weights[mentions["term"]]
            * self.spelling_rates[spelling]
            * self.context_rates[context]
        )
        first_idx = first_mentions(mentions)
        mention_records = records(
            start=mentions["start"],
            end=mentions["end"],
            term=pa.array(self.terms, pa.string()).take(mentions["term"]),
            edits=mentions["edits"],
            context=mentions["context"],
            abuse=abuse_prob,
        )
        return records(
            score=self._any(
                mentions["text"][first_idx], abuse_prob[first_idx], len(texts)
            ),
            mentions=lists_by_row(mentions["text"], len(texts), mention_records),
        )

    def fitted(
        self, mentions: dict[str, np.ndarray], labels: np.ndarray, n_iter: int = 60
    ) -> ToxicityModel:
        """Fit the allowlist, then the rates by expectation maximisation, on labelled texts' deduplicated mentions."""
        votes = np.where(labels[mentions["text"]], -1, 1) * (mentions["edits"] > 0)
        words, first_idx, word_idx = np.unique(
            mentions["word"], return_index=True, return_inverse=True
        )
        benign_score = np.bincount(word_idx, votes, len(words))
        is_ambiguous = (
            np.bincount(
                mentions["term"][first_idx[benign_score > 0]], minlength=len(self.terms)
            )
            >= CROWD
        )
        model = replace(self, ordinary=words[benign_score > 0], crowded=is_ambiguous)
        # Leave-one-out: exclude each mention's own vote so it is filtered as it would be at inference time.
        mentions = {
            name: values[benign_score[word_idx] - votes <= 0]
            for name, values in mentions.items()
        }
        spelling = model._spelling_kinds(mentions)
        context = np.digitize(mentions["context"], CONTEXT_BIN_EDGES)
        for _ in range(n_iter):
            abuse_prob = (
                model.weights[mentions["term"]]
                * model.spelling_rates[spelling]
                * model.context_rates[context]
            )
            posterior_scale = labels / model._any(
                mentions["text"], abuse_prob, len(labels)
            )
            posterior = abuse_prob * posterior_scale[mentions["text"]]
            model = replace(
                model,
                spelling_rates=_update_rates(
                    model.spelling_rates,
                    SPELLING_PRIOR,
                    spelling,
                    abuse_prob,
                    posterior,
                ),
                context_rates=_update_rates(
                    model.context_rates, CONTEXT_PRIOR, context, abuse_prob, posterior
                ),
                background=min(
                    (model.background * posterior_scale.sum() + 0.1)
                    / (len(labels) + 10),
                    MAX_BACKGROUND_PROB,
                ),
            )
        return model

    def _spelling_kinds(self, mentions: dict[str, np.ndarray]) -> np.ndarray:
        return mentions["edits"] + MAX_EDITS * (
            self.crowded[mentions["term"]] & (mentions["edits"] > 0)
        )

    def _any(
        self, text_idx: np.ndarray, abuse_prob: np.ndarray, n_texts: int
    ) -> np.ndarray:
        return 1 - (1 - self.background) * np.exp(
            np.bincount(text_idx, np.log1p(-abuse_prob), n_texts)
        )


def first_mentions(mentions: dict[str, np.ndarray]) -> np.ndarray:
    """Deduplicate mentions by (text, word, context bin), returning the index of each first occurrence."""
    keys = np.stack(
        [
            mentions["text"],
            mentions["word"],
            np.digitize(mentions["context"], CONTEXT_BIN_EDGES),
        ],
        axis=1,
    )
    return np.unique(keys, axis=0, return_index=True)[1]


def _update_rates(
    rates: np.ndarray,
    prior: Sequence[float],
    bins: np.ndarray,
    abuse_prob: np.ndarray,
    posterior: np.ndarray,
) -> np.ndarray:
    """Apply one EM update to a factor's per-bin rates, smoothed towards ``prior``.

    The factor is always active in abusive mentions, and may also be active in the others.
    """
    active_prob = posterior + (1 - posterior) * (rates[bins] - abuse_prob) / (
        1 - abuse_prob
    )
    counts = np.bincount(bins, minlength=len(rates))
    return (
        np.bincount(bins, active_prob, len(rates)) + PRIOR_MENTIONS * np.array(prior)
    ) / (counts + PRIOR_MENTIONS)


def list_mentions(
    batches: Iterable[pa.RecordBatch], finder: MentionFinder
) -> Iterator[pa.RecordBatch]:
    """Yield batches of examples with the text column replaced by deduplicated mentions."""
    for batch in split_batches(batches):
        mentions = finder.find(decode(batch["text"]))
        first_idx = first_mentions(mentions)
        mention_records = records(
            **{
                name: mentions[name][first_idx]
                for name in ("word", "term", "edits", "context")
            }
        )
        mention_lists = lists_by_row(
            mentions["text"][first_idx], len(batch), mention_records
        )
        yield batch.select(["example_id", "label"]).append_column(
            "mentions", mention_lists
        )
