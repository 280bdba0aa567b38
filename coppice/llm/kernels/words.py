"""Vectorized tokenization of text batches into hashed words."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from coppice.llm.kernels.batches import decode, split_batches

# The odd base of the rolling hash, its inverse modulo 2**64, and the multiplier of the bit mixer.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIXER = 0xD6E8FEB86659FD93


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply an avalanche bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * MIXER
    return values ^ (values >> 32)


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


class Characters:
    """The code points of a batch of texts, concatenated with line feeds around each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.joined = "\n".join(["", *texts, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._present = np.flatnonzero(np.bincount(self.codes))

    def map(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``function`` over all positions, calling it only once per distinct character."""
        table = np.zeros(self._present[-1] + 1, dtype)
        table[self._present] = [function(chr(code)) for code in self._present]
        return table[self.codes]


class Words:
    """Lowercased words, defined as maximal runs of one character class. Class 0 marks separators."""

    def __init__(self, characters: Characters, classes: np.ndarray) -> None:
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        is_word_start = classes[boundaries[:-1]] != 0
        self.characters = characters
        self.starts = boundaries[:-1][is_word_start]
        self.ends = boundaries[1:][is_word_start]
        self.per_text = np.diff(np.searchsorted(self.starts, characters.text_starts))
        self.text = np.repeat(np.arange(len(self.per_text)), self.per_text)
        self.letters = characters.map(
            lambda character: ord(character.lower()[0]), np.uint32
        ) * (classes != 0)
        self._sums = np.zeros(len(classes) + 1, np.uint64)
        np.cumsum(self.letters * _powers(BASE, len(classes)), out=self._sums[1:])
        self._unscale = _powers(INVERSE, len(classes))
        self.hashes = self.hash_spans(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span in constant time, treating all separators as equal."""
        return mix_bits(
            (self._sums[ends] - self._sums[starts]) * self._unscale[starts] * BASE
            + (ends - starts).view("u8")
        )

    @cached_property
    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """The index of one occurrence of each distinct word, and the vocabulary id of every word."""
        encoded = pa.array(self.hashes).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy().astype(np.intp)
        vocab = np.empty(len(encoded.dictionary), np.intp)
        vocab[vocab_ids] = np.arange(len(self))
        return vocab, vocab_ids

    def spell(self, word_idx: int) -> str:
        return (
            self.letters[self.starts[word_idx] : self.ends[word_idx]]
            .tobytes()
            .decode("utf-32-le")
        )

    def within_text(self, positions: np.ndarray, selected: np.ndarray) -> np.ndarray:
        """Return the ``starts`` or ``ends`` of the selected words as offsets within their own text."""
        return positions[selected] - self.characters.text_starts[self.text[selected]]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def count_documents(
    batches: Iterable[pa.RecordBatch], split: Callable[[list[str]], Words]
) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies by word and label for each batch of (text, label)."""
    for batch in batches:
        counts = []
        for batch_slice in split_batches([batch]):
            words = split(decode(batch_slice["text"]))
            vocab, vocab_ids = words.vocabulary
            text_idx, word_ids = np.divmod(
                distinct(words.text * len(vocab) + vocab_ids), len(vocab)
            )
            labels = batch_slice["label"].to_numpy().astype(np.int64)
            pair_keys, n_docs = np.unique(
                labels[text_idx] * len(vocab) + word_ids, return_counts=True
            )
            label, word_ids = np.divmod(pair_keys, len(vocab))
            counts.append(
                pa.table(
                    {
                        "word": words.hashes[vocab[word_ids]].view(np.int64),
                        "label": label,
                        "n": n_docs,
                    }
                )
            )
        totals = (
            pa.concat_tables(counts)
            .group_by(["word", "label"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from totals.rename_columns({"n_sum": "n_docs"}).to_batches()


def list_words(
    batches: Iterable[pa.RecordBatch], split: Callable[[list[str]], Words]
) -> Iterator[pa.RecordBatch]:
    """Yield each family's distinct words per slice of (text, family, label); ``spelling`` is set on one row per word."""
    for batch in split_batches(batches):
        words = split(decode(batch["text"]))
        vocab, vocab_ids = words.vocabulary
        _, first_rows, family_idx = np.unique(
            batch["family"].to_numpy(), return_index=True, return_inverse=True
        )
        word_ids, family_idx = np.divmod(
            distinct(vocab_ids * len(first_rows) + family_idx[words.text]),
            len(first_rows),
        )
        spellings = pa.array(
            [words.spell(word_idx) for word_idx in vocab.tolist()], pa.string()
        )
        spelling = spellings.take(
            pa.array(word_ids, mask=np.diff(word_ids, prepend=-1) == 0)
        )
        rows = batch.select(["family", "label"]).take(first_rows[family_idx])
        rows = rows.append_column(
            "word", pa.array(words.hashes[vocab[word_ids]].view(np.int64))
        )
        yield rows.append_column("spelling", spelling)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order; sorting is several times faster here than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
