"""Batch encoding of texts into token ids, packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import re
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from coppice.llm.kernels.batches import decode

MAX_CACHED_WORDS = 340_000

# Fast path: Latin-1 letters followed by punctuation can be normalised and pre-tokenized without Unicode tables.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;?|]*)")

# Byte-level vocabularies map unprintable bytes to consecutive code points starting at 256.
_BYTE_TO_UNICODE = {
    byte: 256 + idx for idx, byte in enumerate([*range(33), *range(127, 161), 173])
}

# Synthetic input that detects whether a tokenizer is sensitive to case, whitespace or adjacent words.
_PROBE_TEXT = "Déjà  VU, naïve\tStraße!!\n\nIt's 12.5% (ríos) — 你好 | unbelievably$$$ "


class _BpeCache(dict):
    """Cache of packed token ids per pre-token, computed by BPE on first lookup.

    Frequent words tend to appear early, so a full cache stops accepting entries. It is cleared
    periodically in case the word distribution shifts.
    """

    def __init__(self, model: Model) -> None:
        self._merge, self._n_misses = model.tokenize, 0

    def __missing__(self, pre_token: str) -> bytes:
        symbols = (
            pre_token
            if pre_token.isascii()
            else pre_token.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        )
        ids = b"".join(
            [token.id.to_bytes(4, "little") for token in self._merge(symbols)]
        )
        self._n_misses += 1
        if len(self) < MAX_CACHED_WORDS:
            self[pre_token] = ids
        elif self._n_misses % (10 * MAX_CACHED_WORDS) == 0:
            self.clear()
        return ids


class TextEncoder:
    """Tokenizer wrapper that encodes each distinct word once when this gives the same ids as full-text encoding.

    This holds for byte-level tokenizers that lowercase their input and drop whitespace. All other
    tokenizers fall back to full-text encoding.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merged = _BpeCache(self._tokenizer.model)
        self._by_word = self._encode_by_word(pa.array([_PROBE_TEXT])) == [
            self._whole_ids(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._encode_by_word(texts)
            if self._by_word
            else list(map(self._whole_ids, decode(texts)))
        )

    def _whole_ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = words.flatten().dictionary_encode()
        unique_words = decode(encoded.dictionary)
        bpe_cache = self._merged
        ids = [
            (
                bpe_cache[match[1].lower()] + bpe_cache[match[2]]
                if match
                else self._whole_ids(word)
            )
            for word, match in zip(
                unique_words, map(_PLAIN_WORD.fullmatch, unique_words)
            )
        ]
        _, offsets, data = (
            pa.array(ids, pa.large_binary()).take(encoded.indices).buffers()
        )
        text_offsets = np.frombuffer(offsets, np.int64)[words.offsets.to_numpy()]
        return [
            data[start:end].to_pybytes()
            for start, end in pairwise(text_offsets.tolist())
        ]
