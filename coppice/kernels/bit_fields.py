"""Bit-pack small-range integer columns into 32-bit words to shrink rows that are copied many times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD_BITS = 32


def pack_columns(
    columns: list[np.ndarray],
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the packed words and a layout of each column's word index, shift, bit width, minimum and byte width.

    A column whose range is too wide for a word is stored unchanged in its own slot.
    """
    min_values = [int(column.min()) for column in columns]
    bit_widths = [
        (int(column.max()) - min_value).bit_length()
        for column, min_value in zip(columns, min_values)
    ]
    words = []
    used_bits = []
    layout = np.empty((len(columns), 5), dtype=np.int64)
    for col_idx in np.argsort(bit_widths)[::-1]:
        column, min_value, n_bits = (
            columns[col_idx],
            min_values[col_idx],
            bit_widths[col_idx],
        )
        word_idx = next(
            (i for i, used in enumerate(used_bits) if used + n_bits <= WORD_BITS),
            len(words),
        )
        if word_idx == len(words):
            words.append(
                column if n_bits > WORD_BITS else np.zeros(len(column), dtype=np.int32)
            )
            used_bits.append(0)
        if n_bits <= WORD_BITS:
            words[word_idx] |= (
                np.subtract(column, min_value, dtype=np.int64).astype(np.int32)
                << used_bits[word_idx]
            )
        layout[col_idx] = (
            word_idx,
            used_bits[word_idx],
            n_bits,
            min_value,
            column.itemsize,
        )
        used_bits[word_idx] += n_bits
    return words, list(layout.T)


def unpack_columns(
    words: list[np.ndarray], layout: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Restore the columns packed by ``pack_columns``. Works on any subset of the packed rows."""
    for word_idx, shift, n_bits, min_value, byte_width in zip(
        *(field.tolist() for field in layout)
    ):
        if n_bits > WORD_BITS:
            yield words[word_idx]
        else:
            # The offset from the minimum may overflow a narrow dtype; adding the minimum wraps it back.
            yield (words[word_idx].view(np.uint32) >> shift & (2**n_bits - 1)).astype(
                f"i{byte_width}"
            ) + min_value
