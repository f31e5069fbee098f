"""Words of a batch of texts, coded once per distinct word.

Texts repeat their words, so per-word work (hashing, tokenising, features) is
done on the batch's distinct words and looked up by code for every position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class WordBatch:
    """``codes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``, as indices into ``words``."""

    words: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def of(self, i: int) -> np.ndarray:
        return self.codes[self.offsets[i]:self.offsets[i + 1]]


def split_words(texts: pa.Array) -> WordBatch:
    """Words are runs of characters other than space and U+0009 to U+000D; a null text has none."""
    texts = pc.ascii_trim_whitespace(texts.cast(pa.large_string()).fill_null(""))
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not real.all():  # an empty text splits into one empty string
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        flat = flat.filter(pa.array(real))
    coded = flat.dictionary_encode()
    return WordBatch(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), offsets)


def text_slices(texts: pa.Array, max_bytes: int = 8_000_000):
    """(start, stop) ranges of rows holding about ``max_bytes`` of text each, so that
    memory is bounded however long the texts are; one longer text is a range of its own."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > max_bytes:
            yield start, i
            start, held = i, 0
        held += int(size)
    if start < len(sizes):
        yield start, len(sizes)
