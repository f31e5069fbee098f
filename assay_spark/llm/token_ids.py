"""Token ids of whole texts for lower-casing BPE vocabularies with word ends.

Such a tokenizer drops white space and never merges across it, so a text's ids
are the ids of its words in order.  Distinct words are encoded once per batch.
Words of plain Latin letters, digits and ASCII signs go through tiktoken, which
merges by the same ranks many times faster; all others through tokenizers.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from assay_spark.llm.text_batches import WordBatch

WORD_END = "</w>"
# Words both encoders split alike: printable ASCII and the letters of Latin-1.
PLAIN = r"^[!-~À-ÖØ-öø-ÿ]+$"
# How the vocabulary splits a lower-cased word before merging.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^\na-zà-öø-ÿß0-9]+")


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokenizer:
    """Made from the text of a tokenizer's JSON file, so that tasks need no file."""

    def __init__(self, definition: str):
        self.exact = Tokenizer.from_str(definition)
        letters = _byte_letters()
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        ranks = {}
        for token, rank in self.exact.get_vocab(with_added_tokens=True).items():
            if token not in special:
                ends = token.endswith(WORD_END)
                body = bytes(letters[c] for c in (token[: -len(WORD_END)] if ends else token))
                ranks[body + b" " * ends] = rank  # no word holds a space, so it can stand for the word end
        self.fast = tiktoken.Encoding("words", pat_str=r"\n|[^ \n]+ ", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n"]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the offsets of each word's ids."""
        plain = pc.and_(pc.match_substring_regex(words, PLAIN), pc.invert(pc.match_substring(words, "<|")))
        lengths, where = np.zeros(len(words), np.int64), plain.to_numpy(zero_copy_only=False)
        simple = words.filter(plain).to_pylist()
        parts = PARTS.sub(r"\g<0> ", "\n".join(simple).lower())
        coded = np.array(self.fast.encode_ordinary(parts), np.uint32)
        breaks = np.flatnonzero(coded == self.line_end)
        if simple:
            lengths[where] = np.diff(np.concatenate([[-1], breaks, [len(coded)]])) - 1
        coded = np.delete(coded, breaks)
        rest = [e.ids for e in self.exact.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)]
        lengths[~where] = [len(x) for x in rest]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.empty(offsets[-1], np.uint32)
        from_plain = np.repeat(where, lengths)
        ids[from_plain] = coded
        ids[~from_plain] = np.array([i for x in rest for i in x], np.uint32)
        return ids, offsets

    def encode_texts(self, batch: WordBatch, max_tokens: int = 1_000_000):
        """Yields (text index, ids) in order, building about ``max_tokens`` ids at a time."""
        ids, offsets = self.encode_words(batch.words)
        sizes, starts = np.diff(offsets), offsets[:-1]
        upto = np.concatenate([[0], np.cumsum(sizes[batch.codes])])[batch.offsets]
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(upto, upto[first] + max_tokens, "right")) - 1)
            codes = batch.codes[batch.offsets[first]:batch.offsets[last]]
            n = sizes[codes]
            at = np.repeat(starts[codes] - np.cumsum(n) + n, n) + np.arange(n.sum())
            chunk = ids[at]
            for i in range(first, last):
                yield i, chunk[upto[i] - upto[first]:upto[i + 1] - upto[first]]
            first = last
