"""Finding credentials in texts by patterns and a linear-chain random field.

Three patterns give the base spans: assignments to names such as password,
access-key ids, and long hexadecimal strings.  A conditional random field tags
words as beginning, inside or outside a secret from their shape, the words
around them and features of the whole text.  It learns from what the patterns
find in a bounded sample of documents, and from the same texts with random keys
of other forms in those places, under no name that a pattern knows.  So it adds
secrets that the patterns miss.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_spark.llm.text_batches import WordBatch, split_words, text_slices

KINDS = ("assign", "access", "hex", "tagged")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SIGNS = "\"'`,;:.!?()[]{}<>"

OUTSIDE, BEGIN, INSIDE = range(3)
# Shapes of a word; each is one feature of the word itself and of its neighbours.
SHAPES = (
    r"^.{0,3}$", r"^.{8,11}$", r"^.{12,19}$", r"^.{20,}$",
    r"[0-9]", r"[0-9a-f]{12,}", r"[A-Z0-9]{16,}", r"(?:[0-9]+[A-Za-z]+){2}", r"(?:[0-9]+[A-Za-z]+){4}", r"[A-Z]+[a-z0-9]+[A-Z]+[a-z]*[0-9]",
    r"(?i)pass(?:word|wd|phrase)|pwd|secret|token|api_?key|credential", r"^[\"']?[:=]$", r"[:=][\"']?$", r"[:=][\"']?[^\"':=/]{6,}",
    r"^[\"']", r"@", r"://", r"^[0-9.,:()+/-]+$", r"^\p{L}+[.,;:!?]*$",
)
AROUND = (-2, -1, 0, 1)
# Keys to learn from where no pattern helps: their characters, and what may stand before them.
LETTERS = string.ascii_letters + string.digits
ALPHABETS = (LETTERS, LETTERS + "+/", LETTERS + "_-", string.ascii_lowercase + string.digits)
LEADS = ("", "", "key ", "pwd: ", "credential ", "login ", "'", "(")
TEXT_FEATURES = 3
# The field learns on texts where secrets are common, so elsewhere it asks for this much more evidence.
CAUTION = 4.0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the patterns' matches, in code points."""
    low = text.lower()
    found = []
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def word_shapes(words: pa.Array) -> np.ndarray:
    columns = [pc.match_substring_regex(words, shape).to_numpy(zero_copy_only=False) for shape in SHAPES]
    return np.column_stack([*columns, np.ones(len(words), bool)]).astype(np.float32)


def text_features(batch: WordBatch, shapes: np.ndarray) -> np.ndarray:
    """Per text: whether it names a credential, its share of words with digits, and its length."""
    counts = np.diff(batch.offsets)
    sums = lambda column: np.diff(np.concatenate([[0], np.cumsum(shapes[batch.codes, column])])[batch.offsets])
    named, digits = sums(10) > 0, sums(4) / np.maximum(counts, 1)
    return np.column_stack([named, np.minimum(10 * digits, 1), np.log1p(counts) / 10]).astype(np.float32)


@dataclass
class Field:
    """Weights: emissions of the words around and of the text, transitions, and those at the ends."""

    words: np.ndarray  # places around, features, tags
    text: np.ndarray  # text features, tags
    steps: np.ndarray  # tag, next tag

    def emissions(self, batch: WordBatch, shapes: np.ndarray) -> np.ndarray:
        counts = np.diff(batch.offsets)
        scores = np.repeat(text_features(batch, shapes) @ self.text, counts, axis=0)
        scores[:, OUTSIDE] += CAUTION
        at = np.arange(len(batch.codes))
        first, last = np.repeat(batch.offsets[:-1], counts), np.repeat(batch.offsets[1:], counts)
        for place, weights in zip(AROUND, self.words):
            own = (shapes @ weights)[batch.codes]
            if place:
                near = at + place
                within = (near >= first) & (near < last)
                scores[within] += own[near[within]]
            else:
                scores += own
        return scores

    def decode(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The best tags of every text, by Viterbi.

        Where outside leads by more than two steps can make up for, it is on the
        best path whatever stands around, so only the stretches between are searched.
        """
        tags = np.zeros(len(scores), np.int8)
        open_ = scores[:, OUTSIDE] - scores[:, BEGIN:].max(1) <= 2 * np.ptp(self.steps)
        where = np.flatnonzero(open_)
        if not len(where):
            return tags
        starts = np.zeros(len(scores) + 1, bool)
        starts[offsets] = True
        for stretch in np.split(where, np.flatnonzero((np.diff(where) > 1) | starts[where[1:]]) + 1):
            a, b = stretch[0], stretch[-1]
            best = scores[a] + (0 if starts[a] else self.steps[OUTSIDE])
            back = []
            for i in range(a + 1, b + 1):
                paths = best[:, None] + self.steps
                back.append(paths.argmax(0))
                best = paths.max(0) + scores[i]
            if not starts[b + 1]:
                best = best + self.steps[:, OUTSIDE]
            tags[b] = best.argmax()
            for i, came in zip(range(b, a, -1), reversed(back)):
                tags[i - 1] = came[tags[i]]
        return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def disguised(text: str, spans: list[tuple[int, int]], rng: np.random.Generator) -> tuple[str, list[tuple[int, int]]]:
    """``text`` with a random key in place of each span, and where those keys are."""
    parts, found, at, length = [], [], 0, 0
    for start, end in spans:
        if start < at:
            continue
        value = "".join(rng.choice(list(ALPHABETS[rng.integers(len(ALPHABETS))]), rng.integers(14, 48)))
        lead = LEADS[rng.integers(len(LEADS))]
        parts += [text[at:start], lead, value]
        length += start - at + len(lead)
        found.append((length, length + len(value)))
        at, length = end, length + len(value)
    return "".join([*parts, text[at:]]), found


def fit_field(texts: list[str], width: int = 12, rounds: int = 120, seed: int = 1) -> Field:
    """Learns from the patterns' spans in ``texts``: the likelihood of tag sequences is raised by
    gradient steps on stretches of ``width`` words, all that hold secrets and as many others."""
    rng = np.random.default_rng(seed)
    known = [(text, [(s, e) for s, _, e in base_spans(text)]) for text in texts]
    known += [disguised(text, spans, rng) for text, spans in known if spans for _ in range(2)]
    batch = split_words(pa.array([text for text, _ in known], pa.string()))
    shapes, tags = word_shapes(batch.words), np.zeros(len(batch.codes), np.int8)
    for i, (text, spans) in enumerate(known):
        last = None
        for j, word in enumerate(WORD.finditer(text)) if spans else ():
            for span in spans:
                if word.start() < span[1] and word.end() > span[0]:
                    tags[batch.offsets[i] + j] = INSIDE if last is not None and span[0] < last[1] else BEGIN
                    last = span
                    break
            else:
                last = None
    text_of = np.repeat(np.arange(len(batch)), np.diff(batch.offsets))
    found = np.flatnonzero(tags == BEGIN)
    unusual = np.flatnonzero((tags == OUTSIDE) & shapes[batch.codes][:, 2:5].any(1))
    begins = np.concatenate([found, rng.permutation(unusual)[: len(found) + 500]]) - rng.integers(1, width - 4, len(found) + min(len(unusual), len(found) + 500))
    begins = np.concatenate([begins, rng.integers(0, max(1, len(tags) - width), len(found) + 500)])
    begins = np.unique(np.clip(begins, 0, max(0, len(tags) - width)))
    at = np.minimum(begins[:, None] + np.arange(width), max(0, len(tags) - 1))  # stretches may cross texts
    field = Field(np.zeros((len(AROUND), shapes.shape[1], 3), np.float32), np.zeros((TEXT_FEATURES, 3), np.float32), np.zeros((3, 3), np.float32))
    if not len(tags):
        return field
    near = [shapes[batch.codes[np.clip(at + place, 0, len(tags) - 1)]] * (text_of[np.clip(at + place, 0, len(tags) - 1)] == text_of[at])[..., None] for place in AROUND]
    about, truth = text_features(batch, shapes)[text_of[at]], np.eye(3, dtype=np.float32)[tags[at]]
    flat = np.concatenate([*near, about], axis=2).reshape(-1, len(AROUND) * shapes.shape[1] + TEXT_FEATURES)
    emit = np.zeros((flat.shape[1], 3), np.float32)
    weights = [emit, field.steps]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, rounds + 1):
        scores = (flat @ emit).reshape(*at.shape, 3)
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for i in range(1, width):
            forward[:, i] = scores[:, i] + _log_sum(forward[:, i - 1, :, None] + field.steps, 1)
        for i in range(width - 2, -1, -1):
            backward[:, i] = _log_sum(field.steps + (scores[:, i + 1] + backward[:, i + 1])[:, None, :], 2)
        total = _log_sum(forward[:, -1], 1)[:, None, None]
        missing = truth - np.exp(forward + backward - total)
        pairs = np.exp(forward[:, :-1, :, None] + field.steps + (scores + backward)[:, 1:, None, :] - total[..., None])
        steps = truth[:, :-1].reshape(-1, 3).T @ truth[:, 1:].reshape(-1, 3) - pairs.sum((0, 1))
        for w, g, (m, v) in zip(weights, [flat.T @ missing.reshape(-1, 3), steps], moments):
            g = g / len(at) - 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += 0.15 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    field.words, field.text = emit[:-TEXT_FEATURES].reshape(field.words.shape), emit[-TEXT_FEATURES:]
    return field


def training_texts(docs: DataFrame, sample_documents: int, longest: int = 50_000) -> list[str]:
    """Texts for the field: at most ``sample_documents`` in which a pattern may match, and half as
    many of all, in an order that only their content sets.

    Texts of more than ``longest`` characters are not learnt from, so the sample's size is
    bounded.  It is chosen by hash, and only the texts chosen leave their tasks.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).where(F.length("text") <= longest).withColumn("hash", F.xxhash64("text"))
    hint = "(?i)(" + "|".join(NAMES) + ")[\"']? *[:=]|AKIA[A-Z0-9]{16}"
    hashes = texts.select("hash", F.col("text").rlike(hint).alias("named")).distinct()
    named = hashes.where("named").orderBy("hash").limit(sample_documents)
    chosen = {r.hash for r in named.union(hashes.orderBy("hash").limit(sample_documents // 2)).collect()}
    return [r.text for r in texts.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash").toLocalIterator()]


def secrets_of(texts: pa.Array, field: Field) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Each text and its spans: the patterns', and tagged ones that meet none of those."""
    for a, b in text_slices(texts):
        part = texts.slice(a, b - a)
        batch = split_words(part)
        tags = field.decode(field.emissions(batch, word_shapes(batch.words)), batch.offsets)
        for i, text in enumerate(part.to_pylist()):
            text = text or ""
            spans = base_spans(text)
            own = tags[batch.offsets[i]:batch.offsets[i + 1]]
            if own.any():
                words = list(WORD.finditer(text))
                heads = np.flatnonzero((own == BEGIN) | ((own == INSIDE) & (np.append(0, own[:-1]) == OUTSIDE)))
                for head in heads:
                    end = head + 1
                    while end < len(own) and own[end] == INSIDE:
                        end += 1
                    start, stop = words[head].start(), words[end - 1].end()
                    start += len(text[start:stop]) - len(text[start:stop].lstrip(SIGNS))
                    stop = start + len(text[start:stop].rstrip(SIGNS))
                    if start < stop and not any(start < e and s < stop for s, _, e in spans):
                        spans.append((start, 3, stop))
            yield text, sorted(spans)


def find_secrets(docs: DataFrame, sample_documents: int = 1000) -> DataFrame:
    """(doc_id, spans) of every row of ``docs`` (doc_id, text): an array of kind, start and end in
    code points, end exclusive, by start, then kind.

    A null or empty text has no spans.  Repeated rows give equal spans; other columns
    are ignored; an empty table gives an empty result.
    """
    field = fit_field(training_texts(docs, sample_documents))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found] for _, found in secrets_of(batch.column(1), field)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of_batches, schema)


def redact_secrets(docs: DataFrame, sample_documents: int = 1000, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; a null text stays null."""
    field = fit_field(training_texts(docs, sample_documents))

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        cleaned = [clean(text, spans) if spans else text for text, spans in secrets_of(pa.array(texts, pa.string()), field)]
        return pd.Series(cleaned, index=texts.index, dtype=object).where(texts.notna(), None)

    return docs.withColumn("text", redacted(F.col("text").cast("string")))
