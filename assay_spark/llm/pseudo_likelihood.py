"""Scoring texts by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it.  The
sum of the words' log-probabilities scores a text.

Words are counted exactly over the whole corpus, in a table of their own.  The most
frequent ones are dealt by rank into groups, and the network predicts first the
group, then the word within it.  All rarer words share one last group, where a word
is as likely as its count; those counts are joined to the texts by word on Spark.

Every task trains a copy of the network on masked words from all of its documents,
and the copies are averaged, so what is learnt grows with the corpus while the
network's size stays fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_spark.llm.text_batches import WordBatch, split_words, text_slices
from assay_spark.plans.output import write_table
from assay_spark.session import work_path

GROUPS, GROUP = 64, 64
RARE = GROUPS * GROUP  # stands for every word without an output of its own
NOTHING = RARE + 1  # stands for what lies beyond a text's ends
SIZE, HIDDEN = 12, 32
AROUND = (-2, -1, 1, 2)
SHAPES = {
    "rows": (NOTHING + 1, SIZE), "inner": (len(AROUND), SIZE, HIDDEN), "groups": (HIDDEN, GROUPS + 1), "group_bias": (GROUPS + 1,),
    "words": (GROUPS, HIDDEN, GROUP), "word_bias": (GROUPS, GROUP),
}
ENDS = np.cumsum([int(np.prod(shape)) for shape in SHAPES.values()])
LONGEST = 64  # longer words never get an output of their own, which bounds the network's size
UNSEEN = 0.1  # what every word counts more than it occurs, so that none is impossible


def parts(parameters: np.ndarray) -> list[np.ndarray]:
    """Views of the parameters, in the order of SHAPES."""
    return [p.reshape(shape) for p, shape in zip(np.split(parameters, ENDS[:-1]), SHAPES.values())]


def initial(counts: np.ndarray, rare: float, seed: int = 1) -> np.ndarray:
    """A network that gives every word its frequency, whatever stands around it.

    ``counts`` are those of the frequent words by rank, ``rare`` is that of all others.
    """
    parameters = np.zeros(ENDS[-1], np.float32)
    rows, inner, _, group_bias, _, word_bias = parts(parameters)
    rng = np.random.default_rng(seed)
    rows[:] = rng.normal(0, 0.3, rows.shape)
    inner[:] = rng.normal(0, 0.3, inner.shape)
    counts = np.pad(counts.astype(float), (0, RARE - len(counts))).reshape(GROUPS, GROUP)
    word_bias[:] = np.log(counts + 1e-6)
    group_bias[:] = np.log(np.append(counts.sum(1), rare) + 1e-6)
    return parameters


def softmax(scores: np.ndarray) -> np.ndarray:
    """Turns each row of ``scores`` into probabilities, in place."""
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def log_chances(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of one probability in each row; ``scores`` are overwritten."""
    scores -= scores.max(1, keepdims=True)
    own = scores[np.arange(len(chosen)), chosen]
    return own - np.log(np.exp(scores, out=scores).sum(1))


def by_group(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group of frequent words and the places in ``words`` that hold one of its words."""
    order = np.argsort(words // GROUP, kind="stable")
    ends = np.searchsorted(words[order] // GROUP, np.arange(GROUPS + 1))
    for group in np.flatnonzero(np.diff(ends)):
        yield group, order[ends[group]:ends[group + 1]]


def contexts(words: np.ndarray, offsets: np.ndarray, at: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """The words around each place of a batch of texts."""
    near = at[:, None] + np.array(AROUND)
    inside = (near >= offsets[text_of[at]][:, None]) & (near < offsets[text_of[at] + 1][:, None])
    return np.where(inside, words[np.where(inside, near, 0)], NOTHING)


def log_probabilities(parameters: np.ndarray, around: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Of each word given those around it; for a rare word, that of the group of rare words."""
    rows, inner, groups, group_bias, outputs, word_bias = parts(parameters)
    hidden = np.tanh(sum((rows @ inner[k])[around[:, k]] for k in range(len(AROUND))))
    logs = log_chances(hidden @ groups + group_bias, words // GROUP)
    for group, at in by_group(words):
        logs[at] += log_chances(hidden[at] @ outputs[group] + word_bias[group], words[at] % GROUP)
    return logs


def train_step(parameters: np.ndarray, squares: np.ndarray, around: np.ndarray, words: np.ndarray, rate: float = 0.1) -> None:
    """One step of Adagrad on masked words."""
    rows, inner, groups, group_bias, outputs, word_bias = parts(parameters)
    gradient = np.zeros_like(parameters)
    to_rows, to_inner, to_groups, to_group_bias, to_outputs, to_word_bias = parts(gradient)
    vectors = rows[around]
    hidden = np.tanh(vectors.reshape(len(words), -1) @ inner.reshape(-1, HIDDEN))
    error = softmax(hidden @ groups + group_bias)
    error[np.arange(len(words)), words // GROUP] -= 1
    to_groups += hidden.T @ error
    to_group_bias += error.sum(0)
    back = error @ groups.T
    for group, at in by_group(words):
        own = hidden[at]
        error = softmax(own @ outputs[group] + word_bias[group])
        error[np.arange(len(at)), words[at] % GROUP] -= 1
        to_outputs[group] = own.T @ error
        to_word_bias[group] = error.sum(0)
        back[at] += error @ outputs[group].T
    back *= 1 - hidden**2
    to_inner += (vectors.reshape(len(words), -1).T @ back).reshape(inner.shape)
    cells = around[..., None] * SIZE + np.arange(SIZE)
    to_rows += np.bincount(cells.ravel(), (back @ inner.reshape(-1, HIDDEN).T).ravel(), rows.size).reshape(rows.shape)
    squares += gradient**2
    parameters -= rate * gradient / np.sqrt(squares)


@dataclass
class Model:
    """``counts`` (word, n) is the table of all words; ``frequent`` are those that the network knows, by rank."""

    counts: DataFrame
    frequent: pa.Array
    rare_mass: float  # what the counts of all other words add up to
    parameters: np.ndarray


def coded(batch: WordBatch, frequent: pa.Array) -> np.ndarray:
    """The batch's words by rank, or RARE."""
    ranks = pc.index_in(batch.words, frequent).fill_null(RARE).to_numpy(zero_copy_only=False)
    return ranks.astype(np.int64)[batch.codes]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts."""

    def of_batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for a, b in text_slices(frame.column(0)):
                batch = split_words(frame.column(0).slice(a, b - a))
                n = np.bincount(batch.codes, minlength=len(batch.words))
                yield pa.RecordBatch.from_arrays([batch.words.cast(pa.string()), pa.array(n.astype(np.int64))], names=["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(of_batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def average_copies(docs: DataFrame, model: Model, masked_share: float, seed: int, batch_size: int) -> np.ndarray:
    """The model's parameters after every task trained them on masked words of its texts; copies
    weigh by the words that they learnt from."""
    frequent, before, size = model.frequent, model.parameters, len(model.parameters)

    def of_task(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, squares = before.copy(), np.ones(size, np.float32)
        rng, trained = np.random.default_rng(seed), 0
        for frame in frames:
            for a, b in text_slices(frame.column(0)):
                batch = split_words(frame.column(0).slice(a, b - a))
                words, text_of = coded(batch, frequent), np.repeat(np.arange(len(batch)), np.diff(batch.offsets))
                masked = rng.permutation(np.flatnonzero(rng.random(len(words)) < masked_share))
                for i in range(0, len(masked), batch_size):
                    at = masked[i:i + batch_size]
                    train_step(parameters, squares, contexts(words, batch.offsets, at, text_of), words[at])
                trained += len(masked)
        moved = np.flatnonzero(parameters != before)
        if trained:
            change = (parameters[moved].astype(np.float64) - before[moved]) * trained
            yield pa.RecordBatch.from_arrays([pa.array(np.append(moved, size)), pa.array(np.append(change, trained))], names=["place", "value"])

    gathered = docs.select(F.col("text").cast("string")).mapInArrow(of_task, "place long, value double")
    table = gathered.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    change = np.zeros(size + 1)
    change[table.place] = table.value
    return (before + change[:size] / max(change[size], 1)).astype(np.float32)


def fit_model(docs: DataFrame, masked_share: float = 0.125, passes: int = 1, batch_size: int = 2048) -> Model:
    """Counts the words of ``docs`` (text) and trains the network on ``masked_share`` of them in each
    of the passes, after which the tasks' copies are averaged."""
    counts = write_table(count_words(docs), work_path(docs.sparkSession, "pseudo_likelihood"), "word_counts")
    top = counts.where(F.length("word") <= LONGEST).orderBy(F.desc("n"), "word").limit(RARE).collect()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = np.array([r.n for r in top], np.int64)
    rare = total - int(frequent.sum())
    model = Model(counts, pa.array([r.word for r in top], pa.large_string()), rare + UNSEEN * (distinct - len(top) + 1), initial(frequent, rare))
    for i in range(passes if total else 0):
        model.parameters = average_copies(docs, model, masked_share, i, batch_size)
    return model


def score_texts(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) of every row of ``docs`` (doc_id, text), under
    ``model`` or one of ``docs`` itself.

    ``log_likelihood`` sums the natural log-probability of each word given those
    around it, over the whole text; ``per_word`` is its mean.  A text without words
    (null, empty) has a sum of 0 and a null mean.  Repeated rows score alike; other
    columns are ignored; an empty table gives an empty result.
    """
    model = model or fit_model(docs)
    frequent, parameters = model.frequent, model.parameters

    def of_batches(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            for a, b in text_slices(frame.column(2)):
                batch = split_words(frame.column(2).slice(a, b - a))
                words, text_of = coded(batch, frequent), np.repeat(np.arange(len(batch)), np.diff(batch.offsets))
                logs = np.empty(len(words))
                for i in range(0, len(words), 8192):
                    at = np.arange(i, min(i + 8192, len(words)))
                    logs[at] = log_probabilities(parameters, contexts(words, batch.offsets, at, text_of), words[at])
                rare = words == RARE
                ends = np.concatenate([[0], np.cumsum(rare)])[batch.offsets]
                left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), batch.words.take(pa.array(batch.codes[rare])).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [frame.column(0).slice(a, b - a), frame.column(1).slice(a, b - a), pa.array(np.diff(batch.offsets)), pa.array(np.bincount(text_of, logs, len(batch))), left],
                    names=["row", "doc_id", "n_words", "predicted", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Written once, since row numbers given while reading may change from one reading to the next.
    scored = write_table(rows.mapInArrow(of_batches, "row long, doc_id long, n_words long, predicted double, rare array<string>"),
                         work_path(docs.sparkSession, "pseudo_likelihood"), "texts")
    share = (F.coalesce("n", F.lit(0)) + UNSEEN) / model.rare_mass
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left").groupBy("row").agg(
        F.sum(F.log(share)).alias("rare_logs"))
    likelihood = F.col("predicted") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_words", likelihood.alias("log_likelihood"), F.when(F.col("n_words") > 0, likelihood / F.col("n_words")).alias("per_word"))
