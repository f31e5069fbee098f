"""Toxicity of texts by a convolutional classifier over hashed words.

Words and their first letters are hashed to rows of an embedding table, so that
forms of a word share some of it.  Filters that span one, two and
three words slide over the whole text, and each passes on its highest response.
A logistic layer turns those into a score.  The network is trained with numpy on
a bounded sample of labelled documents and applied to all texts on Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay_spark.llm.text_batches import WordBatch, split_words, text_slices
from assay_spark.plans.output import write_table
from assay_spark.session import work_path

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 15, 8, 8, (1, 2, 3)
BINS = 1000  # of scores, when thresholds are set
PAD = BUCKETS  # the row of zeros after a text's last word
SIGNS = ".,;:!?\"'()[]{}*#$%&"


def word_rows(batch: WordBatch) -> np.ndarray:
    """The embedding rows of each distinct word, its first four and its first five letters,
    alike for any case and signs around it; last those of padding."""
    plain = pc.utf8_trim(pc.utf8_lower(batch.words), SIGNS).to_pylist()
    row = lambda part: zlib.crc32(part.encode("utf-8", "replace")) % BUCKETS
    hashed = [[row(w) for w in plain] + [PAD]] + [[row(w[:n] + "~") for w in plain] + [PAD] for n in (4, 5)]
    return np.array(hashed, np.int64).T


def padded(batch: WordBatch, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts ``first`` to ``last``, each text followed by padding, with the places where texts start and end."""
    counts = np.diff(batch.offsets[first:last + 1])
    gap = max(WIDTHS)
    starts = np.cumsum(counts + gap) - counts - gap
    out = np.full(int((counts + gap).sum()), len(batch.words), np.int64)
    out[np.arange(counts.sum()) + gap * np.repeat(np.arange(len(counts)), counts)] = batch.codes[batch.offsets[first]:batch.offsets[last]]
    return out, starts, starts + np.maximum(counts, 1)


@dataclass
class Network:
    embedding: np.ndarray  # BUCKETS + 1 rows, the last of zeros
    filters: list[np.ndarray]  # per width: width, SIZE, FILTERS
    offsets: np.ndarray  # of all filters
    output: np.ndarray
    bias: float

    def scores(self, batch: WordBatch, max_words: int = 200_000) -> np.ndarray:
        """Scores of all texts from 0 to 1, ``max_words`` words or one text at a time."""
        rows, logits, first = word_rows(batch), np.empty(len(batch)), 0
        # What each word adds to each filter at each of its places.
        tables = [[(self.embedding @ part)[rows].sum(1) for part in f] for f in self.filters]
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(batch.offsets, batch.offsets[first] + max_words, "right")) - 1)
            words, starts, ends = padded(batch, first, last)
            highest = []
            for table in tables:
                response = table[0][words]
                for place in range(1, len(table)):
                    response[:-place] += table[place][words[place:]]
                highest.append(np.maximum.reduceat(response, np.column_stack([starts, ends]).ravel(), axis=0)[::2])
            pooled = np.maximum(np.concatenate(highest, axis=1) + self.offsets, 0)
            logits[first:last] = pooled @ self.output + self.bias
            first = last
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(texts: list[str], labels: np.ndarray, share: float, steps: int = 1000, batch_size: int = 32, seed: int = 1) -> Network:
    """Fits a network to texts labelled 0 or 1; ``share`` is how common label 1 is outside the sample."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.01, (BUCKETS + 1, SIZE)).astype(np.float32), [rng.normal(0, 0.4, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(FILTERS * len(WIDTHS), np.float32), rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32), 0.0)
    net.embedding[PAD] = 0
    seen = [np.full_like(p, 1e-6) for p in (net.embedding, *net.filters, net.offsets, net.output)]
    bias_seen, rate = 1e-6, 0.1

    def step(values: np.ndarray, squares: np.ndarray, gradient: np.ndarray, at=slice(None)) -> None:
        squares[at] += gradient**2
        values[at] -= rate * gradient / np.sqrt(squares[at])

    whole = split_words(pa.array(texts, pa.string()))
    rows = word_rows(whole)
    waiting = np.empty(0, np.int64)
    for _ in range(steps):
        if len(waiting) < batch_size:
            waiting = np.concatenate([waiting, rng.permutation(len(texts))])
        chosen, waiting = waiting[:batch_size], waiting[batch_size:]
        counts = np.diff(whole.offsets)[chosen]
        part = WordBatch(whole.words, np.concatenate([whole.of(i) for i in chosen]), np.concatenate([[0], np.cumsum(counts)]))
        words, starts, ends = padded(part, 0, len(chosen))
        vectors = net.embedding[rows[words]].sum(1)
        places, responses = [], []
        for f in net.filters:
            response = vectors @ f[0]
            for place in range(1, len(f)):
                response[:-place] += vectors[place:] @ f[place]
            top = np.array([response[a:b].argmax(0) + a for a, b in zip(starts, ends)])
            places.append(top)
            responses.append(np.take_along_axis(response, top, 0))
        pooled = np.concatenate(responses, 1) + net.offsets
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ net.output + net.bias, -30, 30))) - labels[chosen]).astype(np.float32) / len(chosen)
        back = error[:, None] * net.output * (pooled > 0)
        moved, by = [], []
        for k, (f, top) in enumerate(zip(net.filters, places)):
            part_back = back[:, k * FILTERS:(k + 1) * FILTERS]
            gradient = np.zeros_like(f)
            for place in range(len(f)):
                gradient[place] = np.einsum("nfs,nf->sf", vectors[top + place], part_back)
                moved.append(rows[words[top + place]].ravel())
                by.append(np.repeat((part_back[..., None] * f[place].T).reshape(-1, SIZE), rows.shape[1], axis=0))
            step(f, seen[1 + k], gradient)
        step(net.output, seen[-1], active.T @ error)
        step(net.offsets, seen[-2], back.sum(0))
        bias_seen += float(error.sum()) ** 2
        net.bias -= rate * float(error.sum()) / np.sqrt(bias_seen)
        touched, index = np.unique(np.concatenate(moved), return_inverse=True)
        gradient = np.zeros((len(touched), SIZE), np.float32)
        np.add.at(gradient, index, np.concatenate(by))
        step(net.embedding, seen[0], gradient, touched)
        net.embedding[PAD] = 0
    odds = lambda p: np.log(p / (1 - p))
    net.bias += float(odds(np.clip(share, 1e-4, 1 - 1e-4)) - odds(np.clip(labels.mean(), 1e-4, 1 - 1e-4)))
    return net


def best_thresholds(rated: DataFrame, key: str) -> DataFrame:
    """(``key``, threshold) with the best F1 for every ``key`` with labels of both kinds, from
    scores and labels (``key``, score, toxic) counted in narrow bins of scores."""
    bins = rated.groupBy(key, F.floor(F.col("score") * BINS).alias("bin")).agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    down = Window.partitionBy(key).orderBy(F.desc("bin"))
    f1 = 2 * F.sum("hits").over(down) / (F.sum("n").over(down) + F.sum("hits").over(Window.partitionBy(key)))
    edge = (F.col("bin") + F.coalesce(F.lead("bin").over(down) + 1, F.col("bin"))) / (2 * BINS)
    rated_bins = bins.select(key, "n", "hits", "bin", f1.alias("f1"), edge.alias("edge"))
    return rated_bins.groupBy(key).agg(
        F.max_by("edge", F.struct("f1", "bin")).alias("threshold"), F.sum("hits").alias("toxic"), F.sum("n").alias("n")
    ).where("toxic > 0 and toxic < n").select(key, "threshold")


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_documents: int = 6000) -> DataFrame:
    """(doc_id, score, lang, threshold, flagged) of every row of ``docs`` (doc_id, text, lang).

    ``labels`` (doc_id, toxic) are the rows to learn from.  The network is trained on at
    most half of ``sample_documents`` of each label, from four fifths of the rows.  All
    other labelled rows set the thresholds: one for each language that has both labels
    among them, and one of all languages for the rest.  Only the text decides the score;
    the language only sets which threshold ``flagged`` uses.  A null or empty text is
    scored as one without words.  Without labels of both kinds all scores are the share
    of label 1.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    to_learn = labels.where(F.pmod(order, F.lit(5)) != 0)
    chosen = [to_learn.where(F.col("toxic") == y).orderBy(order, "doc_id").limit(sample_documents // 2) for y in (0, 1)]
    sample = write_table(chosen[0].union(chosen[1]), work_path(docs.sparkSession, "toxicity"), "sample")
    rows = list(docs.select("doc_id", "text").join(sample, "doc_id").orderBy(order, "doc_id").select("text", "toxic").toLocalIterator())
    truth = np.array([r.toxic for r in rows], np.float32)
    if len(set(truth.tolist())) < 2:
        return docs.select(F.col("doc_id").cast("long"), F.lit(float(share)).alias("score"), "lang", F.lit(0.5).alias("threshold"), F.lit(share >= 0.5).alias("flagged"))
    network = train([r.text or "" for r in rows], truth, share)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(network.scores(split_words(part.column(1)))), part.column(2)], names=["doc_id", "score", "lang"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    scored = write_table(texts.mapInArrow(score, "doc_id long, score double, lang string"), work_path(docs.sparkSession, "toxicity"), "scores")
    rated = scored.join(labels.join(sample, "doc_id", "left_anti"), "doc_id")
    overall = best_thresholds(rated.withColumn("every", F.lit(True)), "every").first()
    own = best_thresholds(rated, "lang").withColumnRenamed("lang", "language")
    threshold = F.coalesce("threshold", F.lit(overall.threshold if overall else 0.5))
    return scored.join(own, F.col("lang").eqNullSafe(F.col("language")), "left").select(
        "doc_id", "score", "lang", threshold.alias("threshold"), (F.col("score") >= threshold).alias("flagged"))
