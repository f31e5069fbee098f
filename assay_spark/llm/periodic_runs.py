"""Periodic runs of words, found with a dictionary of basic factors.

A run is a stretch of words that repeats itself with some period, such as one
sentence written ten times over.  The dictionary names the factors (stretches of
words) of each power-of-two length, so that equal ones share a name; a factor of
double length is the pair of its halves' names.  Occurrences of a factor that
follow each other within its own length overlap, so they form an arithmetic
progression whose difference is a period.  Neighbouring factors with the same
difference extend each other to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay_spark.llm.text_batches import WordBatch, split_words, text_slices

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def find_runs(words: WordBatch, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period; starts count the batch's words.

    Each period belongs to one factor length, the power of two from it up to below
    twice it, so no run is found twice.  A factor that a text holds once begins no
    longer one that is held twice, so it is left out of the next length.
    """
    sizes = np.diff(words.offsets)
    ends = np.repeat(words.offsets[1:], sizes)
    place = np.arange(len(words.codes))
    # A name holds the text it is from, so texts never share one.
    name = np.repeat(np.arange(len(sizes)), sizes) * (len(words.words) + 1) + words.codes
    named, length, found = np.empty(len(words.codes), np.int64), 1, [np.empty((0, 3), np.int64)]
    while len(place) and 2 * length < max(sizes):
        order = np.argsort(name, kind="stable")
        place, name = place[order], name[order]
        again = np.append(name[1:] == name[:-1], False)
        period = np.append(np.diff(place), 0)
        found.append(_extended(place, period, again & (2 * period > length) & (period <= length), length))
        repeated = again | np.roll(again, 1)
        named.fill(-1)
        named[place[repeated]] = np.cumsum(~np.roll(again, 1))[repeated]
        place = np.sort(place[repeated])
        place = place[place + 2 * length <= ends[place]]
        place = place[named[place + length] >= 0]
        name = named[place] * (len(named) + 1) + named[place + length]
        length *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_length, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(place: np.ndarray, period: np.ndarray, chosen: np.ndarray, length: int) -> np.ndarray:
    """Stretches of neighbouring factors that all recur after the same period, as runs."""
    order = np.argsort(place[chosen])
    place, period = place[chosen][order], period[chosen][order]
    first = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(period) != 0))[:len(place)])
    last = np.append(first[1:], len(place))[:len(first)] - 1
    return np.stack([place[first], place[last] - place[first] + length + period[first], period[first]], axis=1)


def without_repeats(words: WordBatch, runs: np.ndarray) -> pa.Array:
    """The texts' words joined by one space, of every run only its first period."""
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    offsets = np.append(0, np.cumsum(kept))[words.offsets]
    lists = pa.LargeListArray.from_arrays(pa.array(offsets), words.words.take(pa.array(words.codes[kept])))
    return pc.binary_join(lists, pa.scalar(" ", lists.type.value_type)).cast(pa.string())


def collapse_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Every row's runs and its text with each run cut down to one period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, runs (start, length and smallest period, in words from 0, sorted by
    start, then period) and text, the words left, joined by one space.  A run has at
    least ``min_length`` words and ``min_repeats`` (3 or more) periods, and ends where
    it cannot go on.  Null and empty texts have no runs and an empty text; repeated
    rows give equal rows; an empty table gives an empty result.  Texts are searched
    whole, one batch of about 8 MB at a time.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                words = split_words(batch.column(1).slice(a, b - a))
                runs = find_runs(words, min_length, min_repeats)
                text = without_repeats(words, runs)
                first = np.searchsorted(runs[:, 0], words.offsets)
                runs[:, 0] -= np.repeat(words.offsets[:-1], np.diff(first))
                fields = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], names=["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), fields)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists, text], names=["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of_batches, f"doc_id long, runs array<{RUN}>, text string")


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the first of equal ones, null if there are none."""
    stronger = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.reduce(runs, F.lit(None).cast(RUN), lambda best, run: F.when(stronger(best, run), run).otherwise(best))
