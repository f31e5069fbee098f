"""Packing documents into training sequences of equal length.

Each document becomes token ids closed by an end id and is cut into pieces:
full windows first, the remainder into pieces of at most ``max_piece`` ids.
Pieces are spread over windows by Karmarkar-Karp differencing: partial
partitions are merged so that the fullest window of one meets the emptiest of
the other, which leaves near-equal windows; if the fullest still exceeds the
window, the partition is made again with one window more.

Only the pieces' lengths are shuffled, never their ids.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_spark.llm.text_batches import split_words, text_slices
from assay_spark.llm.token_ids import WordTokenizer
from assay_spark.plans.output import write_table
from assay_spark.session import work_path

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = PIECES + ", sequence_id long, offset long"


def cut(n: int, window: int, max_piece: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` ids."""
    full = n - n % window
    return [(i, window) for i in range(0, full, window)] + [(i, min(max_piece, n - i)) for i in range(full, n, max_piece)]


def difference_partition(lengths: np.ndarray, k: int) -> np.ndarray:
    """The window (0 to k - 1) of each length, by Karmarkar-Karp differencing.

    A partial partition holds ``k`` loads less the smallest, ascending, and the
    node that heads each load's items; the two with the widest spread merge.
    """
    if k == 1:
        return np.zeros(len(lengths), np.int64)
    heap = []
    for i, length in enumerate(lengths.tolist()):
        loads, nodes = np.zeros(k, np.int64), np.full(k, -1)
        loads[-1], nodes[-1] = length, i
        heap.append((-length, i, loads, nodes))
    heapq.heapify(heap)
    made, count = [], len(lengths)
    while len(heap) > 1:
        _, _, loads, nodes = heapq.heappop(heap)
        _, tie, other, below = heapq.heappop(heap)
        loads, below = loads + other[::-1], below[::-1]
        both = (nodes >= 0) & (below >= 0)
        merged = np.maximum(nodes, below)
        merged[both] = count + np.arange(both.sum())
        made.append((merged[both], nodes[both], below[both]))
        count += int(both.sum())
        order = np.argsort(loads, kind="stable")
        loads = loads[order]
        loads -= loads[0]
        heapq.heappush(heap, (-int(loads[-1]), tie, loads, merged[order]))
    window_of = np.zeros(count, np.int64)
    heads = heap[0][3]
    window_of[heads[heads >= 0]] = np.flatnonzero(heads >= 0)
    for node, left, right in reversed(made):
        window_of[left] = window_of[right] = window_of[node]
    return window_of[: len(lengths)]


def fill_windows(lengths: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Windows for all lengths, none above ``window``, and how many there are."""
    k = max(1, -(-int(lengths.sum()) // window))
    while True:
        window_of = difference_partition(lengths, k)
        if np.bincount(window_of, lengths, k).max() <= window:
            return window_of, k
        k += 1


def document_pieces(docs: DataFrame, tokenizer_json: str, window: int, max_piece: int, end_id: int) -> DataFrame:
    """One row per piece: its place in the document, length and checksum of its ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_json)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                keys, rows = batch.column(0).slice(a, b - a).to_pylist(), []
                for i, ids in tokenizer.encode_texts(split_words(batch.column(1).slice(a, b - a))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    rows += [(keys[i], s, n, zlib.crc32(ids[s:s + n]), len(ids)) for s, n in cut(len(ids), window, max_piece)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    window: int = 2048,
    max_piece: int = 512,
    end_id: int = 1,
    group_windows: int = 128,
    task_tokens: int = 64_000_000,
) -> DataFrame:
    """Pieces of all documents with their sequence and offset in it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is a document of just the end id.  Rows with the same ``doc_id``
    are separate documents.  No rows give no sequences.  A task spreads the
    pieces of about ``group_windows`` windows at a time, so its memory does not
    grow with the input; ``task_tokens`` sets how many tokens one task places.
    """
    spark = docs.sparkSession
    pieces = write_table(document_pieces(docs, tokenizer_json, window, max_piece, end_id), work_path(spark, "packing"), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        held = pd.DataFrame()

        def placed(group: pd.DataFrame) -> pd.DataFrame:
            nonlocal first
            lengths = group.length.to_numpy()
            window_of, k = fill_windows(lengths, window)
            order = np.argsort(window_of, kind="stable")
            group, lengths, window_of = group.iloc[order], lengths[order], window_of[order]
            before = np.cumsum(lengths) - lengths
            starts = np.searchsorted(window_of, window_of)
            group = group.assign(sequence_id=first + window_of, offset=before - before[starts])
            first += k
            return group

        for frame in frames:
            full = frame.length == window
            if full.any():
                whole = frame[full]
                yield whole.assign(sequence_id=first + np.arange(len(whole)), offset=0)
                first += len(whole)
            held = pd.concat([held, frame[~full]], ignore_index=True)
            while len(held) and held.length.sum() >= group_windows * window:
                n = int(np.searchsorted(np.cumsum(held.length.to_numpy()), group_windows * window, "right"))
                yield placed(held.iloc[:n])
                held = held.iloc[n:]
        if len(held):
            yield placed(held)

    # Order by content, not arrival: a task that runs again places its pieces alike.
    dealt = pieces.repartition(1 + total // task_tokens, F.xxhash64("doc_id", "start"))
    return dealt.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "start", "ids_crc32").mapInPandas(place, PLACED)
