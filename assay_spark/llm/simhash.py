"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each of 64 hash positions, set if most of the
text's word shingles set it, so similar texts differ in few bits.  By the
pigeonhole principle, two fingerprints that differ in at most ``d`` of 64 bits
agree in two of ``d + 2`` blocks.  Fingerprints are gathered by every pair of
blocks, and bit distances are taken only inside such buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_spark.llm.components import smallest_reachable
from assay_spark.llm.text_batches import split_words, text_slices
from assay_spark.plans.output import write_table
from assay_spark.session import work_path

SEED = 42


def fingerprint(words: list[str], shingle_words: int) -> int:
    """The 64-bit fingerprint of a text's words; 0 if there are none."""
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [" ".join(words)]
    else:
        shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) of every row: the fingerprint of its lower-cased text as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                text = split_words(pc.ascii_lower(batch.column(1).slice(a, b - a)))
                words = np.array(text.words.to_pylist(), dtype=object)
                bits = np.array([fingerprint(words[text.of(i)].tolist(), shingle_words) for i in range(len(text))], np.uint64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of_batches, "doc_id long, bits long")


def links(bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the given fingerprints as all close pairs would.

    A search from one fingerprint at a time takes every close one not reached
    yet, so there are fewer links than fingerprints however many pairs are close.
    """
    left, right, rest = [], [], np.arange(len(bits))
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= max_distance
            found = rest[near]
            left.append(np.full(len(found), at))
            right.append(found)
            waiting.extend(found)
            rest = rest[~near]
    return (np.concatenate(left), np.concatenate(right)) if left else (rest, rest)


def block_masks(max_distance: int) -> list[int]:
    """Masks of every pair of blocks, as signed longs."""
    edges = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (u, v) between rows of ``prints`` (bits, node; distinct bits) that connect
    whatever fingerprints lie within ``max_distance`` bits of each other."""

    def of_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for frame in frames:
            held = pd.concat([held, frame], ignore_index=True)
            key = held[["blocks", "shared"]].to_numpy()
            starts = np.concatenate([[0], 1 + np.flatnonzero((key[1:] != key[:-1]).any(axis=1))])
            yield from bucket_links(held, starts, starts[1:])
            held = held.iloc[starts[-1]:]  # its bucket may go on in the next batch
        if len(held):
            yield from bucket_links(held, np.array([0]), np.array([len(held)]))

    def bucket_links(rows: pd.DataFrame, starts: np.ndarray, stops: np.ndarray) -> Iterator[pd.DataFrame]:
        bits, node = rows.bits.to_numpy().view(np.uint64), rows.node.to_numpy()
        found = []
        for i in np.flatnonzero(stops - starts[: len(stops)] > 1):
            a, b = starts[i], stops[i]
            u, v = links(bits[a:b], max_distance)
            found.append((node[a:b][u], node[a:b][v]))
        if found:
            yield pd.DataFrame({"u": np.concatenate([x[0] for x in found]), "v": np.concatenate([x[1] for x in found])})

    keys = [F.struct(F.lit(i).alias("blocks"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(block_masks(max_distance))]
    buckets = prints.select("bits", "node", F.inline(F.array(*keys)))
    dealt = buckets.repartition("blocks", "shared").sortWithinPartitions("blocks", "shared", "node")
    return dealt.mapInPandas(of_buckets, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Every row's fingerprint and the component of near-duplicates it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, bits (long) and component_id, the smallest doc_id reachable through
    links of at most ``max_distance`` bits.  Texts without a word (null, empty,
    white space) share fingerprint 0 and link like any other; equal texts always
    share a component.  An empty table gives an empty result.
    """
    folder = work_path(docs.sparkSession, "simhash")
    rows = write_table(fingerprints(docs, shingle_words), folder, "fingerprints")
    prints = write_table(rows.groupBy("bits").agg(F.min("doc_id").alias("node")), folder, "distinct")
    reached = smallest_reachable(close_links(prints, max_distance))
    labels = prints.join(reached, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return rows.join(labels, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, that of the smallest doc_id.

    Rows are told apart by a key of their own, so a doc_id may be null or repeated;
    null comes last, and of equal ones the first row stays.
    """
    row = "simhash_row" + "_" * sum(c.lower().startswith("simhash_row") for c in docs.columns)
    docs = write_table(docs.withColumn(row, F.monotonically_increasing_id()), work_path(docs.sparkSession, "simhash"), "documents")
    groups = near_duplicates(docs.select(F.col(row).alias("doc_id"), "text"), **options).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row).alias("row"))
    first = docs.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(F.col("first.row").alias(row)), row, "left_semi").drop(row)
