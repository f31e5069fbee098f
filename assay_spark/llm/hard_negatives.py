"""Hard negatives for training an embedding: rows of other labels that score close to a positive.

Anchors meet all rows block by block.  A first pass finds each anchor's positives;
a second passes on only those negatives that can still be among the first of some
positive.  What is left is sorted by (anchor, falling score, id) in one shuffle, and
an iterator reads each partition once: a positive opens a window, and the negatives
behind it are given out until the window is full or the scores fall too low.  No
anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay_spark.plans.output import write_table
from assay_spark.session import work_path

SCORED = "anchor_id long, vec_id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
LARGEST = 2**62


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles, exact below 2^62 and cut off there."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if 2**53 <= largest < LARGEST:
        return a.astype(np.int64) @ b.astype(np.int64).T
    with np.errstate(over="ignore", invalid="ignore"):
        products = np.nan_to_num(a @ b.T, nan=0.0)
    return np.clip(products, -LARGEST, LARGEST).astype(np.int64)


def best_first(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Positions by falling score, ties by id."""
    return np.lexsort((ids, -scores))


def first_in_windows(ids: np.ndarray, scores: np.ndarray, positive_scores: Iterable[int], count: int, floor_pct: int) -> np.ndarray:
    """Positions of all rows that are among the first ``count`` behind some positive's score."""
    lowest = [-(-floor_pct * int(p) // 100) for p in positive_scores]
    inside = np.flatnonzero((scores <= max(positive_scores)) & (scores >= min(lowest)))
    ordered = inside[best_first(ids[inside], scores[inside])]
    falling = -scores[ordered]
    starts = np.searchsorted(falling, [-p for p in positive_scores])
    stops = np.minimum(starts + count, np.searchsorted(falling, [-p for p in lowest], side="right"))
    return np.unique(np.concatenate([ordered[a:b] for a, b in zip(starts, stops)]))


def negatives_behind_positives(keys: Iterable[tuple], count: int, floor_pct: int) -> Iterator[tuple]:
    """Reads keys (anchor, minus score, is_negative, id) in order and yields the mined rows.

    Of equal scores the positives come first, so their windows are open for all negatives.
    """
    anchor, windows = None, []
    for at, minus, is_negative, vec_id in keys:
        if at != anchor:
            anchor, windows = at, []
        if not is_negative:
            windows.append([vec_id, -minus, 0])
            continue
        windows = [w for w in windows if w[2] < count and -100 * minus >= floor_pct * w[1]]
        for window in windows:
            window[2] += 1
            yield anchor, window[0], window[2], vec_id, window[1], -minus


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    floor_pct: int = 80,
    block_rows: int = 8192,
) -> DataFrame:
    """Per anchor and positive the first ``negatives`` rows of other labels whose score lies between
    ``floor_pct`` percent of the positive's score and that score.

    ``vectors`` has vec_id, label and components, an array of whole numbers held as
    doubles; shorter ones count as ending in zeros.  Scores are inner products, higher
    ones first, ties by smaller vec_id.  An anchor's positives are its first
    ``positives`` other rows of the same label.  Rows with a null label or array take
    no part; of rows that share a vec_id the least counts; without anchors, positives
    or fitting negatives there are no rows.
    """
    spark, folder = vectors.sparkSession, work_path(vectors.sparkSession, "hard_negatives")
    anchor = F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    rows = vectors.where("components is not null and label is not null").select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("string").alias("label"), F.col("components").cast("array<double>").alias("components"), anchor).alias("row"))
    rows = write_table(rows.where("vec_id is not null").groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), folder, "vectors")
    count, anchors, length = rows.agg(F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(F.size("components")), F.lit(0))).first()
    padded = F.concat("components", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("components")))
    rows = rows.withColumn("components", padded)
    row_blocks, anchor_blocks = 1 + count // block_rows, 1 + anchors // block_rows

    def in_blocks(asked: DataFrame, choose: Callable[[object, pd.DataFrame, np.ndarray], np.ndarray]) -> DataFrame:
        """(anchor_id, vec_id, score) of the rows that ``choose`` takes for an anchor from each block."""

        def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            found, ids = [np.empty((3, 0), np.int64)], right.vec_id.to_numpy()
            for at in range(0, len(left) if len(right) else 0, 256):
                part = left.iloc[at:at + 256]
                scores = inner_products(np.stack(part.components), np.stack(right.components))
                for asking, own in zip(part.itertuples(), scores):
                    taken = choose(asking, right, own)
                    found.append(np.stack([np.full(len(taken), asking.vec_id), ids[taken], own[taken]]))
            return pd.DataFrame(dict(zip(["anchor_id", "vec_id", "score"], np.concatenate(found, axis=1))))

        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        one = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
        keys = ["row_block", "anchor_block"]
        asked = asked.toDF(*asked.columns)  # new columns, apart from those of the other side
        left = asked.withColumn("anchor_block", one(anchor_blocks)).withColumn("row_block", every(row_blocks))
        right = rows.withColumn("row_block", one(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, SCORED)

    def nearest_alike(asking, held: pd.DataFrame, scores: np.ndarray) -> np.ndarray:
        alike = np.flatnonzero((held.label == asking.label) & (held.vec_id != asking.vec_id))
        return alike[best_first(held.vec_id.to_numpy()[alike], scores[alike])[:positives]]

    def close_others(asking, held: pd.DataFrame, scores: np.ndarray) -> np.ndarray:
        others = np.flatnonzero(held.label != asking.label)
        return others[first_in_windows(held.vec_id.to_numpy()[others], scores[others], asking.positive_scores, negatives, floor_pct)]

    asked = rows.where("is_anchor")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    alike = in_blocks(asked, nearest_alike).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).drop("rank")
    alike = write_table(alike, folder, "positives")
    windows = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positive_scores"))
    others = in_blocks(asked.join(windows, "vec_id"), close_others)
    pairs = alike.withColumn("is_negative", F.lit(False)).union(others.withColumn("is_negative", F.lit(True)))
    keyed = pairs.rdd.map(lambda r: ((r.anchor_id, -r.score, r.is_negative, r.vec_id), None))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = keyed.repartitionAndSortWithinPartitions(partitions, lambda key: hash((key[0],)))
    mined = dealt.keys().mapPartitions(lambda keys: negatives_behind_positives(keys, negatives, floor_pct))
    return spark.createDataFrame(mined, MINED, verifySchema=False)
