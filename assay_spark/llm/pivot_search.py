"""Exact nearest vectors by inner product, with a pivot table.

For any pivot p, the triangle inequality bounds a pair's distance from below by
|d(q, p) - d(x, p)|.  The largest bound over many pivots gives an upper bound of
the inner product, since 2 q.x = |q|^2 + |x|^2 - d(q, x)^2.  Candidates are
evaluated by falling upper bound until the k-th best score beats the next bound.

Queries and candidates meet block by block: a task holds one block of each, and
passes on k rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay_spark.plans.output import write_table
from assay_spark.session import work_path

SCORED = "query_id long, vec_id long, score long"


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample, each the farthest from those chosen before it."""
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, pivot_distances(sample, sample[chosen[-1:]])[:, 0])
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def best_of_block(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, own: int, k: int, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's k best candidates, ties to smaller ids, without its own row."""
    left = np.flatnonzero(ids != own)
    best_ids, best = np.empty(0, np.int64), np.empty(0, vectors.dtype)
    while len(left):
        if len(left) > step:  # the highest bounds come next; the rest waits unordered
            split = np.argpartition(-bounds[left], step)
            now, left = left[split[:step]], left[split[step:]]
        else:
            now, left = left, left[:0]
        best_ids, best = np.concatenate([best_ids, ids[now]]), np.concatenate([best, vectors[now] @ query])
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
        if len(best) == k:
            left = left[bounds[left] >= best[-1]]  # an equal score can still win by its id
        step *= 2
    return best_ids, best


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    pivots: int = 48,
    block_rows: int = 8192,
    sample_rows: int = 4096,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query row's k highest inner products.

    ``vectors`` has vec_id and components, an array of whole numbers held as
    doubles; shorter ones count as ending in zeros.  Scores must stay below 2^53 to be exact, which is
    checked.  Ties go to the smaller vec_id.  A query never finds rows with its own
    vec_id; repeated rows of others count once.  Rows whose array is null are left
    out; no queries give no rows.  Pivots come from at most ``sample_rows`` rows; they
    only change how soon a search stops, never its result.
    """
    spark = vectors.sparkSession
    rows = vectors.where("components is not null").select(
        F.col("vec_id").cast("long"), F.col("components").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    ).dropDuplicates(["vec_id"])
    rows = write_table(rows, work_path(spark, "pivot_search"), "vectors")
    widest, length, count, queries = rows.agg(
        F.max(F.aggregate("components", F.lit(0.0), lambda s, x: s + x * x)), F.max(F.size("components")), F.count("*"), F.count_if("is_query")).first()
    if (widest or 0) >= 2**53:
        raise ValueError("inner products of these vectors may exceed 2^53")
    rows = rows.withColumn("components", F.concat("components", F.array_repeat(F.lit(0.0), F.lit(length or 0) - F.size("components"))))
    sample = rows.limit(sample_rows).select("components").toPandas().components
    table = choose_pivots(np.stack(sample), pivots) if len(sample) else np.empty((0, 0))
    candidate_blocks, query_blocks = 1 + count // block_rows, 1 + queries // block_rows

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({c.split()[0]: np.empty(0, np.int64) for c in SCORED.split(", ")})
        asked, held, ids = np.stack(left.components), np.stack(right.components), right.vec_id.to_numpy()
        to_pivots, lengths = pivot_distances(held, table), (held**2).sum(1)
        found = []
        for own, query, place in zip(left.vec_id, asked, pivot_distances(asked, table)):
            apart = np.abs(to_pivots - place).max(1)
            # A little above the exact bound, to allow for rounding.
            bounds = (lengths + query @ query - apart**2) / 2 + 1e-6 * (lengths + query @ query) + 1
            found.append((own, *best_of_block(query, ids, held, bounds, own, k)))
        return pd.DataFrame({
            "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
            "vec_id": np.concatenate([f[1] for f in found]),
            "score": np.concatenate([f[2] for f in found]).astype(np.int64)})

    all_blocks = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(candidate_blocks)).alias("candidate_block")
    query_block = F.pmod(F.xxhash64(F.lit("query"), "vec_id"), F.lit(query_blocks)).alias("query_block")
    asked = rows.where("is_query").select("vec_id", "components", query_block, all_blocks(candidate_blocks).alias("candidate_block"))
    held = rows.select("vec_id", "components", all_blocks(query_blocks).alias("query_block"), block)
    keys = ["candidate_block", "query_block"]
    scored = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, SCORED)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
