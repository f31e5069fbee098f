"""Near-duplicate vectors by an exact range join on angles.

Vectors belong to their nearest pivot.  Angles obey the triangle inequality, which
settles most pairs by their angles to pivots alone:

* Vectors within half the allowed angle of one pivot form its core.  They all link
  to each other, so a large group of near copies is counted and never compared.
* A vector can link into a core only from within one and a half allowed angles.
* Linked vectors of two pivots lie near the border: neither is nearer to its own
  pivot than to the other by more than twice the allowed angle.

Only vectors that pass these bounds visit another cell, and cells are joined
independently, in blocks of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_spark.llm.components import smallest_reachable
from assay_spark.plans.output import write_table
from assay_spark.session import work_path

ROUNDING = 1e-7  # radians by which bounds give way, far above the error of an angle
PLACED = "part string, node long, copies long, vector {}, cell int, visits array<int>"
LINKED = "u long, v long, links long"


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Rows of length one; shorter vectors end in zeros."""
    rows = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)  # keeps squares from overflowing
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, count: int, radius: float) -> np.ndarray:
    """Vectors of the sample, each with the most others within ``radius`` that no earlier one covers."""
    close, left, chosen = sample @ sample.T >= np.cos(radius), np.ones(len(sample), bool), []
    while len(chosen) < count and left.any():
        chosen.append(int(np.where(left, (close & left).sum(axis=1), 0).argmax()))
        left &= ~close[chosen[-1]]
    return sample[chosen]


def cells_to_visit(angles: np.ndarray, allowed: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each row's cell and the others it visits, from its angles to the pivots.

    Cell 2p is the core of pivot p, 2p + 1 the rest of its vectors.  Of two cells
    only one sends visitors: never a core to a rest, otherwise taking turns.
    """
    rows = np.arange(len(angles))
    pivot = angles.argmin(axis=1)
    own = angles[rows, pivot]
    in_core = own <= allowed / 2 - ROUNDING
    cell = 2 * pivot + ~in_core
    reach = np.empty((len(angles), 2 * angles.shape[1]), bool)
    reach[:, 0::2] = angles <= 1.5 * allowed + ROUNDING
    reach[:, 1::2] = (angles <= own[:, None] + 2 * allowed + ROUNDING) & ~in_core[:, None]
    to = np.arange(reach.shape[1])
    turn = ((cell[:, None] + to) // 2 % 2 == 1) == (cell[:, None] < to)
    alike = (cell[:, None] - to) % 2 == 0
    reach &= np.where(alike, turn, True) & (cell[:, None] != to)
    reach[rows[~in_core], cell[~in_core]] = True  # the rest of a pivot's vectors meet each other
    return cell, [np.flatnonzero(r) for r in reach]


def spanning_links(close: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that connect whatever the matrix connects, fewer than rows and columns."""
    rows, columns, found = close.any(axis=1), close.any(axis=0), []
    for start in np.flatnonzero(rows):
        waiting = [start] if rows[start] else []
        rows[start] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(close[row] & columns):
                reached = np.flatnonzero(close[:, column] & rows)
                columns[column], rows[reached] = False, False
                found += [(row, column), *((r, column) for r in reached)]
                waiting.extend(reached)
    return found


def linked_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    max_pivots: int = 64,
    rows_to_a_pivot: int = 8192,
    block_rows: int = 2048,
    sample_rows: int = 4096,
) -> DataFrame:
    """Every row's number of links and its component of near-duplicates.

    ``vectors`` has vec_id, label and embedding; other columns are ignored.  Vectors of
    one label link if their cosine is at least ``min_cosine`` (above 0).  Returns vec_id,
    n_links (other rows linked directly) and component_id, the smallest vec_id reachable.
    Rows with a null label, and vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing.  Repeated rows are vectors of their own;
    different vectors under one vec_id count as linked.  Equal vectors are compared once.
    Pivots come from at most ``sample_rows`` rows; they change the work, never the result.
    """
    spark, folder = vectors.sparkSession, work_path(vectors.sparkSession, "metric_join")
    allowed = float(np.arccos(min_cosine))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string").alias("part"), F.col("embedding").alias("vector"))
    kind = rows.schema["vector"].dataType
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("part").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = write_table(usable.groupBy("part", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), folder, "distinct")
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast(kind.elementType), F.lit(width or 0) - F.size("vector")))
    sample = unit_vectors(distinct.select(padded.alias("vector")).limit(sample_rows).toPandas().vector)
    pivots = choose_pivots(sample, min(max_pivots, 1 + count // rows_to_a_pivot), allowed / 2)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            angles = np.arccos(np.clip(unit_vectors(frame.vector) @ pivots.T, -1, 1))
            frame["cell"], frame["visits"] = cells_to_visit(angles, allowed)
            yield frame

    placed = write_table(distinct.select("part", "node", "copies", padded.alias("vector")).mapInPandas(place, PLACED.format(kind.simpleString())), folder, "placed")
    visitors = placed.select("part", "node", "copies", "vector", F.col("cell").alias("home"), F.explode("visits").alias("cell"))
    blocks = lambda df, name: df.groupBy("part", "cell").agg((1 + F.expr(f"count(*) div {block_rows}")).alias(name))
    sizes = blocks(placed, "homes").join(blocks(visitors, "guests"), ["part", "cell"])
    one = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    keys = ["part", "cell", "home_block", "guest_block"]
    at_home = placed.drop("visits").join(sizes, ["part", "cell"]).withColumn("home_block", one("homes")).withColumn("guest_block", every("guests"))
    visiting = visitors.join(sizes, ["part", "cell"]).withColumn("guest_block", one("guests")).withColumn("home_block", every("homes"))

    def link(held: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(guests):
            return pd.DataFrame({"u": [], "v": [], "links": []}, dtype=np.int64)
        u, v = held.node.to_numpy(), guests.node.to_numpy()
        close = unit_vectors(held.vector) @ unit_vectors(guests.vector).T >= min_cosine
        # Vectors of the same cell meet from both sides and count once.
        close &= (guests.home != guests.cell).to_numpy() | (u[:, None] < v)
        pairs = np.array(spanning_links(close), np.int64).reshape(-1, 2)
        counts = [close @ guests.copies.to_numpy(), held.copies.to_numpy() @ close]
        return pd.DataFrame({
            "u": np.concatenate([u[pairs[:, 0]], u, v]), "v": np.concatenate([v[pairs[:, 1]], u, v]),
            "links": np.concatenate([np.zeros(len(pairs), np.int64), *counts])}).query("links > 0 or u != v")

    at_home, visiting = at_home.drop("homes", "guests"), visiting.drop("homes", "guests")
    at_home = at_home.toDF(*at_home.columns)  # new columns, apart from those of the visitors
    found = write_table(at_home.groupBy(*keys).cogroup(visiting.groupBy(*keys)).applyInPandas(link, LINKED), folder, "links")
    cores = placed.where("cell % 2 = 0").select("part", "cell", "node", "copies")
    totals = cores.groupBy("part", "cell").agg(F.sum("copies").alias("total"), F.min("node").alias("first"))
    in_core = cores.join(totals, ["part", "cell"]).select(F.col("node").alias("u"), F.col("first").alias("v"), (F.col("total") - F.col("copies")).alias("links"))
    links = found.union(in_core)
    counted = links.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    reached = smallest_reachable(links.select("u", "v"))
    known = distinct.join(counted, "node", "left").join(reached, "node", "left").select(
        "part", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(known, ["part", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
