"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_spark.plans.output import write_table
from assay_spark.session import work_path


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    """Each row (u, v) with ``low``, the smallest of u and all its v.  The minimum is
    pre-aggregated and joined back, so a node with very many edges stays split."""
    low = pairs.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("of"), F.least("u", "low").alias("low"))
    return pairs.join(low, pairs.u == low.of).select("u", "v", "low")


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that an edge links to another one.

    ``edges`` holds long columns u and v in any direction, repeats and loops
    allowed; ``component`` is the smallest node reachable.  Large-star and
    small-star steps alternate until nothing changes, in about log(n) rounds.
    Each round is written to the shared work folder, which cuts the lineage.
    """
    folder = work_path(edges.sparkSession, "components")
    edges = write_table(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), folder, "0")
    seen, step = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen, step = state, step + 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _lowest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = _lowest_neighbour(large.where("u <> v").distinct())
        edges = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).where("u <> v").distinct()
        edges = write_table(edges, folder, str(step))
