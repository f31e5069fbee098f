"""LIMS results: current versions, coercion and the valid long measurements.

A LIMS export is long already: one row per sample row and compound.  Rows
are re-sent (exact copies) and corrected later (same ``result_id``, newer
``loaded_at``), so every analysis starts from the *current* version of each
result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay_spark.functions.metrics import ratio_pct
from assay_spark.functions.text import number, trim_ws, with_numbers


def _named(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def current_results(lims: DataFrame, *columns: str | Column, within: Iterable[str] = ()) -> DataFrame:
    """One row per ``result_id``: the version with the greatest ``loaded_at``.

    Implemented as an aggregate (``max_by`` over a struct of the requested
    columns) rather than a window, so partial aggregation collapses exact
    re-sends map-side before the shuffle: a result re-sent millions of times
    never lands in one task.  Rows equal in ``result_id`` and ``loaded_at``
    are identical, so the winner is deterministic.  Only the requested
    columns (or expressions, aliased) enter the shuffle; pass exactly what
    the caller needs, since Catalyst does not prune inside the struct.

    ``within`` names columns that follow from ``result_id`` alone.  Rows that are
    partitioned by them already are not shuffled again.
    """
    within = list(within)
    cols = [_named(c) for c in columns] or [F.col(c) for c in lims.columns if c not in ("result_id", *within)]
    return (
        lims.groupBy(*within, "result_id")
        .agg(F.max_by(F.struct(*cols), "loaded_at").alias("_current"))
        .select(*within, "result_id", "_current.*")
    )


def coerce_measurements(current: DataFrame) -> DataFrame:
    """``measurement`` = number(result_text); text such as ND becomes null, never zero."""
    return current.select("result_id", "study_id", "result_text", number("result_text").alias("measurement"))


def coerce_levels(current: DataFrame) -> DataFrame:
    """``level`` = number(level_text); QC, CCV, blank ... become null."""
    return current.select("result_id", "study_id", "level_text", number("level_text").alias("level"))


VALID_COLUMNS = [
    "study_id", "row_no", "compound", "compound_pos", "level", "measurement",
    "analyst", "sample_type", "analysis_date", "units",
]


def _parsed(lims: DataFrame, extra: list[str]) -> DataFrame:
    """Every row with trimmed compound and parsed level and measurement."""
    trimmed = lims.select(
        "result_id", "loaded_at", "study_id", trim_ws("compound").alias("compound"), "level_text", "result_text", *extra
    )
    return with_numbers(
        trimmed, {"level": "level_text", "measurement": "result_text"},
        ["result_id", "loaded_at", "study_id", "compound", *extra],
    )


def parsed_current_results(lims: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Current results with trimmed compound and parsed level and measurement.

    Parsing happens in a projection below the dedupe aggregate: it runs once
    per row inside whole-stage codegen, and doubles rather than texts are
    shuffled.
    """
    extra = list(extra)
    return current_results(_parsed(lims, extra), "study_id", "compound", "level", "measurement", *extra)


def valid_measurements(lims: DataFrame, extra: Iterable[str] = ("row_no", "compound_pos", "analyst", "sample_type", "analysis_date", "units")) -> DataFrame:
    """Current results whose measurement and level are both numeric.

    Rows drop per compound: a sample keeps its other compounds when one is
    missing.  Negative and zero values stay.
    """
    return parsed_current_results(lims, extra).where(
        F.col("measurement").isNotNull() & F.col("level").isNotNull()
    )


def valid_among_current(current: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """:func:`valid_measurements` of rows that hold each result once already, without a shuffle."""
    return _parsed(current, list(extra)).where("measurement IS NOT NULL AND level IS NOT NULL")


def select_compounds(valid: DataFrame, compounds: Iterable[str] | None = None) -> DataFrame:
    """Keep the listed compounds (trimmed, case-sensitive); None keeps all, [] keeps none."""
    if compounds is None:
        return valid
    names = sorted({trim_name(c) for c in compounds})
    if not names:
        return valid.limit(0)
    return valid.where(F.col("compound").isin(names))


def trim_name(name: str) -> str:
    """Python-side twin of :func:`trim_ws` for names passed as arguments."""
    from assay_spark.functions.text import WHITE_SPACE_CHARS

    return name.strip(WHITE_SPACE_CHARS)


def level_slice(valid: DataFrame, level: float = 10.0) -> DataFrame:
    """Rows at exactly one numeric level (10, '10.0' and '1.0e+01' are all 10.0)."""
    return valid.where(F.col("level") == F.lit(float(level)))


def distinct_levels(lims: DataFrame) -> DataFrame:
    """Each study's distinct numeric levels, valid measurement or not, ranked ascending."""
    from pyspark.sql import Window

    levels = (
        current_results(lims.select("result_id", "loaded_at", "study_id", number("level_text").alias("level")), "study_id", "level")
        .where(F.col("level").isNotNull())
        .select("study_id", "level")
        .distinct()
    )
    w = Window.partitionBy("study_id").orderBy("level")
    return levels.select("study_id", "level", F.row_number().over(w).cast("int").alias("level_rank"))


def data_coverage(lims: DataFrame) -> DataFrame:
    """Rows, valid measurements and valid recoveries per study, compound and level."""
    cur = parsed_current_results(lims).where(F.col("level").isNotNull())
    return cur.groupBy("study_id", "compound", "level").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("measurement").alias("n_valid"),
        F.count(ratio_pct("measurement", "level")).alias("n_recoveries"),
    )
