"""Acceptance criteria: preparation, last-row-wins resolution and joins.

A criteria matrix gives limits per (compound, level, criterion).  When a key
repeats, the later row wins -- including a winning text such as ``tbd``,
which erases an earlier numeric limit; blank cells never override.
Resolution is an aggregate (``max_by`` on the row order), so repeated keys
are collapsed map-side instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay_spark.functions.checks import CHECKS, FAIL, KNOWN_CRITERIA, PASS, verdict
from assay_spark.functions.text import WHITE_SPACE_CHARS, number, trim_ws

KEYS = ["study_id", "compound", "level"]
LIMIT_COLUMNS = [c[2] for c in CHECKS]


def prepare_lims_limits(acceptance_limits: DataFrame) -> DataFrame:
    """Trim criterion and compound, coerce level and limit; drop rows that can
    never take part (no level, no criterion, blank limit cell)."""
    return acceptance_limits.where(
        F.col("limit_text").isNotNull() & F.col("criterion").isNotNull()
    ).select(
        "study_id",
        trim_ws("compound").alias("compound"),
        number("level_text").alias("level"),
        trim_ws("criterion").alias("criterion"),
        number("limit_text").alias("limit_value"),
        "row_no",
        "limit_id",
    ).where(F.col("level").isNotNull())


def resolve_limits(prepared: DataFrame, order: list[str]) -> DataFrame:
    """One limit per (study_id, compound, level, criterion); the greatest
    ``order`` (a list of columns compared left to right) wins."""
    return (
        prepared.groupBy(*KEYS, "criterion")
        .agg(F.max_by(F.struct("limit_value", "row_no"), F.struct(*order)).alias("_w"))
        .select(*KEYS, "criterion", "_w.limit_value", "_w.row_no")
    )


def resolve_criteria(acceptance_limits: DataFrame) -> DataFrame:
    """LIMS criteria resolved: the greatest row_no wins, ties by greatest limit_id."""
    return resolve_limits(prepare_lims_limits(acceptance_limits), ["row_no", "limit_id"])


def _winning_limit(criterion: str, order: Column) -> Column:
    # max_by skips rows whose ordering is null, so only rows of this criterion
    # compete; the winner's limit may itself be null (an erasing text).
    return F.max_by("limit_value", F.when(F.col("criterion") == criterion, order))


def matrix_limits_wide(prepared: DataFrame, order: list[str]) -> DataFrame:
    """The four known limits per (study_id, compound, level), in one aggregate."""
    o = F.struct(*order)
    return prepared.where(F.col("criterion").isin(KNOWN_CRITERIA)).groupBy(*KEYS).agg(
        *[_winning_limit(crit, o).alias(lim) for crit, _, lim, _, _ in CHECKS]
    )


def lims_limits_wide(acceptance_limits: DataFrame) -> DataFrame:
    return matrix_limits_wide(prepare_lims_limits(acceptance_limits), ["row_no", "limit_id"])


def join_criteria_matrix(summary: DataFrame, limits_wide: DataFrame) -> DataFrame:
    """Attach each summary row's four limits by exact study, compound and level.

    A left join: summary rows without limits keep null limits.  Both sides
    are aggregates keyed by (study_id, compound, level), so Spark joins
    them on their existing hash partitioning; adaptive execution turns it
    into a broadcast join when the limit side turns out small.
    """
    return summary.join(limits_wide, KEYS, "left")


def reduce_global_limits(prepared: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key (or over the whole table): each known criterion's limit and a
    presence flag.  ``prepared`` holds trimmed ``criterion``, ``row_no`` and
    ``limit_value``; the greatest row_no wins per name."""
    aggs = []
    for crit, _, lim, _, _ in CHECKS:
        aggs.append(_winning_limit(crit, F.col("row_no")).alias(lim))
        aggs.append(F.max((F.col("criterion") == crit).cast("int")).alias(f"_{lim}_n"))
    keys = keys or []
    row = prepared.groupBy(*keys).agg(*aggs)
    return row.select(
        *keys,
        *[
            c
            for _, _, lim, _, _ in CHECKS
            for c in (F.col(lim), F.coalesce(F.col(f"_{lim}_n") == 1, F.lit(False)).alias(_present(lim)))
        ],
    )


def global_limits_row(global_limits: DataFrame) -> DataFrame:
    """Shared limits reduced to one row: per known criterion its limit and a
    presence flag; the greatest row_no wins among trimmed names."""
    g = global_limits.where(F.col("criterion").isNotNull()).select(
        trim_ws("criterion").alias("criterion"),
        "row_no",
        number("limit_text").alias("limit_value"),
    )
    return reduce_global_limits(g)


def _present(limit_col: str) -> str:
    return {"rsd_max": "rsd_present"}.get(limit_col, f"{limit_col}_present")


GLOBAL_COLUMNS = [c for _, _, lim, _, _ in CHECKS for c in (lim, _present(lim))]


def join_global_criteria(summary: DataFrame, global_limits: DataFrame) -> DataFrame:
    """Attach the shared limits to every summary row.

    The limits collapse to exactly one row, which Spark evaluates once as an
    uncorrelated scalar subquery and inlines into the projection -- no join
    and no shuffle of the summary.
    """
    packed = global_limits_row(global_limits).select(F.struct(*GLOBAL_COLUMNS).alias("g")).scalar()
    return summary.select("*", *[packed.getField(c).alias(c) for c in GLOBAL_COLUMNS])


def criteria_conflicts(acceptance_limits: DataFrame) -> DataFrame:
    """Criteria keys given more than once, with the number of distinct limits
    (null counted as one value), the row range and the winning limit."""
    p = prepare_lims_limits(acceptance_limits)
    return (
        p.groupBy(*KEYS, "criterion")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (
                F.count_distinct("limit_value")
                + F.max(F.col("limit_value").isNull().cast("int"))
            ).alias("n_distinct_limits"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            F.max_by("limit_value", F.struct("row_no", "limit_id")).alias("winning_limit"),
        )
        .where(F.col("n_rows") >= 2)
        .select(*KEYS, "criterion", "n_rows", F.col("n_distinct_limits").cast("bigint").alias("n_distinct_limits"),
                "first_row_no", "last_row_no", "winning_limit")
    )


def criteria_without_data(resolved: DataFrame, summary: DataFrame) -> DataFrame:
    """Resolved known limits whose (study, compound, level) has no summary row.

    Anti joins against the summary keys; the reason tells whether the
    compound is unknown to the study at every level or only at that level.
    """
    known = resolved.where(F.col("criterion").isin(KNOWN_CRITERIA))
    keys = summary.select(*KEYS)
    unmatched = known.join(keys, KEYS, "left_anti")
    compounds = summary.select("study_id", "compound").distinct().withColumn("_has", F.lit(True))
    return unmatched.join(compounds, ["study_id", "compound"], "left").select(
        *KEYS,
        "criterion",
        "limit_value",
        F.when(F.col("_has"), "level_not_in_results").otherwise("compound_not_in_results").alias("reason"),
    )


def loose_name(name: Column | str) -> Column:
    """A name in lower case without any white space; names alike in this form differ in spelling only."""
    return F.lower(F.translate(name, WHITE_SPACE_CHARS, ""))


def misspelt_limits(resolved: DataFrame, report: DataFrame) -> DataFrame:
    """Limits that apply to nothing but for their spelling, and the verdict each would give.

    ``report`` holds every summary row with its metrics and ``overall_status``.  A limit's
    compound is taken as it stands if it has a summary row at the limit's level, else as the
    one compound alike that has.  A limit given under the intended spelling stands, even an
    erased one.  Nothing is applied, as ``Co`` and ``CO`` may be two compounds.
    """
    known = F.coalesce(*(F.when(loose_name("criterion") == loose_name(F.lit(c)), F.lit(c)) for c in KNOWN_CRITERIA))
    limits = resolved.where("limit_value IS NOT NULL").select(*KEYS, "criterion", "limit_value", known.alias("intended_criterion"), loose_name("compound").alias("loose"))
    limits = limits.where("intended_criterion IS NOT NULL")
    measured = report.select(*KEYS, loose_name("compound").alias("loose"))
    alike = measured.groupBy("study_id", "level", "loose").agg(F.count("*").alias("n_alike"), F.min("compound").alias("only"))
    named = limits.join(alike, ["study_id", "level", "loose"]).join(measured.select(*KEYS, F.lit(True).alias("exact")), KEYS, "left")
    intended = F.when(F.col("exact"), F.col("compound")).when(F.col("n_alike") == 1, F.col("only"))
    named = named.withColumn("intended_compound", intended).where(
        F.col("intended_compound").isNotNull() & ((F.col("intended_compound") != F.col("compound")) | (F.col("intended_criterion") != F.col("criterion"))))
    as_intended = ["study_id", "intended_compound", "level", "intended_criterion"]
    standing = resolved.select("study_id", F.col("compound").alias("intended_compound"), "level", F.col("criterion").alias("intended_criterion"))
    judged = report.select("study_id", F.col("compound").alias("intended_compound"), "level", F.col("overall_status").alias("current_status"), *dict.fromkeys(c[1] for c in CHECKS))
    rows = named.join(standing, as_intended, "left_anti").join(judged, as_intended[:3])
    of_criterion = lambda value: F.coalesce(*(F.when(F.col("intended_criterion") == c[0], value(c)) for c in CHECKS))
    found = of_criterion(lambda c: verdict(c[1], "limit_value", c[4]))
    return rows.select(
        *KEYS, "criterion", "limit_value", "intended_compound", "intended_criterion", of_criterion(lambda c: F.col(c[1])).alias("metric"),
        found.alias("verdict"), "current_status", ((found == FAIL) & (F.col("current_status") == PASS)).alias("hidden_failure"))
