"""Verdicts: each summary row checked against its limits, plus an overall status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_spark.functions.checks import (
    CHECKS,
    FAIL,
    NA,
    PASS,
    VERDICT_COLUMNS,
    count_verdicts,
    overall_status,
    verdict,
    verdict_with_presence,
)
from assay_spark.operators.criteria import _present

KEYS = ["study_id", "compound", "level"]
REPORT_COLUMNS = [*VERDICT_COLUMNS, "overall_status"]


def check_for(criterion_limit: str) -> tuple[str, str, str, bool]:
    for crit, metric, lim, out, lower in CHECKS:
        if lim == criterion_limit:
            return crit, metric, out, lower
    raise KeyError(criterion_limit)


def single_check(joined: DataFrame, limit_col: str) -> DataFrame:
    """One verdict column with its metric and limit (matrix rule)."""
    _, metric, _, lower = check_for(limit_col)
    return joined.select(
        *KEYS,
        F.col(metric).alias("metric"),
        F.col(limit_col).alias("limit"),
        verdict(metric, limit_col, lower).alias("verdict"),
    )


def with_matrix_verdicts(joined: DataFrame) -> DataFrame:
    """Add the four verdicts (matrix rule) and the overall status."""
    out = joined
    for _, metric, lim, col, lower in CHECKS:
        out = out.withColumn(col, verdict(metric, lim, lower))
    return out.withColumn("overall_status", overall_status(*VERDICT_COLUMNS))


def with_global_verdicts(joined: DataFrame) -> DataFrame:
    """Add the four verdicts (global rule: absent N/A, present but blank FAIL)."""
    out = joined
    for _, metric, lim, col, lower in CHECKS:
        out = out.withColumn(col, verdict_with_presence(metric, lim, _present(lim), lower))
    return out.withColumn("overall_status", overall_status(*VERDICT_COLUMNS))


def verdict_counts(report: DataFrame) -> DataFrame:
    return report.select(
        *KEYS,
        count_verdicts(PASS).alias("n_pass"),
        count_verdicts(FAIL).alias("n_fail"),
        count_verdicts(NA).alias("n_na"),
        "overall_status",
    )


def global_report(joined: DataFrame) -> DataFrame:
    """Global-limit evaluation; no rows at all when no known criterion is present."""
    any_present = F.col("rsd_present") | F.col("recovery_max_present") | F.col("recovery_min_present") | F.col("uexp_max_present")
    return with_global_verdicts(joined).where(any_present)
