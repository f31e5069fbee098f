"""Archive-wide rollups of validation reports and ingest issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_spark.functions.checks import FAIL, NA, PASS, VERDICT_COLUMNS


def compound_pass_rates(report: DataFrame) -> DataFrame:
    """How often each compound's level evaluations pass, fail or are all N/A."""
    all_na = None
    for c in VERDICT_COLUMNS:
        cond = F.col(c) == NA
        all_na = cond if all_na is None else all_na & cond
    return report.groupBy("compound").agg(
        F.count_distinct("study_id").alias("n_studies"),
        F.count(F.lit(1)).alias("n_evaluated"),
        F.count(F.when(F.col("overall_status") == PASS, 1)).alias("n_pass"),
        F.count(F.when(F.col("overall_status") == FAIL, 1)).alias("n_fail"),
        F.count(F.when(all_na, 1)).alias("n_all_na"),
    ).withColumn("pass_share", F.col("n_pass") / F.col("n_evaluated"))


def study_status_rollup(report: DataFrame, studies: DataFrame) -> DataFrame:
    """One verdict per study with its lab and method: FAIL if any row fails."""
    per = report.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("overall_status") == FAIL, 1)).alias("n_fail"),
    )
    return per.join(studies.select("study_id", "lab_code", "method_code"), "study_id", "left").select(
        "study_id", "lab_code", "method_code", "n_rows", "n_fail",
        F.when(F.col("n_fail") > 0, FAIL).otherwise(PASS).alias("study_status"),
    )


def failed_check_breakdown(report: DataFrame) -> DataFrame:
    """Per study and check, how many rows pass, fail or have no limit.

    The four verdict columns are unpivoted to rows after a per-study
    aggregate, so the unpivot touches one row per study, not per report row.
    """
    aggs = []
    for c in VERDICT_COLUMNS:
        for v, name in ((PASS, "n_pass"), (FAIL, "n_fail"), (NA, "n_na")):
            aggs.append(F.count(F.when(F.col(c) == v, 1)).alias(f"{c}__{name}"))
    per = report.groupBy("study_id").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("check_name"),
                    F.col(f"{c}__n_pass").alias("n_pass"),
                    F.col(f"{c}__n_fail").alias("n_fail"),
                    F.col(f"{c}__n_na").alias("n_na"),
                )
                for c in VERDICT_COLUMNS
            ]
        )
    )
    return per.select("study_id", rows.alias("_r")).select("study_id", "_r.*")


def lab_method_scorecard(rollup: DataFrame) -> DataFrame:
    """Studies, failed studies and failing rows per lab and method."""
    return rollup.groupBy("lab_code", "method_code").agg(
        F.count(F.lit(1)).alias("n_studies"),
        F.count(F.when(F.col("study_status") == FAIL, 1)).alias("n_failed_studies"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_fail").cast("bigint").alias("n_fail"),
    ).withColumn("fail_share", F.col("n_fail") / F.col("n_rows"))


def issue_code_counts(issues: DataFrame, studies: DataFrame) -> DataFrame:
    """Studies per issue code, and their share of all workbook studies."""
    n_workbooks = studies.where(F.col("source") == "workbook").agg(F.count(F.lit(1)).alias("n")).scalar()
    return issues.groupBy("code").agg(
        F.first("severity").alias("severity"),
        F.count_distinct("study_id").alias("n_studies"),
    ).withColumn("share", F.col("n_studies") / n_workbooks)
