"""LIMS archive jobs: each function takes a session and the folder holding
the Parquet tables and returns a lazy DataFrame.

These compose the operators into the reports a validation team runs over
the whole archive: current results, level summaries, criteria matrices,
verdicts, distributions and audits.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_spark.functions.checks import VERDICT_COLUMNS
from assay_spark.operators import audits, conclusions, criteria, distribution, evaluation, results, rollups, summary
from assay_spark.plans.output import write_table
from assay_spark.session import work_path
from assay_spark.sources import tables

KEYS = ["study_id", "compound", "level"]


# --- building blocks ----------------------------------------------------------


def lims_valid(spark: SparkSession, folder: str, extra: Iterable[str] = ("row_no", "compound_pos", "analyst", "sample_type", "analysis_date", "units")) -> DataFrame:
    return results.valid_measurements(tables.lims_results(spark, folder), extra)


def lims_summary(spark: SparkSession, folder: str, group_by: str | None = None) -> DataFrame:
    extra = summary.extra_key(group_by)
    return summary.level_summary(lims_valid(spark, folder, extra), extra)


def lims_report_from_summary(spark: SparkSession, folder: str, summ: DataFrame) -> DataFrame:
    limits = criteria.lims_limits_wide(tables.acceptance_limits(spark, folder))
    return evaluation.with_matrix_verdicts(criteria.join_criteria_matrix(summ, limits))


def _current(spark: SparkSession, folder: str, *cols) -> DataFrame:
    return results.current_results(tables.lims_results(spark, folder), *cols)


# --- current results and coercion ---------------------------------------------


def coerce_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Current results with their text turned into a number (ND -> null)."""
    return results.coerce_measurements(_current(spark, folder, "study_id", "result_text"))


def coerce_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Current results with the level text turned into a number (QC -> null)."""
    return results.coerce_levels(_current(spark, folder, "study_id", "level_text"))


def valid_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Current results with numeric measurement and level, one row per result."""
    return lims_valid(spark, folder).select("result_id", *results.VALID_COLUMNS)


def select_compounds(spark: SparkSession, folder: str, compounds: Iterable[str] | None = None) -> DataFrame:
    """Valid results restricted to the chosen compounds (None: all; []: none)."""
    v = results.select_compounds(lims_valid(spark, folder, ()), compounds)
    return v.select("result_id", "study_id", "compound", "level", "measurement")


def level_slice(spark: SparkSession, folder: str, level: float = 10.0) -> DataFrame:
    """Valid results at exactly one level."""
    v = results.level_slice(lims_valid(spark, folder, ()), level)
    return v.select("result_id", "study_id", "compound", "level", "measurement")


def distinct_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each study's numeric levels, ranked ascending."""
    return results.distinct_levels(tables.lims_results(spark, folder))


def data_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, valid values and valid recoveries per study, compound and level."""
    return results.data_coverage(tables.lims_results(spark, folder))


# --- summaries ----------------------------------------------------------------


def summary_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, SD, min, max, N, %RSD, recovery, Uexp and %Uexp per study, compound, level."""
    return lims_summary(spark, folder)


def summary_by_analyst(spark: SparkSession, folder: str) -> DataFrame:
    """The level summary split further by analyst (null analysts dropped)."""
    return lims_summary(spark, folder, "analyst")


def summary_by_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The level summary split further by sample matrix (null samples dropped)."""
    return lims_summary(spark, folder, "sample_type")


def summary_by_every_key(spark: SparkSession, folder: str) -> DataFrame:
    """The level summary of all results, by analyst and by sample matrix, in one table and one pass."""
    return summary.summaries_at_once(lims_valid(spark, folder, ("analyst", "sample_type")), ["analyst", "sample_type"])


def analyst_precision_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each analyst's %RSD beside the pooled one, to spot less precise replicates."""
    return summary.analyst_precision(lims_valid(spark, folder, ("analyst",)))


def level_linearity_check(spark: SparkSession, folder: str) -> DataFrame:
    """The line through each compound's mean measurements, to catch recovery that drifts with level."""
    return summary.level_linearity(lims_summary(spark, folder))


def rsd_pct(spark: SparkSession, folder: str) -> DataFrame:
    return summary.metric_columns(lims_summary(spark, folder), "rsd_pct")


def mean_recovery_pct(spark: SparkSession, folder: str) -> DataFrame:
    return summary.metric_columns(lims_summary(spark, folder), "recovery_pct")


def expanded_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    return summary.expanded_uncertainty_table(summary.summary_stats(lims_valid(spark, folder, ())))


def relative_uncertainty_pct(spark: SparkSession, folder: str) -> DataFrame:
    return summary.metric_columns(lims_summary(spark, folder), "uexp_pct")


def infinity_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The three ratios with how many were nulled for zero divisors or overflow."""
    return summary.guarded_ratios(summary.summary_stats(lims_valid(spark, folder, ())))


def uncertainty_report(spark: SparkSession, folder: str, group_by: str | None = None) -> DataFrame:
    extra = summary.extra_key(group_by)
    return summary.uncertainty_report(summary.grouped_summary(lims_valid(spark, folder, extra), group_by))


def ordered_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.ordered_summary(lims_valid(spark, folder, ("compound_pos",)))


def formatted_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.formatted_summary(lims_summary(spark, folder))


# --- criteria and verdicts ----------------------------------------------------


def resolve_criteria(spark: SparkSession, folder: str) -> DataFrame:
    """One limit per study, compound, level and criterion; the later row wins."""
    return criteria.resolve_criteria(tables.acceptance_limits(spark, folder))


def join_criteria_matrix(spark: SparkSession, folder: str) -> DataFrame:
    limits = criteria.lims_limits_wide(tables.acceptance_limits(spark, folder))
    joined = criteria.join_criteria_matrix(lims_summary(spark, folder), limits)
    return joined.select(*KEYS, *criteria.LIMIT_COLUMNS)


def join_global_criteria(spark: SparkSession, folder: str) -> DataFrame:
    joined = criteria.join_global_criteria(lims_summary(spark, folder), tables.global_limits(spark, folder))
    return joined.select(*KEYS, *criteria.GLOBAL_COLUMNS)


def _check(spark: SparkSession, folder: str, limit_col: str) -> DataFrame:
    limits = criteria.lims_limits_wide(tables.acceptance_limits(spark, folder))
    return evaluation.single_check(criteria.join_criteria_matrix(lims_summary(spark, folder), limits), limit_col)


def check_rsd(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, "rsd_max")


def check_recovery_max(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, "recovery_max")


def check_recovery_min(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, "recovery_min")


def check_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    return _check(spark, folder, "uexp_max")


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every study's level summary checked against its own criteria matrix."""
    rep = lims_report_from_summary(spark, folder, lims_summary(spark, folder))
    return rep.select(*KEYS, *evaluation.REPORT_COLUMNS)


def overall_status(spark: SparkSession, folder: str) -> DataFrame:
    rep = lims_report_from_summary(spark, folder, lims_summary(spark, folder))
    return evaluation.verdict_counts(rep)


def validation_report_global(spark: SparkSession, folder: str, group_by: str | None = None) -> DataFrame:
    """Summaries (optionally by analyst or sample) checked against the shared limits."""
    extra = summary.extra_key(group_by)
    summ = summary.grouped_summary(lims_valid(spark, folder, extra), group_by)
    joined = criteria.join_global_criteria(summ, tables.global_limits(spark, folder))
    return evaluation.global_report(joined).select(*KEYS, "group_value", *evaluation.REPORT_COLUMNS)


def criteria_without_data(spark: SparkSession, folder: str) -> DataFrame:
    resolved = criteria.resolve_criteria(tables.acceptance_limits(spark, folder))
    return criteria.criteria_without_data(resolved, summary.summary_stats(lims_valid(spark, folder, ())))


def criteria_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return criteria.criteria_conflicts(tables.acceptance_limits(spark, folder))


def misspelt_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Limits ignored only for their spelling, to uncover passes that were never checked."""
    rep = write_table(lims_report_from_summary(spark, folder, lims_summary(spark, folder)), work_path(spark, "misspelt_limits"), "report")
    return criteria.misspelt_limits(criteria.resolve_criteria(tables.acceptance_limits(spark, folder)), rep)


# --- distributions --------------------------------------------------------------


def _points(spark: SparkSession, folder: str) -> DataFrame:
    v = lims_valid(spark, folder, ("analyst", "analysis_date", "sample_type"))
    return distribution.recovery_points(v)


def recovery_points(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery of every valid single measurement (level 0 dropped)."""
    return _points(spark, folder)


def _stored_points(spark: SparkSession, folder: str) -> DataFrame:
    """Recovery points as a written table, so that later passes read only the columns they
    need and the current results are found once."""
    return write_table(_points(spark, folder), work_path(spark, "recovery_points"), "points")


def recovery_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.recovery_box_stats(_stored_points(spark, folder))


def recovery_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.recovery_outliers(_stored_points(spark, folder))


def approx_recovery_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.approx_recovery_box_stats(_stored_points(spark, folder))


def outliers_by_analyst(spark: SparkSession, folder: str) -> DataFrame:
    return distribution.outliers_by_analyst(distribution.recovery_outliers(_stored_points(spark, folder)))


def recovery_trend_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Mean recovery per analysis day, to see drift over the validation period."""
    return distribution.recovery_trend_by_date(_points(spark, folder))


def intermediate_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Precision within a day and across days, per study, compound and level."""
    return conclusions.intermediate_precision(lims_valid(spark, folder, ("analysis_date",)))


def interlab_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each lab's mean recovery against all labs with the same method, to find a biased lab."""
    return conclusions.interlab_comparison(_points(spark, folder), tables.studies(spark, folder))


def validated_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The concentration ranges in which each compound met its acceptance limits without a gap."""
    return conclusions.validated_ranges(validation_report(spark, folder))


def detection_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What each compound's method can detect and quantify, judged by its blanks."""
    return conclusions.detection_limits(results.parsed_current_results(tables.lims_results(spark, folder)))


# --- audits and rollups ---------------------------------------------------------


def unparsed_result_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unparsed_result_profile(tables.lims_results(spark, folder))


def units_mixing_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.units_mixing_audit(lims_valid(spark, folder, ("units",)))


def repeated_results_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_results_audit(tables.lims_results(spark, folder))


def corrected_results_history(spark: SparkSession, folder: str) -> DataFrame:
    return audits.corrected_results_history(tables.lims_results(spark, folder))


def compound_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.compound_pass_rates(validation_report(spark, folder))


def study_status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.study_status_rollup(validation_report(spark, folder), tables.studies(spark, folder))


def failed_check_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.failed_check_breakdown(validation_report(spark, folder))


def lab_method_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.lab_method_scorecard(study_status_rollup(spark, folder))




# --- whole jobs -------------------------------------------------------------------


def run_lims_validation(lims_results: DataFrame, acceptance_limits: DataFrame, studies: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The whole LIMS job, written as tables under ``out_dir``.

    The summary is computed once from current results and written; the
    evaluation is computed from the written summary (lineage cut there, so
    a lost executor never reruns the dedupe of all results).  Also writes
    the resolved criteria and a ``no_valid_data`` warning for every LIMS
    study without a valid row.  The very large study needs no special
    path: every aggregate combines partial results map-side.
    """
    summ = write_table(summary.level_summary(results.valid_measurements(lims_results, ())), out_dir, "summary")
    resolved = write_table(criteria.resolve_criteria(acceptance_limits), out_dir, "resolved_criteria")
    limits = criteria.matrix_limits_wide(
        resolved.withColumn("limit_id", F.lit(0)), ["row_no", "limit_id"]
    )
    rep = evaluation.with_matrix_verdicts(criteria.join_criteria_matrix(summ, limits))
    rep = write_table(rep.select(*KEYS, *evaluation.REPORT_COLUMNS), out_dir, "evaluation")
    lims_studies = studies.where(F.col("source") == "lims").select("study_id")
    issues = (
        lims_studies.join(summ.select("study_id").distinct(), "study_id", "left_anti")
        .select(
            "study_id",
            F.lit("no_valid_data").alias("code"),
            F.lit("warning").alias("severity"),
            F.lit("no current result has a numeric measurement and level").alias("detail"),
        )
    )
    issues = write_table(issues, out_dir, "issues")
    return {"summary": summ, "evaluation": rep, "resolved_criteria": resolved, "issues": issues}


def validate_lims_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Whole LIMS job; returns summary metrics and verdicts per study, compound, level."""
    out = run_lims_validation(
        tables.lims_results(spark, folder), tables.acceptance_limits(spark, folder),
        tables.studies(spark, folder), work_path(spark, "lims_validation"),
    )
    return out["summary"].join(out["evaluation"], KEYS).select(
        *KEYS, *summary.SUMMARY_COLUMNS, *evaluation.REPORT_COLUMNS
    )


def run_lims_validation_global(lims_results: DataFrame, global_limits: DataFrame, out_dir: str, group_by: str | None = None) -> dict[str, DataFrame]:
    """LIMS summaries (optionally split by analyst or sample) against the shared limits."""
    extra = summary.extra_key(group_by)
    summ = write_table(
        summary.grouped_summary(results.valid_measurements(lims_results, extra), group_by), out_dir, "summary"
    )
    joined = criteria.join_global_criteria(summ, global_limits)
    rep = evaluation.global_report(joined).select(*KEYS, "group_value", *evaluation.REPORT_COLUMNS)
    return {"summary": summ, "evaluation": write_table(rep, out_dir, "evaluation")}


def validate_lims_studies_global(spark: SparkSession, folder: str, group_by: str | None = None) -> DataFrame:
    out = run_lims_validation_global(
        tables.lims_results(spark, folder), tables.global_limits(spark, folder),
        work_path(spark, "lims_validation_global"), group_by,
    )
    keys = [*KEYS, "group_value"]
    s = out["summary"].select(*keys, "mean", "sd", "n", "rsd_pct", "recovery_pct", "uexp_pct")
    return _join_null_safe(s, out["evaluation"], keys)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys that may be null (group_value is null without grouping)."""
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    others = [c for c in right.columns if c not in keys]
    return l.join(r, cond, "inner").select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in others])
