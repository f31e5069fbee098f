"""Incremental maintenance of study reports.

A study's report rows depend only on that study's current results, so recomputing the
studies that received rows and keeping the others is exact.  Every new version is
written under its own batch folder, see :mod:`assay_spark.streaming.store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_spark.operators import criteria, evaluation, results, summary
from assay_spark.streaming import store

KEYS = ["study_id", "compound", "level"]


def study_reports(lims_results: DataFrame, acceptance_limits: DataFrame, only_studies: DataFrame | None = None) -> DataFrame:
    """Validation report rows, optionally for a subset of studies only.

    The study filter is a semi join applied before the dedupe, so only the
    chosen studies' results are shuffled.
    """
    rows = lims_results if only_studies is None else lims_results.join(only_studies, "study_id", "left_semi")
    summ = summary.level_summary(results.valid_measurements(rows, ()))
    limits = acceptance_limits if only_studies is None else acceptance_limits.join(only_studies, "study_id", "left_semi")
    rep = evaluation.with_matrix_verdicts(criteria.join_criteria_matrix(summ, criteria.lims_limits_wide(limits)))
    return rep.select(*KEYS, *evaluation.REPORT_COLUMNS)


def studies_loaded_since(lims_results: DataFrame, since) -> DataFrame:
    """Studies that received at least one row at or after ``since``."""
    return lims_results.where(F.col("loaded_at") >= F.lit(since)).select("study_id").distinct()


def refresh_study_reports(spark: SparkSession, report_dir: str, lims_results: DataFrame, acceptance_limits: DataFrame, since, version: int) -> DataFrame:
    """Replace the report rows of every study that received rows since ``since``.

    Studies without new rows keep their stored rows untouched; a
    (compound, level) that vanished after a correction leaves no row.
    """
    changed = studies_loaded_since(lims_results, since).persist()
    fresh = study_reports(lims_results, acceptance_limits, changed)
    previous = store.read_latest(spark, report_dir, before=version)
    table = fresh if previous is None else previous.join(changed, "study_id", "left_anti").unionByName(fresh)
    store.write_batch(table, report_dir, version)
    changed.unpersist()
    return store.read_latest(spark, report_dir)
