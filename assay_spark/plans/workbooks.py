"""Workbook archive jobs: each function takes a session and the folder holding
the Parquet tables (``studies`` and the decoded ``sheet_cells``).

A workbook study is validated from its own sheets only: measurements from
``Validation data``, limits from its ``Criteria`` sheet (matrix or global
layout), project properties from ``Info``.  Unusable studies are reported
in the issues table and left out of every result, so one bad upload never
stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_spark.operators import criteria, evaluation, rollups, summary
from assay_spark.plans.output import write_table
from assay_spark.plans.reports import build_report_workbooks
from assay_spark.session import work_path
from assay_spark.sources import tables
from assay_spark.sources import workbook as wb
from assay_spark.sources.workbook import CRITERIA_SHEET
from assay_spark.sources.xlsx import save_files

KEYS = ["study_id", "compound", "level"]


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return tables.sheet_cells(spark, folder)


def _studies(spark: SparkSession, folder: str) -> DataFrame:
    return tables.studies(spark, folder)


# --- sheet readers ------------------------------------------------------------


def ingest_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Every measurement-sheet body cell tagged with its header, rows padded."""
    return wb.ingest_measurements(_cells(spark, folder), _studies(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return wb.normalize_headers(_cells(spark, folder))


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    return wb.missing_columns(_cells(spark, folder))


def discover_compounds(spark: SparkSession, folder: str) -> DataFrame:
    return wb.discover_compounds(_cells(spark, folder))


def unpivot_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return wb.unpivot_measurements(_cells(spark, folder))


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    return wb.drop_blank_rows(_cells(spark, folder))


def project_info(spark: SparkSession, folder: str) -> DataFrame:
    return wb.project_info(_cells(spark, folder))


def applied_criteria(spark: SparkSession, folder: str) -> DataFrame:
    return wb.applied_criteria(_cells(spark, folder))


def unpivot_criteria(spark: SparkSession, folder: str) -> DataFrame:
    return wb.unpivot_criteria(wb.applied_criteria(_cells(spark, folder)))


def ingest_criteria_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return wb.ingest_criteria_matrix(_cells(spark, folder), _studies(spark, folder))


def ingest_global_criteria(spark: SparkSession, folder: str) -> DataFrame:
    return wb.ingest_global_criteria(_cells(spark, folder), _studies(spark, folder))


def ingest_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine table of unusable workbooks and missing optional sheets; returns it as written."""
    return write_table(wb.ingest_issues(_cells(spark, folder), _studies(spark, folder)), work_path(spark, "ingest_issues"), "issues")


def issue_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    studies = _studies(spark, folder)
    return rollups.issue_code_counts(wb.ingest_issues(_cells(spark, folder), studies), studies)


# --- summaries and evaluation -----------------------------------------------------


def workbook_valid(cells: DataFrame) -> DataFrame:
    """Valid long measurements of every analysable workbook study."""
    return wb.valid_workbook_measurements(wb.unpivot_measurements(cells))


def matrix_report(summ: DataFrame, cells: DataFrame, studies: DataFrame) -> DataFrame:
    """Evaluation of matrix-layout study summaries against each study's own limits."""
    limits = criteria.matrix_limits_wide(wb.matrix_limits_long(cells, studies), ["row_no", "col_no"])
    rep = evaluation.with_matrix_verdicts(criteria.join_criteria_matrix(summ, limits))
    return rep.select(*KEYS, *evaluation.REPORT_COLUMNS)


def workbook_global_limits(cells: DataFrame, studies: DataFrame) -> DataFrame:
    """Per global-layout study with a Criteria sheet: its four limits and presence flags."""
    rows = wb.global_criteria_rows(cells, studies).select(
        "study_id", "criterion", "row_no", F.col("limit_text")
    )
    from assay_spark.functions.text import number

    reduced = criteria.reduce_global_limits(
        rows.select("study_id", "criterion", "row_no", number("limit_text").alias("limit_value")), ["study_id"]
    )
    with_sheet = (
        wb.sheet(cells, CRITERIA_SHEET).select("study_id").distinct()
        .join(wb.global_layout_studies(studies), "study_id", "left_semi")
    )
    filled = [
        F.coalesce(F.col(c), F.lit(False)).alias(c) if c.endswith("_present") else F.col(c)
        for c in criteria.GLOBAL_COLUMNS
    ]
    return with_sheet.join(reduced, "study_id", "left").select("study_id", *filled)


def combined_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Archive-wide level summary: LIMS studies and workbook studies appended."""
    from assay_spark.plans.lims import lims_summary

    lims_part = lims_summary(spark, folder).withColumn("source", F.lit("lims"))
    uploaded = _studies(spark, folder).where("source = 'workbook'").select("study_id")
    wb_part = summary.level_summary(workbook_valid(_cells(spark, folder).join(uploaded, "study_id", "left_semi"))).withColumn("source", F.lit("workbook"))
    cols = ["study_id", "source", *KEYS[1:], *summary.SUMMARY_COLUMNS]
    return lims_part.select(*cols).unionByName(wb_part.select(*cols))


def run_workbook_validation(cells: DataFrame, studies: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The whole matrix-layout workbook job, written as tables under ``out_dir``.

    Headers are validated first (the issues table); studies with an error
    never reach the analysis.  Writes ``issues``, ``measurements``, ``summary``,
    ``applied_criteria``, ``evaluation`` and ``project_info`` and returns
    them as read back from storage.
    """
    issues = write_table(wb.ingest_issues(cells, studies), out_dir, "issues")
    good = wb.matrix_layout_studies(studies).join(wb.error_studies(issues), "study_id", "left_anti")
    rows = write_table(wb.unpivot_measurements(cells).join(good, "study_id", "left_semi"), out_dir, "measurements")
    summ = write_table(summary.level_summary(wb.valid_workbook_measurements(rows)), out_dir, "summary")
    validated = summ.select("study_id").distinct()
    applied = write_table(wb.applied_criteria(cells).join(validated, "study_id", "left_semi"), out_dir, "applied_criteria")
    rep = write_table(matrix_report(summ, cells, studies), out_dir, "evaluation")
    info = write_table(wb.project_info(cells).join(validated, "study_id", "left_semi"), out_dir, "project_info")
    return {"issues": issues, "summary": summ, "applied_criteria": applied, "evaluation": rep, "project_info": info}


def validate_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Decode-free whole job on the workbook archive; returns the evaluation table."""
    out = run_workbook_validation(_cells(spark, folder), _studies(spark, folder), work_path(spark, "workbook_validation"))
    return out["evaluation"]


def run_workbook_validation_global(cells: DataFrame, studies: DataFrame, out_dir: str, group_by: str | None = None) -> dict[str, DataFrame]:
    """The global-layout workbook job: issues, summary (extra key kept), evaluation."""
    issues = write_table(wb.ingest_issues(cells, studies), out_dir, "issues")
    good = wb.global_layout_studies(studies).join(wb.error_studies(issues), "study_id", "left_anti")
    valid = workbook_valid(cells).join(good, "study_id", "left_semi")
    summ = write_table(summary.grouped_summary(valid, group_by), out_dir, "summary")
    joined = summ.join(workbook_global_limits(cells, studies), "study_id")
    rep = evaluation.with_global_verdicts(joined).select(*KEYS, "group_value", *evaluation.REPORT_COLUMNS)
    rep = write_table(rep, out_dir, "evaluation")
    return {"issues": issues, "summary": summ, "evaluation": rep}


def validate_workbook_folder_global(spark: SparkSession, folder: str, group_by: str | None = None) -> DataFrame:
    out = run_workbook_validation_global(
        _cells(spark, folder), _studies(spark, folder), work_path(spark, "workbook_validation_global"), group_by
    )
    return out["evaluation"]


# --- reports --------------------------------------------------------------------


def report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Write info, summary, applied criteria and evaluation of validated studies;
    return how many rows each study has in each dataset."""
    out = run_workbook_validation(_cells(spark, folder), _studies(spark, folder), work_path(spark, "report_bundle"))
    parts = []
    for name in ("project_info", "summary", "applied_criteria", "evaluation"):
        parts.append(
            out[name].groupBy("study_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
                "study_id", F.lit(name).alias("table_name"), "n_rows"
            )
        )
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def report_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """One .xlsx report per validated workbook study: written to shared storage as
    ``<study_id>.xlsx`` and returned with its sheet names and bytes."""
    cells, out_dir = _cells(spark, folder), work_path(spark, "report_workbooks")
    out = run_workbook_validation(cells, _studies(spark, folder), out_dir)
    books = write_table(build_report_workbooks(out, wb.discover_compounds(cells)), out_dir, "workbooks")
    save_files(books.withColumn("file_name", F.format_string("%d.xlsx", "study_id")), f"{out_dir}/files")
    return books
