"""Jobs over the whole archive: every lab's validated scope, and what changed in workbooks uploaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_spark.operators import evaluation, history, summary
from assay_spark.plans import lims
from assay_spark.plans.output import write_table
from assay_spark.plans.workbooks import KEYS, run_workbook_validation, run_workbook_validation_global, workbook_valid
from assay_spark.session import work_path
from assay_spark.sources import tables


def workbook_report(cells: DataFrame, studies: DataFrame, out_dir: str) -> DataFrame:
    """Verdicts on the workbooks of both criteria layouts.  Unusable workbooks are
    named in the ``issues`` table under ``out_dir``."""
    matrix = run_workbook_validation(cells, studies, out_dir)
    shared = run_workbook_validation_global(cells, studies, f"{out_dir}/global")
    verdicts = [*KEYS, *evaluation.REPORT_COLUMNS]
    return matrix["evaluation"].select(*verdicts).unionByName(shared["evaluation"].select(*verdicts))


def lab_method_scope(spark: SparkSession, folder: str) -> DataFrame:
    """The concentration ranges each lab has currently validated per method and compound, from
    LIMS and workbook studies alike; written as table ``scope`` beside the issues found."""
    studies, out_dir = tables.studies(spark, folder), work_path(spark, "lab_method_scope")
    report = lims.validation_report(spark, folder).unionByName(workbook_report(tables.sheet_cells(spark, folder), studies, out_dir))
    return write_table(history.method_scope(write_table(report, out_dir, "report"), studies), out_dir, "scope")


def reupload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Results and verdicts of every workbook uploaded again, beside those of the upload it replaces.

    Only these workbooks are read and validated."""
    studies, out_dir = tables.studies(spark, folder), work_path(spark, "reupload_changes")
    pairs = write_table(history.replaced_uploads(studies), out_dir, "pairs")
    involved = pairs.select(F.explode(F.array("study_id", "previous_study_id")).alias("study_id")).distinct()
    only = lambda df: df.join(involved, "study_id", "left_semi")
    cells = write_table(only(tables.sheet_cells(spark, folder)), out_dir, "cells")
    status = workbook_report(cells, only(studies), out_dir).select(*KEYS, F.col("overall_status").alias("status"))
    every = summary.level_summary(workbook_valid(cells)).select(*KEYS, "n", "recovery_pct")
    return history.compare_uploads(pairs, every.join(status, KEYS, "left"))
