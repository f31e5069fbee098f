"""Folders of uploaded .xlsx workbooks: decoded to cells, and validated to reports.

Files are decoded on the executors, one at a time, and the decoded rows are
written once.  A file that cannot be read gives an issue that names it and no
cells, so a corrupt upload never stops the job and no file is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_spark.plans.output import write_table
from assay_spark.plans.reports import build_report_workbooks
from assay_spark.plans.workbooks import run_workbook_validation
from assay_spark.sources import workbook as wb
from assay_spark.sources.workbook_files import read_workbook_folder
from assay_spark.sources.xlsx import save_files


def plain_name(path: Column | str) -> Column:
    """A file's name without its folder."""
    return F.substring_index(path, "/", -1)


def write_decoded(decoded: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """All decoded files (path, error) and the cells of those without an error."""
    decoded = write_table(decoded, out_dir, "decoded")
    files = decoded.where("sheet IS NULL").select("path", "error")
    cells = decoded.where("sheet IS NOT NULL").drop("error")
    return files, cells.join(files.where("error IS NOT NULL"), "path", "left_anti")


def decode_upload_folder(spark: SparkSession, folder: str, out_dir: str) -> dict[str, DataFrame]:
    """Cells and issues of workbooks named ``<study_id>.xlsx``.

    A corrupt file, and one whose name is no study number, gives an issue with its path.
    """
    files, cells = write_decoded(read_workbook_folder(spark, folder, alone=True), out_dir)
    study = F.regexp_extract(plain_name("path"), r"^([0-9]+)\.[^.]+$", 1).try_cast("long").alias("study_id")
    cells = cells.select(study, "sheet", "row_no", "col_no", "value").where("study_id IS NOT NULL")
    issues = files.select(
        study, F.when(F.col("error").isNotNull(), "unreadable_workbook").otherwise("unknown_study").alias("code"),
        F.lit(wb.ERROR).alias("severity"), F.concat_ws(": ", "path", "error").alias("detail"), "error",
    ).where("error IS NOT NULL OR study_id IS NULL").drop("error")
    return {"cells": write_table(cells, out_dir, "cells"), "issues": write_table(issues, out_dir, "issues")}


def validate_upload_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Verdicts of every workbook in a folder, whatever the files are called.

    Each file is a study of its own, known by its path, and its Criteria sheet is
    read as a matrix.  Writes the tables of :func:`run_workbook_validation` with
    the path as ``study_id``, ``unreadable_files`` with the reasons, and one
    report workbook per validated file under ``files``.
    """
    return validate_decoded(read_workbook_folder(spark, folder), out_dir)


def validate_decoded(decoded: DataFrame, out_dir: str) -> DataFrame:
    """The verdicts and tables of :func:`validate_upload_folder` for files already decoded."""
    files, cells = write_decoded(decoded, out_dir)
    write_table(files.where("error IS NOT NULL"), out_dir, "unreadable_files")
    cells = write_table(cells.withColumnRenamed("path", "study_id"), out_dir, "cells")
    studies = files.select(F.col("path").alias("study_id"), F.lit("workbook").alias("source"), F.lit("matrix").alias("criteria_layout"))
    out = run_workbook_validation(cells, studies, out_dir)
    books = write_table(build_report_workbooks(out, wb.discover_compounds(cells)), out_dir, "workbooks")
    # Files of one name may lie in several folders, so the path's digest tells their reports apart.
    save_files(books.withColumn("file_name", F.concat_ws(" ", F.md5("study_id"), plain_name("study_id"))), f"{out_dir}/files")
    return out["evaluation"].withColumn("study_id", plain_name("study_id")).withColumnRenamed("study_id", "file_name")
