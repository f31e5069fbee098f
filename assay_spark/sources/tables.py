"""Readers for the method-validation tables stored as Parquet in one folder.

Each reader returns a lazy DataFrame with only the columns the callers use
selected later by Catalyst: projections and filters placed downstream are
pushed into the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("studies", "sheet_cells", "lims_results", "acceptance_limits", "global_limits")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def studies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "studies")


def sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_cells")


def lims_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lims_results")


def acceptance_limits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "acceptance_limits")


def global_limits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "global_limits")
