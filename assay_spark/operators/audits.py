"""Data-quality audits of the LIMS results: what silently disappears or pools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay_spark.functions.text import number, trim_ws
from assay_spark.operators.results import current_results


def unparsed_result_profile(lims: DataFrame) -> DataFrame:
    """Non-numeric result texts per study (ND, <LOQ, '1,5' ...), counted over current results."""
    cur = current_results(lims, "study_id", "result_text")
    return (
        cur.where(F.col("result_text").isNotNull() & number("result_text").isNull())
        .groupBy("study_id", trim_ws("result_text").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def units_mixing_audit(valid: DataFrame) -> DataFrame:
    """Summary groups whose valid rows carry two or more unit spellings.

    Distinct units are reduced per group with ``collect_set`` after a
    distinct on (group, units), so each group carries at most its number of
    spellings -- never its rows.
    """
    per_unit = valid.where(F.col("units").isNotNull()).select("study_id", "compound", "level", "units").distinct()
    spellings = per_unit.groupBy("study_id", "compound", "level").agg(
        F.array_sort(F.collect_list("units")).alias("units_list")
    )
    counts = valid.groupBy("study_id", "compound", "level").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.where(F.size("units_list") >= 2)
        .join(counts, ["study_id", "compound", "level"])
        .select("study_id", "compound", "level", F.size("units_list").cast("int").alias("n_units"), "units_list", "n")
    )


def repeated_results_audit(lims: DataFrame) -> DataFrame:
    """Rows, results, exact repeats and corrected results per study.

    A result's rows with the same load time are copies, so all but one of each
    load time are repeats.
    """
    per_result = lims.groupBy("study_id", "result_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("loaded_at").alias("_versions"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_result.groupBy("study_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_results"),
        F.sum(F.col("_rows") - F.col("_versions")).alias("n_exact_repeats"),
        F.count_if(F.col("_versions") >= 2).alias("n_corrected"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def corrected_results_history(lims: DataFrame) -> DataFrame:
    """First and current text and load time of every corrected result."""
    v = F.struct("study_id", "compound", "result_text", "loaded_at")
    per = lims.groupBy("result_id").agg(
        F.min_by(v, "loaded_at").alias("_first"),
        F.max_by(v, "loaded_at").alias("_cur"),
        F.count_distinct("loaded_at").alias("n_versions"),
    )
    return per.where(F.col("n_versions") >= 2).select(
        "result_id",
        F.col("_cur.study_id").alias("study_id"),
        F.col("_cur.compound").alias("compound"),
        F.col("_first.result_text").alias("first_text"),
        F.col("_cur.result_text").alias("current_text"),
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_cur.loaded_at").alias("current_loaded_at"),
        F.col("n_versions").cast("int").alias("n_versions"),
        (number("_cur.result_text") - number("_first.result_text")).alias("delta"),
    )
