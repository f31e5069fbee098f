"""What a validation concludes: the ranges in which a method holds, its precision
within and across days, and how the labs that use it compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay_spark.functions.checks import PASS, VERDICT_COLUMNS
from assay_spark.functions.metrics import ratio_pct
from assay_spark.functions.text import finite_or_null
from assay_spark.operators.distribution import analysis_day

KEYS = ["study_id", "compound", "level"]


def validated_ranges(report: DataFrame) -> DataFrame:
    """Unbroken runs of validated levels, per study and compound.

    A level is validated if it passes overall and by at least one check; levels
    without any limit have shown nothing and end a run.
    """
    shown = F.array_contains(F.array(*VERDICT_COLUMNS), PASS) & (F.col("overall_status") == PASS)
    ascending = Window.partitionBy("study_id", "compound").orderBy("level")
    levels = report.select(*KEYS, shown.alias("validated"))
    runs = levels.withColumn("run", F.count_if(~F.col("validated")).over(ascending)).where("validated")
    return runs.groupBy("study_id", "compound", "run").agg(
        F.min("level").alias("from_level"), F.max("level").alias("to_level"), F.count(F.lit(1)).alias("n_levels")).drop("run")


def intermediate_precision(valid: DataFrame) -> DataFrame:
    """Scatter within a day and across days, by one-way analysis of variance.

    Values without a readable analysis date take no part.  A group is reduced to
    one row per day before its days meet.
    """
    by_day = valid.withColumn("day", analysis_day("analysis_date")).where("day IS NOT NULL").groupBy(*KEYS, "day").agg(
        F.count("measurement").alias("size"), F.avg("measurement").alias("day_mean"), F.var_pop("measurement").alias("spread"))
    group = Window.partitionBy(*KEYS)
    mean = F.sum(F.col("size") * F.col("day_mean")).over(group) / F.sum("size").over(group)
    sums = by_day.withColumn("mean", mean).groupBy(*KEYS).agg(
        F.sum("size").alias("n"), F.count(F.lit(1)).alias("n_days"), F.first("mean").alias("mean"),
        F.sum(F.col("size") * F.col("spread")).alias("within_sum"),
        F.sum(F.col("size") * F.pow(F.col("day_mean") - F.col("mean"), F.lit(2))).alias("between_sum"),
        F.sum(F.col("size").cast("double") * F.col("size")).alias("squared_sizes"))
    between_days = F.col("n_days") - 1
    within = F.try_divide("within_sum", F.col("n") - F.col("n_days"))
    between = F.try_divide("between_sum", between_days)
    day_size = F.try_divide(F.col("n") - F.col("squared_sizes") / F.col("n"), between_days)
    across = F.try_divide(between - within, day_size)
    total = F.when(across.isNotNull(), within + F.greatest(F.lit(0.0), across))
    return sums.select(
        *KEYS, "n", "n_days", finite_or_null("mean").alias("mean"),
        finite_or_null(F.sqrt(within)).alias("repeatability_sd"), finite_or_null(F.sqrt(total)).alias("intermediate_sd"),
    ).select(
        "*", ratio_pct("repeatability_sd", "mean").alias("repeatability_rsd_pct"),
        ratio_pct("intermediate_sd", "mean").alias("intermediate_rsd_pct"))


def interlab_comparison(points: DataFrame, studies: DataFrame) -> DataFrame:
    """Each lab's mean recovery beside the mean of all labs that share its method.

    Points are summed per study before they meet the study's codes, so that a
    large study adds one row per compound and level.
    """
    method_level = ["method_code", "compound", "level"]
    by_study = points.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum("recovery_pct").alias("total"))
    codes = studies.where("method_code IS NOT NULL").select("study_id", "method_code", "lab_code")
    labs = by_study.join(codes, "study_id").groupBy(*method_level, "lab_code").agg(
        F.count(F.lit(1)).alias("n_studies"), F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("own"))
    peers = Window.partitionBy(*method_level)
    compared = labs.select("*", F.count(F.lit(1)).over(peers).alias("n_labs"), F.avg("own").over(peers).alias("all"))
    return compared.where("n_labs > 1").select(
        *method_level, "lab_code", "n_studies", "n", finite_or_null("own").alias("lab_recovery_pct"), "n_labs",
        finite_or_null("all").alias("all_labs_recovery_pct"), finite_or_null(F.col("own") - F.col("all")).alias("deviation_pct"))


def detection_limits(current: DataFrame) -> DataFrame:
    """Detection (3 SD) and quantification (10 SD) limits of each study's compounds from its blanks.

    ``current`` holds parsed current results.  Blanks are those at level 0; text such as ND
    counts as not numeric, never as zero.  Also counts the evaluated levels below what the
    method can quantify.  Results are reduced to one row per level before levels meet.
    """
    levels = current.where("level IS NOT NULL").groupBy("study_id", "compound", "level").agg(
        F.count("measurement").alias("n"), F.count_if(F.col("measurement").isNull()).alias("n_text"), F.stddev_samp("measurement").alias("sd"))
    blank, evaluated = F.col("level") == 0, (F.col("level") > 0) & (F.col("n") > 0)
    found = levels.groupBy("study_id", "compound").agg(
        F.max(F.when(blank, F.struct("n", "n_text", finite_or_null("sd").alias("sd")))).alias("blank"), F.collect_list(F.when(evaluated, F.col("level"))).alias("levels"))
    loq = finite_or_null(10 * F.col("blank.sd"))
    return found.where("blank IS NOT NULL").select(
        "study_id", "compound", F.col("blank.n").alias("n_blanks"), F.col("blank.n_text").alias("n_not_numeric"), F.col("blank.sd").alias("blank_sd"),
        finite_or_null(3 * F.col("blank.sd")).alias("lod"), loq.alias("loq"),
        F.when(loq.isNotNull(), F.size(F.filter("levels", lambda level: level < loq))).cast("long").alias("n_levels_below_loq"))
