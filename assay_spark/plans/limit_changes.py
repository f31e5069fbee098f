"""Evaluations that follow edited acceptance limits.

The level summary, the limits in force and the evaluation are kept as tables.  New
limits are compared with those in force, and only studies with a limit added, removed
or altered are evaluated again, from the stored summary: no result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assay_spark.functions.checks import CHECKS
from assay_spark.operators import criteria, evaluation
from assay_spark.plans.output import write_table
from assay_spark.streaming import store

KEYS = ["study_id", "compound", "level"]
LIMIT = [*KEYS, "criterion", "limit_value"]


def evaluated(summary: DataFrame, limits: DataFrame) -> DataFrame:
    """The summary with its limits and verdicts; ``limits`` has one row per key and criterion."""
    wide = criteria.matrix_limits_wide(limits, ["criterion"])
    return evaluation.with_matrix_verdicts(criteria.join_criteria_matrix(summary, wide))


def _store(limits: DataFrame, table: DataFrame, out_dir: str, version: int) -> None:
    store.write_batch(table.select(*KEYS, *evaluation.REPORT_COLUMNS), f"{out_dir}/evaluation", version)
    store.write_batch(limits, f"{out_dir}/limits", version)  # last, so that a run cut short is done again


def start_evaluation(summary: DataFrame, limits: DataFrame, out_dir: str) -> DataFrame:
    """Stores a summary, its first limits and their evaluation; returns the evaluation."""
    summary, limits = write_table(summary, out_dir, "summary"), limits.select(*LIMIT)
    _store(limits, evaluated(summary, limits), out_dir, 0)
    return store.read_latest(summary.sparkSession, f"{out_dir}/evaluation")


def studies_with_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Studies in which a limit was added, removed or altered."""
    return old.subtract(new).union(new.subtract(old)).select("study_id").distinct()


def apply_new_limits(spark: SparkSession, limits: DataFrame, out_dir: str) -> DataFrame:
    """Replaces the evaluation of every study whose limits differ and returns each verdict that changed."""
    version, new = store.committed_batches(spark, f"{out_dir}/limits")[-1] + 1, limits.select(*LIMIT)
    old, before = (store.read_latest(spark, f"{out_dir}/{name}", before=version) for name in ("limits", "evaluation"))
    edited = write_table(studies_with_edits(old, new), out_dir, f"edited_{version}")
    only = lambda df: df.join(edited, "study_id", "left_semi")
    summary = only(spark.read.parquet(f"{out_dir}/summary"))
    now, then = evaluated(summary, only(new)), evaluated(summary, only(old))
    _store(new, before.join(edited, "study_id", "left_anti").unionByName(now.select(*before.columns)), out_dir, version)
    return changed_verdicts(then, now)


def changed_verdicts(then: DataFrame, now: DataFrame) -> DataFrame:
    """One row per check whose verdict differs, with the value judged and both limits."""
    none = F.lit(None).cast("double")
    row = lambda check, metric, old, new: F.struct(
        F.lit(check).alias("check_name"), metric.alias("metric"), old.alias("old_limit"), new.alias("new_limit"),
        F.col(f"then.{check}").alias("old_verdict"), F.col(f"now.{check}").alias("new_verdict"))
    checks = [row(check, F.col(f"now.{metric}"), F.col(f"then.{limit}"), F.col(f"now.{limit}")) for _, metric, limit, check, _ in CHECKS]
    pairs = then.select(*KEYS, F.struct("*").alias("then")).join(now.select(*KEYS, F.struct("*").alias("now")), KEYS)
    return pairs.select(*KEYS, F.inline(F.array(*checks, row("overall_status", none, none, none)))).where("old_verdict <> new_verdict")
