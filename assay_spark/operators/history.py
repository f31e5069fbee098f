"""What a sequence of studies adds up to: the scope a lab has validated, and corrections between uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay_spark.functions.checks import FAIL, PASS, VERDICT_COLUMNS
from assay_spark.operators.conclusions import validated_ranges


def method_scope(report: DataFrame, studies: DataFrame) -> DataFrame:
    """Validated ranges of each lab, method and compound, from the newest study that judged the compound.

    A study in which no check of a compound could be made decides nothing.  One that
    validated no level ends the compound's earlier scope.  Studies without a method are left out.
    """
    verdicts = F.array(*VERDICT_COLUMNS)
    judged = report.where(F.arrays_overlap(verdicts, F.array(F.lit(PASS), F.lit(FAIL)))).select("study_id", "compound").distinct()
    scope = ["lab_code", "method_code", "compound"]
    named = studies.where("method_code IS NOT NULL").select("study_id", "lab_code", "method_code", "received_at")
    deciding = judged.join(named, "study_id").groupBy(*scope).agg(F.max(F.struct("received_at", "study_id")).alias("newest")).select(
        *scope, "newest.study_id", F.col("newest.received_at").alias("validated_at"))
    ranges = validated_ranges(report.join(deciding, ["study_id", "compound"], "left_semi"))
    return ranges.join(deciding, ["study_id", "compound"]).select(*scope, "from_level", "to_level", "n_levels", "study_id", "validated_at")


def replaced_uploads(studies: DataFrame) -> DataFrame:
    """(study_id, previous_study_id) of every workbook uploaded again under exactly the same path."""
    uploads = Window.partitionBy("study_path").orderBy("received_at", "study_id")
    workbooks = studies.where("source = 'workbook' AND study_path IS NOT NULL")
    return workbooks.select("study_id", F.lag("study_id").over(uploads).alias("previous_study_id")).where("previous_study_id IS NOT NULL")


def compare_uploads(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Sets ``rows`` (study_id, compound, level, n, recovery_pct, status) of each upload beside those of the one it replaced.

    A level that only one of the two holds has nulls on the other side.
    """
    sides = {"old": "previous_study_id", "new": "study_id"}
    roles = pairs.select("study_id", "previous_study_id", F.inline(F.array(*[F.struct(F.lit(side).alias("side"), F.col(c).alias("upload")) for side, c in sides.items()])))
    both = roles.join(rows.withColumnRenamed("study_id", "upload"), "upload")
    value = lambda side, c: F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}")
    return both.groupBy("study_id", "compound", "level", "previous_study_id").agg(*[value(side, c) for c in ("n", "recovery_pct", "status") for side in sides])
