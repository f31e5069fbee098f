"""Validating a wide table: one row per sample, one column per compound."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay_spark.functions.text import REQUIRED_HEADERS, with_numbers
from assay_spark.operators import criteria, evaluation, summary
from assay_spark.operators.results import trim_name
from assay_spark.plans.output import write_table

KEYS = ["study_id", "compound", "level"]


def wide_columns(names: list[str]) -> tuple[dict[str, int], dict[str, int]]:
    """Positions of the study and required columns, and of the compounds right of Notes.

    Required names match whatever their case and outer white space, the later
    column winning; compounds keep their case.  Raises ValueError if a required
    column is absent or a compound is named twice.
    """
    required = {name.lower(): name for name in ["study_id", *REQUIRED_HEADERS]}
    known = {required[n]: i for i, n in enumerate(trim_name(c).lower() for c in names) if n in required}
    missing = [name for name in required.values() if name not in known]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    others = [(trim_name(c), i) for i, c in enumerate(names) if i > known["Notes"] and trim_name(c).lower() not in required]
    named = [(name, i) for name, i in others if name]
    if len(dict(named)) < len(named):
        raise ValueError("compound columns repeated after trimming: " + ", ".join(sorted({n for n, _ in named if [m for m, _ in named].count(n) > 1})))
    return known, dict(named)


def long_measurements(wide: DataFrame, compounds: Iterable[str] | None = None) -> DataFrame:
    """Valid measurements as (study_id, compound, place, level, measurement).

    ``compounds`` chooses compounds and their order: None keeps all in column
    order, an empty list none, and names without a column add nothing.
    """
    known, columns = wide_columns(wide.columns)
    chosen = columns if compounds is None else dict.fromkeys(trim_name(c) for c in compounds)
    # By position, since Spark does not tell columns such as Co and CO apart by name.
    cells = wide.toDF(*[f"c{i}" for i in range(len(wide.columns))])
    values = [F.struct(F.lit(place).alias("place"), F.lit(name).alias("compound"), F.col(f"c{columns[name]}").cast("string").alias("value"))
              for place, name in enumerate(chosen) if name in columns]
    if not values:
        values = [F.struct(F.lit(0).alias("place"), F.lit("").alias("compound"), F.lit(None).cast("string").alias("value"))]
    filled = F.filter(F.array(*values), lambda v: v["value"].isNotNull())
    rows = cells.select(F.col(f"c{known['study_id']}").alias("study_id"), F.col(f"c{known['Level']}").cast("string").alias("level_text"), F.explode(filled).alias("v"))
    rows = rows.select("study_id", "level_text", "v.*")
    return with_numbers(rows, {"level": "level_text", "measurement": "value"}, ["study_id", "compound", "place"]).where("level IS NOT NULL AND measurement IS NOT NULL")


def validate_wide_table(wide: DataFrame, acceptance_limits: DataFrame, out_dir: str, compounds: Iterable[str] | None = None) -> DataFrame:
    """Summary and verdicts of every study in a wide table, in report order.

    Writes the tables ``summary`` and ``evaluation`` under ``out_dir``.
    """
    valid = long_measurements(wide, compounds)
    in_study = Window.partitionBy("study_id").orderBy("place", "level")
    summ = summary.level_summary(valid, ["place"]).withColumn("position", F.row_number().over(in_study))
    summ = write_table(summ.select(*KEYS, "position", *summary.SUMMARY_COLUMNS), out_dir, "summary")
    joined = criteria.join_criteria_matrix(summ, criteria.lims_limits_wide(acceptance_limits))
    report = evaluation.with_matrix_verdicts(joined).select(*summ.columns, *evaluation.REPORT_COLUMNS)
    return write_table(report, out_dir, "evaluation")
