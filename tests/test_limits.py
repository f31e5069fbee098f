"""Edited and misspelt acceptance limits, and limits drawn from blanks, worked by hand."""

import os

import pytest

from assay_spark.operators import conclusions, criteria
from assay_spark.plans import limit_changes, lims
from assay_spark.sources import tables

SUMMARY = "study_id long, compound string, level double, rsd_pct double, recovery_pct double, uexp_pct double"
LIMITS = "study_id long, compound string, level double, criterion string, limit_value double"


def test_only_edited_studies_are_evaluated_again(spark, tmp_path):
    summary = spark.createDataFrame([(study, "X", 10.0, 8.0, 95.0, None) for study in (1, 2, 3, 4)], SUMMARY)
    limits = lambda *rows: spark.createDataFrame([(study, "X", 10.0, criterion, value) for study, criterion, value in rows], LIMITS)
    old = limits((1, "%RSD max", 10.0), (2, "%RSD max", 10.0), (3, "Mean % Recovery min", 90.0))
    new = limits((1, "%RSD max", 5.0), (2, "%RSD max", 10.0), (3, "Mean % Recovery min", None), (4, "%Uexp (k=2) max", 20.0))
    assert {r.study_id for r in limit_changes.studies_with_edits(old, new).collect()} == {1, 3, 4}
    limit_changes.start_evaluation(summary, old, str(tmp_path))
    got = {tuple(r)[0:1] + tuple(r)[3:] for r in limit_changes.apply_new_limits(spark, new, str(tmp_path)).collect()}
    status = lambda study: (study, "overall_status", None, None, None, "PASS", "FAIL")
    assert got == {
        (1, "rsd_check", 8.0, 10.0, 5.0, "PASS", "FAIL"), status(1), (3, "recovery_min_check", 95.0, 90.0, None, "PASS", "N/A"),
        (4, "uexp_check", None, None, 20.0, "N/A", "FAIL"), status(4)}
    assert limit_changes.apply_new_limits(spark, new, str(tmp_path)).count() == 0


def test_evaluation_after_an_edit_equals_a_full_one(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    new = criteria.resolve_criteria(tables.acceptance_limits(spark, folder))
    limit_changes.start_evaluation(lims.summary_by_level(spark, folder), new.where("study_id % 3 = 0"), str(tmp_path))
    limit_changes.apply_new_limits(spark, new, str(tmp_path)).count()
    got = spark.read.parquet(str(tmp_path / "evaluation" / "batch=000000000001"))
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(got) == rows(lims.validation_report(spark, folder))


def test_misspelt_limits(spark):
    report = spark.createDataFrame(
        [(1, "Lead", 10.0, 8.0, 95.0, 1.0, "PASS"), (1, "Co", 10.0, 8.0, 95.0, 1.0, "PASS"), (1, "CO", 10.0, 8.0, 95.0, 1.0, "FAIL"), (1, "Zn", 10.0, None, 95.0, 1.0, "PASS")],
        SUMMARY + ", overall_status string")
    resolved = spark.createDataFrame([(1, *row) for row in [
        ("le ad", 10.0, "%RSD max", 5.0),  # the compound
        ("Lead", 10.0, "mean%recovery MIN", 90.0),  # the criterion
        ("co", 10.0, "%RSD max", 5.0),  # Co or CO: nobody knows
        ("Co", 10.0, "%rsd max", 9.0),  # spelt like a compound that exists
        ("ZN", 10.0, "%RSD max", 5.0), ("Zn", 10.0, "%RSD max", None),  # an erased limit stands
        ("lead", 20.0, "%RSD max", 5.0), ("lead", 10.0, "other", 5.0), ("Lead", 10.0, "%Uexp (k=2) max", 5.0)]], LIMITS)
    got = {tuple(r)[1:2] + tuple(r)[5:] for r in criteria.misspelt_limits(resolved, report).collect()}
    assert got == {
        ("le ad", "Lead", "%RSD max", 8.0, "FAIL", "PASS", True), ("Lead", "Lead", "Mean % Recovery min", 95.0, "PASS", "PASS", False),
        ("Co", "Co", "%RSD max", 8.0, "PASS", "PASS", False)}


def test_detection_limits(spark):
    blanks = {"X": [1.0, 2.0, 3.0, None], "Y": [5.0], "Z": [None]}
    rows = [(1, compound, 0.0, value) for compound, values in blanks.items() for value in values]
    rows += [(1, "X", level, value) for level, value in [(5.0, 5.0), (9.0, None), (10.0, 9.0), (20.0, 20.0)]] + [(1, "W", 5.0, 5.0), (1, "X", None, 7.0)]
    got = {r.compound: tuple(r)[2:] for r in conclusions.detection_limits(spark.createDataFrame(rows, "study_id long, compound string, level double, measurement double")).collect()}
    assert got == {"X": (3, 1, 1.0, 3.0, 10.0, 1), "Y": (1, 0, None, None, None, None), "Z": (0, 1, None, None, None, None)}
    assert got["X"][2] == pytest.approx(1.0)
