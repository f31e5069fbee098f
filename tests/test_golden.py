"""The golden study, worked out by hand from the formulas."""

import math

import pytest

from assay_spark.operators import criteria, evaluation, results, summary
from assay_spark.plans import workbooks
from fixtures import golden_cells, golden_limits, golden_lims, studies_frame, study

KEYS = ["study_id", "compound", "level"]
# compound, level, mean, sd, min, max, n, rsd_pct, recovery_pct, uexp, uexp_pct
EXPECTED_SUMMARY = [
    ("Alpha", 0.0, 0.0, 0.0, 0.0, 0.0, 2, None, None, 0.0, None),
    ("Alpha", 10.0, 10.0, 1.0, 9.0, 11.0, 3, 10.0, 100.0, 2.0, 20.0),
    ("Alpha", 50.0, 60.0, None, 60.0, 60.0, 1, None, 120.0, None, None),
    ("PM2.5", 0.0, 2.0, 1.414214, 1.0, 3.0, 2, 70.710678, None, 4.898979, None),
    ("PM2.5", 10.0, 7.5, 0.707107, 7.0, 8.0, 2, 9.428090, 75.0, 5.196152, 51.961524),
]
EXPECTED_EVALUATION = [
    ("Alpha", 0.0, "N/A", "N/A", "N/A", "N/A", "PASS"),
    ("Alpha", 10.0, "PASS", "PASS", "PASS", "PASS", "PASS"),
    ("Alpha", 50.0, "FAIL", "PASS", "N/A", "N/A", "FAIL"),
    ("PM2.5", 0.0, "N/A", "N/A", "N/A", "N/A", "PASS"),
    ("PM2.5", 10.0, "PASS", "PASS", "FAIL", "N/A", "FAIL"),
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def _check_summary(rows):
    got = sorted((r.compound, r.level, r.mean, r.sd, r.min, r.max, r.n, r.rsd_pct, r.recovery_pct, r.uexp, r.uexp_pct) for r in rows)
    assert len(got) == len(EXPECTED_SUMMARY)
    for g, w in zip(got, EXPECTED_SUMMARY):
        assert g[:2] == w[:2]
        assert all(_close(x, y) for x, y in zip(g[2:], w[2:])), (g, w)


def test_golden_lims_summary(spark):
    s = summary.level_summary(results.valid_measurements(golden_lims(spark), ()))
    _check_summary(s.collect())


def test_golden_lims_evaluation(spark):
    s = summary.level_summary(results.valid_measurements(golden_lims(spark), ()))
    rep = evaluation.with_matrix_verdicts(criteria.join_criteria_matrix(s, criteria.lims_limits_wide(golden_limits(spark))))
    got = sorted(tuple(r) for r in rep.select("compound", "level", *evaluation.REPORT_COLUMNS).collect())
    assert got == EXPECTED_EVALUATION


def test_golden_workbook_matches_lims(spark, tmp_path):
    cells = spark.createDataFrame(golden_cells(spark), "study_id long, sheet string, row_no long, col_no int, value string")
    studies = studies_frame(spark, [study(1)])
    out = workbooks.run_workbook_validation(cells, studies, str(tmp_path))
    _check_summary(out["summary"].collect())
    got = sorted(tuple(r) for r in out["evaluation"].select("compound", "level", *evaluation.REPORT_COLUMNS).collect())
    assert got == EXPECTED_EVALUATION
    info = sorted(tuple(r) for r in out["project_info"].select("row_no", "property", "value").collect())
    assert info == [(1, "Project Name", "Demo"), (3, "Method ID", "M-1"), (4, "Reviewer", None)]


def test_studies_never_pool(spark):
    both = golden_lims(spark, 1).unionByName(golden_lims(spark, 2))
    limits = golden_limits(spark, 1)
    s = summary.level_summary(results.valid_measurements(both, ()))
    rep = evaluation.with_matrix_verdicts(criteria.join_criteria_matrix(s, criteria.lims_limits_wide(limits)))
    by_study = {sid: sorted(tuple(r)[1:] for r in rep.where(f"study_id = {sid}").select("study_id", "compound", "level", *evaluation.REPORT_COLUMNS).collect()) for sid in (1, 2)}
    assert by_study[1] == EXPECTED_EVALUATION
    # study 2 has no criteria rows: every check N/A, every row PASS
    assert all(r[2:] == ("N/A", "N/A", "N/A", "N/A", "PASS") for r in by_study[2])
    _check_summary(s.where("study_id = 2").collect())


@pytest.mark.parametrize("group_by,expected_groups", [("analyst", {"a1", "a2"}), ("sample_type", {"river", "tap"})])
def test_extra_group_key_drops_nulls(spark, group_by, expected_groups):
    s = summary.level_summary(results.valid_measurements(golden_lims(spark), (group_by,)), [group_by])
    assert {r[0] for r in s.select(group_by).distinct().collect()} == expected_groups
    if group_by == "analyst":
        # row 6 has no analyst: Alpha at level 0 keeps only row 5
        row = s.where("compound = 'Alpha' AND level = 0 AND analyst = 'a1'").collect()[0]
        assert row.n == 1 and row.sd is None
