"""Validated scope and replaced uploads, worked by hand."""

import datetime

from assay_spark.operators import history

REPORT = "study_id long, compound string, level double, rsd_check string, recovery_max_check string, recovery_min_check string, uexp_check string, overall_status string"
STUDIES = "study_id long, study_path string, source string, lab_code string, method_code string, received_at timestamp_ntz"


def day(n):
    return datetime.datetime(2024, 1, n)


def test_newest_study_that_judged_a_compound_decides(spark):
    row = lambda study, compound, level, check: (study, compound, level, check, "N/A", "N/A", "N/A", "FAIL" if check == "FAIL" else "PASS")
    report = [row(1, "X", 1.0, "PASS"), row(1, "X", 2.0, "PASS"), row(1, "Y", 1.0, "PASS"), row(1, "Z", 1.0, "PASS"),
              row(2, "X", 1.0, "N/A"), row(2, "Y", 1.0, "FAIL"), row(3, "Z", 5.0, "PASS"), row(4, "X", 9.0, "PASS"), row(9, "X", 9.0, "PASS")]
    studies = [(1, "a", "lims", "L", "M", day(1)), (2, "b", "workbook", "L", "M", day(2)), (3, "c", "lims", "L", "M", day(1)), (4, "d", "lims", "L", None, day(3))]
    got = history.method_scope(spark.createDataFrame(report, REPORT), spark.createDataFrame(studies, STUDIES)).collect()
    # Study 2 could not check X, and ended the scope of Y; studies 1 and 3 tie for Z.
    assert sorted(tuple(r) for r in got) == [("L", "M", "X", 1.0, 2.0, 2, 1, day(1)), ("L", "M", "Z", 5.0, 5.0, 1, 3, day(1))]


def test_each_upload_is_set_beside_the_one_before(spark):
    studies = [(5, "p", "workbook", "L", "M", day(1)), (3, "p", "workbook", "L", "M", day(2)), (4, "p", "workbook", "L", "M", day(2)), (6, "P", "workbook", "L", "M", day(3)),
               (7, "p", "lims", "L", "M", day(3)), (8, None, "workbook", "L", "M", day(3)), (9, None, "workbook", "L", "M", day(4))]
    pairs = history.replaced_uploads(spark.createDataFrame(studies, STUDIES))
    assert sorted(tuple(r) for r in pairs.collect()) == [(3, 5), (4, 3)]
    rows = [(5, "X", 1.0, 3, 99.0, "PASS"), (3, "X", 1.0, 2, None, None), (3, "Y", 1.0, 1, 80.0, "FAIL"), (6, "X", 1.0, 1, 1.0, "PASS")]
    got = history.compare_uploads(pairs, spark.createDataFrame(rows, "study_id long, compound string, level double, n long, recovery_pct double, status string"))
    assert got.columns == ["study_id", "compound", "level", "previous_study_id", "old_n", "new_n", "old_recovery_pct", "new_recovery_pct", "old_status", "new_status"]
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == [
        (3, "X", 1.0, 5, 3, 2, 99.0, None, "PASS", None), (3, "Y", 1.0, 5, None, 1, None, 80.0, None, "FAIL"),
        (4, "X", 1.0, 3, 2, None, None, None, None, None), (4, "Y", 1.0, 3, 1, None, 80.0, None, "FAIL", None)]
