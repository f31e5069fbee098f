"""Validated ranges, precision across days, lab comparison and wide tables, worked by hand."""

import pytest

from assay_spark.operators import conclusions
from assay_spark.plans import wide_tables
from fixtures import GOLDEN_COMPOUNDS, GOLDEN_ROWS, golden_limits


def test_ranges_end_at_levels_that_are_not_validated(spark):
    verdicts = {1.0: ("PASS", "PASS"), 2.0: ("PASS", "PASS"), 3.0: ("N/A", "PASS"), 5.0: ("PASS", "PASS"), 8.0: ("FAIL", "FAIL"), 9.0: ("PASS", "FAIL")}
    rows = [(1, "X", level, check, "N/A", "N/A", "N/A", status) for level, (check, status) in verdicts.items()]
    report = spark.createDataFrame(rows, "study_id long, compound string, level double, rsd_check string, recovery_max_check string, recovery_min_check string, uexp_check string, overall_status string")
    assert sorted(tuple(r) for r in conclusions.validated_ranges(report).collect()) == [(1, "X", 1.0, 2.0, 2), (1, "X", 5.0, 5.0, 1)]


def test_precision_within_and_across_days(spark):
    # Two days of two values: day means 10 and 14, squares within 2 + 2, between 16.
    days = {"2024-01-01": [9.0, 11.0], "02/01/2024": [13.0, 15.0], "soon": [99.0]}
    rows = [(1, "X", 10.0, day, v) for day, values in days.items() for v in values] + [(1, "Y", 10.0, "2024-01-01", 5.0), (1, "Z", 1.0, "2024-01-01", 1.0), (1, "Z", 1.0, "2024-01-01", 3.0)]
    got = {r.compound: r for r in conclusions.intermediate_precision(spark.createDataFrame(rows, "study_id long, compound string, level double, analysis_date string, measurement double")).collect()}
    x = got["X"]
    assert (x.n, x.n_days, x.mean) == (4, 2, 12.0)
    assert x.repeatability_sd == pytest.approx(2**0.5) and x.intermediate_sd == pytest.approx((2 + (16 - 2) / 2) ** 0.5)
    assert x.intermediate_rsd_pct == pytest.approx(100 * 3 / 12)
    assert got["Y"].repeatability_sd is None and got["Y"].intermediate_sd is None
    assert got["Z"].repeatability_sd == pytest.approx(2**0.5) and got["Z"].intermediate_sd is None


def test_labs_count_once_each(spark):
    points = spark.createDataFrame([(1, "X", 1.0, 90.0), (1, "X", 1.0, 92.0), (2, "X", 1.0, 97.0), (3, "X", 1.0, 107.0), (4, "X", 1.0, 500.0), (3, "Y", 1.0, 100.0)], "study_id long, compound string, level double, recovery_pct double")
    studies = spark.createDataFrame([(1, "M", "a"), (2, "M", "a"), (3, "M", "b"), (4, None, "c")], "study_id long, method_code string, lab_code string")
    got = sorted(tuple(r) for r in conclusions.interlab_comparison(points, studies).collect())
    assert got == [("M", "X", 1.0, "a", 2, 3, 93.0, 2, 100.0, -7.0), ("M", "X", 1.0, "b", 1, 1, 107.0, 2, 100.0, 7.0)]


def golden_wide(spark):
    names = ["study_id", " iNdEx ", "Date", "ANALYST", "Sample", "Units", "LEVEL ", "Notes", *GOLDEN_COMPOUNDS, "CO", "Co"]
    rows = [(1, str(row), date, analyst, sample, "ug/L", level, notes, *values, "1", "2") for row, date, analyst, sample, level, notes, *values in GOLDEN_ROWS]
    return spark.createDataFrame(rows, "struct<" + ",".join(f"c{i}:{'long' if i == 0 else 'string'}" for i in range(len(names))) + ">").toDF(*names)


def test_wide_table_reports_chosen_compounds_in_order(spark, tmp_path):
    wide, limits = golden_wide(spark), golden_limits(spark)
    rows = wide_tables.validate_wide_table(wide, limits, str(tmp_path / "all")).orderBy("position").collect()
    assert [(r.compound, r.level) for r in rows][:6] == [("Alpha", 0.0), ("Alpha", 10.0), ("Alpha", 50.0), ("PM2.5", 0.0), ("PM2.5", 10.0), ("CO", 0.0)]
    assert {r.compound: r.mean for r in rows if r.level == 10.0} == {"Alpha": 10.0, "PM2.5": 7.5, "CO": 1.0, "Co": 2.0}
    assert [r.overall_status for r in rows[:5]] == ["PASS", "PASS", "FAIL", "PASS", "FAIL"]
    some = wide_tables.validate_wide_table(wide, limits, str(tmp_path / "some"), ["PM2.5", "unknown", "Alpha"]).orderBy("position").collect()
    assert [(r.position, r.compound, r.level) for r in some] == [(1, "PM2.5", 0.0), (2, "PM2.5", 10.0), (3, "Alpha", 0.0), (4, "Alpha", 10.0), (5, "Alpha", 50.0)]
    assert wide_tables.validate_wide_table(wide, limits, str(tmp_path / "none"), []).count() == 0


def test_wide_table_names_missing_columns(spark):
    with pytest.raises(ValueError, match="Date, Level"):
        wide_tables.long_measurements(golden_wide(spark).drop("Date", "LEVEL "))
