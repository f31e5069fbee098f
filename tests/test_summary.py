"""Summaries, their guards and the reports built on them, with values worked by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from assay_spark.operators import audits, results, summary
from fixtures import T0, lims_frame

VALID = "study_id long, compound string, level double, analyst string, measurement double"


def valid(spark, values):
    return spark.createDataFrame([(1, "X", *v) for v in values], VALID)


def test_overflow_is_counted_and_never_shown(spark):
    rows = valid(spark, [(10.0, "a", 1e200), (10.0, "a", -2e200), (10.0, "a", 3.0)])
    assert summary.guarded_ratios(summary.summary_stats(rows)).first().n_guarded == 2
    row = summary.level_summary(rows).first()
    assert row.sd is None and row.rsd_pct is None and row.uexp is None
    huge = summary.formatted_summary(summary.level_summary(valid(spark, [(10.0, "a", 1e308), (10.0, "a", 1.2e308)]))).first()
    assert huge["mean"] is None and huge.n == 2
    assert "nan" not in str(summary.formatted_summary(summary.level_summary(rows)).first()).lower()


def test_analyst_precision(spark):
    rows = valid(spark, [(10.0, "a", 9.0), (10.0, "a", 11.0), (10.0, "b", 10.0), (10.0, "b", 10.0), (10.0, None, 10.0), (20.0, "a", 5.0), (20.0, "a", 7.0), (30.0, "a", 1.0)])
    got = {(r.level, r.analyst): r for r in summary.analyst_precision(rows).collect()}
    assert {k: (r.n, r.pooled_n, r.less_precise) for k, r in got.items()} == {
        (10.0, "a"): (2, 5, True), (10.0, "b"): (2, 5, False), (20.0, "a"): (2, 2, False), (30.0, "a"): (1, 1, None)}
    assert got[10.0, "a"].analyst_rsd_pct == pytest.approx(100 * 2**0.5 / 10)


@pytest.mark.parametrize("means, line", [
    ({0.0: 1.0, 10.0: 21.0, 20.0: 41.0}, (3, 2.0, 1.0, 1.0)), ({10.0: 5.0}, (1, None, None, None)), ({1.0: 4.0, 2.0: 4.0}, (2, 0.0, 4.0, None))])
def test_level_linearity(spark, means, line):
    row = summary.level_linearity(summary.level_summary(valid(spark, [(level, "a", m) for level, m in means.items()]))).first()
    assert (row.n_levels, row.slope, row.intercept, row.r_squared) == tuple(pytest.approx(x) if x is not None else None for x in line)


def loads(spark):
    """Made-up loads: result 1 is sent twice, then corrected; the correction of 2 arrives first; 3 becomes ND."""
    row = lambda rid, text, day, level="10": (rid, 1, rid, "s", "2024-01-01", "a", "tap", "ug/L", level, None, "X", 1, text, T0 + dt.timedelta(days=day))
    return lims_frame(spark, [row(1, "9", 0), row(1, "9", 0), row(1, "10", 5), row(2, "12", 3), row(2, "99", 1), row(3, "7", 0, "50"), row(3, "ND", 2, "50")])


def test_latest_load_wins(spark):
    rows = summary.level_summary(results.valid_measurements(loads(spark), ())).collect()
    assert [(r.level, r.n, r.mean) for r in rows] == [(10.0, 2, 11.0)]
    audit = audits.repeated_results_audit(loads(spark)).first()
    assert (audit.n_rows, audit.n_results, audit.n_exact_repeats, audit.n_corrected) == (7, 3, 1, 3)


def test_all_summaries_in_one_pass(spark):
    """Equal to one summary each, null keys dropped; the results are read once."""
    rows = valid(spark, [(level, analyst, float(m)) for level in (0.0, 10.0) for m, analyst in enumerate(["a", "a", "b", None])])
    rows = rows.withColumn("sample_type", F.when(F.col("measurement") > 0, "tap"))
    got = summary.summaries_at_once(rows, ["analyst", "sample_type"])
    for key in ("none", "analyst", "sample_type"):
        want = summary.grouped_summary(rows, key)
        assert sorted(map(str, got.where(F.col("group_by") == key).drop("group_by").collect())) == sorted(map(str, want.collect()))
